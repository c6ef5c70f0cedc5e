"""Pack documents into training sequences by power-of-two decomposition.

A document is split into as many full-length sequences as possible, and the remainder into one chunk per set
bit of its length (Pouransari et al., "Dataset Decomposition"). Each chunk is its own sequence, so no sequence
needs padding or crosses a document boundary, and batches are sampled from buckets of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftleft, shiftright, xxhash64

from vaultwright.llm import bpe
from vaultwright.llm.batches import (
    build_list_array,
    ids_to_bytes,
    value_lengths,
    sizes_to_offsets,
    owners,
    releases_memory,
    slice_by_size,
)
from vaultwright.llm.frames import numbered, sanitize_text
from vaultwright.runtime import get_shuffle_partitions

MAX_TOKENS = 1024
EOS_TOKEN_ID = 0


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = MAX_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
    seed: int = 0,
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows into sequences with :func:`decompose_documents` and :func:`bucket_by_length`."""
    return bucket_by_length(
        decompose_documents(docs, tokenizer_path, max_tokens, eos_token_id), seed
    )


def decompose_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = MAX_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into power-of-two chunks, longest first.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``; other columns are dropped.
    The token ids are an array or, with ``as_bytes``, little-endian unsigned 32-bit integers. Every row is
    processed in full, including rows with a null or duplicate id. A null or empty text yields only the EOS
    token, and empty input returns an empty result.
    """
    if max_tokens < 1 or max_tokens.bit_count() != 1:
        raise ValueError(f"max_tokens must be a power of two, got {max_tokens}")
    encoder = bpe.Encoder(bpe.Vocabulary(tokenizer_path))

    @releases_memory
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                value_lengths(batch["text"]), bpe.ENCODE_BATCH_SIZE
            ):
                encoded = encoder.encode(batch["text"][row_slice])
                token_counts = value_lengths(encoded) + 1
                doc_indices, chunk_lengths = _power_of_two_lengths(
                    token_counts, max_tokens
                )
                offsets = sizes_to_offsets(chunk_lengths)
                chunks = build_list_array(
                    np.insert(
                        encoded.flatten().to_numpy(),
                        value_lengths(encoded).cumsum(),
                        eos_token_id,
                    ),
                    offsets,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": offsets[:-1]
                        - sizes_to_offsets(token_counts)[doc_indices],
                        "length": chunk_lengths,
                        "ids": ids_to_bytes(chunks) if as_bytes else chunks,
                        "doc_tokens": token_counts[doc_indices],
                    }
                )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text("text")).toDF(
        "doc_id", "text"
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return texts.mapInArrow(
        tokenize_and_split,
        f"doc_id bigint, start bigint, length bigint, ids {ids_type}, doc_tokens bigint",
    )


def _power_of_two_lengths(
    token_counts: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, given each document's token count."""
    powers = max_tokens >> np.arange(max_tokens.bit_length())
    chunk_counts = token_counts[:, None] // powers
    chunk_counts[:, 1:] &= 1
    return owners(chunk_counts.sum(axis=1)), np.tile(powers, len(token_counts)).repeat(
        chunk_counts.ravel()
    )


def bucket_by_length(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Turn each chunk into a sequence, adding ``sequence_id`` and the chunk's ``offset`` in it (always 0).

    Sequences are numbered consecutively from 0 by descending length, so each bucket is a contiguous id range.
    Within a bucket they are ordered by a hash of the seed, the document and the start offset, so consecutive
    ids form a well-mixed batch that is independent of input partitioning. The chunks are computed and
    shuffled only once.
    """
    sort_hash = xxhash64(lit(seed).cast("bigint"), "doc_id", "doc_tokens", "start")
    range_bits = get_shuffle_partitions(chunks.sparkSession).bit_length() + 1
    range_key = shiftright(sort_hash, 64 - range_bits) - shiftleft("length", range_bits)
    sequences = numbered(chunks, [sort_hash, *chunks.columns], "sequence_id", range_key)
    return sequences.withColumn("offset", lit(0).cast("bigint"))
