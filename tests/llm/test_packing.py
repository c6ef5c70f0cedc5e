"""Test that packed sequences reassemble into the token ids produced by the tokenizers library."""

import struct
import zlib
from collections import Counter
from functools import reduce

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset, track_row_reads
from vaultwright.llm import queries
from vaultwright.llm.packing import pack
from vaultwright.sources.folder import read_table


def build_expected_chunks(rows, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        while start < len(ids):
            length = min(max_tokens, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, tuple(ids[start : start + length]), len(ids)
            start += length


def spark_xxhash64(*values):
    """Compute Spark's ``xxhash64`` of the given 64-bit integers."""
    unsigned = reduce(
        lambda seed, value: xxh64_intdigest(struct.pack("<q", value), seed), values, 42
    )
    return unsigned - (unsigned >> 63 << 64)


def test_each_token_is_in_exactly_one_power_of_two_sequence(spark, byte_vocabulary):
    boundary_texts = [" a" * count for count in (62, 63, 64, 127, 128)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, generate_text(20_000, 1)]),
        (None, "no id"),
        (99, "a b"),
        (99, "a b"),
    ]
    packed = (
        pack(documents(spark, rows), byte_vocabulary, max_tokens=64)
        .orderBy("sequence_id")
        .collect()
    )
    chunks = Counter(
        (row.doc_id, row.start, row.length, tuple(row.ids), row.doc_tokens)
        for row in packed
    )
    assert chunks == Counter(build_expected_chunks(rows, byte_vocabulary, 64))
    assert [(row.sequence_id, row.offset) for row in packed] == [
        (sequence_id, 0) for sequence_id in range(len(packed))
    ]
    assert [row.length for row in packed] == sorted(
        (row.length for row in packed), reverse=True
    )


def test_order_depends_on_seed_not_partitioning_and_input_is_read_once(
    spark, byte_vocabulary
):
    many_partitions_session = spark.newSession()
    read_count = spark.sparkContext.accumulator(0)
    many_partitions_session.conf.set("spark.sql.shuffle.partitions", "50")
    rows = [(doc_id, generate_text(100, doc_id)) for doc_id in range(30)]

    def get_sequence_order(docs, seed):
        return to_multiset(
            pack(docs, byte_vocabulary, 64, seed=seed).select(
                "doc_id", "start", "sequence_id"
            )
        )

    expected = get_sequence_order(
        track_row_reads(documents(spark, rows).select("doc_id", "text"), read_count), 1
    )
    assert read_count.value == len(rows)
    assert (
        get_sequence_order(documents(many_partitions_session, rows[::-1]), 1)
        == expected
        != get_sequence_order(documents(spark, rows), 2)
    )


def test_max_tokens_must_be_a_power_of_two(spark, byte_vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        pack(documents(spark, []), byte_vocabulary, max_tokens=1000)


def test_query_assigns_sequence_ids_by_length_and_hash(
    spark, sample_dir, byte_vocabulary
):
    rows = (
        read_table(spark, sample_dir, queries.DOCUMENTS)
        .select("doc_id", "text")
        .collect()
    )
    chunks = build_expected_chunks(rows, byte_vocabulary, 1024)
    sorted_chunks = sorted(
        chunks,
        key=lambda chunk: (-chunk[2], spark_xxhash64(0, chunk[0], chunk[4], chunk[1])),
    )
    assert to_multiset(queries.packed_sequences(spark, sample_dir)) == Counter(
        (
            doc_id,
            start,
            length,
            zlib.crc32(struct.pack(f"<{length}I", *ids)),
            doc_tokens,
            sequence_id,
            0,
        )
        for sequence_id, (doc_id, start, length, ids, doc_tokens) in enumerate(
            sorted_chunks
        )
    )
