"""Predefined corpus jobs over the ``documents``, ``pages`` and ``embeddings`` tables in a data directory.

Jobs that tokenize load their vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable. Jobs with large outputs return digests instead of the full data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, sha2, size

from vaultwright.llm import bpe, packing, search, sharding, warc
from vaultwright.llm.batches import TOKEN_ID_DTYPE
from vaultwright.llm.frames import staged, text_bytes
from vaultwright.llm.near_duplicates import near_duplicate_groups
from vaultwright.llm.quality import assess_quality
from vaultwright.llm.repeats import remove_repeats
from vaultwright.llm.text_measures import COUNT_COLUMNS, DISTANCE_COLUMNS
from vaultwright.llm.token_counts import count_tokens
from vaultwright.runtime import new_scratch_path
from vaultwright.sources.folder import read_table
from vaultwright.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})

TOKEN_COUNT_MODEL_FILE = "piece_bpe_32k.model"
WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_BPE_FILE = "byte_bpe_50k.json"

MAX_CONTEXT_TOKENS = 4096
QUERY_SAMPLE_INTERVAL = 20


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, DOCUMENTS),
        resolve_tokenizer_path(TOKEN_COUNT_MODEL_FILE, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > MAX_CONTEXT_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded text."""
    path = resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    return bpe.round_trip(read_table(spark, data_dir, DOCUMENTS), path).select(
        "doc_id",
        expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and the CRC-32 of its token ids."""
    path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    chunks = packing.decompose_documents(
        read_table(spark, data_dir, DOCUMENTS), path, as_bytes=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.bucket_by_length(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory, then read them back and summarize each record."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, PAGES), warc_dir)
    digests = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records = staged(
        warc.read_warc(spark, warc_dir).withColumns(digests).drop("payload"), "records"
    ).rows
    return warc.resolve_revisits(records, *digests).selectExpr(
        "page_id",
        *digests,
        "record_type",
        "original_page_id AS refers_to",
        "url_key",
        "part AS index_part",
        "position AS index_position",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal statistics after deduplicating 100-byte substrings, keeping first occurrences."""
    n_bytes = length(text_bytes("text")).cast("bigint")
    return remove_repeats(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (75% similarity on five-word shingles) and whether it is kept."""
    return near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its distances from its language reference, and whether it is kept."""
    assessed = assess_quality(read_table(spark, data_dir, DOCUMENTS))
    return assessed.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", *DISTANCE_COLUMNS
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of near-equal byte size, co-locating identical texts."""
    doc_metadata = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        sharding.text_group_key().alias("group"),
    )
    with staged(doc_metadata, "document_sizes") as sizes:
        assignments = sharding.assign_shards(
            sizes.rows, col("group"), col("size"), ["doc_id"]
        )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by quantized inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    vectors = embeddings.select("vec_id", search.quantize("embedding")).toDF(
        "id", "vector"
    )
    neighbors = search.top_inner_products(
        vectors.where(col("id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )
    return neighbors.withColumnRenamed("id", "vec_id")
