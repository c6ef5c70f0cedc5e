"""Pipeline from raw documents to training sequences: quality filtering, fuzzy and substring deduplication, packing.

Each stage consumes the full output of the previous stage, and all but the last preserve their input columns.
Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``, with ``TOKENIZER_DIR`` set.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from vaultwright.llm.frames import ARROW_MAX_BATCH_BYTES_KEY, STAGING_SETTINGS, staged
from vaultwright.llm.near_duplicates import drop_near_duplicates
from vaultwright.llm.packing import pack
from vaultwright.llm.quality import drop_low_quality
from vaultwright.llm.queries import BYTE_BPE_FILE, DOCUMENTS, resolve_tokenizer_path
from vaultwright.llm.repeats import strip_repeats_from_text
from vaultwright.session import get_submitted_session
from vaultwright.sources.folder import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or outliers for their language.

    The Python step runs lazily, when the caller writes the result, so the small Arrow batch size is set on the session.
    """
    spark.conf.set(
        ARROW_MAX_BATCH_BYTES_KEY, STAGING_SETTINGS[ARROW_MAX_BATCH_BYTES_KEY]
    )
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Rows with no words or a null id are retained."""
    return drop_near_duplicates(docs)


def remove_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and recompute ``n_chars``.

    Every row is retained, even if its text becomes empty. Null text stays null.
    """
    return strip_repeats_from_text(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split into sequences with power-of-two lengths. Null or empty text yields a single EOS token."""
    return pack(docs, resolve_tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_strings", remove_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch directory.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    with ExitStack() as cleanup_stack:
        for name, stage in STAGES:
            stage_output = staged(stage(spark, docs, sf_dir), name)
            cleanup_stack.close()
            docs = cleanup_stack.enter_context(stage_output).rows
        cleanup_stack.pop_all()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents.parquet into training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(get_submitted_session(), args.data_dir).write.partitionBy("length").parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
