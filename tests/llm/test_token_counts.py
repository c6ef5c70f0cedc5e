"""Tests that token counts match the tokenizer's encoding of the unsplit text."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset, get_executed_plan
from vaultwright.llm import queries
from vaultwright.llm.token_counts import CHUNK_BYTES, TokenCounter, count_tokens
from vaultwright.sources.folder import read_table

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    "a",
    "the",
    "{",
    "é",
    "😀",
    "<s>",
    "語",
    "7",
    "\0",
    "<0x41>",
]


@pytest.fixture(scope="module")
def counter(counting_model):
    return TokenCounter(Path(counting_model).read_bytes(), piece_bytes=1)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_splitting_at_every_safe_boundary_preserves_token_count(counter, text):
    assert counter.count(pa.array([text])).to_pylist() == [
        len(counter.processor.encode(text))
    ]


def test_long_text_is_split_into_pieces(counter):
    assert list(counter.pieces(b"one  two three ")) == [b"one", b" two", b"three "]


@pytest.mark.parametrize(
    "alphabet",
    ["日本語のテキスト。", "abcdefABCDEF0123+/", ["one\n", "word\n", "each\n"]],
)
def test_long_text_without_spaces_is_split_into_bounded_chunks(
    counting_model, alphabet
):
    counter = TokenCounter(Path(counting_model).read_bytes())
    text = "".join(random.Random(1).choices(alphabet, k=100_000))
    assert (
        max(len(chunk) for _, chunk in counter.terms(text.encode())) < 4 * CHUNK_BYTES
    )
    assert counter.count(pa.array([text])).to_pylist() == [
        len(counter.processor.encode(text))
    ]


def test_counts_edge_case_long_and_duplicate_rows(spark, counting_model, counter):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(60_000, 1)]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    counts_df = count_tokens(
        documents(spark, rows).selectExpr("*", "'old' AS n_tokens"), counting_model
    )
    assert to_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "key")
    ) == Counter(
        (
            doc_id,
            len((text or "").encode()),
            len(counter.processor.encode(text or "")),
            "key",
        )
        for doc_id, text in rows
    )


def test_invalid_utf8_is_counted_as_replacement_character(
    spark, counting_model, counter
):
    # The invalid UTF-8 bytes are synthetic test data.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    counts = (
        count_tokens(invalid_utf8_df, counting_model)
        .select("n_bytes", "n_tokens")
        .first()
    )
    assert tuple(counts) == (3, len(counter.processor.encode("a�b")))


def test_token_counts_query_on_sample_data_avoids_shuffle(spark, sample_dir, counter):
    counts_df = queries.token_counts(spark, sample_dir)
    texts = (
        read_table(spark, sample_dir, queries.DOCUMENTS)
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(text.encode()), len(counter.processor.encode(text)))
        for doc_id, text in texts
    ]
    assert "Exchange" not in get_executed_plan(counts_df)
    assert to_multiset(counts_df) == Counter((*row, row[2] > 4096) for row in expected)
