"""Test BPE encoding and decoding against the tokenizers library and a naive merge implementation."""

import hashlib
import json
import random
import struct
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset, get_executed_plan
from vaultwright.llm import bpe, queries
from vaultwright.llm.batches import sizes_to_offsets
from vaultwright.llm.merge_tree import MergeTable
from vaultwright.runtime import create_local_df
from vaultwright.sources.folder import read_table

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "a",
    "The",
    "'s",
    "'",
    "7",
    "!",
    "<",
    "<|endoftext|>",
    "́",
    "Σ",
    "語",
]


@pytest.fixture(scope="module", params=["byte_vocabulary", "word_vocabulary"])
def path(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return bpe.Encoder(bpe.Vocabulary(path))


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def naive_bpe_merge(word, merge_rules):
    ranks = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merge_rules)
    }
    while candidates := [
        (*ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        _, merged_id, pos = min(candidates)
        word = [*word[:pos], merged_id, *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("count", [12, 3000])
def test_merge_table_merges_leftmost_lowest_rank_pair_first(count):
    rng = random.Random(count)
    merge_rules = [
        (3, 0, 4),
        (0, 0, 3),
        (1, 2, 5),
        (3, 3, 6),
        (0, 1, 7),
        (5, 4, 8),
        (2, 2, 2),
        (7, 7, 9),
    ]
    words = [rng.choices(range(3), k=rng.randrange(70)) for _ in range(count)]
    symbols = np.array(sum(words, []))
    offsets = sizes_to_offsets(np.array(list(map(len, words))))
    ids, id_offsets = MergeTable(np.array(merge_rules)).apply(symbols, offsets)
    assert [ids[a:b].tolist() for a, b in pairwise(id_offsets)] == [
        naive_bpe_merge(word, merge_rules) for word in words
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_library_on_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_with_library(library, text) for text in texts
    ]


def test_regex_engines_agree_on_unambiguous_characters(encoder, library):
    texts = [
        f"a{c}1{c}!{c} {c}{c} \n{c} b"
        for c in map(chr, [*range(0x530), *range(0x2000, 0x2070)])
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_with_library(library, text) for text in texts
    ]


def test_cache_overflow_does_not_change_encoding(path, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 200)
    small_cache_encoder = bpe.Encoder(bpe.Vocabulary(path))
    for text in (f"{generate_text(200, seed)} <|endoftext|>" for seed in (1, 2, 1)):
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            encode_with_library(library, text)
        ]


def test_encode_decode_handles_edge_case_long_and_duplicate_rows(spark, path, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 1), "xyz" * 9000]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    decoded = bpe.decode(
        bpe.encode(documents(spark, rows), path), path, text="decoded"
    ).collect()
    assert Counter((row.doc_id, row.text) for row in decoded) == Counter(rows)
    for row in decoded:
        assert row.ids == encode_with_library(library, row.text)
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_round_trip_handles_edge_cases_and_overwrites_output_columns(
    spark, path, library
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 1)]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = documents(spark, rows).selectExpr("*", "'old' AS decoded")
    result_df = bpe.round_trip(docs, path)
    expected = Counter()
    for doc_id, text in rows:
        ids = encode_with_library(library, text)
        expected[
            doc_id,
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False),
        ] += 1
    assert result_df.columns == docs.columns
    assert (
        Counter(
            (row.doc_id, bytes(row.ids), row.decoded) for row in result_df.collect()
        )
        == expected
    )


def test_decode_matches_library_on_unknown_ids_and_invalid_utf8(spark, path, library):
    id_lists = [None, [], [64, None, 999_999, 65], [-1], [127], [158, 224]]
    decoded = bpe.decode(
        create_local_df(spark, [(ids,) for ids in id_lists], "ids array<int>"), path
    ).collect()
    valid_id_lists = [
        [token_id for token_id in ids or [] if token_id is not None and token_id >= 0]
        for ids in id_lists
    ]
    assert [row.text for row in decoded] == [
        library.decode(ids, skip_special_tokens=False) for ids in valid_id_lists
    ]


def test_rejects_unsupported_tokenizer_config(byte_vocabulary, tmp_path):
    config = json.loads(Path(byte_vocabulary).read_bytes())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Vocabulary(str(tmp_path / "dropout.json"))


def test_query_computes_digests_in_one_udf_without_shuffle(
    spark, sample_dir, word_vocabulary
):
    tokenizer = Tokenizer.from_file(word_vocabulary)
    expected = Counter()
    for row in read_table(spark, sample_dir, queries.DOCUMENTS).collect():
        ids = encode_with_library(tokenizer, row.text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            row.doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        ] += 1
    digests_df = queries.bpe_round_trip(spark, sample_dir)
    assert get_executed_plan(digests_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(digests_df)
    assert to_multiset(digests_df) == expected
