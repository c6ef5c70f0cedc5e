"""Test suffix arrays against a naive sort, and substring deduplication against a brute-force sliding window."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset
from vaultwright.llm import queries, repeats, windows
from vaultwright.llm.batches import flatten_binary
from vaultwright.llm.suffix_array import build_suffix_arrays
from vaultwright.sources.folder import read_table

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"]), max_size=40
).map(b"".join)


def brute_force_remove_repeats(rows, width):
    """Return the removed byte spans and the remaining bytes for each document id."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def removed(spark, rows, width):
    result_rows = repeats.remove_repeats(documents(spark, rows), width).collect()
    assert len(result_rows) == len(rows) and {
        row["odd.name"] for row in result_rows
    } == {"odd.name"}
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result_rows
    }


@settings(max_examples=300, deadline=None)
@given(st.lists(REPETITIVE_BYTES | st.binary(max_size=30), min_size=1, max_size=5))
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = flatten_binary(pa.array(texts))
    expected_arrays = (
        sorted(range(len(text)), key=lambda pos: text[pos:]) for text in texts
    )
    assert build_suffix_arrays(data, offsets).tolist() == [
        base + pos
        for base, suffix_array in zip(offsets, expected_arrays)
        for pos in suffix_array
    ]


def test_hot_key_is_emitted_unsalted_once_per_batch():
    def count_weighted_keys(first_id):
        ids = list(range(first_id, first_id + 50))
        batch = pa.record_batch(
            {"doc_id": ids, "origin": [0] * 50, "data": [b"the same twelve"] * 50}
        )
        (segments,) = windows.keyed_pieces([batch], width=15, stride=1, crowd=8)
        return Counter(zip(segments["key"].to_pylist(), segments["weight"].to_pylist()))

    assert [
        (weight, count)
        for (_, weight), count in (
            count_weighted_keys(0) & count_weighted_keys(50)
        ).items()
    ] == [(50, 1)]


def test_removes_duplicates_shared_passages_boilerplate_and_overlaps(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(repeats, "STRETCH", 1000)
    passage = generate_text(70, "passage")
    boilerplate = generate_text(40, "line")[:80]
    long_text = generate_text(3000, "long")
    boundary_text = "".join(random.Random(0).choices("abcdefghij", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed % 20, seed)} {passage} {generate_text(seed % 7, -seed)}"
            for seed in range(60)
        ),
        *(
            f"{generate_text(20, 100 + seed % 25)}\n{boilerplate}\n{generate_text(20, 200 + seed % 35)}"
            for seed in range(90)
        ),
        *[generate_text(100, "copied")] * 70,
        *(
            long_text,
            long_text[:5000] + "!" + long_text[5000:9000],
            long_text[700:1300] * 3,
            "ha " * 2000,
        ),
        *(
            f"1{boundary_text}1",
            f"2{boundary_text}2",
            f"3{boundary_text[:99]}3",
            boundary_text[:50],
            boundary_text[50:],
        ),
    ]
    random.Random(1).shuffle(texts)
    rows = [((i - 100) << 55, text) for i, text in enumerate(texts)]
    assert removed(spark_at_scale, rows, 100) == brute_force_remove_repeats(rows, 100)


def test_two_letter_alphabet_with_short_windows_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", [4, 1], k=rng.randrange(400))))
        for doc_id in range(150)
    ]
    assert removed(spark, rows, 26) == brute_force_remove_repeats(rows, 26)


def test_strip_repeats_preserves_valid_utf8_and_handles_null_and_duplicate_ids(spark):
    shared_substring = "0123456789" * 2
    rows = [
        (1, f"é{shared_substring}é"),
        (2, f"a©{shared_substring}èb"),
        *[(3, "only this document, twice")] * 2,
        (None, f"no id {shared_substring}"),
        (4, None),
        (5, f"one {shared_substring}"),
        (5, f"{shared_substring} other"),
    ]
    docs = documents(spark, rows)
    stripped_df = repeats.strip_repeats_from_text(docs, 20)
    assert stripped_df.columns == docs.columns
    assert to_multiset(stripped_df.select("doc_id", "text")) == Counter(
        [rows[0], (2, "ab"), *rows[2:6], (5, "one "), (5, " other")]
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir, queries.DOCUMENTS)
        .select("doc_id", "text")
        .collect()
    )
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert to_multiset(queries.repeated_strings(spark, sample_dir)) == Counter(
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_remove_repeats(rows, 100).items()
    )
