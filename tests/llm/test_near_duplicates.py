"""Test near-duplicate grouping against an all-pairs comparison, and connected components against a naive reference."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import to_multiset
from vaultwright.llm.components import find_connected_components
from vaultwright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from vaultwright.llm.shingles import MinHash
from vaultwright.runtime import create_local_df


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def naive_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_connected_components_of_shuffled_chain_hub_and_degenerate_edges(
    spark_at_scale,
):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *((500, spoke) for spoke in range(100, 300)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    components_df = find_connected_components(
        create_local_df(spark_at_scale, [*edges, (None, 3)], "a bigint, b bigint")
    ).rows
    expected = naive_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_multiset(components_df.select("node", "least")) == Counter(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_pairs_at_similarity_threshold_share_bands_and_meet_min_agreement():
    minhash = MinHash()
    left, right = (
        minhash.summarize(
            pa.array([numbered_words(f"w{pair}-", 0, count) for pair in range(2000)])
        ).field("signature")
        for count in (34, 44)
    )
    band_size = minhash.band_bytes
    shared_bands = [
        sum(
            left_sig[i : i + band_size] == right_sig[i : i + band_size]
            for i in range(0, len(left_sig), band_size)
        )
        for left_sig, right_sig in zip(left.to_pylist(), right.to_pylist())
    ]
    assert min(shared_bands) > 0 and sum(shared_bands) / len(
        shared_bands
    ) == pytest.approx(48 * 0.75**5, rel=0.03)
    assert (minhash.minima_of(left) == minhash.minima_of(right)).sum(
        axis=1
    ).min() >= minhash.min_agreement


def test_groups_match_all_pairs_comparison(spark_at_scale):
    rng = random.Random(2)
    base_words = words(90, "base")
    passage = generate_text(60, "passage")

    def make_variant(num_edits):
        edit_positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            f"edit{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("One two", "ONE\ttwo ", "one two three", "É a", "é a"),
        *(numbered_words("at", 0, count) for count in (34, 44)),
        *(numbered_words("under", 0, count) for count in (34, 45)),
        *(numbered_words("chain", start, start + 80) for start in range(0, 80, 10)),
        *(make_variant(num_edits) for num_edits in (1, 1, 2, 2, 3, 4) * 15),
        *(f"{passage} {generate_text(8 + seed, seed)}" for seed in range(40)),
        *[generate_text(50, "copied")] * 80,
        *(generate_text(20_000, "long"), generate_text(19_000, "long")),
    ]
    rng.shuffle(texts)
    shingle_sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    groups_df = near_duplicate_groups(
        documents(spark_at_scale, list(enumerate(texts))), block_shingles=1200
    )
    expected = naive_connected_components(shingle_sets, edges)
    assert to_multiset(groups_df) == Counter(
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in expected.items()
    )


def test_finds_pair_when_min_id_doc_of_every_shared_bucket_is_dissimilar(spark):
    dissimilar_texts = [numbered_words("w", start, start + 5) for start in range(36)]
    rows = list(
        enumerate(
            [*dissimilar_texts, numbered_words("w", 0, 40), numbered_words("w", 0, 41)]
        )
    )
    groups_df = near_duplicate_groups(
        documents(spark, rows), MinHash(bands=12, rows=1), block_shingles=1
    )
    assert [tuple(row) for row in groups_df.where("NOT kept").collect()] == [
        (37, 37, 36, False)
    ]


def test_tile_of_similar_texts_yields_spanning_edges_instead_of_all_pairs():
    minhash, num_docs = MinHash(), 200
    texts = pa.array(
        [f"{generate_text(100, 1)} {doc_id}" for doc_id in range(num_docs)] * 2
    )
    constant_columns = {"tile": 0, "band": 0, "stray": True}
    tile = pa.record_batch(
        {
            **{name: [value] * len(texts) for name, value in constant_columns.items()},
            "asks": [False] * num_docs + [True] * num_docs,
            "component": [*range(num_docs)] * 2,
            "text": texts,
            "signature": pa.repeat(
                minhash.summarize(texts[:1]).field("signature")[0], len(texts)
            ),
        }
    )
    (edges,) = minhash.spanning_links([tile])
    assert sorted(zip(*edges.to_pydict().values())) == [
        (doc_id, 0) for doc_id in range(1, num_docs)
    ]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_keeps_one_row_per_group_and_preserves_columns(request, session):
    spark = request.getfixturevalue(session)
    text = generate_text(60, 1)
    expected_rows = [
        (1, text),
        (3, None),
        (4, ""),
        (5, "a"),
        (None, text),
        (None, text),
    ]
    docs = documents(
        spark, [*expected_rows, (1, text), (2, f"{text} more"), (5, "b"), (6, "b")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        expected_rows
    )
