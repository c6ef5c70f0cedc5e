"""Test quality metrics against plain Python counts, and filtering against synthetic bad text and held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from vaultwright.llm import queries
from vaultwright.llm.quality import assess_quality
from vaultwright.llm.text_measures import COUNT_COLUMNS, jensen_shannon_distance

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

CLEAN_DOCS = [
    (generate_text(50 + 5 * seed, seed, lang), lang)
    for lang in ("en", "de")
    for seed in range(80)
]

MIXED_LANGUAGE_TEXT = (
    f"{generate_text(120, 13)} {generate_text(2200, 14, 'de')} {generate_text(580, 15)}"
)

# Synthetic texts that are deliberately low quality.
LOW_QUALITY_TEXTS = {
    "symbols": " ".join(f"{word}###" for word in words(300, 1)),
    "shouting": generate_text(300, 2).upper(),
    "keywords": " | ".join(word for word in words(300, 3) if len(word) > 4),
    "numbers": " ".join(map(str, range(1000, 1300))),
    "other language": generate_text(900, 4, "de"),
    "keywords and a quote": f"{generate_text(60, 16, 'de')} {' | '.join(words(300, 17))}",
}

BORDERLINE_TEXTS = [
    generate_text(49, 5),
    generate_text(50, 6),
    f"{generate_text(25, 7)} {generate_text(50, 8)} {generate_text(25, 7)}",
    f"{generate_text(25, 7)} {generate_text(49, 8)} {generate_text(25, 7)}",
    "a a a a\n \n \nb\nb\r\nb\n\n\nb",
    generate_text(60_000, 9),
]

NO_REFERENCE_DOCS = [
    (generate_text(200, 10), None),
    (generate_text(6000, 11, "de"), ""),
    (generate_text(200, 12), "rare"),
]
ROWS = [
    *CLEAN_DOCS,
    *CLEAN_DOCS[:2],
    *NO_REFERENCE_DOCS,
    *(
        (text, "en")
        for text in [
            *LOW_QUALITY_TEXTS.values(),
            MIXED_LANGUAGE_TEXT,
            *BORDERLINE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    ),
]


def compute_expected_counts(text):
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module", params=["spark", "spark_at_scale"])
def assessed(request):
    rows = assess_quality(
        documents(
            request.getfixturevalue(request.param), ROWS, "text string, lang string"
        )
    ).collect()
    assert Counter((row.text, row.lang, row.reference) for row in rows) == Counter(
        (*row, "reference") for row in ROWS
    )
    return {(row.text, row.lang): row for row in rows}


def test_jensen_shannon_distance_of_known_histograms():
    distances = jensen_shannon_distance(
        np.array([[2, 0, 0], [0, 3, 3], [1, 1, 0]]), np.array([5, 0, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_counts_and_base_rules(assessed):
    for (text, _), row in assessed.items():
        expected = compute_expected_counts(text or "")
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected
        assert row.base_failed == (
            expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        )
        assert not (row.base_failed and row.kept)
    assert [assessed[text, "en"].base_failed for text in BORDERLINE_TEXTS[:4]] == [
        True,
        False,
        False,
        True,
    ]


def test_keeps_clean_docs_and_drops_low_quality_docs_that_pass_base_rules(assessed):
    assert all(assessed[row].kept for row in CLEAN_DOCS)
    assert [
        name
        for name, text in LOW_QUALITY_TEXTS.items()
        if assessed[text, "en"].kept or assessed[text, "en"].base_failed
    ] == []


def test_long_foreign_language_quotation_is_not_penalized(assessed):
    mixed_row = assessed[MIXED_LANGUAGE_TEXT, "en"]
    foreign_row = assessed[LOW_QUALITY_TEXTS["other language"], "en"]
    assert (
        mixed_row.kept
        and mixed_row.word_distance < 0.12
        and foreign_row.word_distance > 0.35
    )


def test_distances_are_null_without_reference_distribution_or_text(assessed):
    results = [
        (row.kept, row.char_distance is None, row.word_distance)
        for row in map(assessed.get, NO_REFERENCE_DOCS)
    ]
    assert results == [(True, False, None), (True, False, None), (True, True, None)]
    assert assessed[None, "en"].char_distance is None


def test_filter_decisions_agree_with_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    labeled_rows = (
        queries.document_quality(spark, str(data_dir))
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in labeled_rows)
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 20 * confusion_matrix[0, True]
        and confusion_matrix[0, False]
    )
