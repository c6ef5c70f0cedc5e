"""Quality filters based on repetition, length and each document's divergence from its language.

The first pass counts character classes and words per language across all documents to build a fixed-size
reference distribution for each language. The second pass computes each document's Jensen-Shannon distance from
its reference, over both character classes and the language's most common words. Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    lit,
    md5,
    row_number,
    sort_array,
    struct,
    when,
)

from vaultwright.llm.frames import staged, sanitize_text, join_lookup
from vaultwright.llm.text_measures import (
    CHARACTER_CLASSES,
    METRICS_SCHEMA,
    FREQUENCY_SCHEMA,
    measure_texts,
    tally_languages,
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy.

    Distances range from 0 to 1. Short texts diverge from their language through sampling noise alone, so each
    threshold is relaxed by ``noise_allowance`` times the expected divergence of a sample of the text's length.
    A language with fewer than ``min_reference_words`` words in the corpus has no reference distribution.
    A text is not penalized for quoting passages in one of the corpus's ``quotable_languages`` largest languages.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 32
    min_reference_words: int = 5_000
    quotable_languages: int = 16
    max_char_distance: float = 0.25
    max_word_distance: float = 0.28
    noise_allowance: float = 1.5


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and pass/fail flags to each ``(text, lang)`` row, replacing columns of the same names.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
    ``n_repeat_words`` (words in trigrams that occur more than once). ``base_failed`` is true if there are too
    few words or too many repeated ones. ``kept`` also requires ``char_distance`` and ``word_distance`` to be
    within their thresholds.

    A null or empty text has no words and fails. A distance is null, and passes its check, if the text has no
    words or its language has no reference. Rows with a null or empty ``lang`` may be in any language, so they
    share one reference and are evaluated on characters only. Duplicate rows each count towards the reference
    and get identical results.
    """
    text = sanitize_text("text").alias("text")
    lang = sanitize_text("lang").alias("lang")
    references = staged(
        language_references(docs.select(text, md5(lang).alias("key")), rules),
        "language_references",
    )
    top_languages = references.rows.orderBy(desc("reference.plain"), "key").take(
        rules.quotable_languages
    )
    quotable_references = [
        row.reference.asDict(recursive=True) for row in top_languages
    ]

    def compute_metrics(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return measure_texts(batches, quotable_references)

    with_reference = join_lookup(
        docs.select(struct("*").alias("row"), text, lang), md5("lang"), references
    )
    metrics_udf = arrow_udf(compute_metrics, METRICS_SCHEMA).asNondeterministic()
    with_metrics = with_reference.select(
        "row", metrics_udf("text", "lang", "reference").alias("measures")
    )

    def is_within_threshold(
        distance_col: str, threshold: float, num_bins: int, sample_size_col: str
    ) -> Column:
        expected_divergence = (num_bins - 1) / (
            8 * math.log(2) * greatest(sample_size_col, lit(1))
        )
        return coalesce(
            col(distance_col) ** 2
            <= threshold**2 + rules.noise_allowance * expected_divergence,
            lit(True),
        )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_kept = (
        ~base_failed
        & is_within_threshold(
            "char_distance",
            rules.max_char_distance,
            len(CHARACTER_CLASSES),
            "word_chars",
        )
        & is_within_threshold(
            "word_distance", rules.max_word_distance, rules.common_words + 2, "n_words"
        )
    )
    assessed = with_metrics.select("row", "measures.*").withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )
    added_columns = assessed.columns[1:]
    return assessed.select(
        *(col("row")[name].alias(name) for name in docs.drop(*added_columns).columns),
        *added_columns,
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their original columns."""
    return (
        assess_quality(docs.select(struct("*").alias("row"), "text", "lang"), rules)
        .where("kept")
        .select("row.*")
    )


def language_references(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a ``reference`` distribution for each language ``key`` with enough words.

    The struct holds the character class counts (``classes``), the most common ``words`` with their counts (ties
    broken by sort order), and the total numbers of alphabetic (``plain``) and irregular (``odd``) words.
    """
    partial_counts = texts.mapInArrow(tally_languages, FREQUENCY_SCHEMA)
    totals = partial_counts.groupBy("key", "kind", "item").agg(
        F.sum("count").alias("count")
    )
    # Spark applies this limit in each task before the shuffle, so no task receives a language's entire vocabulary.
    rank = row_number().over(
        Window.partitionBy("key", "kind").orderBy(desc("count"), "item")
    )
    top_items = totals.withColumn("turn", rank).where(
        col("turn") <= max(rules.common_words, len(CHARACTER_CLASSES))
    )
    reference_items = top_items.where(
        (col("kind") != "word") | (col("turn") <= rules.common_words)
    )

    def collect_counts(kind: str) -> Column:
        return sort_array(
            collect_list(when(col("kind") == kind, struct("item", "count")))
        )

    def sum_counts(kind: str) -> Column:
        return F.sum(when(col("kind") == kind, col("count"))).alias(kind)

    reference = struct(
        collect_counts("class").alias("classes"),
        collect_counts("word").alias("words"),
        sum_counts("plain"),
        sum_counts("odd"),
    )
    references = reference_items.groupBy("key").agg(reference.alias("reference"))
    return references.where(
        expr("reference.plain + reference.odd") >= max(1, rules.min_reference_words)
    )
