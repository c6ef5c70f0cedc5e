"""Executor-side text metrics for the quality rules: counts and distances from a language's reference distribution."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from vaultwright.llm.batches import (
    BATCH_BYTES,
    Words,
    flatten_binary,
    value_lengths,
    sizes_to_offsets,
    owners,
    releases_memory,
    slice_by_size,
)

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "stop",
    "punctuation",
    "symbol",
    "other",
)

# Character class by Unicode category. Lookups fall back to the category's first letter.
UNICODE_CATEGORY_TO_CLASS = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
    "C": "other",
}

# The characters that ``n_symbols`` counts.
SYMBOLS = "#*$%&|<>"

# Per-character overrides of the class given by the Unicode category.
CLASS_MEMBERS = {"space": "\t\n\v\f\r", "stop": ".,", "symbol": SYMBOLS}

# The punctuation that is trimmed from a word before it is counted.
WORD_STRIP_CHARS = ".,;:!?\"'()"

# A word is "plain" if it matches this pattern and length limit, and "odd" otherwise. Only plain words can be common words.
PLAIN_WORD_PATTERN = r"^[\pL\pM'-]+$"
MAX_PLAIN_WORD_LENGTH = 32

# A text is treated as quoting another language only if at least this fraction of it is in its primary language.
MIN_PRIMARY_LANGUAGE_SHARE = 0.2

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DISTANCE_COLUMNS = ("char_distance", "word_distance")
METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in DISTANCE_COLUMNS),
    ]
)
FREQUENCY_SCHEMA = "key string, kind string, item string, count bigint"

COUNT_BATCH_BYTES = 4 << 20
CLASSIFY_BATCH_SIZE = 128 << 10


@releases_memory
def tally_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per language ``key``: by character ``class``, by ``word``, and ``plain`` and ``odd`` totals."""
    class_cache = _CharacterClassCache()
    for batch in batches:
        for rows in _batch_by_language(batch["text"], batch["key"], COUNT_BATCH_BYTES):
            texts = batch["text"].take(rows)
            build_batch = partial(_build_frequency_batch, batch["key"][rows[0]])
            tokens = Words.of(texts)
            normalized = _normalize_words(tokens.vocabulary).dictionary_encode()
            normalized_ids = normalized.indices.fill_null(
                len(normalized.dictionary)
            ).to_numpy()
            counts = np.bincount(
                normalized_ids[tokens.numbers], minlength=len(normalized.dictionary) + 1
            )
            yield build_batch(
                "class", CHARACTER_CLASSES, class_cache.histograms(texts).sum(axis=0)
            )
            yield build_batch("word", normalized.dictionary, counts[:-1])
            yield build_batch("plain", [""], [counts[:-1].sum()])
            yield build_batch("odd", [""], counts[-1:])


@releases_memory
def measure_texts(
    columns: Iterable[Sequence[pa.Array]], quotable: Sequence[dict]
) -> Iterator[pa.Array]:
    """Yield a ``METRICS_SCHEMA`` struct for each text.

    ``columns`` provides batches of texts, their languages and those languages' reference distributions.
    ``quotable`` holds the references of the other languages that a text may quote.
    """
    class_cache = _CharacterClassCache()
    for all_texts, langs, references in columns:
        counts = np.zeros((len(COUNT_COLUMNS), len(all_texts)), np.int64)
        distances = np.full((len(DISTANCE_COLUMNS), len(all_texts)), np.nan)
        for rows in _batch_by_language(all_texts, langs, BATCH_BYTES):
            texts, reference = all_texts.take(rows), references[rows[0]].as_py()
            tokens = Words.of(texts)
            counts[:, rows] = _base_counts(texts, tokens)
            if reference:
                class_counts = {
                    entry["item"]: entry["count"] for entry in reference["classes"]
                }
                expected = np.array([class_counts[name] for name in CHARACTER_CLASSES])
                distances[0, rows] = jensen_shannon_distance(
                    class_cache.histograms(texts), expected
                )
            if reference and langs[rows[0]].as_py():
                distances[1, rows] = _word_distances(tokens, reference, quotable)
        distances[:, counts[0] == 0] = np.nan
        fields = [
            *counts,
            *(pa.array(column, from_pandas=True) for column in distances),
        ]
        yield pa.StructArray.from_arrays(fields, [*COUNT_COLUMNS, *DISTANCE_COLUMNS])


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance of each histogram from the reference counts, which may vary by row."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = histograms / np.maximum(1, histograms.sum(axis=1, keepdims=True))
    expected = reference / reference.sum(axis=-1, keepdims=True)
    return np.sqrt(
        np.maximum(
            0,
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
        )
    )


def _build_frequency_batch(
    key: pa.Scalar, kind: str, items: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    num_rows = len(items)
    return pa.record_batch(
        {
            "key": pa.repeat(key, num_rows),
            "kind": pa.repeat(kind, num_rows),
            "item": items,
            "count": counts,
        }
    )


def _batch_by_language(
    texts: pa.Array, langs: pa.Array, batch_bytes: int
) -> Iterator[np.ndarray]:
    """Yield row indices in single-language batches of about ``batch_bytes`` bytes."""
    lang_ids = langs.dictionary_encode().indices.to_numpy()
    sizes = value_lengths(texts)
    for lang_id in np.unique(lang_ids):
        rows = np.flatnonzero(lang_ids == lang_id)
        yield from (rows[chunk] for chunk in slice_by_size(sizes[rows], batch_bytes))


def _base_counts(texts: pa.Array, tokens: Words) -> list[np.ndarray | list[int]]:
    """Compute the ``COUNT_COLUMNS`` values for each text."""
    text_indices = owners(tokens.per_text)
    encoded = texts.cast(pa.binary()).to_pylist()
    word_chars = np.bincount(
        text_indices,
        pc.utf8_length(tokens.vocabulary).to_numpy()[tokens.numbers],
        len(texts),
    )
    n_symbols = [
        len(text) - len(text.translate(None, SYMBOLS.encode())) for text in encoded
    ]
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    n_dup_lines = [len(lines) - len(set(lines)) for lines in lines_per_text]

    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = text_indices[starts] * len(tokens.vocabulary) + tokens.numbers[starts]
    for offset in (1, 2):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(tokens.vocabulary) + tokens.numbers[starts + offset]
        )
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    in_dup_trigram = np.zeros(len(text_indices), bool)
    in_dup_trigram[starts[:, None] + np.arange(3)] = True
    return [
        tokens.per_text,
        word_chars,
        n_symbols,
        n_dup_lines,
        np.bincount(text_indices[in_dup_trigram], minlength=len(texts)),
    ]


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Trim punctuation from each word and lowercase it. Words that aren't plain become null."""
    normalized = pc.utf8_lower(pc.ascii_trim(vocabulary, WORD_STRIP_CHARS))
    within_max_length = pc.less_equal(pc.utf8_length(normalized), MAX_PLAIN_WORD_LENGTH)
    return pc.if_else(
        pc.and_(
            within_max_length, pc.match_substring_regex(normalized, PLAIN_WORD_PATTERN)
        ),
        normalized,
        None,
    )


def _word_distances(
    tokens: Words, reference: dict, quotable: Sequence[dict]
) -> np.ndarray:
    """Return each text's word distance, using one bin per common word, one for other plain words and one for odd words.

    A text that is partly in another language is also compared with a proportional mixture of the two references,
    and the minimum distance is used. This doesn't help junk text, which lacks the other language's common words too.
    """
    normalized = _normalize_words(tokens.vocabulary)
    primary_freqs = _word_frequencies(reference)
    common_words = pa.array(list(primary_freqs), pa.string())
    bin_ids = pc.index_in(normalized, common_words).fill_null(
        len(common_words)
    ).to_numpy() + normalized.is_null().to_numpy(False)
    expected = _expected_distribution(reference, primary_freqs)
    histograms = _histograms(bin_ids[tokens.numbers], tokens.per_text, len(expected))

    def estimate_language_share(
        target_freqs: dict[str, float], other_freqs: dict[str, float]
    ) -> np.ndarray:
        distinctive_words = [word for word in target_freqs if word not in other_freqs]
        hits = pc.is_in(normalized, pa.array(distinctive_words, pa.string())).to_numpy(
            False
        )[tokens.numbers]
        hit_counts = np.diff(sizes_to_offsets(hits)[sizes_to_offsets(tokens.per_text)])
        return hit_counts / np.maximum(
            1, tokens.per_text * sum(map(target_freqs.get, distinctive_words))
        )

    distances = jensen_shannon_distance(histograms, expected)
    for foreign_reference in (
        candidate for candidate in quotable if candidate != reference
    ):
        foreign_freqs = _word_frequencies(foreign_reference)
        foreign_share = np.minimum(
            estimate_language_share(foreign_freqs, primary_freqs),
            1 - MIN_PRIMARY_LANGUAGE_SHARE,
        )
        foreign_share[
            estimate_language_share(primary_freqs, foreign_freqs)
            < MIN_PRIMARY_LANGUAGE_SHARE
        ] = 0
        mixtures = np.outer(1 - foreign_share, expected) + np.outer(
            foreign_share, _expected_distribution(foreign_reference, primary_freqs)
        )
        distances = np.minimum(distances, jensen_shannon_distance(histograms, mixtures))
    return distances


def _word_frequencies(reference: dict) -> dict[str, float]:
    """Return each common word's frequency relative to all words in its language."""
    return {
        entry["item"]: entry["count"] / (reference["plain"] + reference["odd"])
        for entry in reference["words"]
    }


def _expected_distribution(reference: dict, bin_words: Iterable[str]) -> np.ndarray:
    """Return a language's distribution over each of ``bin_words``, all other plain words, and odd words."""
    freqs = _word_frequencies(reference)
    odd_share = reference["odd"] / (reference["plain"] + reference["odd"])
    shares = [freqs.get(word, 0) for word in bin_words]
    return np.array([*shares, max(0, 1 - odd_share - sum(shares)), odd_share])


def _histograms(
    bin_ids: np.ndarray, text_lengths: np.ndarray, num_bins: int
) -> np.ndarray:
    flat_indices = (np.arange(len(text_lengths)) * num_bins).repeat(text_lengths)
    flat_indices += bin_ids
    return np.bincount(flat_indices, minlength=len(text_lengths) * num_bins).reshape(
        -1, num_bins
    )


class _CharacterClassCache:
    """Per-task lookup table from code point to character class, populated lazily."""

    UNSEEN = len(CHARACTER_CLASSES)

    def __init__(self):
        self.table = np.full(sys.maxunicode + 1, self.UNSEEN, np.uint8)
        for class_name, chars in CLASS_MEMBERS.items():
            self.table[list(map(ord, chars))] = CHARACTER_CLASSES.index(class_name)

    def histograms(self, texts: pa.Array) -> np.ndarray:
        """Count each text's characters by class."""
        return np.concatenate(
            [
                self._count(texts[chunk])
                for chunk in slice_by_size(value_lengths(texts), CLASSIFY_BATCH_SIZE)
            ]
        )

    def _count(self, texts: pa.Array) -> np.ndarray:
        code_points = np.frombuffer(
            str(flatten_binary(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        class_ids = self.table.take(code_points)
        cache_misses = np.flatnonzero(class_ids == self.UNSEEN)
        for code_point in np.unique(code_points[cache_misses]).tolist():
            category = unicodedata.category(chr(code_point))
            class_name = (
                UNICODE_CATEGORY_TO_CLASS.get(category)
                or UNICODE_CATEGORY_TO_CLASS[category[0]]
            )
            self.table[code_point] = CHARACTER_CLASSES.index(class_name)
        class_ids[cache_misses] = self.table[code_points[cache_misses]]
        return _histograms(
            class_ids, pc.utf8_length(texts).to_numpy(), len(CHARACTER_CLASSES)
        )
