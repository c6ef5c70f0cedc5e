"""Exact substring deduplication with suffix arrays, keeping the first occurrence of each long repeated string.

A suffix array of the whole corpus would not fit in one task, so the corpus is partitioned into small buckets
(the ``home`` column) that co-locate identical windows, and each bucket gets its own suffix array:

1. Adjacent windows form a segment, keyed by a hash of the bytes they have in common. A segment with a unique
   key can't contain a repeat, which prunes most of the corpus.
2. Each remaining segment is bucketed by the position where its key first occurs. A copied passage therefore
   lands with its original as one region, and the bucket's suffix array identifies its repeated windows.
3. Hot keys, such as those from boilerplate, would skew a bucket. Their byte-identical segments are
   deduplicated before the shuffle, and the rest are rebucketed window by window.

Hashes are used only for partitioning. A byte is removed only after its window has been compared in full.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    first,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vaultwright.llm import windows
from vaultwright.llm.frames import Workspace, staged, text_bytes, join_lookup
from vaultwright.operators.ordering import first_per_key, union_all
from vaultwright.operators.pruning import prune_to_batch
from vaultwright.runtime import get_shuffle_partitions
from vaultwright.sources.tables import ScratchTable

MIN_REPEAT_BYTES = 100

# A bucket holds the keys first seen in a range of 2**BUCKET_BITS bytes, each with at most HOT_KEY_THRESHOLD segments.
BUCKET_BITS = 10
HOT_KEY_THRESHOLD = 8

# Number of windows per chunk. Longer texts are split into overlapping chunks.
STRETCH = 1 << 20

# A position stores a byte offset in its low bits and a text hash, which distinguishes texts sharing an id, above them.
OFFSET_BITS = 31

# Identifies one chunk of a text by its start position.
CHUNK_KEY = ["doc_id", "origin"]

# Match leading continuation bytes and an incomplete trailing character in hex-encoded UTF-8.
LEADING_PARTIAL_CHAR_PATTERN = "^((?:[89AB].)*)"
TRAILING_PARTIAL_CHAR_PATTERN = "^(?:..)*?([CD].|E.(?:[89AB].)?|F.(?:[89AB].){0,2})$"


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Find every byte of ``text`` that is part of a ``min_bytes``-byte substring with an earlier occurrence.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Substrings
    may overlap, never cross document boundaries, and are matched against the original input. Adds ``removed``
    (the maximal runs of such bytes, as ``start`` and ``stop`` offsets) and ``kept_bytes``, replacing columns
    of the same names.

    Nothing is removed from null, empty or short texts, or from rows with a null id, which are excluded from
    matching. Duplicate rows each get the result that a single copy would. Different texts with the same id are
    treated as separate documents, ordered by hash. Long texts are searched in full, and empty input returns an
    empty result.
    """
    if min_bytes < windows.WORD_BYTES:
        raise ValueError(
            f"min_bytes must be at least {windows.WORD_BYTES}, got {min_bytes}"
        )
    data = text_bytes("text")
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    variant = shiftrightunsigned(xxhash64(data), 64 - OFFSET_BITS).alias("variant")
    runs = _find_removed_runs(
        _split_into_chunks(docs.select(doc_id, variant, data.alias("data")), min_bytes),
        min_bytes,
    )
    annotated = join_lookup(docs, struct(doc_id, variant), runs, few_match=True)
    annotated = annotated.withColumn("removed", coalesce("removed", array()))
    return annotated.withColumn(
        "kept_bytes",
        array_join(_extract_kept_parts(data, "removed"), "").cast("binary"),
    )


def strip_repeats_from_text(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the runs found by :func:`remove_repeats` from ``text``, preserving all rows and columns.

    A character that a run covers only partially is removed too, so the text stays valid UTF-8. Nulls are preserved.
    """
    annotated = remove_repeats(
        docs.select(struct("*").alias("row"), "doc_id", "text"), min_bytes
    )
    parts = transform(
        _extract_kept_parts(text_bytes("text"), "removed"), _trim_partial_characters
    )
    text = when(size("removed") > 0, array_join(parts, "")).otherwise(col("text"))
    return annotated.select(
        *(
            (text if name == "text" else col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _split_into_chunks(texts: DataFrame, width: int) -> DataFrame:
    eligible = texts.where(col("doc_id").isNotNull() & (length("data") >= width))
    return eligible.selectExpr(
        "*", f"explode(sequence(0, length(data) - {width}, {STRETCH})) AS start"
    ).selectExpr(
        "doc_id",
        f"shiftleft(variant, {OFFSET_BITS}) + start AS origin",
        f"substring(data, start + 1, {STRETCH + width - 1}) AS data",
    )


def _find_removed_runs(chunks: DataFrame, width: int) -> ScratchTable:
    """Return one row per text that has bytes to remove, with its ``key`` and its ``removed`` runs."""
    with Workspace() as workspace:
        regions = workspace.enter_context(
            _find_candidate_regions(
                chunks,
                width,
                windows.max_stride(width),
                col("total") <= HOT_KEY_THRESHOLD,
            )
        ).rows
        hot_regions, duplicate_hot_spans = _deduplicate_regions(
            workspace, regions.where("home IS NULL")
        )
        rebucketed = workspace.enter_context(
            _find_candidate_regions(hot_regions.drop("home"), width, 1, lit(True))
        ).rows
        distinct_rebucketed, duplicate_rebucketed_spans = _deduplicate_regions(
            workspace, rebucketed
        )

        bucketed = (
            regions.where("home IS NOT NULL")
            .drop("size")
            .unionByName(distinct_rebucketed)
        )
        partitioned = bucketed.repartition(
            get_shuffle_partitions(chunks.sparkSession), "home"
        ).sortWithinPartitions("home")
        repeated_spans = partitioned.mapInArrow(
            partial(windows.repeated_spans, width=width), windows.SPAN_SCHEMA
        )
        return staged(
            _merge_overlapping_spans(
                union_all(
                    [repeated_spans, duplicate_hot_spans, duplicate_rebucketed_spans]
                )
            ),
            "removed_runs",
        )


def _find_candidate_regions(
    chunks: DataFrame, width: int, stride: int, bucket_condition: Column
) -> ScratchTable:
    """Return regions that may contain repeats, with a ``home`` if their key's ``total`` meets ``bucket_condition``."""
    segments = chunks.mapInArrow(
        partial(
            windows.keyed_pieces, width=width, stride=stride, crowd=HOT_KEY_THRESHOLD
        ),
        windows.SEGMENT_SCHEMA,
    )
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    key_window = (
        Window.partitionBy("key")
        .orderBy("doc_id", "origin", "offset")
        .rowsBetween(*unbounded_frame)
    )
    bucket_id = xxhash64(
        "doc_id", shiftright(col("origin") + col("offset"), BUCKET_BITS)
    )
    with_key_stats = segments.withColumns(
        {
            "total": F.sum("weight").over(key_window),
            "home": first(bucket_id).over(key_window),
        }
    )
    segment = struct(
        when(bucket_condition, col("home")).alias("home"), "offset", "windows"
    ).alias("piece")
    by_chunk = (
        with_key_stats.where("total > 1")
        .select(*CHUNK_KEY, segment)
        .repartition(*CHUNK_KEY)
    )
    with staged(
        by_chunk.groupBy(*CHUNK_KEY).agg(collect_set("piece").alias("pieces")), "pieces"
    ) as chunk_segments:
        annotated = prune_to_batch(
            chunks, chunk_segments.rows, CHUNK_KEY, chunk_segments.count
        ).join(chunk_segments.rows, CHUNK_KEY)
        return staged(
            annotated.mapInArrow(
                partial(windows.cut_regions, width=width), windows.REGION_SCHEMA
            ),
            "regions",
        )


def _deduplicate_regions(
    workspace: Workspace, regions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical regions in each bucket, returning the first occurrences and the spans of the duplicates."""
    distinct_regions = workspace.store(
        first_per_key(regions, ["home", "data"], ["doc_id", "origin"]),
        "distinct_regions",
    ).rows
    region_key = struct("home", "doc_id", "origin").alias("place")
    duplicates = regions.select(region_key, "size").join(
        distinct_regions.select(region_key), "place", "left_anti"
    )
    return distinct_regions, duplicates.selectExpr(
        "place.doc_id", "place.origin AS start", "place.origin + size AS stop"
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's spans. With starts and stops sorted separately, a start after the previous stop marks a gap."""
    offsets = [
        col(bound).bitwiseAND((1 << OFFSET_BITS) - 1).cast("int").alias(bound)
        for bound in ("start", "stop")
    ]
    decoded_spans = spans.select(
        "doc_id", shiftright("start", OFFSET_BITS).alias("variant"), *offsets
    )
    per_text = decoded_spans.groupBy("doc_id", "variant").agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    return per_text.selectExpr(
        "*", "sort_array(spans.start) AS starts", "sort_array(spans.stop) AS stops"
    ).selectExpr(
        "struct(doc_id, variant) AS key",
        """zip_with(filter(starts, (start, i) -> (start <= get(stops, i - 1)) IS NOT TRUE),
                    filter(stops, (stop, i) -> (stop >= get(starts, i + 1)) IS NOT TRUE),
                    (start, stop) -> named_struct('start', start, 'stop', stop)) AS removed""",
    )


def _extract_kept_parts(data: Column, removed_col: str) -> Column:
    """Return the byte slices outside the removed runs, cast to strings, which Spark concatenates without validation."""
    starts = concat(array(lit(0)), col(removed_col)["stop"])
    stops = concat(col(removed_col)["start"], array(length(data)))

    def slice_parts(content: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: substring(content, start + 1, stop - start).cast(
                "string"
            ),
        )

    # Passing the bytes as an argument computes them once per row rather than once per part.
    return flatten(transform(array(data), slice_parts))


def _trim_partial_characters(part: Column) -> Column:
    """Trim incomplete UTF-8 characters, up to three bytes each, from both ends of ``part``."""
    data = part.cast("binary")

    def count_partial_bytes(start: Column | int, pattern: str) -> Column:
        return shiftright(
            length(regexp_extract(F.hex(substring(data, start, 3)), pattern, 1)), 1
        )

    n_leading = count_partial_bytes(1, LEADING_PARTIAL_CHAR_PATTERN)
    n_trailing = count_partial_bytes(
        greatest(length(data) - 2, lit(1)), TRAILING_PARTIAL_CHAR_PATTERN
    )
    return substring(data, n_leading + 1, length(data) - n_leading - n_trailing).cast(
        "string"
    )
