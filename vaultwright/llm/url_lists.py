"""Match captures against the blocklists and allowlists that were in effect at fetch time.

Dated list entries are converted to validity intervals, and an as-of join finds the intervals containing each
capture's timestamp. To keep the join cost independent of a pattern's history length, each interval is assigned
to at most two cells of a time grid just coarser than the interval, and each capture probes one cell per grid
that its pattern uses. The implementation uses only DataFrame expressions, with one-second time resolution.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    floor,
    lag,
    lead,
    lit,
    md5,
    nullif,
    pmod,
    reverse,
    size,
    struct,
)

from vaultwright.functions.times import epoch_micros
from vaultwright.llm.frames import aggregate_by_key, staged, join_lookup
from vaultwright.llm.urls import host_labels, path_segments
from vaultwright.operators.ordering import last_per_key
from vaultwright.operators.skew import lookup
from vaultwright.sources.tables import WriteResult

SECONDS_PER_DAY = 86_400

# Sentinel end time for open-ended intervals, in epoch seconds. Later than any valid timestamp.
OPEN_END_SECONDS = 1 << 44

# Cell width grows by a factor of 2**GRID_BITS from one grid level to the next.
GRID_BITS = 4


def apply_url_lists(
    captures: DataFrame,
    entries: DataFrame,
    blocking: Collection[str],
    allowing: Collection[str] = (),
) -> DataFrame:
    """Add or replace ``blocked`` and the deciding entry's columns on each ``(url, fetched_at)`` row.

    See :func:`build_validity_intervals` for the schema of ``entries``. Only lists named in ``blocking`` or
    ``allowing`` are applied. A pattern such as ``example.com`` or ``example.com/shop`` also matches its
    subdomains and subpaths. Among the matching active entries, precedence goes to the longest path, then the
    longest host, then blocklist entries, then the list name that sorts last. The deciding entry is reported
    as ``list_name``, ``pattern`` and ``valid_from``, which are null if nothing matches.

    A capture with a null timestamp or no host matches nothing and is not blocked. All input rows are
    preserved, duplicate rows get the same result, and an empty list blocks nothing.
    """
    selected_entries = entries.where(col("list_name").isin([*blocking, *allowing]))
    intervals = _build_intervals(selected_entries).withColumn(
        "blocks", col("list_name").isin(list(blocking))
    )
    join_key = struct(
        md5("url").alias("url"), _to_epoch_seconds("fetched_at").alias("second")
    )
    with staged(
        intervals, "intervals", labels=F.max("labels"), segments=F.max("segments")
    ) as staged_intervals:
        keyed_urls = captures.select(join_key.alias("key"), "url")
        verdicts = staged(
            _select_deciding_entries(keyed_urls, staged_intervals), "url_verdicts"
        )
    return join_lookup(captures, join_key, verdicts).withColumn(
        "blocked", coalesce("blocked", lit(False))
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the validity intervals of each listing as ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``.

    Each entry records whether ``pattern`` is ``listed`` in ``list_name``, effective from ``dated``. It is valid
    up to, but excluding, the next entry for the same list and pattern; ``valid_to`` is null if there is none.
    Within the same second, a listing takes precedence over a removal. Entries with a null field or no host
    are ignored.
    """
    bounds = {
        "valid_from": _from_epoch_seconds(col("since")),
        "valid_to": _from_epoch_seconds(nullif("until", lit(OPEN_END_SECONDS))),
    }
    return (
        _build_intervals(entries)
        .withColumns(bounds)
        .select("list_name", "pattern", *bounds)
    )


def _build_intervals(entries: DataFrame) -> DataFrame:
    labels = host_labels(col("pattern"))
    segments = path_segments(col("pattern"))
    parsed = entries.select(
        "list_name",
        _build_pattern(labels, segments),
        size(labels),
        size(segments),
        _to_epoch_seconds("dated"),
        "listed",
    ).toDF("list_name", "pattern", "labels", "segments", "since", "listed")
    changes = (
        parsed.dropna()
        .where("labels > 0")
        .groupBy(*parsed.columns[:-1])
        .agg(F.max("listed").alias("listed"))
    )

    # Window in two stages to bound partition size, however often a pattern changes: the first stage has
    # at most one row per second of a single day, and the second has at most two rows per day.
    rule_keys = ["list_name", "pattern"]
    day_window = Window.partitionBy(
        *rule_keys, floor(col("since") / SECONDS_PER_DAY)
    ).orderBy("since")
    daily = changes.withColumns(
        {
            "until": lead("since").over(day_window),
            "opens": lag("since").over(day_window).isNull(),
        }
    )
    next_since = lead("since", 1, OPEN_END_SECONDS).over(
        Window.partitionBy(*rule_keys).orderBy("since")
    )
    last_per_day = (
        daily.where("opens OR until IS NULL")
        .withColumn("next", next_since)
        .where("until IS NULL")
    )
    intervals = daily.where("until IS NOT NULL").union(
        last_per_day.withColumn("until", col("next")).drop("next")
    )
    return intervals.where("listed").drop("listed", "opens")


def _select_deciding_entries(
    keyed_urls: DataFrame, intervals: WriteResult
) -> DataFrame:
    """Return the highest-precedence active entry for each ``key`` that has a match."""
    intervals_with_grid = intervals.rows.selectExpr(
        "md5(pattern) AS rule",
        f"int(ceil(length(bin(until - since)) / {GRID_BITS}) * {GRID_BITS}) AS grid",
        "struct(segments, labels, blocks, list_name, pattern, since, until) AS entry",
    )
    grids_by_rule = aggregate_by_key(
        intervals_with_grid, "rule", grids=collect_set("grid")
    )
    binned = intervals_with_grid.selectExpr(
        "*", "explode(sequence(entry.since >> grid, (entry.until - 1) >> grid)) AS cell"
    )
    # Intervals for the same list and pattern never overlap, so a cell holds at most about 2**GRID_BITS of them.
    entries_by_cell = aggregate_by_key(
        binned, "rule", "grid", "cell", entries=collect_list("entry")
    )

    candidates = _explode_candidate_patterns(
        keyed_urls,
        intervals.measures["labels"] or 1,
        intervals.measures["segments"] or 0,
    )
    matched_rules = lookup(candidates, grids_by_rule, ["rule"], "inner")
    probes = matched_rules.selectExpr(
        "key", "rule", "explode(grids) AS grid"
    ).selectExpr("*", "key.second >> grid AS cell")
    matched_cells = lookup(probes, entries_by_cell, ["rule", "grid", "cell"], "inner")
    active_entries = matched_cells.selectExpr("key", "inline(entries)").where(
        "since <= key.second AND key.second < until"
    )
    best_matches = last_per_key(
        active_entries,
        ["key"],
        ["segments", "labels", "blocks", "list_name", "pattern", "since"],
    )
    valid_from = _from_epoch_seconds(col("since")).alias("valid_from")
    return best_matches.select(
        "key", col("blocks").alias("blocked"), "list_name", "pattern", valid_from
    )


def _explode_candidate_patterns(
    keyed_urls: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return one row per pattern that matches a URL, hashed as ``rule``, up to the given host and path depths."""
    parts = keyed_urls.select(
        "key",
        host_labels(col("url")).alias("host"),
        path_segments(col("url")).alias("path"),
    )
    hosts = parts.where("size(host) > 0").selectExpr(
        "*", f"explode(sequence(1, least(size(host), {max_labels}))) AS labels"
    )
    depths = hosts.selectExpr(
        "*", f"explode(sequence(0, least(size(path), {max_segments}))) AS segments"
    )
    pattern = _build_pattern(
        F.slice("host", 1, col("labels")), F.slice("path", 1, col("segments"))
    )
    return depths.select("key", md5(pattern).alias("rule"))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(reverse(labels), "."), segments)


def _to_epoch_seconds(column: str) -> Column:
    micros = epoch_micros(col(column).cast("timestamp_ntz"))
    return call_function("div", micros - pmod(micros, 1_000_000), lit(1_000_000))


def _from_epoch_seconds(seconds: Column) -> Column:
    return lit("1970-01-01").cast("timestamp_ntz") + seconds * expr("INTERVAL 1 SECOND")
