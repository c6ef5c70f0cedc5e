"""Skew-aware window functions that don't require a key's history to fit in one task.

Regular keys use a plain window, and chained steps share a single shuffle. A hot key's history is
range-partitioned into slices that are windowed in parallel. Each slice is also aggregated into one
summary row, and these summaries carry values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from vaultwright.operators.ordering import with_sorted_position
from vaultwright.operators.skew import (
    SAMPLE_SEED,
    SAMPLES_PER_SLICE,
    HotKeys,
    may_be_skewed,
    sample_rows,
)
from vaultwright.runtime import get_shuffle_partitions
from vaultwright.settings import MIN_SLICE_ROWS
from vaultwright.sources.tables import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered within each key. Null keys are treated as a single key."""

    order: tuple[str, ...]
    hot_keys: HotKeys
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        copies: str | None = None,
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
        row_count: int | None = None,
        key_from: Sequence[Column] = (),
        partitions: int = 0,
    ) -> Timeline:
        """Build a timeline sorted by ``order``, under which only exact duplicates may tie.

        Exact duplicates can't be split across slices, so they are collapsed into one row if they would overflow one.
        Callers that count rows should name a ``copies`` column, which holds the number of input rows each represents.
        ``derive`` adds columns after the shuffle to keep the shuffled rows narrow; ``order`` may refer to them.
        ``key_from`` gives an expression for each key column, which keeps the key out of the shuffle as well.
        ``partitions`` sets the number of partitions for that shuffle, which is otherwise left to Spark.
        """

        def repartition_by_key(part_df: DataFrame) -> DataFrame:
            partition_args = [partitions] if partitions else []
            if not key_from:
                return part_df.repartition(*partition_args, *key)
            return part_df.repartition(*partition_args, *key_from).withColumns(
                dict(zip(key, key_from, strict=True))
            )

        def with_unit_count(part_df: DataFrame) -> DataFrame:
            return (
                part_df.withColumn(copies, lit(1).cast("bigint")) if copies else part_df
            )

        def deduplicate(part_df: DataFrame) -> DataFrame:
            return (
                part_df.groupBy(*part_df.columns).agg(F.count("*").alias(copies))
                if copies
                else part_df.distinct()
            )

        hot_keys = HotKeys(tuple(key), {}, 0)
        boundaries = None
        if may_be_skewed(df, row_count):
            # Materialize one sample for both the hot keys and the slice boundaries, so they cost a single input scan.
            with materialize(sample_rows(df), "sample") as sample:
                if hot_keys := HotKeys.in_sample(sample.rows, key):
                    boundaries = _SliceBoundaries.sampled(
                        sample.rows.where(hot_keys.matches), derive, hot_keys, order
                    )
        if not hot_keys:
            return cls(
                tuple(order),
                hot_keys,
                with_unit_count(derive(repartition_by_key(df))),
                None,
            )
        regular_df = df.where(~hot_keys.matches)
        hot_df = df.where(hot_keys.matches)
        sliced_df = boundaries.apply(
            derive(
                deduplicate(hot_df) if boundaries.repeat else with_unit_count(hot_df)
            )
        )
        return cls(
            tuple(order),
            hot_keys,
            with_unit_count(derive(repartition_by_key(regular_df))),
            sliced_df,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(SLICE))
        )

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Later steps see only the rows that remain."""
        return self._each(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        return self._each(lambda df: df.withColumns(columns))

    def lookup(self, lookup_df: DataFrame) -> Timeline:
        """Left-join a DataFrame with one row per key, without reshuffling the timeline."""
        key = list(self.hot_keys.key)
        regular_df = self.ordinary.join(lookup_df, key, "left")
        if self.sliced is None:
            return replace(self, ordinary=regular_df)
        hot_lookup_df = broadcast(lookup_df.where(self.hot_keys.matches))
        return replace(
            self,
            ordinary=regular_df,
            sliced=self.sliced.join(hot_lookup_df, key, "left"),
        )

    def with_previous(self, *columns: str) -> Timeline:
        """Add a ``previous`` struct with ``columns`` from the preceding row, or null on a key's first row."""
        values = struct(*columns)
        return self._scan(
            "previous",
            within=lag(values).over,
            summary=max_by(values, struct(*self.order)),
            across=lag("summary").over,
        )

    def with_next(self, *columns: str) -> Timeline:
        """Add a ``next`` struct with ``columns`` from the following row, or null on a key's last row."""
        values = struct(*columns)
        return self._scan(
            "next",
            within=lead(values).over,
            summary=min_by(values, struct(*self.order)),
            across=lead("summary").over,
        )

    def with_running_sum(self, output_col: str, value: Column) -> Timeline:
        """Add the running sum of a non-null value, including the current row and its exact duplicates."""
        return self._scan(
            output_col,
            within=F.sum(value).over,
            summary=F.sum(value),
            across=lambda window: F.sum("summary").over(_preceding_rows_frame(window)),
            combine=lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
        )

    def numbered(self, output_col: str) -> Timeline:
        """Number each key's rows from 1. Duplicates must already have been removed."""
        return self.with_running_sum(output_col, lit(1))

    def with_last_known(self, output_col: str, column: str) -> Timeline:
        """Forward-fill a column: add its latest non-null value up to and including each row."""
        return self._scan(
            output_col,
            within=last(column, ignorenulls=True).over,
            summary=max_by(column, when(col(column).isNotNull(), struct(*self.order))),
            across=lambda window: last("summary", ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
        )

    def first_of_runs(self, *columns: str) -> Timeline:
        """Drop consecutive duplicates in ``columns``, keeping the first: A, A keeps one row and A, B, A keeps all."""
        return self.with_previous(*columns).where(
            ~col("previous").eqNullSafe(struct(*columns))
        )

    def last_of_runs(self, *columns: str) -> Timeline:
        """Drop consecutive duplicates in ``columns``, keeping the last."""
        return self.with_next(*columns).where(~col("next").eqNullSafe(struct(*columns)))

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        return replace(
            self,
            ordinary=transform(self.ordinary),
            sliced=None if self.sliced is None else transform(self.sliced),
        )

    def _scan(
        self,
        output_col: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column] = coalesce,
    ) -> Timeline:
        """Evaluate ``within`` per key or slice, and ``combine`` it with the value carried over from other slices."""
        key = self.hot_keys.key
        regular_df = self.ordinary.withColumn(
            output_col, within(Window.partitionBy(*key).orderBy(*self.order))
        )
        if self.sliced is None:
            return replace(self, ordinary=regular_df)

        # One row per slice, and the shuffle partition count bounds the slices. The struct makes the join null-safe.
        summaries_df = self.sliced.groupBy(SLICE, *key).agg(summary.alias("summary"))
        join_key = struct(SLICE, *key).alias("_place")
        carryover_df = summaries_df.select(
            join_key, across(Window.partitionBy(*key).orderBy(SLICE)).alias("_carried")
        )
        windowed_df = self.sliced.withColumn(
            output_col, within(Window.partitionBy(SLICE, *key).orderBy(*self.order))
        )
        joined_df = windowed_df.select("*", join_key).join(
            broadcast(carryover_df), "_place", "left"
        )
        sliced_df = joined_df.withColumn(
            output_col, combine(col(output_col), col("_carried"))
        ).drop("_place", "_carried")
        return replace(self, ordinary=regular_df, sliced=sliced_df)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class _SliceBoundaries:
    """The lower bounds of the hot keys' slices.

    They are computed once, outside the query plan, so a retried task assigns every row to the same slice.
    """

    digest: Column
    place: Column
    rows: DataFrame
    count: int
    repeat: bool

    @classmethod
    def sampled(
        cls,
        hot_df: DataFrame,
        derive: Callable[[DataFrame], DataFrame],
        hot_keys: HotKeys,
        order: Sequence[str],
    ) -> _SliceBoundaries:
        """Downsample the hot-key sample to a fixed number of rows per slice and pick evenly spaced boundaries.

        ``repeat`` is set if a boundary is picked more than once, which indicates a heavily duplicated row.
        """
        min_slice_rows = MIN_SLICE_ROWS.get(hot_df.sparkSession)
        sort_key = struct(*order)
        samples_per_slice = min(SAMPLES_PER_SLICE, min_slice_rows)
        sample_df = derive(
            hot_df.sample(min_slice_rows / hot_keys.slice_rows, SAMPLE_SEED + 1)
        )
        candidates_df = sample_df.select(
            hot_keys.digest.alias("_digest"), sort_key.alias("cut")
        )
        ranked_df = candidates_df.withColumn(
            "rank", row_number().over(Window.partitionBy("_digest").orderBy("cut"))
        )
        boundaries_df = (
            ranked_df.where(col("rank") % samples_per_slice == 0)
            .groupBy("_digest", "cut")
            .count()
        )
        arrow_table = boundaries_df.toArrow()
        has_duplicates = max(arrow_table["count"].to_pylist(), default=1) > 1
        return cls(
            hot_keys.digest,
            sort_key,
            hot_df.sparkSession.createDataFrame(arrow_table, boundaries_df.schema),
            len(arrow_table),
            has_duplicates,
        )

    def apply(self, hot_df: DataFrame) -> DataFrame:
        """Assign each row a slice by counting its key's boundaries at or before it, then repartition by slice."""
        boundaries_df = self.rows.groupBy("_digest").agg(
            sort_array(collect_list("cut")).alias("_cuts")
        )
        joined_df = hot_df.withColumn("_digest", self.digest).join(
            broadcast(boundaries_df), "_digest", "left"
        )
        positioned_df = with_sorted_position(
            joined_df, "_passed", self.place, "_cuts", self.count
        )
        # Assign slices to partitions round-robin from a per-key offset. Hash partitioning would spread them unevenly.
        num_partitions = get_shuffle_partitions(hot_df.sparkSession)
        slice_id = (pmod("_digest", num_partitions) + col("_passed")).cast("int")
        return positioned_df.select(
            *hot_df.columns, slice_id.alias(SLICE)
        ).repartitionById(num_partitions, col(SLICE))
