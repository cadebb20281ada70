"""Skew-aware window functions that stay parallel even when a single key is very large.

A standard window processes all rows of a key in one task. Non-hot keys use that path, with a single shuffle,
while hot keys are split into slices of consecutive rows. Each slice is aggregated, a window is applied to the
aggregates, and the result is added to each slice as a boundary row that represents the rest of the key.
Running the same window function per slice then gives the exact result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from paystrata.operators.frames import keep_max_per_key
from paystrata.operators.hot_keys import Cuts, required_task_count, estimate_key_skew

BEFORE, INSIDE, AFTER = -1, 0, 1


@dataclass(frozen=True)
class WindowFunction:
    """A window function over ``value``, paired with the aggregate that summarizes a slice as a single row."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    edge: int = BEFORE
    counts_itself: bool = False

    def stand_in(self, summary: Column, summary_window: WindowSpec) -> Column:
        boundary_value = self.over(summary, summary_window)
        return (
            boundary_value - coalesce(summary, lit(0))
            if self.counts_itself
            else boundary_value
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous(value: Column) -> WindowFunction:
    return WindowFunction(value, lambda x, window: lag(x).over(window), max_by)


def lead_monotonic(value: Column) -> WindowFunction:
    """Return the next row's ``value``, which must increase monotonically along the timeline, like the sort column."""
    return WindowFunction(
        value, lambda x, window: lead(x).over(window), lambda x, _: F.min(x), edge=AFTER
    )


def max_before(value: Column) -> WindowFunction:
    return WindowFunction(
        value,
        lambda x, window: F.max(x).over(_preceding_frame(window)),
        lambda x, _: F.max(x),
    )


def sum_before(value: Column) -> WindowFunction:
    return WindowFunction(
        value,
        lambda x, window: F.sum(x).over(_preceding_frame(window)),
        lambda x, _: F.sum(x),
    )


def max_overall(value: Column) -> WindowFunction:
    return WindowFunction(
        value,
        lambda x, window: F.max(x).over(_unbounded_frame(window)),
        lambda x, _: F.max(x),
    )


def sum_overall(value: Column) -> WindowFunction:
    return WindowFunction(
        value,
        lambda x, window: F.sum(x).over(_unbounded_frame(window)),
        lambda x, _: F.sum(x),
        counts_itself=True,
    )


def _repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by ``keys`` to bound the rows per task, which Spark's byte-based partition sizing does not do.

    The partition count is a power of two, like a table's bucket count, so each task holds whole buckets.
    """
    spark = df.sparkSession
    required_tasks = required_task_count(spark, row_count)
    if required_tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(
        1
        << (
            max(required_tasks, spark.sparkContext.defaultParallelism) - 1
        ).bit_length(),
        *keys,
    )


def _merge_adjacent_runs(
    segments_df: DataFrame, partition_cols: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent run segments with equal ``tracked_cols``. ``_leads`` flags the first run in each partition.

    A segment with a non-null ``next`` position ends at a state change and cannot be extended.
    Only the last segment of each run is kept, and its start position is derived from the preceding run.
    """
    window = Window.partitionBy(*partition_cols).orderBy("first")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = struct(*[col("last")[name].alias(name) for name in tracked_cols])
    flagged_df = segments_df.withColumns(
        {
            "_ends": col("next").isNotNull()
            | ~state.eqNullSafe(lead(state).over(window)),
            "_after": lead("first").over(window),
            "_start": first("first").over(cumulative_window),
            "_covered": F.sum("length").over(cumulative_window),
        }
    )
    preceding_length = lag("_covered", default=0).over(window)
    return flagged_df.filter("_ends").select(
        *partition_cols,
        (preceding_length == 0).alias("_leads"),
        (col("_covered") - preceding_length).alias("length"),
        coalesce(lag("_after").over(window), "_start").alias("first"),
        "last",
        coalesce("next", "_after").alias("next"),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, with hot keys held in a separate DataFrame."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    cuts: Cuts | None = None
    hot_row_count: float = 0
    tie_order: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        probe: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline, eagerly detecting hot keys in ``df`` or in a cheaper ``probe`` with the same skew."""
        row_count, hot_keys = estimate_key_skew(
            df if probe is None else probe, keys, order
        )
        if hot_keys is None:
            return cls(keys, order, _repartition_by_row_count(df, keys, row_count))
        ordinary_df = _repartition_by_row_count(
            df.filter(~hot_keys.is_hot), keys, row_count
        )
        return cls(
            keys,
            order,
            ordinary_df,
            df.filter(hot_keys.is_hot),
            hot_keys.cuts,
            hot_keys.row_count,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a per-key transformation. Grouping by the keys needs no extra shuffle for non-hot keys."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def merge_ties(self, **aggregates: Column) -> "Timeline":
        """Aggregate to one row per key and position, as :meth:`with_looks` and :meth:`runs` expect."""
        columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.transform(
            lambda df: df.groupBy(*self.keys, *self.order).agg(*columns)
        )

    def break_ties(self, tiebreak_cols: Sequence[str]) -> "Timeline":
        """Make :meth:`with_looks` sort ties by ``tiebreak_cols``, greatest last. This is cheaper than merging them.

        Other tied rows are not guaranteed to remain: hot keys are deduplicated because a tie cannot span slices.
        """
        hot_df = (
            None
            if self.hot is None
            else keep_max_per_key(self.hot, [*self.keys, *self.order], tiebreak_cols)
        )
        return replace(self, hot=hot_df, tie_order=tiebreak_cols)

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def with_looks(self, **window_funcs: WindowFunction) -> DataFrame:
        """Return all rows with one additional column per window function."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order, *self.tie_order)
        ordinary_df = self.ordinary.withColumns(
            {name: func.over(func.value, window) for name, func in window_funcs.items()}
        )
        return (
            ordinary_df
            if self.hot is None
            else ordinary_df.unionByName(self._looks_in_slices(window_funcs))
        )

    def runs(
        self, tracked_cols: Sequence[str], passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows with equal ``tracked_cols`` (gaps and islands).

        Besides the keys, each row has ``length`` and three structs: ``first``, the position of the run's first
        row; ``last``, the position, ``tracked_cols`` and ``passthrough_cols`` of its last row; and ``next``,
        the start position of the key's next run, or null.

        For hot keys, runs are computed per slice. Only runs at slice boundaries are then merged in a single task.
        """
        position = struct(*self.order)
        segment_cols = [
            position.alias("first"),
            struct(*self.order, *tracked_cols, *passthrough_cols).alias("last"),
            when(lit(False), position).alias("next"),
            lit(1).alias("length"),
        ]
        runs_df = _merge_adjacent_runs(
            self.ordinary.select(*self.keys, *segment_cols), self.keys, tracked_cols
        )
        if self.hot is not None:
            partition_cols = [*self.keys, "_slice"]
            sliced_df = _repartition_by_row_count(
                self._sliced(), partition_cols, self.hot_row_count
            )
            segments_df = _merge_adjacent_runs(
                sliced_df.select(*partition_cols, *segment_cols),
                partition_cols,
                tracked_cols,
            )
            is_interior = ~col("_leads") & col("next").isNotNull()
            regrouped_df = segments_df.withColumn(
                "_slice", when(is_interior, col("_slice"))
            )
            runs_df = runs_df.unionByName(
                _merge_adjacent_runs(regrouped_df, partition_cols, tracked_cols).drop(
                    "_slice"
                )
            )
        return runs_df.drop("_leads")

    def _sliced(self) -> DataFrame:
        return self.cuts.with_slice(self.hot, "_slice")

    def _looks_in_slices(self, window_funcs: dict[str, WindowFunction]) -> DataFrame:
        sliced_df = self._sliced().withColumns(
            {name: func.value for name, func in window_funcs.items()}
            | {"_edge": lit(INSIDE)}
        )
        summary_df = sliced_df.groupBy(*self.keys, "_slice").agg(
            *[
                func.summarize(col(name), struct(*self.order)).alias(name)
                for name, func in window_funcs.items()
            ]
        )
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        edge = col("_edge")
        boundary_df = (
            summary_df.withColumns(
                {
                    name: func.stand_in(col(name), summary_window)
                    for name, func in window_funcs.items()
                }
            )
            .withColumn("_edge", explode(lit([BEFORE, AFTER])))
            .withColumns(
                {
                    name: when(edge == func.edge, col(name))
                    for name, func in window_funcs.items()
                }
            )
        )
        window = Window.partitionBy(*self.keys, "_slice").orderBy(edge, *self.order)
        return (
            _repartition_by_row_count(
                sliced_df.unionByName(boundary_df, allowMissingColumns=True),
                [*self.keys, "_slice"],
                self.hot_row_count,
            )
            .withColumns(
                {
                    name: func.over(col(name), window)
                    for name, func in window_funcs.items()
                }
            )
            .filter(edge == INSIDE)
            .drop("_slice", "_edge")
        )
