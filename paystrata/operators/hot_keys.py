"""Detect data skew by finding hot keys with too many rows for a single task.

Detection uses a small sample. It only affects how rows are partitioned across tasks, so results are the
same regardless of which keys are reported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from paystrata.functions.times import FULL_PRECISION_OPTIONS
from paystrata.operators.frames import cached
from paystrata.settings import get_setting, get_shuffle_partitions

# Minimum row count for a key to be worth splitting.
HOT_KEY_ROWS = 50_000
SAMPLES_PER_HOT_KEY = 32
SLOTS_PER_CORE = 4
SPLIT_POINTS_PER_SLOT = 4
MAX_SPLIT_POINTS = 50_000
ROWS_PER_TASK = 500_000


class Cuts:
    """Range boundaries that divide rows into slices, built from a small DataFrame of sort column values.

    The boundaries are embedded in the query plan as literals, so a retried task assigns rows to the same slices.
    """

    def __init__(self, boundaries: DataFrame):
        self._schema = boundaries.schema
        ordered = sort_array(collect_set(struct(*boundaries.columns)))
        self._texts = boundaries.agg(
            transform(ordered, lambda point: to_json(point, FULL_PRECISION_OPTIONS))
        ).first()[0]

    def with_slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's slice index: the number of split points at or before it, found by bitwise binary search."""
        sort_key = struct(*self._schema.names)
        index = col(name)
        df = df.withColumn(name, lit(0))
        for bit in reversed(range(len(self._texts).bit_length())):
            # Include only the split points reachable at this step, so that each appears in the plan once.
            points_json = ",".join(self._texts[(1 << bit) - 1 :: 2 << bit])
            split_points = from_json(
                lit(f"[{points_json}]"), ArrayType(self._schema), FULL_PRECISION_OPTIONS
            )
            df = df.withColumn(
                name,
                2 * index + when(get(split_points, index) <= sort_key, 1).otherwise(0),
            )
        return df


@dataclass(frozen=True)
class HotKeys:
    """A non-null predicate matching the rows of hot keys, with their split points and estimated row count."""

    is_hot: Column
    cuts: Cuts | None
    row_count: float


def required_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of tasks needed for ``row_count`` rows at ``spark.paystrata.rowsPerTask`` rows each."""
    return math.ceil(
        row_count / int(get_setting(spark, "rowsPerTask", str(ROWS_PER_TASK)))
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> HotKeys | None:
    """Return the hot keys found by :func:`estimate_key_skew`, or None if there are none."""
    return estimate_key_skew(df, keys, order_by)[1]


def estimate_key_skew(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> tuple[float, HotKeys | None]:
    """Return the estimated row count and the hot keys, if any.

    A hot key has enough rows to fill a slot: one shuffle partition or a quarter of the rows per core, whichever is
    smaller. There can be no more hot keys than slots. With ``order_by``, a slot is also capped at ``rowsPerTask``.
    """
    spark = df.sparkSession
    min_rows = int(get_setting(spark, "hotKeyRows", str(HOT_KEY_ROWS)))
    sample_rate = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)
    n_slots = max(
        get_shuffle_partitions(spark),
        SLOTS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    key_hash = xxhash64(*keys)
    with cached(df.select(*keys, *order_by).sample(sample_rate, seed=0)) as sample:
        # The rollup adds a grand total row with a null hash, which gives the sample size.
        sorted_counts = sample.rollup(key_hash).count().orderBy(desc("count"))
        counts = dict(sorted_counts.take(n_slots + 1))
        if (
            order_by
            and (
                n_tasks := required_task_count(spark, counts.get(None, 0) / sample_rate)
            )
            > n_slots
        ):
            n_slots, counts = n_tasks, dict(sorted_counts.take(n_tasks + 1))
        sample_size = counts.pop(None, 0)
        threshold = max(min_rows * sample_rate, sample_size / n_slots)
        hot_keys = [key for key, count in counts.items() if count >= threshold]
        if not hot_keys:
            return sample_size / sample_rate, None
        is_hot, split_points = key_hash.isin(hot_keys), None
        if order_by:
            fraction = min(
                1.0, SPLIT_POINTS_PER_SLOT / threshold, MAX_SPLIT_POINTS / sample_size
            )
            split_points = Cuts(sample.filter(is_hot).sample(fraction, seed=1))
    return sample_size / sample_rate, HotKeys(
        is_hot, split_points, sum(counts[key] for key in hot_keys) / sample_rate
    )
