import random
from bisect import bisect_right
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from paystrata.operators.hot_keys import Cuts
from paystrata.operators.timeline import (
    Timeline,
    lead_monotonic,
    max_before,
    max_overall,
    previous,
    sum_before,
    sum_overall,
)
from tests.support import (
    LARGE_SCALE_CONF,
    collect_multiset,
    make_df,
    physical_plan,
    session_conf,
    settings,
    collect_tuples,
)

SCHEMA = "key string, place int, value int"


@pytest.fixture
def histories():
    """Return ordered values per key, including a null hot key and one whose value is constant across many slices."""
    rng = random.Random(0)
    row_counts = {"hot": 300, None: 150, "": 3, "single": 1}
    random_histories = {
        key: rng.choices([None, -1, 1, 1, 1, 1, 5], k=count)
        for key, count in row_counts.items()
    }
    return random_histories | {"steady": [2] * 100, "rising": list(range(100))}


def make_timeline(spark, histories) -> Timeline:
    rows = [
        (key, position, value)
        for key, values in histories.items()
        for position, value in enumerate(values)
    ]
    random.Random(1).shuffle(rows)
    return Timeline.of(make_df(spark, SCHEMA, rows), ["key"], ["place"])


def aggregate_non_null(agg_func, values):
    non_null_values = [value for value in values if value is not None]
    return agg_func(non_null_values) if non_null_values else None


def test_window_functions_match_python_reference(spark, either_size, histories):
    window_exprs = {
        func.__name__: func(col("value"))
        for func in (previous, max_before, sum_before, max_overall, sum_overall)
    }
    result = make_timeline(spark, histories).with_looks(
        next_place=lead_monotonic(col("place")), **window_exprs
    )
    assert collect_multiset(result) == Counter(
        (
            key,
            position,
            value,
            position + 1 if position + 1 < len(values) else None,
            [None, *values][position],
            aggregate_non_null(max, values[:position]),
            aggregate_non_null(sum, values[:position]),
            aggregate_non_null(max, values),
            aggregate_non_null(sum, values),
        )
        for key, values in histories.items()
        for position, value in enumerate(values)
    )


def test_runs_match_python_reference(spark, either_size, histories):
    expected = Counter()
    for key, values in histories.items():
        for value, run in groupby(range(len(values)), values.__getitem__):
            positions = list(run)
            next_position = positions[-1] + 1
            expected[
                key,
                value,
                positions[0],
                positions[-1],
                next_position if next_position < len(values) else None,
                len(positions),
            ] += 1
    runs_df = make_timeline(spark, histories).runs(["value"])
    positions = [
        col(boundary)["place"].alias(boundary) for boundary in ("first", "last", "next")
    ]
    assert (
        collect_multiset(runs_df.select("key", "last.value", *positions, "length"))
        == expected
    )


def test_single_hot_key_is_spread_across_partitions(spark):
    df = spark.range(4000).select(lit("only").alias("key"), col("id").alias("place"))
    with session_conf(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        result = Timeline.of(df, ["key"], ["place"]).with_looks(
            before=previous(col("place"))
        )
        rows_per_partition = Counter(
            row.task
            for row in result.withColumn("task", spark_partition_id()).collect()
        )
    assert max(rows_per_partition.values()) < 4000 / 3


@pytest.mark.parametrize("rows_of_one_key", [1, 500, 20_000])
def test_rows_sorted_per_task_are_bounded_with_few_shuffle_partitions(
    spark, rows_of_one_key
):
    position = col("id")
    df = spark.range(20_000).select(
        when(position >= rows_of_one_key, position).alias("key"),
        position.alias("place"),
    )
    with settings(spark, {"rowsPerTask": 100, "hotKeyRows": 8}):
        result = Timeline.of(df, ["key"], ["place"]).with_looks(
            before=max_before(col("place"))
        )
        actual = collect_tuples(result.select(spark_partition_id(), "place", "before"))
    assert max(Counter(partition_id for partition_id, *_ in actual).values()) < 500
    expected = [
        (position, position - 1 if 0 < position < rows_of_one_key else None)
        for position in range(20_000)
    ]
    assert Counter(row[1:] for row in actual) == Counter(expected)


def test_assigns_correct_slice_with_many_split_points(spark):
    split_points = random.Random(0).choices(range(5000), k=1500)
    df = make_df(spark, "place int", [[position] for position in range(-1, 5001)])
    sliced_df = Cuts(
        make_df(spark, "place int", [[point] for point in split_points])
    ).with_slice(df, "slice")
    distinct_points = sorted(set(split_points))
    assert all(
        slice_id == bisect_right(distinct_points, position)
        for position, slice_id in collect_tuples(sliced_df)
    )


def test_shuffles_once_without_hot_keys(spark, histories):
    merged = make_timeline(spark, histories).merge_ties(value=F.max("value"))
    assert (
        physical_plan(merged.with_looks(before=previous(col("value")))).count(
            "hashpartitioning"
        )
        == 1
    )
