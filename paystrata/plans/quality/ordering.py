"""Checks for missed loads, late-arriving rows and ``load_time`` ties within a key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, xxhash64

from paystrata.feeds import FEEDS, Feed
from paystrata.functions.text import concat_matching_names
from paystrata.functions.times import elapsed, floor_div
from paystrata.operators.frames import union_all
from paystrata.operators.lookups import LookupTable
from paystrata.operators.timeline import Timeline, max_before
from paystrata.plans.silver.views import get_keyed_changes
from paystrata.sources.tables import read_table
from paystrata.storage.files import materialize
from paystrata.storage.lake import Lake, open_lake

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"
LOAD_INTERVAL_MINUTES = {"fact": 15, "dim": 360}


def _find_tie_conflicts(bronze: DataFrame, feed: Feed, scratch: str) -> DataFrame:
    tie_keys = [feed.key, "load_time"]
    value_cols = [name for name in feed.bronze_columns if name != feed.key]
    changes = (
        get_keyed_changes(bronze, feed)
        .toDF(*feed.bronze_columns, "load_time")
        .withColumn("tie", xxhash64(*tie_keys))
    )
    # Ties are rare, so count hashes to avoid shuffling the value columns. A collision only adds an extra candidate row.
    duplicate_hashes = (
        changes.groupBy("tie").count().filter(col("count") > 1).select("tie")
    )
    variants = (
        LookupTable(duplicate_hashes, "tie", scratch)
        .attach_to(changes)
        .groupBy(*tie_keys, *value_cols)
        .count()
    )
    # Wrap values in a struct so that min and max do not ignore nulls.
    diff_cols = concat_matching_names(
        {name: F.min(struct(name)) != F.max(struct(name)) for name in value_cols}
    )
    ties = variants.groupBy(*tie_keys).agg(
        F.sum("count").alias("tied_rows"),
        count("*").alias("variants"),
        diff_cols.alias("differing_columns"),
    )
    return ties.filter(col("variants") > 1).select(
        lit(feed.bronze_input).alias("table_name"),
        col(feed.key).cast("string").alias("key_value"),
        "load_time",
        "tied_rows",
        "variants",
        "differing_columns",
    )


def sequence_tie_conflicts(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """List keys with conflicting rows at the same ``load_time``, which only the tie-breaker resolves."""
    scratch = open_lake(spark, lake).scratch
    return union_all(
        _find_tie_conflicts(
            read_table(spark, data_dir, feed.bronze_input), feed, scratch
        )
        for feed in FEEDS
    )


def _count_late_arrivals(bronze: DataFrame, feed: Feed) -> DataFrame:
    load_time = col("load_time")
    committed_at = col("committed_at")
    row_count = col("rows")
    # Rows within a commit are sorted by load_time, so a preceding row with a later one must be from an earlier commit.
    arrivals = (
        Timeline.of(bronze, [feed.key], ["committed_at", "load_time"])
        .merge_ties(rows=count("*"))
        .with_looks(newest_before=max_before(load_time))
    )
    is_late = committed_at - load_time > expr(LATE_ARRIVAL_THRESHOLD)
    is_out_of_order = col(feed.key).isNotNull() & (col("newest_before") > load_time)
    group_cols = [
        lit(feed.bronze_input).alias("table_name"),
        committed_at.cast("date").alias("commit_date"),
    ]
    return arrivals.groupBy(*group_cols).agg(
        F.sum(row_count).alias("committed_rows"),
        F.sum(when(is_late, row_count).otherwise(0)).alias("late_rows"),
        F.sum(when(is_out_of_order, row_count).otherwise(0)).alias("overtaken_rows"),
        F.max(elapsed(load_time, committed_at, "second")).alias("max_delay_seconds"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of bronze rows committed over an hour late or out of order for their key."""
    return union_all(
        _count_late_arrivals(read_table(spark, data_dir, feed.bronze_input), feed)
        for feed in FEEDS
    )


def _find_load_gaps(bronze: DataFrame, feed: Feed, scratch: str) -> DataFrame:
    loads = materialize(
        bronze.select(
            lit(feed.bronze_input).alias("table_name"), "load_time"
        ).distinct(),
        scratch,
    )
    intervals = Timeline.of(loads, ["table_name"], ["load_time"]).with_looks(
        last_load=max_before(col("load_time"))
    )
    period_secs = 60 * LOAD_INTERVAL_MINUTES[feed.name]
    missed = (
        floor_div(
            elapsed(col("last_load"), col("load_time"), "second") + period_secs // 2,
            period_secs,
        )
        - 1
    )
    return intervals.filter(missed > 0).select(
        "table_name",
        "last_load",
        col("load_time").alias("next_load"),
        missed.alias("missed_loads"),
    )


def bronze_load_gaps(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Find gaps where scheduled loads produced no rows, which may indicate a stalled consumer or extract."""
    scratch = open_lake(spark, lake).scratch
    return union_all(
        _find_load_gaps(read_table(spark, data_dir, feed.bronze_input), feed, scratch)
        for feed in FEEDS
    )
