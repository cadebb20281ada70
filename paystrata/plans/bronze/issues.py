"""Resolve issues in the rescued data log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from paystrata.feeds import FEEDS, Feed
from paystrata.functions.text import first_matching_name
from paystrata.functions.times import EPOCH, elapsed, timestamp_literal
from paystrata.operators.frames import union_all
from paystrata.operators.lookups import LookupTable
from paystrata.operators.rescue import RESCUED_DATA_COLUMN
from paystrata.operators.timeline import Timeline, max_before, max_overall
from paystrata.plans.silver.views import get_keyed_changes
from paystrata.sources.tables import read_table
from paystrata.storage.files import materialize, temporary_folder
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table


def _find_issue_resolutions(
    issues_df: DataFrame, clean_df: DataFrame, key: str, scratch: str
) -> DataFrame:
    """For each issue's key and load time, find the first clean load at or after it and whether any clean load exists.

    Each key's loads are scanned once, newest first, avoiding a many-to-many join between issues and clean rows.
    """
    matched_df = LookupTable(issues_df.select(key).distinct(), key, scratch).attach_to(
        clean_df, "left_semi"
    )
    reverse_time = elapsed(
        col("load_time"), timestamp_literal(EPOCH), "microsecond"
    ).alias("countdown")
    issue_loads = issues_df.select(key, reverse_time, "load_time")
    clean_loads = matched_df.select(
        key, reverse_time, struct(reverse_time, "load_time").alias("clean")
    )
    windowed_df = (
        Timeline.of(union_all([issue_loads, clean_loads]), [key], ["countdown"])
        .merge_ties(load_time=F.max("load_time"), clean=F.max("clean"))
        .with_looks(
            next_clean=max_before(col("clean")), first_clean=max_overall(col("clean"))
        )
    )
    return windowed_df.filter(col("load_time").isNotNull()).select(
        key,
        "load_time",
        coalesce("clean", "next_clean")["load_time"].alias("resolved_at"),
        col("first_clean").isNotNull().alias("has_clean_rows"),
    )


def _classify_issues(bronze_df: DataFrame, feed: Feed, scratch: str) -> DataFrame:
    key = col(feed.key)
    is_open = col("resolved_at").isNull()
    issues_df = bronze_df.filter(col(RESCUED_DATA_COLUMN).isNotNull()).select(
        key, "load_time", RESCUED_DATA_COLUMN
    )
    keyed_df = issues_df.filter(key.isNotNull())
    resolutions_df = materialize(
        _find_issue_resolutions(
            keyed_df, get_keyed_changes(bronze_df, feed), feed.key, scratch
        ),
        scratch,
    )
    impact = first_matching_name(
        {"unknown": key.isNull(), "stale": col("has_clean_rows"), "missing": lit(True)}
    )
    return union_all(
        [
            keyed_df.join(resolutions_df, [feed.key, "load_time"]),
            issues_df.filter(key.isNull()),
        ]
    ).select(
        lit(feed.table("bronze")).alias("table_name"),
        key.cast("string").alias("key_value"),
        col(RESCUED_DATA_COLUMN).alias("rescued_data"),
        "load_time",
        when(is_open, "open").otherwise("resolved").alias("issue_status"),
        "resolved_at",
        when(is_open, impact).alias("impact"),
    )


def rescued_issue_resolution(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Write each rescued row as an issue, resolved by the first clean row for its key in the same or a later load.

    For open issues, ``impact`` describes the effect on silver: the key's row is ``stale`` or ``missing``, or the
    effect is ``unknown`` because the key is null.
    """
    lake = open_lake(spark, lake)
    with temporary_folder(spark, lake.scratch) as scratch:
        classified_dfs = [
            _classify_issues(
                read_table(spark, data_dir, feed.bronze_input), feed, scratch
            )
            for feed in FEEDS
        ]
        return Table(spark, f"{lake.silver}/rescued_issues").replace(
            union_all(classified_dfs)
        )
