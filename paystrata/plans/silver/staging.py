"""Load the silver staging tables from bronze, dropping and counting rows that violate a rule."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.feeds import DIM, FACT, Feed
from paystrata.operators.expectations import expect_or_drop
from paystrata.plans.silver.views import CUSTOMER_RULE, prepare_staging_input
from paystrata.sources.tables import stream_table
from paystrata.storage.lake import Lake, open_lake
from paystrata.streaming.sinks import RuleSink


def rule_counts_path(lake: Lake, table: str) -> str:
    """Return the path of the per-rule pass and fail counts for ``table``."""
    return f"{lake.log}/rule_counts/{table}"


def stage(
    bronze: DataFrame, feed: Feed, lake: Lake, keep_rescued: bool = False
) -> RuleSink:
    """Build the sink that writes a feed's staging table and rule counts.

    Rescued rows are filtered out before validation, so they do not count as violations. With
    ``keep_rescued``, they are included instead, with nulls for values that did not match the schema.
    """
    df = prepare_staging_input(bronze, feed, keep_rescued)
    table = feed.table("staging")
    counts_path = rule_counts_path(lake, table)
    options = {"keep_rescued": keep_rescued}
    return RuleSink(
        df,
        f"{lake.silver}/{table}",
        CUSTOMER_RULE,
        expect_or_drop,
        counts_path,
        options,
    )


def _run_staging(
    spark: SparkSession, data_dir: str, feed: Feed, lake: Lake, keep_rescued: bool
) -> DataFrame:
    return stage(
        stream_table(spark, data_dir, feed.bronze_input), feed, lake, keep_rescued
    ).run()


def fact_silver_staging(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    keep_rescued: bool = False,
) -> DataFrame:
    """Append new, valid bronze transactions with a non-null customer ID to the staging table."""
    return _run_staging(spark, data_dir, FACT, open_lake(spark, lake), keep_rescued)


def dim_silver_staging(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    keep_rescued: bool = False,
) -> DataFrame:
    """Append new, valid bronze customer rows with a non-null ID to the staging table."""
    return _run_staging(spark, data_dir, DIM, open_lake(spark, lake), keep_rescued)
