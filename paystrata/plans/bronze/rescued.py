"""Log, summarize and repair rescued values that did not match the bronze schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from paystrata.feeds import FACT, FEEDS
from paystrata.functions.text import parse_as
from paystrata.operators.frames import union_all
from paystrata.operators.json_objects import explode_members
from paystrata.operators.rescue import FILE_PATH_COLUMN, RESCUED_DATA_COLUMN
from paystrata.sources.tables import read_table, stream_table
from paystrata.storage.files import materialize
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table
from paystrata.streaming.sinks import FileSink

# Formatting that can be stripped without changing an amount: separators, a currency sign and zero cents.
AMOUNT_FORMATTING_PATTERN = "[, ¤]"
ZERO_CENTS_PATTERN = r"\.0+\z"


def rescued_rows(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rescued data from several bronze tables, labelling each row with its table name."""
    return union_all(
        bronze_df.filter(col(RESCUED_DATA_COLUMN).isNotNull()).select(
            lit(name).alias("table_name"),
            col(RESCUED_DATA_COLUMN).alias("rescued_data"),
            "load_time",
        )
        for name, bronze_df in bronze_tables.items()
    )


def rescued_log_sink(bronze_streams: Mapping[str, DataFrame], lake: Lake) -> FileSink:
    """Return a sink that logs an open issue for every rescued row."""
    issues_df = rescued_rows(bronze_streams).withColumn("issue_status", lit("open"))
    return FileSink(issues_df, f"{lake.silver}/rescued_data_log")


def rescued_data_log(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Append new rescued rows from both bronze tables to a single log of open issues."""
    streams = {
        feed.table("bronze"): stream_table(spark, data_dir, feed.bronze_input)
        for feed in FEEDS
    }
    return rescued_log_sink(streams, open_lake(spark, lake)).run()


def rescued_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rescued data per column: value and file counts, load time range and most frequent value."""
    rescued_df = rescued_rows(
        {
            feed.bronze_input: read_table(spark, data_dir, feed.bronze_input)
            for feed in FEEDS
        }
    )
    group_cols = ["table_name", "column_name"]
    members_df = (
        explode_members(rescued_df, col("rescued_data"))
        .filter((col("name") != FILE_PATH_COLUMN) & col("text").isNotNull())
        .withColumns(
            {"column_name": col("name"), "file": col("members")[FILE_PATH_COLUMN]}
        )
    )
    grouping_sets = members_df.groupingSets(
        [[*group_cols, "text"], [*group_cols, "file"]], *group_cols, "text", "file"
    )
    counts_df = grouping_sets.agg(
        count("*").alias("rows"),
        F.min("load_time").alias("first_load"),
        F.max("load_time").alias("last_load"),
    )
    is_value_group = col("text").isNotNull()
    return counts_df.groupBy(*group_cols).agg(
        F.sum(when(is_value_group, col("rows"))).alias("rescued_values"),
        count("text").alias("distinct_values"),
        count("file").alias("files"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
        F.min(when(is_value_group, struct(-col("rows"), "text")))["text"].alias(
            "top_value"
        ),
    )


def replay_table(spark: SparkSession, lake: Lake) -> Table:
    """Return the table of repaired transactions, which use the bronze schema and can be staged like other rows."""
    return Table(spark, f"{lake.bronze}/{FACT.table('replay')}")


def rescued_spend_repair(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Repair transactions whose only error is a formatted amount such as ``1,250.00``, and write them for replay.

    All candidates are returned. Amounts that have non-zero cents or overflow the column type are left unrepaired.
    """
    rescued_df = read_table(spark, data_dir, FACT.bronze_input).filter(
        col(RESCUED_DATA_COLUMN).isNotNull()
    )
    other_rescued_cols = array_except(
        map_keys("members"), lit(["spend", FILE_PATH_COLUMN])
    )
    is_string = (
        schema_of_variant(
            try_variant_get(try_parse_json(RESCUED_DATA_COLUMN), "$.spend", "variant")
        )
        == "STRING"
    )
    normalized_amount = regexp_replace(
        regexp_replace("text", AMOUNT_FORMATTING_PATTERN, ""), ZERO_CENTS_PATTERN, ""
    )
    parsed_df = (
        explode_members(rescued_df, col(RESCUED_DATA_COLUMN))
        .filter((col("name") == "spend") & (size(other_rescued_cols) == 0) & is_string)
        .withColumns(
            {"raw_spend": col("text"), "spend": parse_as(normalized_amount, "int")}
        )
        .select(
            FACT.key,
            "customer_id",
            "month",
            "category",
            "payment_type",
            "load_time",
            "raw_spend",
            "spend",
        )
    )
    lake = open_lake(spark, lake)
    candidates_df = materialize(parsed_df, lake.scratch).withColumn(
        "repaired", col("spend").isNotNull()
    )
    null_rescued_data = lit(None).cast("string").alias(RESCUED_DATA_COLUMN)
    replay_table(spark, lake).replace(
        candidates_df.filter("repaired").select(
            *FACT.bronze_columns, null_rescued_data, "load_time"
        )
    )
    return candidates_df
