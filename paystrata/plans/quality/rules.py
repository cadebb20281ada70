"""Data quality rules, violation metrics and quarantine of rejected rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from paystrata.feeds import (
    CUSTOMER_PREFIX,
    FACT,
    FEEDS,
    MONTHS,
    SPEND_RANGE,
    TRANSACTION_ID_RANGE,
)
from paystrata.functions.text import first_matching_name
from paystrata.operators.expectations import fails_any, rule_counts
from paystrata.operators.frames import union_all
from paystrata.operators.rescue import RESCUED_DATA_COLUMN
from paystrata.plans.silver.views import CUSTOMER_RULE, key_rule, drop_rescued_rows
from paystrata.sources.tables import read_table, stream_table
from paystrata.storage.lake import Lake, open_lake
from paystrata.streaming.sinks import FileSink, UpsertSink

TRANSACTION_RULES = CUSTOMER_RULE | {
    "category_exists": "category IS NOT NULL",
    "payment_type_exists": "payment_type IS NOT NULL",
    "customer_id_form": rf"customer_id RLIKE r'\A{CUSTOMER_PREFIX}[0-9]+\z'",
    "month_known": f"month IN {MONTHS}",
    "spend_in_range": "spend BETWEEN {} AND {}".format(*SPEND_RANGE),
    "transaction_id_in_range": "transaction_id BETWEEN {} AND {}".format(
        *TRANSACTION_ID_RANGE
    ),
}


def rejection_reason() -> Column:
    """Return the reason a bronze transaction is rejected from silver, or null if it is accepted."""
    return first_matching_name(
        {
            "rescued": col(RESCUED_DATA_COLUMN).isNotNull(),
            "no_customer": fails_any(CUSTOMER_RULE),
            "no_key": fails_any(key_rule(FACT)),
        }
    )


def fact_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate non-rescued bronze transactions against the producer's value ranges and count failures per rule."""
    return rule_counts(
        drop_rescued_rows(read_table(spark, data_dir, FACT.bronze_input)),
        TRANSACTION_RULES,
    )


def fact_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Append new bronze transactions rejected from silver to the quarantine table, with the rejection reason."""
    classified = stream_table(spark, data_dir, FACT.bronze_input).select(
        rejection_reason().alias("reason"),
        *FACT.bronze_columns,
        RESCUED_DATA_COLUMN,
        "load_time",
    )
    path = f"{open_lake(spark, lake).silver}/{FACT.table('quarantine')}"
    return FileSink(classified.filter(col("reason").isNotNull()), path).run()


def expectation_metrics(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Maintain daily counts per feed of rows that were rescued, dropped by the customer rule or passed."""
    flags = union_all(
        stream_table(spark, data_dir, feed.bronze_input).select(
            lit(feed.bronze_input).alias("table_name"),
            col("load_time").cast("date").alias("load_date"),
            col(RESCUED_DATA_COLUMN).isNotNull().alias("rescued"),
            fails_any(CUSTOMER_RULE).alias("fails"),
        )
        for feed in FEEDS
    )
    is_rescued = col("rescued")
    fails_rule = col("fails")
    group_cols = ["table_name", "load_date"]
    metrics = flags.groupBy(*group_cols).agg(
        count("*").alias("input_rows"),
        count_if(is_rescued).alias("rescued_rows"),
        count_if(~is_rescued & fails_rule).alias("dropped_rows"),
        count_if(~is_rescued & ~fails_rule).alias("passed_rows"),
        try_divide(count_if(~is_rescued & fails_rule), count_if(~is_rescued)).alias(
            "drop_rate"
        ),
    )
    return UpsertSink(
        metrics, f"{open_lake(spark, lake).log}/expectation_metrics", group_cols
    ).run()
