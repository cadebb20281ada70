"""Approximate reports with fixed-size aggregation state, regardless of row or customer count."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from paystrata.feeds import FACT
from paystrata.operators.frequent import find_frequent_values
from paystrata.plans.silver.views import SilverTables, get_staged_rows
from paystrata.sources.tables import read_table
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000
PERIOD_DAYS = (1, 7, 30)


def customer_sketch() -> Column:
    """Aggregate distinct ``customer_id`` values into a mergeable HyperLogLog sketch."""
    # Hash first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 spend per category and payment type, with a rank error of 0.01%."""
    with_spend_df = (
        SilverTables(spark, data_dir).transactions().filter(col("spend").isNotNull())
    )
    quantiles = percentile_approx("spend", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return with_spend_df.groupBy("category", "payment_type").agg(
        count("*").alias("transactions"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def approx_hot_customers(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find customers with at least ``share`` of the bronze rows, to detect runaway producers and data skew."""
    hot_keys_df = find_frequent_values(
        read_table(spark, data_dir, FACT.bronze_input), "customer_id", share
    )
    return hot_keys_df.withColumnRenamed("rows", "approx_rows")


def daily_customer_sketches(spark: SparkSession, lake: Lake) -> Table:
    return Table(spark, f"{lake.gold}/daily_customer_sketches")


def estimate_active_customers(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct customers per category over an inclusive date range from the stored daily sketches."""
    in_range_df = sketches_df.filter(col("load_date").between(start_date, end_date))
    return in_range_df.groupBy("category").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers")
    )


def approx_rolling_active_customers(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Store a customer sketch per day and category, and estimate rolling 1-, 7- and 30-day active customers."""
    staged_df = get_staged_rows(read_table(spark, data_dir, FACT.bronze_input), FACT)
    daily_groups = staged_df.groupBy(
        col("load_time").cast("date").alias("load_date"), "category"
    )
    table = daily_customer_sketches(spark, open_lake(spark, lake))
    sketches_df = table.replace(daily_groups.agg(customer_sketch().alias("sketch")))
    age_days = col("age")
    estimates = {
        f"customers_{days}d": hll_sketch_estimate(
            hll_union_agg(when(age_days < days, col("sketch")))
        )
        for days in PERIOD_DAYS
    }
    return (
        sketches_df.withColumn(
            "age", explode(sequence(lit(0), lit(max(PERIOD_DAYS) - 1)))
        )
        .groupBy(date_add("load_date", age_days).alias("load_date"), "category")
        .agg(
            F.min(age_days).alias("youngest"),
            *[estimate.alias(name) for name, estimate in estimates.items()],
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )
