"""Customer-level reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from paystrata.operators.joins import join_null_safe
from paystrata.operators.quantiles import exact_median, rank_values
from paystrata.plans.gold.tables import aggregate_spend_by_customer
from paystrata.plans.silver.views import SilverTables
from paystrata.storage.files import materialize
from paystrata.storage.lake import Lake, open_lake


def top_customers_by_city(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None, top: int = 10
) -> DataFrame:
    """Rank the top customers by spend in each city and compute their share of the city's spend."""
    silver = SilverTables(spark, data_dir)
    joined_df = aggregate_spend_by_customer(silver.transactions()).join(
        silver.customers(), "customer_id"
    )
    totals_df = joined_df.select(
        "city", "customer_id", "transactions", "total_spend"
    ).fillna({"total_spend": 0})
    customer_spend_df = materialize(totals_df, open_lake(spark, lake).scratch)
    # Spark applies the rank limit before the shuffle, so even a large city shuffles only ``top`` rows per task.
    rank_window = Window.partitionBy("city").orderBy(desc("total_spend"), "customer_id")
    top_customers_df = customer_spend_df.withColumn(
        "spend_rank", row_number().over(rank_window)
    ).filter(col("spend_rank") <= top)
    city_spend_df = customer_spend_df.groupBy("city").agg(
        F.sum("total_spend").alias("city_spend")
    )
    return join_null_safe(top_customers_df, city_spend_df, ["city"]).select(
        "city",
        "spend_rank",
        "customer_id",
        "transactions",
        "total_spend",
        try_divide("total_spend", "city_spend").alias("city_share"),
    )


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's activity, spend and top category, including customers with no transactions."""
    silver = SilverTables(spark, data_dir)
    category_stats_df = (
        silver.transactions()
        .groupBy("customer_id", "category")
        .agg(
            count("*").alias("bought"),
            count("spend").alias("amounts"),
            F.sum("spend").alias("spent"),
            F.max("spend").alias("max_spend"),
            F.max("load_time").alias("last_load"),
        )
    )
    category_sort_key = when(
        col("category").isNotNull(), struct(-col("bought"), "category")
    )
    profiles_df = category_stats_df.groupBy("customer_id").agg(
        F.sum("bought").alias("transactions"),
        count("category").alias("categories"),
        F.sum("spent").alias("total_spend"),
        try_divide(F.sum("spent"), F.sum("amounts")).alias("average_spend"),
        F.max("max_spend").alias("max_spend"),
        F.max("last_load").alias("last_load"),
        F.min(category_sort_key)["category"].alias("top_category"),
    )
    all_customers_df = (
        silver.customers()
        .select("customer_id", "city")
        .join(profiles_df, "customer_id", "left")
    )
    return all_customers_df.fillna(0, ["transactions", "categories", "total_spend"])


def spend_to_income_by_segment(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Summarize customers' spend-to-income ratios by occupation and marital status."""
    silver = SilverTables(spark, data_dir)
    segment_cols = ["occupation", "marital_status"]
    with_income_df = silver.customers().filter(col("avg_income") > 0)
    ratios_df = with_income_df.join(
        aggregate_spend_by_customer(silver.transactions()), "customer_id", "left"
    ).select(
        *segment_cols,
        "avg_income",
        (zeroifnull("total_spend") / col("avg_income")).alias("ratio")
    )
    ratios_df = materialize(ratios_df, open_lake(spark, lake).scratch)
    customer_count = F.sum("rows")
    return (
        rank_values(ratios_df, segment_cols, "ratio", income=F.sum("avg_income"))
        .groupBy(*segment_cols)
        .agg(
            customer_count.alias("customers"),
            (F.sum("income") / customer_count).alias("mean_income"),
            (F.sum(col("ratio") * col("rows")) / customer_count).alias("mean_ratio"),
            exact_median("ratio").alias("median_ratio"),
        )
    )
