"""Reports on spend by product and customer attributes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    lag,
    lit,
    posexplode,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from paystrata.feeds import DIM, FACT, MONTHS
from paystrata.functions.text import ascii_lower
from paystrata.operators.changes import versions
from paystrata.operators.frames import union_all
from paystrata.operators.joins import with_group_totals
from paystrata.operators.timeline import Timeline, max_before, max_overall
from paystrata.plans.gold.tables import aggregate_spend_by_customer, sum_columns
from paystrata.plans.silver.views import SilverTables, change_spec


def gold_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of gold's total spend comes from superseded versions, by occupation and gender."""
    silver = SilverTables(spark, data_dir)
    is_current = col("valid_to").isNull()
    measures = {
        "all_versions": count("*"),
        "current_versions": count_if(is_current),
        "all_spend": zeroifnull(F.sum("spend")),
        "current_spend": zeroifnull(F.sum(when(is_current, col("spend")))),
    }
    return (
        silver.history()
        .groupBy("customer_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(silver.customers(), "customer_id")
        .groupBy("occupation", "gender")
        .agg(*sum_columns(*measures))
        .withColumn("overstated_spend", col("all_spend") - col("current_spend"))
    )


def spend_by_city_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute spend to the customer's city as of load time, and count transactions by customers who later moved.

    The as-of join unions transactions and customer versions into one timeline per customer and matches each
    transaction to the latest preceding version. Unlike a range join, this avoids a per-customer cross product.
    """
    silver = SilverTables(spark, data_dir)
    customer_versions_df = versions(silver.dim_changes, change_spec(DIM)).select(
        "customer_id", "load_time", struct("load_time", "city").alias("state")
    )
    # A customer version has a null transaction ID, so it sorts before transactions with the same load time.
    timeline = Timeline.of(
        union_all([silver.transactions(), customer_versions_df]),
        ["customer_id"],
        ["load_time", FACT.key],
        probe=union_all([silver.fact_changes, silver.dim_changes]),
    )
    as_of_df = timeline.with_looks(
        then=max_before(col("state")), now=max_overall(col("state"))
    )
    matched_df = as_of_df.filter(col("state").isNull() & col("then").isNotNull())
    return matched_df.groupBy(col("then.city").alias("city"), "category").agg(
        count("*").alias("transactions"),
        F.sum("spend").alias("total_spend"),
        count_if(~col("then.city").eqNullSafe(col("now.city"))).alias(
            "moved_transactions"
        ),
    )


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of spend and exact customer counts over city, age group, category and payment type.

    ``rolled_up`` is a bitmask with one bit per column, set when that column is rolled up. Each customer has one
    city and one age group, so customer counts are additive across those two. Only category and payment type
    need a per-customer rollup, which avoids expanding each transaction into sixteen rows.
    """
    silver = SilverTables(spark, data_dir)
    product_cols = ["category", "payment_type"]
    product_grouping_sets = [
        ["customer_id", *cols]
        for cols in (product_cols, ["category"], ["payment_type"], [])
    ]
    customer_spend_df = (
        aggregate_spend_by_customer(silver.transactions(), *product_cols)
        .groupingSets(product_grouping_sets, "customer_id", *product_cols)
        .agg(
            F.grouping_id().alias("product_bits"),
            *sum_columns("transactions", "total_spend"),
        )
    )
    fixed_cols = ["product_bits", *product_cols]
    customer_cols = ["city", "age_group"]
    measures = ["transactions", "customers", "total_spend"]
    cube_df = (
        customer_spend_df.join(silver.customers(), "customer_id")
        .withColumn("customers", lit(1))
        .groupBy(*fixed_cols, *customer_cols)
        .agg(*sum_columns(*measures))
        .groupingSets(
            [
                [*fixed_cols, *cols]
                for cols in (customer_cols, ["city"], ["age_group"], [])
            ],
            *fixed_cols,
            *customer_cols,
        )
        .agg(F.grouping_id().alias("people_bits"), *sum_columns(*measures))
    )
    grouping_id = (4 * col("people_bits") + col("product_bits")).cast("int")
    return cube_df.select(
        grouping_id.alias("rolled_up"), *customer_cols, *product_cols, *measures
    )


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's spend for all twelve months, with its change, running total and share of the month."""
    monthly_groups = (
        SilverTables(spark, data_dir)
        .transactions()
        .groupBy("category", "transaction_month")
    )
    month_name = ascii_lower(trim("transaction_month"))
    month_number = array_position(lit([month.lower() for month in MONTHS]), month_name)
    valid_months_df = (
        monthly_groups.agg(*sum_columns("spend"))
        .withColumn("number", month_number)
        .filter(col("number") > 0)
    )
    monthly_totals = [
        F.sum(when(col("number") == month, col("spend")))
        for month in range(1, len(MONTHS) + 1)
    ]
    monthly_df = (
        valid_months_df.groupBy("category")
        .agg(array(*monthly_totals).alias("totals"))
        .select("category", posexplode("totals").alias("place", "total"))
        .select(
            "category",
            (col("place") + 1).alias("month_number"),
            zeroifnull("total").alias("total_spend"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("month_number")
    return with_group_totals(
        monthly_df, ["month_number"], month_spend=F.sum("total_spend")
    ).select(
        *monthly_df.columns,
        (col("total_spend") - lag("total_spend").over(category_window)).alias(
            "spend_change"
        ),
        F.sum("total_spend").over(category_window).alias("running_spend"),
        try_divide("total_spend", "month_spend").alias("month_share"),
    )


def payment_mix_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment type's share of transactions and spend within each age group."""
    silver = SilverTables(spark, data_dir)
    payment_mix_df = (
        aggregate_spend_by_customer(silver.transactions(), "payment_type")
        .join(silver.customers(), "customer_id")
        .groupBy("age_group", "payment_type")
        .agg(*sum_columns("transactions", "total_spend"))
        .fillna({"total_spend": 0})
    )
    totals = {
        "all_transactions": F.sum("transactions"),
        "all_spend": F.sum("total_spend"),
    }
    return with_group_totals(payment_mix_df, ["age_group"], **totals).select(
        *payment_mix_df.columns,
        try_divide("transactions", "all_transactions").alias("transaction_share"),
        try_divide("total_spend", "all_spend").alias("spend_share"),
    )
