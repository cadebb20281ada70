"""Materialized gold tables, each fully recomputed from the two silver tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from paystrata.feeds import DIM, FACT
from paystrata.plans.silver.views import SilverTables
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def aggregate_spend_by_customer(facts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate transaction counts and spend by customer and ``group_cols``.

    Reports use this to pre-aggregate before joining the customer dimension. That leaves only a few rows per
    customer, even for hot keys, so the join needs neither a broadcast nor salting.
    """
    return facts_df.groupBy("customer_id", *group_cols).agg(
        count("*").alias("transactions"),
        count("spend").alias("amounts"),
        F.sum("spend").alias("total_spend"),
    )


@dataclass(frozen=True)
class GoldTable:
    """One measure grouped by ``groups``. ``formula`` aggregates the output of :func:`aggregate_matched_spend`."""

    name: str
    groups: tuple[str, ...]
    measure: str
    formula: str

    def stored_in(self, spark: SparkSession, lake: Lake) -> Table:
        return Table(spark, f"{lake.gold}/{self.name}")

    def refresh(self, matched_df: DataFrame, lake: Lake) -> DataFrame:
        """Aggregate ``matched_df`` and overwrite the table with the result, sorted by the grouping columns."""
        report_df = matched_df.groupBy(*self.groups).agg(
            expr(self.formula).alias(self.measure)
        )
        return self.stored_in(matched_df.sparkSession, lake).replace(
            report_df.orderBy(*self.groups)
        )


TOTAL_SPEND = GoldTable(
    "total_spend_by_occupation_gender",
    ("occupation", "gender"),
    "total_spend",
    "sum(total_spend)",
)
AVERAGE_SPEND = GoldTable(
    "average_spend_by_age_group",
    ("age_group",),
    "average_spend",
    "try_divide(sum(total_spend), sum(amounts))",
)
VERSION_COUNT = GoldTable(
    "customer_distribution_by_city_category",
    ("city", "category"),
    "customer_count",
    "sum(transactions)",
)
DISTINCT_CUSTOMERS = GoldTable(
    "distinct_customers_by_city_category",
    ("city", "category"),
    "customer_count",
    "sum(customers)",
)


def aggregate_matched_spend(
    facts_df: DataFrame, customers_df: DataFrame, *tables: GoldTable
) -> DataFrame:
    """Compute shared subtotals by all grouping columns of ``tables``, for facts with a matching customer."""
    group_cols = sorted({name for table in tables for name in table.groups})
    customer_spend_df = aggregate_spend_by_customer(
        facts_df, *[name for name in group_cols if name in FACT.values]
    )
    return (
        customer_spend_df.join(customers_df, "customer_id")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("customers"),
            *sum_columns("transactions", "amounts", "total_spend"),
        )
    )


def _refresh_gold_table(
    spark: SparkSession, data_dir: str, lake: Lake | str | None, table: GoldTable
) -> DataFrame:
    silver = SilverTables(spark, data_dir, lake)
    return table.refresh(
        aggregate_matched_spend(silver.versions(), silver.customers(), table),
        open_lake(spark, lake),
    )


def total_spend_by_occupation_gender(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Refresh the total spend of all transaction versions by the customer's occupation and gender."""
    return _refresh_gold_table(spark, data_dir, lake, TOTAL_SPEND)


def average_spend_by_age_group(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Refresh the average spend per transaction version by the customer's age group."""
    return _refresh_gold_table(spark, data_dir, lake, AVERAGE_SPEND)


def customer_distribution_by_city_category(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Refresh the number of transaction versions by the customer's city and the spend category."""
    return _refresh_gold_table(spark, data_dir, lake, VERSION_COUNT)


def distinct_customers_by_city_category(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Refresh the exact distinct customer count by city and spend category."""
    return _refresh_gold_table(spark, data_dir, lake, DISTINCT_CUSTOMERS)


def enriched_transactions(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Refresh the denormalized table of current transactions enriched with customer attributes."""
    lake = open_lake(spark, lake)
    enriched_df = SilverTables(spark, data_dir, lake).transactions_with_customers(
        lake.scratch
    )
    table = Table(spark, f"{lake.gold}/enriched_transactions")
    return table.replace(
        enriched_df.select(FACT.key, *FACT.values, "load_time", *DIM.values)
    )
