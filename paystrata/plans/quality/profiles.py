"""Bronze data profiling, used as a basis for data quality rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paystrata.feeds import FEEDS
from paystrata.operators.clipping import clip_outliers
from paystrata.operators.frames import union_all
from paystrata.operators.profiling import profile_columns
from paystrata.plans.silver.views import SilverTables
from paystrata.sources.tables import read_table
from paystrata.storage.lake import Lake, open_lake


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column of both bronze tables: nulls, cardinality, range and mode."""
    return union_all(
        profile_columns(
            read_table(spark, data_dir, feed.bronze_input).select(feed.bronze_columns)
        ).select(lit(feed.bronze_input).alias("table_name"), "*")
        for feed in FEEDS
    )


def spend_bounds_by_category(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Compute each category's expected spend range by iteratively removing three-sigma outliers until none remain."""
    transactions = SilverTables(spark, data_dir).transactions()
    bounds = clip_outliers(
        transactions, "category", "spend", open_lake(spark, lake).scratch
    )
    return bounds.withColumnsRenamed(
        {name: f"{name}_spend" for name in ("low", "high", "mean", "stddev")}
    )
