"""Schema evolution for bronze tables when new columns appear in the landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from paystrata.feeds import FEEDS
from paystrata.functions.text import named
from paystrata.operators.frames import union_all
from paystrata.operators.rescue import RESCUED_DATA_COLUMN
from paystrata.plans.bronze.ingest import METADATA_COLUMNS, LANDING_TIME, Bronze
from paystrata.sources.landing import Deliveries
from paystrata.storage.lake import Lake, open_lake
from paystrata.streaming.sinks import process_available_input


def _describe_columns(bronze: Bronze) -> DataFrame:
    """Return one row per data column of the bronze table, with its type and completeness statistics."""
    added_columns = bronze.added_columns()
    bronze_df = bronze.read()
    column_stats = [
        struct(
            lit(bronze.feed.name).alias("feed"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            lit(name in added_columns).alias("added"),
            F.min(when(named(name).isNotNull(), col("load_time"))).alias(
                "first_filled_at"
            ),
            count(named(name)).alias("filled_rows"),
            count("*").alias("table_rows"),
        )
        for name, data_type in bronze_df.dtypes
        if name == RESCUED_DATA_COLUMN or name not in METADATA_COLUMNS
    ]
    return bronze_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def bronze_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Ingest both feeds into bronze with schema evolution enabled and report each column's completeness.

    The landing-to-gold pipeline reads these same tables, so it can resume from here in the same lake.
    """
    lake = open_lake(spark, lake)
    sinks = [
        Bronze(
            Deliveries.of_feed(spark, data_dir, feed),
            feed,
            lake,
            LANDING_TIME,
            infer_types,
            add_columns=True,
        )
        for feed in FEEDS
    ]
    process_available_input(*sinks)
    return union_all(map(_describe_columns, sinks))
