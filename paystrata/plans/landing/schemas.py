"""Schema inference for landing feeds, with types pinned so that later files cannot change them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from paystrata.functions.csv_text import fields_of, mask_newlines
from paystrata.functions.text import DECIMAL_PATTERN
from paystrata.sources.landed import union_all_feeds
from paystrata.storage import files
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table

# Narrowest to widest: each type accepts all values of the preceding types.
TYPE_WIDENING_ORDER = ["int", "bigint", "double", "string"]
MAX_MISMATCH_RATIO = 0.05


def _type_rank(text: Column) -> Column:
    """Return the index in ``TYPE_WIDENING_ORDER`` of the narrowest compatible type, or null for an empty field."""
    rank = (
        when(~text.rlike(DECIMAL_PATTERN), TYPE_WIDENING_ORDER.index("string"))
        .when(text.contains("."), TYPE_WIDENING_ORDER.index("double"))
        .when(
            text.try_cast("bigint").between(-(2**31), 2**31 - 1),
            TYPE_WIDENING_ORDER.index("int"),
        )
        .when(text.try_cast("bigint").isNotNull(), TYPE_WIDENING_ORDER.index("bigint"))
        .otherwise(TYPE_WIDENING_ORDER.index("double"))
    )
    return when(text != "", rank)


def _widest_type() -> Column:
    return coalesce(get(lit(TYPE_WIDENING_ORDER), F.max("type_rank")), lit("string"))


def infer_daily_column_types(blocks_df: DataFrame) -> DataFrame:
    """Return the non-empty value count and widest type rank per feed, landing date and column."""
    fields_df = (
        blocks_df.withColumn("names", fields_of(col("header")))
        .withColumn("line", explode_outer("lines"))
        .withColumn("fields", fields_of(mask_newlines(col("line"))))
        .select(
            "feed",
            "landed_at",
            "fields",
            posexplode("names").alias("place", "column_name"),
        )
        .withColumn("type_rank", _type_rank(get("fields", col("place"))))
    )
    return fields_df.groupBy(
        "feed", col("landed_at").cast("date").alias("landed_date"), "column_name"
    ).agg(
        count("type_rank").alias("filled_values"), F.max("type_rank").alias("type_rank")
    )


def landing_schema_inference(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Pin each feed's types from its first day of files, and report schema drift per column.

    A single malformed amount widens the whole column to string, so types are inferred once and then pinned.
    """
    lake = open_lake(spark, lake)
    blocks_df = union_all_feeds(
        spark, data_dir, lake.scratch, lambda source: source.blocks(spread=True)
    )
    daily_types_df = files.materialize(
        infer_daily_column_types(blocks_df), lake.scratch
    )
    landing_times_df = union_all_feeds(
        spark, data_dir, lake.scratch, lambda source: source.listing.select("landed_at")
    )
    first_dates_df = landing_times_df.groupBy("feed").agg(
        F.min("landed_at").cast("date").alias("landed_date")
    )
    schema_table = Table(
        spark, f"{lake.metadata}/inferred_schemas", ["feed", "column_name"]
    )
    if schema_table.version() > 0:
        first_dates_df = first_dates_df.join(schema_table.read(), "feed", "left_anti")
    first_day_groups = daily_types_df.join(
        first_dates_df, ["feed", "landed_date"]
    ).groupBy(schema_table.keys)
    schema_table.upsert(first_day_groups.agg(_widest_type().alias("pinned_type")))
    overall_types_df = daily_types_df.groupBy(schema_table.keys).agg(
        F.sum("filled_values").alias("filled_values"),
        _widest_type().alias("overall_type"),
    )
    return overall_types_df.join(schema_table.read(), schema_table.keys, "left").select(
        *schema_table.keys,
        "filled_values",
        "pinned_type",
        "overall_type",
        (~col("pinned_type").eqNullSafe(col("overall_type"))).alias("drifted"),
    )


def infer_column_types(
    records_df: DataFrame,
    columns: Sequence[str],
    max_mismatch_ratio: float = MAX_MISMATCH_RATIO,
) -> dict[str, str]:
    """Infer the narrowest type for each of ``columns`` that fits all but ``max_mismatch_ratio`` of its values.

    ``records_df`` must have ``names`` and ``fields`` columns. Columns with no values are omitted. Ingestion
    rescues mismatched values, so a single malformed amount need not widen a column to string.
    """
    fields_df = records_df.select(
        "fields", posexplode("names").alias("place", "name")
    ).filter(col("name").isin(columns))
    type_ranks_df = fields_df.select(
        "name", _type_rank(get("fields", col("place"))).alias("type_rank")
    ).dropna()
    rank_percentile = expr(
        f"percentile_disc({1 - max_mismatch_ratio}) WITHIN GROUP (ORDER BY type_rank)"
    )
    return {
        name: TYPE_WIDENING_ORDER[int(rank)]
        for name, rank in type_ranks_df.groupBy("name").agg(rank_percentile).collect()
    }
