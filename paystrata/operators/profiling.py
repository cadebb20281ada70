"""Exact profiling statistics for string and integer columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from paystrata.functions.text import named
from paystrata.operators.frames import union_all


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, null and distinct counts, min, max and mode, using a single scan.

    Numbers are compared numerically and reported as strings. Ties for the mode resolve to the smallest value.
    """
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            (lit(None) if data_type == "string" else named(name))
            .cast("bigint")
            .alias("number"),
            (named(name) if data_type == "string" else lit(None))
            .cast("string")
            .alias("text"),
        )
        for name, data_type in df.dtypes
    ]
    counts_df = (
        df.select(inline(array(*column_structs)))
        .groupBy("column_name", "number", "text")
        .count()
    )
    # Add a zero null count per column so that every column is reported even if the table is empty.
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    counts_df = union_all([counts_df, column_names_df.withColumn("count", lit(0))])
    is_not_null = col("number").isNotNull() | col("text").isNotNull()

    def to_string(value: Column) -> Column:
        return coalesce(value["number"].cast("string"), value["text"])

    value = when(is_not_null, struct("number", "text"))
    return counts_df.groupBy("column_name").agg(
        F.sum("count").alias("total_rows"),
        F.sum(when(is_not_null, 0).otherwise(col("count"))).alias("null_rows"),
        count(value).alias("distinct_values"),
        to_string(F.min(value)).alias("min_value"),
        to_string(F.max(value)).alias("max_value"),
        to_string(
            F.min(when(is_not_null, struct(-col("count"), "number", "text")))
        ).alias("top_value"),
        F.max(when(is_not_null, col("count")).otherwise(0)).alias("top_rows"),
    )
