"""Distributed prefix sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from paystrata.llm.columns import unique_column_name


def _exclusive_prefix_sum(
    value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    key: str,
    order_by: Sequence[Column | str],
    bucket: Column,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over preceding rows with the same ``key``, which must not be null.

    ``bucket`` must be non-decreasing along ``order_by``. Each bucket is summed independently and offset by the
    totals of the preceding buckets, so bucketing affects how the work is distributed but not the result.
    ``df`` is read twice.
    """
    bucket_col = unique_column_name(df, "slice")
    offset_col = unique_column_name(df, "carried")
    bucketed = df.withColumn(bucket_col, bucket)
    bucket_totals = bucketed.groupBy(key, bucket_col).agg(
        F.sum(value).alias(offset_col)
    )
    offsets = bucket_totals.withColumn(
        offset_col, _exclusive_prefix_sum(col(offset_col), [key], [bucket_col])
    )
    prefix_sum = col(offset_col) + _exclusive_prefix_sum(
        value, [key, bucket_col], order_by
    )
    return (
        bucketed.join(offsets, [key, bucket_col])
        .withColumn(output_col, prefix_sum)
        .drop(bucket_col, offset_col)
    )
