"""Find the most frequent values (heavy hitters) in a column."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

COUNTERS_PER_FREQUENT_VALUE = 32


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values that make up at least ``min_support`` of the non-null rows, with ``rows`` and ``total_rows``.

    The first pass counts rows per hash bucket; the number of buckets depends only on ``min_support``. A frequent
    value always falls in a frequent bucket, so the second pass counts only the values in those buckets, at most
    1/32 of all buckets. There are no false negatives and the counts are exact.
    """
    non_null = df.select(column).dropna()
    bucket = pmod(
        xxhash64(column), lit(math.ceil(COUNTERS_PER_FREQUENT_VALUE / min_support))
    )
    with_total = (
        non_null.groupBy(bucket.alias("bucket"))
        .count()
        .rollup("bucket")
        .agg(F.sum("count").alias("count"))
    )
    bucket_counts = dict(
        with_total.orderBy(desc("count")).take(math.ceil(1 / min_support) + 1)
    )
    total = bucket_counts.pop(None, 0)
    min_count = math.ceil(Fraction(str(min_support)) * total)
    return (
        non_null.filter(
            bucket.isin(
                [
                    bucket_id
                    for bucket_id, count in bucket_counts.items()
                    if count >= min_count
                ]
            )
        )
        .groupBy(column)
        .agg(F.count("*").alias("rows"), lit(total).cast("bigint").alias("total_rows"))
        .filter(col("rows") >= min_count)
    )
