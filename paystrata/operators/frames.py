"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc_nulls_last, explode, inline, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    row_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.range(0).select(inline(array(lit(None).cast(row_type))))


def evaluate_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column behind an optimizer barrier so that downstream steps do not recompute it."""
    return rows.withColumn(name, expr).withColumn(name, explode(array(name)))


def keep_max_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the greatest tuple of ``order_by`` columns for each key, comparing left to right with nulls lowest.

    Spark keeps only each task's top row per key before the shuffle, so a hot key shuffles one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    )
    return (
        rows.select(*keys, *order_by, row_number.alias("_place"))
        .filter(col("_place") == 1)
        .drop("_place")
    )


def run_concurrently(action: Callable, items: Iterable, max_workers: int = 8) -> list:
    """Apply ``action`` to each item in a thread pool so that small Spark jobs can run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(action, items))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
