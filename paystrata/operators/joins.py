"""Null-safe equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns, treating nulls as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Uses a join because a window would move each whole group to one task."""
    aggregated = rows.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_null_safe(rows, aggregated, keys)
