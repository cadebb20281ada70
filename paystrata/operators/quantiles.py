"""Exact quantiles per group. Unlike Spark's ``percentile``, these never hold an entire group in one buffer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from paystrata.functions.times import floor_div
from paystrata.operators.timeline import Timeline, sum_before, sum_overall


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, **aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` to one row per group and value, with the range of ranks that the value covers.

    Each result row has the keys, the value, the source row count as ``rows`` and the given aggregates.
    Group the result by the keys to apply :func:`exact_median` or :func:`exact_percentile`. Null values
    are not ranked.
    """
    value_count = col("_places")
    return (
        Timeline.of(df, keys, [value_col])
        .merge_ties(rows=count("*"), _places=count(value_col), **aggregates)
        .with_looks(
            _places_before=sum_before(value_count), _all_places=sum_overall(value_count)
        )
    )


def _value_at_rank(value_col: str, rank: Column) -> Column:
    preceding_count = zeroifnull("_places_before")
    return F.max(
        when(
            (preceding_count < rank) & (rank <= preceding_count + col("_places")),
            col(value_col),
        )
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the group at or below it (nearest rank)."""
    return _value_at_rank(value_col, floor_div(col("_all_places") * percent + 99, 100))


def exact_median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values if the count is even."""
    return (
        exact_percentile(value_col, 50)
        + _value_at_rank(value_col, floor_div(col("_all_places"), 2) + 1)
    ) / 2
