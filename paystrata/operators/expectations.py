"""Named data quality rules. Each rule is a SQL condition, and a row fails if it evaluates to false or null."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

Rules = Mapping[str, str]


def fails(condition: str) -> Column:
    return ~coalesce(expr(condition), lit(False))


def _combine_rules(rules: Rules) -> str:
    return " AND ".join(f"({condition})" for condition in rules.values())


def expect_or_drop(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return rows.filter(_combine_rules(rules))


def fails_any(rules: Rules) -> Column:
    """Return a predicate that matches exactly the rows dropped by :func:`expect_or_drop`."""
    return fails(_combine_rules(rules))


def violations(rows: DataFrame, rules: Rules) -> DataFrame:
    return rows.filter(fails_any(rules))


def rule_counts(rows: DataFrame, rules: Rules) -> DataFrame:
    """For each rule, count the rows checked, the rows failing it and the rows failing only that rule, in one pass."""
    failure_flags = rows.select(
        *[fails(condition).alias(name) for name, condition in rules.items()]
    )
    failure_count = sum(col(name).cast("int") for name in rules)
    rule_metrics = [
        struct(
            lit(name).alias("rule_name"),
            count("*").alias("checked_rows"),
            count_if(name).alias("failed_rows"),
            count_if(col(name) & (failure_count == 1)).alias("sole_failures"),
        )
        for name in rules
    ]
    return failure_flags.agg(array(*rule_metrics).alias("rules")).select(
        inline("rules")
    )
