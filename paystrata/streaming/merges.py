"""Streaming merges into keyed tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from paystrata.operators.changes import (
    ChangeSpec,
    merge_history,
    merge_newest,
    get_rows_to_upsert,
    versions,
)
from paystrata.streaming.sinks import MergeSink, RuleSink


def _union_with_stored(stored_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
    return batch_df if stored_df is None else batch_df.unionByName(stored_df)


def apply_changes(
    changes_df: DataFrame,
    path: str,
    spec: ChangeSpec,
    scd_type: int,
    quarantine: RuleSink | None = None,
) -> MergeSink:
    """Return a sink that maintains the latest row (SCD type 1) or full history (SCD type 2) per key at ``path``.

    No watermark is used: changes are ordered by ``spec.sequence`` regardless of how late they arrive.
    """
    if scd_type not in (1, 2):
        raise ValueError(f"scd_type must be 1 or 2, not {scd_type!r}")
    keys = list(spec.keys)
    merge, row_keys = (
        (merge_newest, keys)
        if scd_type == 1
        else (merge_history, [*keys, "valid_from"])
    )
    return MergeSink(
        changes_df,
        path,
        row_keys,
        lambda stored_df, batch_df: get_rows_to_upsert(
            merge(stored_df, batch_df, spec)
        ),
        match_on=keys,
        quarantine=quarantine,
    )


def keep_versions(changes_df: DataFrame, path: str, spec: ChangeSpec) -> MergeSink:
    """Keep one row per key and sequence value. With no validity intervals, adjacent versions never need updating."""
    keys = [*spec.keys, spec.sequence]
    return MergeSink(
        changes_df,
        path,
        keys,
        lambda stored_df, batch_df: versions(
            _union_with_stored(stored_df, batch_df), spec
        ),
    )


def upsert_versions(
    rows: DataFrame,
    path: str,
    keys: list[str],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    **aggregates: Column,
) -> MergeSink:
    """Return a sink that maintains running aggregates per key in the table at ``path``.

    Each aggregate reads the column of the same name and must be able to re-aggregate its own output, as
    ``min``, ``max`` and ``sum`` can.
    """

    def merge(stored_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        return (
            _union_with_stored(stored_df, batch_df)
            .groupBy(*keys)
            .agg(*[agg_expr.alias(name) for name, agg_expr in aggregates.items()])
        )

    return MergeSink(rows, path, keys, merge, prepare=prepare)
