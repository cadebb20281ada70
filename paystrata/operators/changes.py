"""Slowly changing dimensions (SCD): the latest row per key (type 1) or its full version history (type 2).

Changes are ordered by a sequence column, never by arrival. Ties on key and sequence are broken by
taking the greatest tuple of values. Results are therefore independent of batching, arrival order
and duplicate rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from paystrata.operators.frames import keep_max_per_key, union_all
from paystrata.operators.timeline import Timeline, lead_monotonic


@dataclass(frozen=True)
class ChangeSpec:
    """The key, sequence and value columns of a change feed."""

    keys: Sequence[str]
    sequence: str
    values: Sequence[str]


def newest_rows(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the latest change for each key. All values come from that row, including nulls."""
    return keep_max_per_key(changes, spec.keys, [spec.sequence, *spec.values])


def versions(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Deduplicate changes to one row per key and sequence value."""
    return keep_max_per_key(changes, [*spec.keys, spec.sequence], spec.values)


def version_timeline(changes: DataFrame, spec: ChangeSpec) -> Timeline:
    """Build a timeline of each key's deduplicated versions for use with window functions."""
    changes = changes.select(*spec.keys, spec.sequence, *spec.values)
    return Timeline.of(changes, spec.keys, [spec.sequence]).transform(
        lambda df: versions(df, spec)
    )


def full_history(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return every version, with its sequence value as ``valid_from`` and the next one, if any, as ``valid_to``."""
    df = changes.select(
        *spec.keys, *spec.values, col(spec.sequence).alias("valid_from")
    )
    timeline = Timeline.of(df, spec.keys, ["valid_from"]).break_ties(spec.values)
    with_next = timeline.with_looks(
        valid_to=lead_monotonic(col("valid_from")), _followed=lead_monotonic(lit(True))
    )
    is_last_in_tie = col("_followed").isNull() | ~col("valid_to").eqNullSafe(
        col("valid_from")
    )
    return with_next.filter(is_last_in_tie).select(
        *df.columns, "valid_to", isnull("valid_to").alias("is_current")
    )


def pair_latest_with_stored(
    stored: DataFrame | None, changes: DataFrame, spec: ChangeSpec
) -> DataFrame:
    """Return each key's latest change (``new``) and stored row (``old``) as structs that compare by sequence first."""
    row = struct(spec.sequence, *spec.values)
    stored = changes.limit(0) if stored is None else stored
    combined = union_all(
        [
            changes.select(*spec.keys, row.alias("new")),
            stored.select(*spec.keys, row.alias("old")),
        ]
    )
    return combined.groupBy(*spec.keys).agg(
        F.max("new").alias("new"), F.max("old").alias("old")
    )


def merge_newest(
    stored: DataFrame | None, changes: DataFrame, spec: ChangeSpec
) -> DataFrame:
    """Merge changes with the stored SCD type 1 rows for their keys.

    Returns the latest row for each key and an ``action``: ``inserted``, ``updated``, or ``stale`` if
    the stored row is unchanged.
    """
    new, old = col("new"), col("old")
    action = (
        when(old.isNull(), "inserted").when(new > old, "updated").otherwise("stale")
    )
    merged = pair_latest_with_stored(stored, changes, spec).withColumns(
        {"row": greatest(new, old), "action": action}
    )
    return merged.select(
        *spec.keys, *[f"row.{name}" for name in (*spec.values, spec.sequence)], "action"
    )


def merge_history(
    stored: DataFrame | None, changes: DataFrame, spec: ChangeSpec
) -> DataFrame:
    """Merge changes into the stored SCD type 2 history for their keys and return the new or modified versions.

    ``action`` is ``inserted`` for a new version, ``replaced`` if a change won the tie-break against the stored
    values, and ``closed`` if only ``valid_to`` changed (from ``old_valid_to``). Every change must have a non-null
    sequence value. Versions that ended before the earliest change are unaffected, so the scan skips them.
    """
    if stored is None:
        typed_null = lit(None).cast(changes.schema[spec.sequence].dataType)
        return full_history(changes, spec).withColumns(
            {"old_valid_to": typed_null, "action": lit("inserted")}
        )
    values = struct(*spec.values)
    incoming = changes.select(
        *spec.keys, col(spec.sequence).alias("valid_from"), values.alias("new")
    )
    min_sequence = changes.agg(F.min(spec.sequence)).scalar()
    candidates = stored.filter(
        col("valid_to").isNull() | (col("valid_to") >= min_sequence)
    )
    existing = candidates.select(
        *spec.keys,
        "valid_from",
        values.alias("old"),
        col("valid_to").alias("old_valid_to"),
    )
    merged = (
        Timeline.of(union_all([incoming, existing]), spec.keys, ["valid_from"])
        .merge_ties(
            new=F.max("new"), old=F.max("old"), old_valid_to=F.max("old_valid_to")
        )
        .with_looks(valid_to=lead_monotonic(col("valid_from")))
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new") > col("old"), "replaced")
        .when(~col("valid_to").eqNullSafe(col("old_valid_to")), "closed")
    )
    return (
        merged.filter(action.isNotNull())
        .withColumn("row", greatest("new", "old"))
        .select(
            *spec.keys,
            "row.*",
            "valid_from",
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
            "old_valid_to",
            action.alias("action"),
        )
    )


def get_rows_to_upsert(merged: DataFrame) -> DataFrame:
    """Return the rows to upsert from the result of :func:`merge_newest` or :func:`merge_history`."""
    return merged.filter(col("action") != "stale").drop("old_valid_to", "action")


def build_scd2_history(
    timeline: Timeline, spec: ChangeSpec, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD type 2 history in which only a change to ``tracked_cols`` starts a new version.

    ``timeline`` must have one row per key and sequence value. Untracked columns take their latest value within
    the version. ``last_seen`` is the sequence value of the version's last source row, and ``deliveries`` is
    its number of source rows.
    """
    untracked_cols = [name for name in spec.values if name not in tracked_cols]
    return timeline.runs(tracked_cols, untracked_cols).select(
        *spec.keys,
        *[f"last.{name}" for name in spec.values],
        col("first")[spec.sequence].alias("valid_from"),
        col("next")[spec.sequence].alias("valid_to"),
        col("last")[spec.sequence].alias("last_seen"),
        col("length").alias("deliveries"),
    )
