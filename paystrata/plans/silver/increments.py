"""Incremental batch merges into the silver tables, reporting the merge action for each row."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.feeds import DIM, FACT, Feed
from paystrata.functions.times import timestamp_literal
from paystrata.operators.changes import (
    ChangeSpec,
    merge_history,
    merge_newest,
    get_rows_to_upsert,
)
from paystrata.plans.bronze.rescued import replay_table, rescued_spend_repair
from paystrata.plans.silver.views import change_spec, get_keyed_changes, silver_table
from paystrata.sources.tables import read_table
from paystrata.storage.files import materialize
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table

INCREMENT_START = datetime(2024, 3, 1)

MergeFunction = Callable[[DataFrame | None, DataFrame, ChangeSpec], DataFrame]


def _merge_increment(
    base: DataFrame,
    increment: DataFrame,
    feed: Feed,
    table: Table,
    merge_fn: MergeFunction,
    lake: Lake,
) -> DataFrame:
    """Merge the bronze rows of ``increment`` into ``table``, initializing it from ``base`` if it does not exist."""
    spec = change_spec(feed)
    changes = get_keyed_changes(increment, feed)
    if table.version() == 0:
        table.upsert(
            get_rows_to_upsert(merge_fn(None, get_keyed_changes(base, feed), spec))
        )
    stored = table.matching(changes.select(feed.key))
    merge_result = materialize(merge_fn(stored, changes, spec), lake.scratch)
    table.upsert(get_rows_to_upsert(merge_result), among=stored)
    return merge_result


def _split_base_and_increment(
    bronze: DataFrame, since: datetime
) -> tuple[DataFrame, DataFrame]:
    is_increment = col("committed_at") >= timestamp_literal(since)
    return bronze.filter(~is_increment), bronze.filter(is_increment)


def _merge_into_history(base: DataFrame, increment: DataFrame, lake: Lake) -> DataFrame:
    history = silver_table(base.sparkSession, lake.silver, FACT)
    return _merge_increment(base, increment, FACT, history, merge_history, lake).drop(
        "is_current"
    )


def scd1_increment_merge(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    since: datetime = INCREMENT_START,
) -> DataFrame:
    """Merge customer changes committed at or after ``since`` into the SCD Type 1 dimension.

    Return the full dimension with an ``action`` column. ``stale`` marks customers whose changes did not
    supersede the stored row; ``untouched`` marks those with no changes.
    """
    lake = open_lake(spark, lake)
    table = silver_table(spark, lake.silver, DIM)
    base, increment = _split_base_and_increment(
        read_table(spark, data_dir, DIM.bronze_input), since
    )
    actions = _merge_increment(base, increment, DIM, table, merge_newest, lake).select(
        DIM.key, "action"
    )
    return table.read().join(actions, DIM.key, "left").fillna({"action": "untouched"})


def scd2_increment_merge(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    since: datetime = INCREMENT_START,
) -> DataFrame:
    """Merge transactions committed at or after ``since`` into the history and return the changed versions."""
    base, increment = _split_base_and_increment(
        read_table(spark, data_dir, FACT.bronze_input), since
    )
    return _merge_into_history(base, increment, open_lake(spark, lake))


def replay_repaired_transactions(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Merge transactions with repaired spend into the history and return the changed versions.

    Repaired rows keep their original load time, so they are backfilled at the correct position in the history.
    """
    lake = open_lake(spark, lake)
    rescued_spend_repair(spark, data_dir, lake)
    return _merge_into_history(
        read_table(spark, data_dir, FACT.bronze_input),
        replay_table(spark, lake).read(),
        lake,
    )
