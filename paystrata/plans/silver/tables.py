"""Streaming jobs for the silver tables: the SCD Type 2 transaction history and SCD Type 1 customer dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paystrata.feeds import DIM, FACT
from paystrata.operators.changes import build_scd2_history
from paystrata.operators.expectations import violations
from paystrata.operators.timeline import Timeline
from paystrata.plans.silver.staging import rule_counts_path
from paystrata.plans.silver.views import (
    change_spec,
    key_rule,
    get_keyed_changes,
    silver_path,
    get_staged_rows,
)
from paystrata.sources.tables import stream_table
from paystrata.storage.lake import Lake, open_lake
from paystrata.streaming.merges import apply_changes, keep_versions
from paystrata.streaming.sinks import MergeSink, RuleSink


def transaction_history(staging: DataFrame, lake: Lake) -> MergeSink:
    """Build the SCD Type 2 sink for staged transactions, quarantining and counting rows with a null ID."""
    counts_path = rule_counts_path(lake, FACT.table("silver"))
    quarantine = RuleSink(
        staging,
        f"{lake.silver}/{FACT.table('keyless')}",
        key_rule(FACT),
        violations,
        counts_path,
    )
    return apply_changes(
        staging,
        silver_path(lake.silver, FACT),
        change_spec(FACT),
        scd_type=2,
        quarantine=quarantine,
    )


def customer_dimension(staging: DataFrame, lake: Lake) -> MergeSink:
    """Build the SCD Type 1 sink that keeps the latest staged row for each customer."""
    return apply_changes(
        staging, silver_path(lake.silver, DIM), change_spec(DIM), scd_type=1
    )


def fact_silver_scd2(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Merge new bronze transactions into the SCD Type 2 history, with one version per ID and load time."""
    staging = get_staged_rows(stream_table(spark, data_dir, FACT.bronze_input), FACT)
    return transaction_history(staging, open_lake(spark, lake)).run()


def dim_silver_scd1(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Upsert new bronze customer rows into the SCD Type 1 dimension, keeping the latest row by load time."""
    staging = get_staged_rows(stream_table(spark, data_dir, DIM.bronze_input), DIM)
    return customer_dimension(staging, open_lake(spark, lake)).run()


def fact_scd2_changes_only(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    tracked: Sequence[str] = FACT.values,
) -> DataFrame:
    """Update the transaction history and return it with consecutive duplicates collapsed into one version.

    Every delivery is stored, because a late-arriving change can split a run of duplicates in two.
    """
    spec = change_spec(FACT)
    changes = get_keyed_changes(stream_table(spark, data_dir, FACT.bronze_input), FACT)
    deliveries = keep_versions(
        changes, f"{open_lake(spark, lake).silver}/{FACT.table('deliveries')}", spec
    ).run()
    return build_scd2_history(
        Timeline.of(deliveries, spec.keys, [spec.sequence]), spec, tracked
    )
