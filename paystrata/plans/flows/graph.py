"""The table dependency graph from bronze to gold.

Every stage up to silver is a checkpointed stream that reads its upstream table, and gold is fully
recomputed. An interrupted run can therefore be completed by rerunning it on the same lake.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paystrata.feeds import FACT, FEEDS, Feed
from paystrata.operators.frames import empty_frame, run_concurrently, union_all
from paystrata.plans.bronze.ingest import Bronze
from paystrata.plans.bronze.rescued import rescued_log_sink
from paystrata.plans.gold.tables import (
    AVERAGE_SPEND,
    DISTINCT_CUSTOMERS,
    TOTAL_SPEND,
    VERSION_COUNT,
    GoldTable,
    aggregate_matched_spend,
)
from paystrata.plans.silver.staging import stage
from paystrata.plans.silver.tables import customer_dimension, transaction_history
from paystrata.plans.silver.views import prepare_staging_input, silver_table
from paystrata.sources.tables import SCHEMAS
from paystrata.storage.files import materialize, temporary_folder
from paystrata.storage.lake import Lake
from paystrata.streaming.service import run_until_stopped
from paystrata.streaming.sinks import Sink, process_available_input


@dataclass(frozen=True)
class Variant:
    """Configuration options for a run of the graph."""

    keep_rescued: bool = False
    log_rescued: bool = True
    gold: tuple[GoldTable, ...] = (TOTAL_SPEND, AVERAGE_SPEND, VERSION_COUNT)
    current_versions_only: bool = False


STRICT_CONFIG = Variant()
KEEP_RESCUED_CONFIG = Variant(
    keep_rescued=True,
    log_rescued=False,
    gold=(TOTAL_SPEND, AVERAGE_SPEND, DISTINCT_CUSTOMERS),
)


def build_downstream_sinks(
    bronze_sinks: Sequence[Bronze], lake: Lake, variant: Variant
) -> Iterator[list[Sink]]:
    """Yield the sinks that read the bronze tables, then those that read the staging tables."""
    streams = {bronze.feed.table("bronze"): bronze.stream() for bronze in bronze_sinks}
    staging_sinks = [
        stage(
            streams[bronze.feed.table("bronze")],
            bronze.feed,
            lake,
            variant.keep_rescued,
        )
        for bronze in bronze_sinks
    ]
    yield (
        [*staging_sinks, rescued_log_sink(streams, lake)]
        if variant.log_rescued
        else staging_sinks
    )
    yield [
        (transaction_history if bronze.feed is FACT else customer_dimension)(
            staging.stream(), lake
        )
        for bronze, staging in zip(bronze_sinks, staging_sinks, strict=True)
    ]


def update_silver(bronze_sinks: Sequence[Bronze], lake: Lake, variant: Variant) -> None:
    """Propagate the available bronze data to silver, layer by layer."""
    for layer in build_downstream_sinks(bronze_sinks, lake, variant):
        process_available_input(*layer)


def _read_silver(spark: SparkSession, lake: Lake, feed: Feed) -> DataFrame:
    """Read a silver table, or return an empty DataFrame if no batch has been written yet."""
    table = silver_table(spark, lake.silver, feed)
    if table.version():
        return table.read()
    return prepare_staging_input(
        empty_frame(spark, SCHEMAS[feed.bronze_input]), feed
    ).withColumn("is_current", lit(True))


def refresh_gold(
    spark: SparkSession, lake: Lake, variant: Variant
) -> dict[GoldTable, DataFrame]:
    """Rebuild the gold tables in a single pass over the lake's silver tables."""
    history, customers = (_read_silver(spark, lake, feed) for feed in FEEDS)
    facts = history.filter("is_current") if variant.current_versions_only else history
    with temporary_folder(spark, lake.scratch) as temp_dir:
        matched_spend = materialize(
            aggregate_matched_spend(facts, customers, *variant.gold), temp_dir
        )
        results = run_concurrently(
            lambda table: table.refresh(matched_spend, lake), variant.gold
        )
    return dict(zip(variant.gold, results, strict=True))


def run_graph(
    bronze_sinks: Sequence[Bronze], lake: Lake, variant: Variant
) -> dict[GoldTable, DataFrame]:
    """Bring bronze, staging and silver up to date, and return the refreshed gold tables."""
    process_available_input(*bronze_sinks)
    update_silver(bronze_sinks, lake, variant)
    return refresh_gold(bronze_sinks[0].spark, lake, variant)


def run_graph_continuously(
    bronze_sinks: Sequence[Bronze],
    lake: Lake,
    variant: Variant,
    every: str,
    should_stop: Callable[[], bool],
) -> dict[GoldTable, DataFrame]:
    """Run all streams until ``should_stop()`` returns true, refreshing gold whenever silver changes."""
    spark = bronze_sinks[0].spark
    silver_tables = [silver_table(spark, lake.silver, feed) for feed in FEEDS]
    last_versions = []

    def refresh_if_stale() -> None:
        versions = [table.version() for table in silver_tables]
        if versions != last_versions:
            refresh_gold(spark, lake, variant)
            last_versions[:] = versions

    # The first batch may determine the column types that downstream streams read.
    process_available_input(*bronze_sinks)
    run_until_stopped(
        bronze_sinks,
        chain.from_iterable(build_downstream_sinks(bronze_sinks, lake, variant)),
        every,
        should_stop,
        refresh_if_stale,
    )
    return refresh_gold(spark, lake, variant)


def union_gold_tables(gold: dict[GoldTable, DataFrame]) -> DataFrame:
    """Union all gold tables. Each row is tagged with its ``report`` and populates that report's measure column."""
    return union_all(
        df.select(
            lit("_".join(table.groups)).alias("report"),
            *[
                col(name).alias(f"group_{index}")
                for index, name in enumerate(table.groups, start=1)
            ],
            table.measure,
        )
        for table, df in gold.items()
    )
