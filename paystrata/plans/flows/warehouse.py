"""End-to-end pipelines from raw input through the table graph."""

from datetime import UTC, datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.feeds import DIM, FACT, FEEDS
from paystrata.operators.frames import union_all
from paystrata.plans.bronze.ingest import LANDING_TIME, Bronze
from paystrata.plans.control.extract import (
    manifest_dir,
    land_full_extract,
    prepare_next_extract,
)
from paystrata.plans.flows.graph import (
    KEEP_RESCUED_CONFIG,
    STRICT_CONFIG,
    Variant,
    union_gold_tables,
    build_downstream_sinks,
    run_graph,
    run_graph_continuously,
    update_silver,
)
from paystrata.plans.gold.tables import TOTAL_SPEND
from paystrata.plans.topic.consumers import create_landing_sink
from paystrata.sources.customers import get_customer_source
from paystrata.sources.landing import Deliveries
from paystrata.sources.tables import read_table
from paystrata.sources.topic import stream_topic
from paystrata.storage import files
from paystrata.storage.lake import Lake, open_lake
from paystrata.streaming.service import run_until_stopped, watch_for_stop
from paystrata.streaming.sinks import process_available_input, running


class _FlowRun:
    """The next run of a flow. Its number and folder are stable until it finishes, so a restart resumes it."""

    def __init__(self, spark: SparkSession, lake: Lake, flow: str):
        runs_dir = f"{lake.metadata}/flow_runs/{flow}"
        self.spark = spark
        self.number = files.count_matching(spark, runs_dir, "*/finished") + 1
        self.folder, self.previous_folder = (
            f"{runs_dir}/run-{self.number}",
            f"{runs_dir}/run-{self.number - 1}",
        )

    def finish(self) -> None:
        files.write_text(self.spark, f"{self.folder}/finished", "")


def landing_to_gold(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    variant: Variant,
    every: str = "",
    **ingest: bool,
) -> DataFrame:
    """Run the graph on the landing files, ordering changes by file landing time rather than ingestion time.

    If ``every`` is set (e.g. "1 minute"), poll for new files at that interval until a stop is requested.
    """
    bronze_tables = [
        Bronze(
            Deliveries.of_feed(spark, data_dir, feed),
            feed,
            lake,
            LANDING_TIME,
            **ingest,
        )
        for feed in FEEDS
    ]
    if every:
        return union_gold_tables(
            run_graph_continuously(
                bronze_tables, lake, variant, every, watch_for_stop(spark, lake)
            )
        )
    return union_gold_tables(run_graph(bronze_tables, lake, variant))


def landing_to_gold_strict(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    every: str = "",
    infer_types: bool = False,
    add_columns: bool = False,
) -> DataFrame:
    """Process new landing files through to gold; rows with rescued data are logged and excluded from silver."""
    lake = open_lake(spark, lake)
    return landing_to_gold(
        spark,
        data_dir,
        lake,
        STRICT_CONFIG,
        every,
        infer_types=infer_types,
        add_columns=add_columns,
    )


def landing_to_gold_keep_rescued(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    every: str = "",
    infer_types: bool = False,
    add_columns: bool = False,
) -> DataFrame:
    """Process new landing files through to gold, keeping rescued rows and counting distinct customers per city."""
    lake = open_lake(spark, lake)
    return landing_to_gold(
        spark,
        data_dir,
        lake,
        KEEP_RESCUED_CONFIG,
        every,
        infer_types=infer_types,
        add_columns=add_columns,
    )


def topic_to_gold(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Land the topic and a full customer extract, run the graph, and return spend by occupation and gender.

    Changes are ordered by producer timestamp and source update time, each landed as a trailing column.
    """
    lake = open_lake(spark, lake)
    run = _FlowRun(spark, lake, "topic_to_gold")
    extracts_dir = f"{lake.landing}/full_extracts"
    landing_sink = create_landing_sink(
        stream_topic(spark, data_dir), lake, ["msg_time"]
    )
    process_available_input(landing_sink)
    land_full_extract(spark, data_dir, f"{extracts_dir}/run-{run.number}", lake.scratch)
    bronze_tables = [
        Bronze(Deliveries.below(spark, landing_sink.path), FACT, lake, "msg_time"),
        Bronze(Deliveries.below(spark, extracts_dir), DIM, lake, "updated_at"),
    ]
    gold_tables = run_graph(bronze_tables, lake, STRICT_CONFIG)
    run.finish()
    return gold_tables[TOTAL_SPEND]


def _get_or_create_load_time(run: _FlowRun, bronze_tables: list[Bronze]) -> datetime:
    """Return the run's load time, persisting it on the first call.

    Uses the current time, or one microsecond after the previous load time if that is later.
    """

    def get_max_load_time() -> str:
        [max_load_time] = (
            union_all(bronze.read().select("load_time") for bronze in bronze_tables)
            .agg(F.max("load_time"))
            .toArrow()[0]
        )
        return (max_load_time.as_py() or datetime.min).isoformat()

    previous_load_time = datetime.fromisoformat(
        files.get_or_create_json(
            run.spark, f"{run.previous_folder}/load_time.json", get_max_load_time
        )
    )
    load_time = max(
        datetime.now(UTC).replace(tzinfo=None),
        previous_load_time + timedelta(microseconds=1),
    )
    return datetime.fromisoformat(
        files.get_or_create_json(
            run.spark, f"{run.folder}/load_time.json", load_time.isoformat
        )
    )


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Land the topic and each job's source changes, then process those files through to gold.

    A new lake is seeded with the input bronze tables and the silver tables derived from them. All rows in a run
    share one strictly increasing load time. A job with no target path is rejected and its watermark is not advanced.
    """
    lake = open_lake(spark, lake)
    run = _FlowRun(spark, lake, "incremental")
    extract = prepare_next_extract(spark, data_dir, lake, needs_target=True)
    landing_sink = create_landing_sink(stream_topic(spark, data_dir), lake)
    with running([landing_sink], None) as [consumer]:
        if extract.number == files.get_or_create_json(
            spark, f"{run.folder}/extract.json", lambda: extract.number
        ):
            extract.execute(get_customer_source(spark, data_dir))
        consumer.awaitTermination()

    def build_bronze_tables(load_time: datetime) -> list[Bronze]:
        sources = Deliveries.below(spark, landing_sink.path), Deliveries.announced(
            spark, manifest_dir(lake)
        )
        return [
            Bronze(source, feed, lake, load_time)
            for source, feed in zip(sources, FEEDS, strict=True)
        ]

    bronze_tables = build_bronze_tables(datetime.min)
    if run.number == 1:
        for bronze in bronze_tables:
            bronze.begin_with(read_table(spark, data_dir, bronze.feed.bronze_input))
        update_silver(bronze_tables, lake, STRICT_CONFIG)
    gold_tables = run_graph(
        build_bronze_tables(_get_or_create_load_time(run, bronze_tables)),
        lake,
        STRICT_CONFIG,
    )
    run.finish()
    return union_gold_tables(gold_tables)


def continuous_topic_to_silver(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    every: str = "0 seconds",
    until_stopped: bool = False,
) -> DataFrame:
    """Run the consumer, bronze ingestion, staging and history concurrently, and return the staged transactions.

    ``every`` is each stage's trigger interval; by default, a micro-batch starts as soon as the previous one ends.
    With ``until_stopped``, the job waits for more messages until a stop is requested; otherwise it exits once
    every stage has processed the last message.
    """
    lake = open_lake(spark, lake)
    should_stop = watch_for_stop(spark, lake) if until_stopped else None
    landing_sink = create_landing_sink(stream_topic(spark, data_dir), lake)
    files.make_folder(spark, landing_sink.path)
    bronze = Bronze(Deliveries.below(spark, landing_sink.path), FACT, lake)
    staging_sink, *other_sinks = chain.from_iterable(
        build_downstream_sinks([bronze], lake, STRICT_CONFIG)
    )
    run_until_stopped(
        [landing_sink], [bronze, staging_sink, *other_sinks], every, should_stop
    )
    return staging_sink.read().drop("load_time")
