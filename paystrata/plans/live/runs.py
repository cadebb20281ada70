"""Streaming job that monitors the run log for overdue runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from paystrata.functions.times import timestamp_literal
from paystrata.plans.control.run_reports import (
    when_ended,
    when_started,
    with_valid_event_time,
)
from paystrata.sources.tables import stream_table
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table
from paystrata.streaming.sinks import MergeSink

RUN_TIMEOUT = "INTERVAL 2 HOURS"


def _merge_runs(stored: DataFrame | None, events: DataFrame) -> DataFrame:
    combined_df = (
        events if stored is None else events.unionByName(stored.drop("deadline"))
    )
    runs_df = combined_df.groupBy("load_id").agg(
        F.min("start").alias("start"), F.min("first_end_at").alias("first_end_at")
    )
    return runs_df.withColumn("deadline", col("start.started_at") + expr(RUN_TIMEOUT))


def stream_overdue_runs(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    as_of: datetime = datetime.max,
) -> DataFrame:
    """Store and return the runs that have no end event within two hours of starting.

    A run is overdue only if its deadline is before ``as_of``. Schedulers pass the current time; by default, the log
    is assumed complete and all deadlines have passed. Each run's deadline and earliest end time are persisted, so an
    end event within the deadline clears the run even if it arrives late or before the start event.
    """
    lake = open_lake(spark, lake)
    events_df = with_valid_event_time(
        stream_table(spark, data_dir, "run_events")
    ).select(
        "load_id",
        when_started(struct(col("time").alias("started_at"), "env", "flow_name")).alias(
            "start"
        ),
        when_ended(col("time")).alias("first_end_at"),
    )
    runs_df = MergeSink(
        events_df, f"{lake.log}/run_deadlines", ["load_id"], _merge_runs
    ).run()
    end_time = col("first_end_at")
    deadline = col("deadline")
    is_past_deadline = (
        deadline.isNotNull()
        if as_of == datetime.max
        else deadline < timestamp_literal(as_of)
    )
    overdue_df = runs_df.filter(
        is_past_deadline & (end_time.isNull() | (end_time > deadline))
    )
    columns = [
        "load_id",
        "start.env",
        "start.flow_name",
        "start.started_at",
        "first_end_at",
    ]
    return Table(spark, f"{lake.log}/overdue_runs").replace(overdue_df.select(columns))
