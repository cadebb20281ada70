"""Run summaries and job and flow reliability reports, derived from run events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from paystrata.functions.times import elapsed, to_local_time, parse_log_time
from paystrata.operators.frames import evaluate_once, keep_max_per_key
from paystrata.operators.quantiles import exact_percentile, rank_values
from paystrata.operators.timeline import Timeline
from paystrata.plans.control.notices import TERMINAL_KINDS
from paystrata.sources.tables import read_table
from paystrata.storage.files import materialize
from paystrata.storage.lake import Lake, open_lake


def with_valid_event_time(events: DataFrame) -> DataFrame:
    """Keep events with a load ID and a valid timestamp, and add the parsed timestamp as ``time``."""
    parsed_events = evaluate_once(
        events.filter(col("load_id") != ""),
        "time",
        parse_log_time(col("log_timestamp")),
    )
    return parsed_events.filter(col("time").isNotNull())


def when_started(value: Column) -> Column:
    return when(col("kind") == "started", value)


def when_ended(value: Column) -> Column:
    return when(col("kind").isin(TERMINAL_KINDS), value)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's events into its start, end, outcome, duration and copy error counts.

    The latest terminal event determines the outcome; on a timestamp tie, failure takes precedence.
    """
    events = read_table(spark, data_dir, "run_events")
    is_error = col("kind") == "copy_error"
    # Only copy errors are counted, so only they need the full row as a deduplication key.
    error = when(is_error, struct(*events.columns)).alias("error")
    per_error = (
        with_valid_event_time(events)
        .groupBy("load_id", error)
        .agg(
            F.min(struct("env", "flow_name")).alias("flow"),
            F.min(when_started(col("time"))).alias("started_at"),
            F.max(when_ended(struct("time", "kind"))).alias("end"),
        )
    )
    runs = per_error.groupBy("load_id").agg(
        F.min("flow").alias("flow"),
        F.min("started_at").alias("started_at"),
        F.max("end").alias("end"),
        count("error").alias("copy_errors"),
        count_distinct("error.source_file_name").alias("failed_files"),
    )
    return runs.select(
        "load_id",
        "flow.*",
        "started_at",
        col("end.time").alias("ended_at"),
        coalesce("end.kind", lit("open")).alias("outcome"),
        elapsed(col("started_at"), col("end.time"), "millisecond").alias("duration_ms"),
        "copy_errors",
        "failed_files",
    )


def daily_run_reliability(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Report the failure rate and exact duration percentiles per environment, job and local day."""
    runs = (
        with_valid_event_time(read_table(spark, data_dir, "run_events"))
        .groupBy("load_id")
        .agg(
            F.min(when_started(col("time"))).alias("started_at"),
            F.max(when_ended(struct("time", "kind", "env", "job_id"))).alias("end"),
        )
    )
    finished_runs = runs.filter(col("end").isNotNull()).select(
        "end.env",
        "end.job_id",
        to_local_time(col("end.time")).cast("date").alias("run_date"),
        (col("end.kind") == "failed").alias("failed"),
        elapsed(col("started_at"), col("end.time"), "millisecond").alias("duration"),
    )
    group_keys = ["env", "job_id", "run_date"]
    finished_runs = materialize(finished_runs, open_lake(spark, lake).scratch)
    return (
        rank_values(finished_runs, group_keys, "duration", failures=count_if("failed"))
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("runs"),
            F.sum("failures").alias("failed_runs"),
            (F.sum("failures") / F.sum("rows")).alias("failure_rate"),
            exact_percentile("duration", 50).alias("median_ms"),
            exact_percentile("duration", 95).alias("p95_ms"),
        )
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each flow's streaks of consecutive failed runs, with the time of the next successful run."""
    flow_keys = ["env", "flow_name"]
    end_events = with_valid_event_time(
        read_table(spark, data_dir, "run_events").filter(
            col("kind").isin(TERMINAL_KINDS)
        )
    )
    run_outcomes = keep_max_per_key(
        end_events, ["load_id"], ["time", "kind", *flow_keys]
    )
    streaks = Timeline.of(
        run_outcomes, flow_keys, ["time", "load_id"], probe=end_events
    ).runs(["kind"])
    return streaks.filter(col("last.kind") == "failed").select(
        *flow_keys,
        col("first.load_id").alias("first_load_id"),
        col("length").alias("failed_runs"),
        col("first.time").alias("first_failed_at"),
        col("last.time").alias("last_failed_at"),
        col("next.time").alias("recovered_at"),
    )
