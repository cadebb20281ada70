"""The run log: one append-only table per environment, registered in the catalog as ``<env>_log.run_log``."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from paystrata.functions.text import safe_name
from paystrata.functions.times import parse_log_time
from paystrata.sources.tables import read_table
from paystrata.storage import files
from paystrata.storage.catalog import ensure_table
from paystrata.storage.lake import Lake, open_lake

SCHEMA = """env string, flow_name string, log_message string, status string, trigger_type string,
    load_id string, log_time timestamp_ntz"""
EVENT_FIELDS = (
    "env",
    "flow_name",
    "log_message",
    "status",
    "trigger_type",
    "load_id",
    "log_timestamp",
)


def _run_log_path(lake: Lake) -> str:
    return f"{lake.log}/run_log"


def append_run_log(events: DataFrame, lake: Lake) -> None:
    """Append events to each environment's log table, creating it if needed.

    Values are written as data and never interpolated into SQL. Each call writes to its own directories,
    so flows can log concurrently.
    """
    spark = events.sparkSession
    records = events.select(
        "env",
        "flow_name",
        "log_message",
        replace("status", lit("'"), lit('"')).alias("status"),
        "trigger_type",
        "load_id",
        parse_log_time(col("log_timestamp")).alias("log_time"),
    )
    partition_cols = {
        "log": safe_name(col("env")),
        "append": lit(f"append-{uuid.uuid4().hex}"),
    }
    for path in files.write_partitions_once(
        records.withColumns(partition_cols),
        _run_log_path(lake),
        list(partition_cols),
        "parquet",
    ):
        env = path.partition("/")[0]
        ensure_table(
            spark,
            f"{env}_log",
            "run_log",
            records.schema,
            f"{_run_log_path(lake)}/{env}",
        )


def log_event(spark: SparkSession, lake: Lake, **fields: str) -> None:
    """Append a single record, e.g. from a scheduler at each step of a run. Omitted fields are empty strings."""
    unknown_fields = fields.keys() - set(EVENT_FIELDS)
    if unknown_fields:
        raise TypeError(f"a run event has no field {', '.join(sorted(unknown_fields))}")
    event = spark.range(1).select(
        *[lit(fields.get(name, "")).alias(name) for name in EVENT_FIELDS]
    )
    append_run_log(event, lake)


def read_run_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the log records of all environments."""
    return spark.read.schema(SCHEMA).parquet(
        _run_log_path(lake), recursiveFileLookup=True
    )


def run_log_append(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Log all run events, parsing timestamps and replacing single quotes in the status with double quotes."""
    lake = open_lake(spark, lake)
    append_run_log(read_table(spark, data_dir, "run_events"), lake)
    return read_run_log(spark, lake)
