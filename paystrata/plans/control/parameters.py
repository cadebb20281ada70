"""The parameters table: source, landing target and notification settings for each extract job."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    first,
    struct,
    when,
    zeroifnull,
)

from paystrata.functions.text import empty_to_null
from paystrata.sources.tables import read_table
from paystrata.storage.catalog import create_namespace, create_or_replace_table
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table

NAMESPACE = "metadata"
SETTING_COLUMNS = [
    "source_name",
    "host_name",
    "port",
    "source_db_name",
    "source_user_name",
    "secret_name",
    "storage_account_name",
    "storage_url",
    "container_name",
    "notify_url",
    "email_id",
]


def seed_parameters(parameters: DataFrame, lake: Lake) -> DataFrame:
    """Make ``rows`` the whole content of the table ``metadata.parameters`` and return that content."""
    spark = parameters.sparkSession
    table = Table(spark, f"{lake.metadata}/parameters")
    stored_rows = table.replace(
        parameters.select(*SETTING_COLUMNS, col("job_id").cast("string"))
    )
    create_namespace(spark, NAMESPACE, lake.metadata)
    create_or_replace_table(
        spark, NAMESPACE, "parameters", stored_rows.schema, table.folders()[0]
    )
    return stored_rows


def parameters_table_seed(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Create the parameters table, then reseed it as a redeployment would, overwriting its rows."""
    lake = open_lake(spark, lake)
    parameters = read_table(spark, data_dir, "job_parameters")
    seed_parameters(parameters, lake)
    return seed_parameters(parameters, lake)


def resolve_jobs(parameters: DataFrame) -> DataFrame:
    """Return one row per job ID with its row count (``matches``), ``recipient`` and settings.

    Settings are null for a job with multiple rows, so that it never silently runs with an arbitrary one.
    """
    jobs = (
        parameters.filter(col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            count("*").alias("matches"),
            F.min("email_id").alias("recipient"),
            when(count("*") == 1, first(struct(*SETTING_COLUMNS))).alias("settings"),
        )
    )
    return jobs.select("job_id", "matches", "recipient", "settings.*")


def get_job_parameters(parameters: DataFrame, job_id: int) -> Row:
    """Return a job's parameter row. Raise ``LookupError`` unless exactly one row matches."""
    rows = parameters.filter(col("job_id") == job_id).take(2)
    if len(rows) != 1:
        raise LookupError(
            f"job {job_id} has {'several parameter rows' if rows else 'no parameter row'}"
        )
    return rows[0]


def parameter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the parameters of every job that has run, flagging missing and ambiguous matches."""
    events = read_table(spark, data_dir, "run_events").filter(col("job_id").isNotNull())
    run_counts = events.groupBy("job_id").agg(
        count_distinct(empty_to_null(col("load_id"))).alias("runs")
    )
    matches = zeroifnull("matches")
    status = (
        when(matches == 0, "missing").when(matches == 1, "found").otherwise("ambiguous")
    )
    return run_counts.join(
        resolve_jobs(read_table(spark, data_dir, "job_parameters")), "job_id", "left"
    ).select(
        "job_id",
        "runs",
        matches.alias("matches"),
        status.alias("lookup_status"),
        *[
            "source_name",
            "host_name",
            "port",
            "source_db_name",
            "secret_name",
            "container_name",
            "email_id",
        ],
    )
