"""Incremental extraction from the source databases to the landing zone, driven by the parameters table.

A run has three idempotent steps: snapshot the changed rows, write the snapshot to one landing directory
per job, and only then commit the new watermarks. The run number is derived from the watermark table's
version, so a restart before the commit reuses the same snapshot and directories.

A job's files land in ``<storage>/<container>/<source>/<database>``. The setting ``spark.paystrata.storage.<url>``
maps a ``storage_url`` to its root directory, which defaults to a directory in the lake's landing layer.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    least,
    length,
    lit,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from paystrata.feeds import DIM
from paystrata.functions.text import first_matching_name, safe_name
from paystrata.plans.control.flow_runs import FlowRun
from paystrata.plans.control.notices import subject
from paystrata.plans.control.parameters import resolve_jobs
from paystrata.settings import get_setting
from paystrata.sources.customers import (
    EXTRACT_SCHEMA,
    CustomerSource,
    TableSource,
    get_customer_source,
)
from paystrata.sources.landing import CSV_OPTIONS
from paystrata.sources.tables import read_table
from paystrata.storage import files
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table

TARGET_SETTINGS = ("storage_url", "container_name", "source_name")


def customer_fields() -> list[Column]:
    """Return the source customer columns, aliased to match the landing file header."""
    return [
        col(column).alias(name)
        for column, name in zip(DIM.bronze_columns, DIM.header, strict=True)
    ]


def manifest_dir(lake: Lake) -> str:
    """Return the directory of the manifests that list each run's landing paths."""
    return f"{lake.metadata}/extract_deliveries"


class ExtractRun:
    """The next run of all extract jobs. ``initial_watermarks`` are merged with those stored in the lake.

    With ``needs_target``, a job is also rejected if its storage, container or source setting is missing.
    """

    def __init__(
        self,
        parameters: DataFrame,
        initial_watermarks: DataFrame,
        lake: Lake,
        needs_target: bool = False,
    ):
        self.spark = parameters.sparkSession
        self.lake = lake
        self.marks = Table(self.spark, f"{lake.metadata}/extract_marks")
        self.number = self.marks.version() + 1
        self.folder = f"{lake.log}/extract_runs/run-{self.number}"
        watermarks = (
            initial_watermarks
            if self.number == 1
            else initial_watermarks.unionByName(self.marks.read())
        )
        self.old_marks = watermarks.groupBy("job_id").agg(
            F.max("high_water").alias("old_mark")
        )
        is_target_missing = (
            least(*[zeroifnull(length(name)) for name in TARGET_SETTINGS]) == 0
        )
        validation_error = first_matching_name(
            {
                "the job has several parameter rows": col("matches") > 1,
                "the job names no database": col("source_db_name").isNull(),
                "the job does not say where to land": is_target_missing
                & lit(needs_target),
            }
        )
        jobs = (
            resolve_jobs(parameters)
            .join(self.old_marks, "job_id", "left")
            .withColumn("error", validation_error)
        )
        # Materialize as a local relation so that Spark has accurate size statistics when planning joins.
        self.jobs = self.spark.createDataFrame(jobs.toArrow(), jobs.schema)

    def execute(self, source: CustomerSource) -> None:
        files.write_once(
            self.spark,
            self.folder,
            lambda staging_dir: self._take_snapshot(source, staging_dir),
        )
        report = self.report()
        self._land(report)
        self._store_marks(report)

    def rows(self) -> DataFrame:
        """Return the extracted rows, each with its ``job_id``."""
        return self.spark.read.schema(EXTRACT_SCHEMA).parquet(f"{self.folder}/rows")

    def report(self) -> DataFrame:
        """Return one row per job with its parameters, ``rows_copied``, old and new watermarks, and any ``error``."""
        return self.spark.read.parquet(f"{self.folder}/report")

    def _take_snapshot(self, source: CustomerSource, output_dir: str) -> None:
        jobs = self.jobs
        rows, errors = source.changed_rows(
            jobs.filter(col("error").isNull()), self.lake.scratch
        )
        job_stats = (
            files.store(rows, f"{output_dir}/rows")
            .groupBy("job_id")
            .agg(count("*").alias("rows_copied"), F.max("updated_at").alias("new_mark"))
        )
        if errors:
            failures = pa.table(
                {"job_id": list(errors), "failure": list(errors.values())}
            )
            jobs = jobs.join(self.spark.createDataFrame(failures), "job_id", "left")
            jobs = jobs.withColumn("error", coalesce("error", "failure")).drop(
                "failure"
            )
        result_cols = {
            "rows_copied": zeroifnull("rows_copied"),
            "new_mark": coalesce("new_mark", "old_mark"),
        }
        jobs.join(job_stats, "job_id", "left").withColumns(result_cols).write.parquet(
            f"{output_dir}/report"
        )

    def _land(self, report: DataFrame) -> None:
        path_cols = {name: col(name) for name in (*TARGET_SETTINGS, "source_db_name")}
        path_cols["storage_url"] = regexp_replace("storage_url", r"\A\w+://|/+\z", "")
        partition_cols = {
            name: safe_name(column, also="-.") for name, column in path_cols.items()
        }
        partition_cols["delivery"] = format_string(
            f"job-%d-run-{self.number}", "job_id"
        )
        jobs_by_root = defaultdict(list)
        for job_id, url in report.select("job_id", "storage_url").collect():
            jobs_by_root[
                url and get_setting(self.spark, f"storage.{url}") or None
            ].append(job_id)
        paths = []
        for root, job_ids in jobs_by_root.items():
            keys = list(partition_cols)[1:] if root else list(partition_cols)
            targets = (
                report.filter(col("job_id").isin(job_ids))
                .withColumns(partition_cols)
                .select("job_id", *keys)
            )
            records = (
                self.rows()
                .select("job_id", *customer_fields())
                .join(targets, "job_id")
                .drop("job_id")
            )
            base = root or self.lake.landing
            paths += [
                f"{base}/{name}"
                for name in files.write_partitions_once(
                    records, base, keys, "csv", CSV_OPTIONS
                )
            ]
        manifest_path = f"{manifest_dir(self.lake)}/run-{self.number}.txt"
        if paths and not files.exists(self.spark, manifest_path):
            files.write_text(self.spark, manifest_path, "\n".join(paths))

    def _store_marks(self, report: DataFrame) -> None:
        watermarks = (
            self.old_marks.union(report.select("job_id", "new_mark"))
            .toDF("job_id", "mark")
            .dropna()
        )
        self.marks.replace(
            watermarks.groupBy("job_id").agg(F.max("mark").alias("high_water"))
        )


def prepare_next_extract(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None,
    needs_target: bool = False,
) -> ExtractRun:
    parameters, watermarks = [
        read_table(spark, data_dir, name)
        for name in ("job_parameters", "extract_marks")
    ]
    return ExtractRun(parameters, watermarks, open_lake(spark, lake), needs_target)


def _read_all_customers(
    spark: SparkSession, data_dir: str, scratch_dir: str
) -> DataFrame:
    """Read all rows from the configured source. Each live database is read once, using one of its jobs."""
    source = get_customer_source(spark, data_dir)
    if isinstance(source, TableSource):
        return source.rows
    jobs = resolve_jobs(read_table(spark, data_dir, "job_parameters")).filter(
        col("source_db_name").isNotNull()
    )
    databases = jobs.dropDuplicates(
        ["source_name", "host_name", "port", "source_db_name"]
    )
    rows, errors = source.changed_rows(
        databases.withColumn("old_mark", lit(None)), scratch_dir
    )
    if errors:
        raise ConnectionError(
            f"a full extract needs every database, but these jobs failed: {errors}"
        )
    return rows


def land_full_extract(
    spark: SparkSession, data_dir: str, output_dir: str, scratch_dir: str
) -> None:
    """Write all customers with ``updated_at`` to ``output_dir`` as CSV, unless an earlier attempt succeeded."""

    def write_customers(staging_dir: str) -> None:
        customers = _read_all_customers(spark, data_dir, scratch_dir).select(
            *customer_fields(), "updated_at"
        )
        customers.write.save(staging_dir, "csv", **CSV_OPTIONS)

    files.write_once(spark, output_dir, write_customers)


def source_extract_to_landing(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Land each job's new and changed customer rows as CSV, advance its watermark, and return the extracted rows.

    Rejected jobs are listed with the reason in the run's report under ``extract_runs``.
    """
    run = prepare_next_extract(spark, data_dir, lake)
    run.execute(get_customer_source(spark, data_dir))
    return run.rows()


def extract_coverage(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Count the rows pending extraction and the rows no extract can reach, per source database.

    A row is ``unreachable`` if its database has no runnable job, or if its ``updated_at`` is null and all
    of the database's jobs have a watermark. It is ``pending`` if at least one job would extract it next run.
    """
    runnable_jobs = prepare_next_extract(spark, data_dir, lake).jobs.filter(
        col("error").isNull()
    )
    databases = runnable_jobs.groupBy("source_db_name").agg(
        count("*").alias("jobs"),
        F.min(struct("old_mark"))["old_mark"].alias("oldest_mark"),
    )
    updated_at = col("updated_at")
    watermark = col("oldest_mark")
    has_job = col("jobs").isNotNull()
    is_pending = has_job & (watermark.isNull() | (updated_at > watermark))
    is_unreachable = ~has_job | (updated_at.isNull() & watermark.isNotNull())
    rows = read_table(spark, data_dir, "source_customers").join(
        databases, "source_db_name", "left"
    )
    return rows.groupBy("source_db_name").agg(
        zeroifnull(F.max("jobs")).alias("jobs"),
        count("*").alias("source_rows"),
        count_if(is_pending).alias("pending_rows"),
        count_if(is_unreachable).alias("unreachable_rows"),
        F.min(when(is_pending, updated_at)).alias("pending_since"),
    )


def logged_extract_run(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    env: str = "prod",
    flow_name: str = "source_copy",
    trigger_type: str = "Manual",
) -> DataFrame:
    """Run all extract jobs under one load ID, logging and queuing notifications for each job's start and outcome."""
    run = prepare_next_extract(spark, data_dir, lake)
    flow = FlowRun(run.lake, env, flow_name, trigger_type)
    with flow.running(run.jobs):
        run.execute(get_customer_source(spark, data_dir))
    error = col("error")
    end_events = flow.announce(
        run.report(), when(error.isNull(), "completed").otherwise("failed"), error
    )
    return end_events.select(
        "job_id",
        "status",
        "rows_copied",
        "old_mark",
        "new_mark",
        "recipient",
        subject().alias("subject"),
    )
