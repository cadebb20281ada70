"""Operational customer sources for incremental extract jobs."""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from paystrata.functions.times import timestamp_literal
from paystrata.operators.frames import empty_frame, run_concurrently, union_all
from paystrata.settings import get_setting
from paystrata.sources.tables import SCHEMAS, read_table
from paystrata.storage.files import materialize

EXTRACT_SCHEMA = f"job_id bigint, {SCHEMAS['source_customers']}"
ADDRESS_PART_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")


class CustomerSource(Protocol):
    def changed_rows(
        self, jobs: DataFrame, scratch_dir: str
    ) -> tuple[DataFrame, dict[int, str]]:
        """Return rows changed since each job's watermark (``old_mark``), tagged with ``job_id``, and errors by job ID."""


def _build_pushdown_filter(jobs: list[dict]) -> Column:
    """Build a literal database/watermark predicate so the scan skips older rows. Bisecting keeps the tree shallow."""
    if len(jobs) > 1:
        return _build_pushdown_filter(jobs[::2]) | _build_pushdown_filter(jobs[1::2])
    if not jobs:
        return lit(False)
    in_database = col("source_db_name") == jobs[0]["source_db_name"]
    watermark = jobs[0]["old_mark"]
    return (
        in_database
        if watermark is None
        else in_database & (col("updated_at") > timestamp_literal(watermark))
    )


@dataclass(frozen=True)
class TableSource:
    """Source backed by one table holding the rows of all databases, scanned once for all jobs."""

    rows: DataFrame

    def changed_rows(
        self, jobs: DataFrame, scratch_dir: str
    ) -> tuple[DataFrame, dict[int, str]]:
        is_new = col("old_mark").isNull() | (col("updated_at") > col("old_mark"))
        watermarks = jobs.select("job_id", "source_db_name", "old_mark")
        matched = self.rows.filter(
            _build_pushdown_filter(watermarks.toArrow().to_pylist())
        ).join(watermarks, "source_db_name")
        return matched.filter(is_new).select("job_id", *self.rows.columns), {}


@dataclass(frozen=True)
class JdbcSource:
    """Source that reads live databases over JDBC using each job's connection parameters.

    The parameters table stores only a secret name; ``secret`` resolves it to the password at connection time.
    """

    table: str
    secret: Callable[[str], str | None] = field(repr=False)
    connections: int = 8

    def options(self, job: Row) -> dict[str, str]:
        url_parts = [job.source_name, job.host_name, job.port, job.source_db_name]
        if not all(
            part is not None and ADDRESS_PART_PATTERN.fullmatch(str(part))
            for part in url_parts
        ):
            raise ValueError(
                "the job's source, host, port or database is missing or malformed"
            )
        password = self.secret(job.secret_name)
        if password is None:
            raise ValueError(f"there is no secret named {job.secret_name}")
        return {
            "url": "jdbc:{}://{}:{}/{}".format(*url_parts),
            "dbtable": self.table,
            "user": job.source_user_name,
            "password": password,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }

    def read(self, spark: SparkSession, job: Row) -> DataFrame:
        """Read the job's table over parallel connections, partitioned by ``row_id`` range."""
        options = self.options(job)
        bounds_query = f"(SELECT MIN(row_id) AS low, MAX(row_id) AS high FROM {self.table}) id_range"
        min_id, max_id = spark.read.load(
            format="jdbc", **options | {"dbtable": bounds_query}
        ).first()
        partition_options = {
            "partitionColumn": "row_id",
            "lowerBound": min_id or 0,
            "upperBound": max_id or 0,
        }
        return spark.read.load(
            format="jdbc",
            numPartitions=self.connections,
            **options,
            **partition_options,
        )

    def changed_rows(
        self, jobs: DataFrame, scratch_dir: str
    ) -> tuple[DataFrame, dict[int, str]]:
        spark = jobs.sparkSession
        schema = StructType.fromDDL(EXTRACT_SCHEMA)
        extracts = [empty_frame(spark, schema)]
        errors = {}

        def extract_changes(job: Row) -> None:
            try:
                df = self.read(spark, job)
                if job.old_mark is not None:
                    df = df.filter(col("updated_at") > timestamp_literal(job.old_mark))
                df = df.withColumns(
                    {name: lit(job[name]) for name in ("job_id", "source_db_name")}
                )
                typed_df = df.select(
                    *[col(column.name).cast(column.dataType) for column in schema]
                )
                extracts.append(materialize(typed_df, scratch_dir))
            except (Py4JJavaError, PySparkException, ValueError) as error:
                errors[job.job_id] = str(getattr(error, "java_exception", error))

        run_concurrently(extract_changes, jobs.collect())
        return union_all(extracts), errors


def get_customer_source(spark: SparkSession, data_dir: str) -> CustomerSource:
    """Live databases if ``spark.paystrata.source.table`` is set, else the ``source_customers`` table."""
    table = get_setting(spark, "source.table")
    if table:
        return JdbcSource(table, lambda name: get_setting(spark, f"secret.{name}"))
    return TableSource(read_table(spark, data_dir, "source_customers"))
