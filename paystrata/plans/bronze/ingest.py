"""Ingest landing files into typed, append-only bronze tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from paystrata.feeds import DIM, FACT, Feed
from paystrata.functions.text import named
from paystrata.functions.times import timestamp_literal, utc_now
from paystrata.operators.rescue import RESCUED_DATA_COLUMN, parse_by_header
from paystrata.plans.landing.schemas import infer_column_types
from paystrata.sources.landing import Deliveries
from paystrata.storage import files
from paystrata.storage.lake import Lake, open_lake
from paystrata.streaming.sinks import BatchSink

INGEST_CLOCK = "the ingest clock"
LANDING_TIME = "landed_at"
METADATA_COLUMNS = ("file_name", LANDING_TIME, RESCUED_DATA_COLUMN, "load_time")


def _normalize_column_name(name: str) -> str:
    """Normalize a name to match Spark's case-insensitive column resolution."""
    return name.replace("İ", "i").upper().lower()


class Bronze(BatchSink):
    """Sink for a feed's bronze table. Headers may differ between input files.

    ``load_time`` is ``INGEST_CLOCK``, ``LANDING_TIME``, the name of a source timestamp column, or a fixed timestamp.

    A column's type is pinned on first use. It comes from the feed, or is string for an added column; with
    ``infer_types`` it is inferred from the first batch containing the column. Values that fail to cast are rescued.

    With ``add_columns``, new header names are added to the schema before parsing, so their values are not rescued. The
    batch and evolved schema are committed atomically, and older batches read as null in the new columns. Spark column
    names are case-insensitive, so the first spelling to land is used. Values under another spelling, an empty name
    or one of the ``METADATA_COLUMNS`` names are rescued.
    """

    def __init__(
        self,
        deliveries: Deliveries,
        feed: Feed,
        lake: Lake,
        load_time: str | datetime = INGEST_CLOCK,
        infer_types: bool = False,
        add_columns: bool = False,
    ):
        options = {
            "load_time": (
                load_time if isinstance(load_time, str) else "fixed for each run"
            )
        }
        super().__init__(
            deliveries.files,
            f"{lake.bronze}/{feed.table('bronze')}",
            self._ingest,
            choices=options,
        )
        self.deliveries = deliveries
        self.feed = feed
        self.load_time = load_time
        self.infer_types = infer_types
        self.add_columns = add_columns

    def begin_with(self, df: DataFrame) -> None:
        """Seed the table with existing bronze rows ahead of the first batch, unless it is already seeded."""
        self._claim()
        seed_df = df.withColumn("file_name", lit(None).cast("string")).to(self.schema())
        files.write_once(
            self.spark,
            self._folder(-1),
            lambda staging_path: files.write_table(seed_df, staging_path),
        )

    def added_columns(self) -> dict[str, str]:
        base_columns = {*self.feed.bronze_columns, *METADATA_COLUMNS}
        return {
            field.name: field.dataType.simpleString()
            for field in self.newest_schema() or []
            if field.name not in base_columns
        }

    def schema(self) -> StructType:
        types = zip(
            self.feed.bronze_columns, self._pinned_types({}).values(), strict=True
        )
        columns = [
            "file_name string",
            *map(" ".join, types),
            f"{RESCUED_DATA_COLUMN} string",
            "load_time timestamp_ntz",
        ]
        return self.newest_schema() or StructType.fromDDL(", ".join(columns))

    def _pinned_types(self, inferred_types: dict[str, str]) -> dict[str, str]:
        initial_types = {
            name: inferred_types.get(name, default_type)
            for name, default_type in self.feed.landing_types.items()
        }
        return files.get_or_create_json(
            self.spark, f"{self.path}_types.json", lambda: initial_types
        )

    def _new_names(self, headers_df: DataFrame, known_names: list[str]) -> list[str]:
        grouped_names = headers_df.select(
            explode("names").alias("name"), LANDING_TIME
        ).groupBy("name")
        ordered_names_df = (
            grouped_names.agg(F.min(LANDING_TIME).alias("since"))
            .orderBy("since", "name")
            .select("name")
        )
        reserved_names = {
            _normalize_column_name(name)
            for name in ("", *METADATA_COLUMNS, *self.feed.bronze_columns, *known_names)
        }
        first_spellings = {}
        for (name,) in ordered_names_df.collect():
            first_spellings.setdefault(_normalize_column_name(name), name)
        return [
            name
            for normalized, name in first_spellings.items()
            if normalized not in reserved_names
        ]

    def _stamp(self) -> tuple[Column, dict[str, str]]:
        """Return the load time expression and the name and type of the source column it requires, if any."""
        if isinstance(self.load_time, datetime):
            return timestamp_literal(self.load_time), {}
        if self.load_time == INGEST_CLOCK:
            return utc_now(), {}
        return col(self.load_time), (
            {} if self.load_time == LANDING_TIME else {self.load_time: "timestamp_ntz"}
        )

    def _ingest(self, batch_df: DataFrame) -> DataFrame:
        headers_df, added_types, (load_time, load_time_schema) = (
            self.deliveries.headed(batch_df),
            self.added_columns(),
            self._stamp(),
        )
        new_cols = (
            self._new_names(
                headers_df, [*self.feed.header, *added_types, *load_time_schema]
            )
            if self.add_columns
            else []
        )
        untyped_cols = (
            new_cols
            if files.exists(self.spark, f"{self.path}_types.json")
            else [*self.feed.header, *new_cols]
        )
        inferred_types = (
            infer_column_types(self.deliveries.records(headers_df), untyped_cols)
            if self.infer_types and untyped_cols
            else {}
        )
        types = (
            self._pinned_types(inferred_types)
            | added_types
            | {name: inferred_types.get(name, "string") for name in new_cols}
        )
        records_df = parse_by_header(
            headers_df, types | load_time_schema, self.deliveries.records
        )
        columns = [
            named(name).alias(self.feed.bronze_renames.get(name, name))
            for name in types
        ]
        return records_df.select(
            "file_name", *columns, RESCUED_DATA_COLUMN, load_time.alias("load_time")
        )


def fact_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    infer_types: bool = False,
    add_columns: bool = False,
) -> DataFrame:
    """Append records from new transaction files to bronze, rescuing values that do not match the schema."""
    deliveries = Deliveries.of_feed(spark, data_dir, FACT)
    lake = open_lake(spark, lake)
    return (
        Bronze(deliveries, FACT, lake, INGEST_CLOCK, infer_types, add_columns)
        .run()
        .drop("load_time")
    )


def dim_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    infer_types: bool = False,
    add_columns: bool = False,
) -> DataFrame:
    """Append records from new customer files to bronze, rescuing values that do not match the schema."""
    deliveries = Deliveries.of_feed(spark, data_dir, DIM)
    lake = open_lake(spark, lake)
    return (
        Bronze(deliveries, DIM, lake, INGEST_CLOCK, infer_types, add_columns)
        .run()
        .drop("load_time")
    )
