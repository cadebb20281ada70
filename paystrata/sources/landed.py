"""Read all of a feed's landed files as raw text for validation and cleanup jobs.

Both source types expose the same three views:

``listing``
    One row per file, with ``file_name`` and ``landed_at``.
``blocks``
    One or more rows per file, adding its size in ``bytes``, its ``header`` (null if missing) and a subset of its
    records as ``lines``. The ``block`` number is used to distribute large files across tasks.
``fingerprints``
    One row per file that has records, with the record count and a content ``fingerprint`` for detecting duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    size,
    when,
    xxhash64,
)

from paystrata.feeds import FEEDS, Feed
from paystrata.functions.csv_text import to_single_field_record
from paystrata.operators.frames import union_all
from paystrata.operators.lookups import LookupTable
from paystrata.settings import get_setting
from paystrata.sources import landing
from paystrata.sources.tables import read_table
from paystrata.storage.files import escape_glob, materialize

_FILE_COLUMNS = ["file_name", "landed_at", "bytes", "header"]


def read_records(
    reader: DataFrameReader, paths: list[str], *partition_fields: str
) -> DataFrame:
    """Read CSV records, including headers, as the file ``uri``, the raw ``line`` and an increasing ID (``place``).

    The schema has a single data field because Spark preserves the raw text of records with extra fields. Single-field
    records are re-serialized. ``partition_fields`` gives the name and type of each directory partition column.
    """
    schema = ", ".join(["field string", "raw string", *partition_fields])
    df = reader.options(**landing.CSV_OPTIONS).csv(
        paths, schema, columnNameOfCorruptRecord="raw", header=False
    )
    single_field_line = when(
        ~col("field").eqNullSafe("\r"),
        to_single_field_record(regexp_replace("field", r"\r\z", "")),
    )
    line = coalesce(btrim(col("raw"), lit("\r\n")), single_field_line)
    lines = df.select(landing.file_uri(), line.alias("line"), *df.columns[2:]).dropna(
        subset="line"
    )
    return lines.withColumn("place", monotonically_increasing_id())


@dataclass(frozen=True)
class FilesInTable:
    """Landing files stored as table rows, where ``content`` holds the full text with one record per line."""

    listing: DataFrame

    def without(self, processed_files: DataFrame) -> "FilesInTable":
        return FilesInTable(
            self.listing.join(processed_files, "file_name", "left_anti")
        )

    def blocks(self, spread: bool = False) -> DataFrame:
        files_with_size = self.listing.withColumn(
            "bytes", octet_length("content").cast("bigint")
        )
        return (landing.line_blocks if spread else landing.cut_into_blocks)(
            files_with_size
        )

    def fingerprints(self) -> DataFrame:
        hashed_files = landing.split_header_and_lines(
            self.listing.withColumn("fingerprint", sha2("content", 256))
        )
        file_stats = hashed_files.select(
            "file_name", "landed_at", "fingerprint", size("lines").alias("records")
        )
        return file_stats.filter(col("records") > 0)


@dataclass(frozen=True)
class FilesInFolder:
    """Landing files of any size under ``paths``, never loaded fully into memory. Quoted fields may span lines."""

    listing: DataFrame
    paths: list[str]
    scratch: str

    def without(self, processed_files: DataFrame) -> "FilesInFolder":
        """Exclude processed files from later reads. Remaining paths are collected to the driver, which listed them."""
        pending = materialize(
            self.listing.join(processed_files, "file_name", "left_anti"), self.scratch
        )
        return FilesInFolder(
            pending,
            [escape_glob(path) for (path,) in pending.select("path").collect()],
            self.scratch,
        )

    def blocks(self, spread: bool = False) -> DataFrame:
        lines = read_records(self._reader(), self.paths)
        position = col("place")
        headers = lines.groupBy("uri").agg(
            min_by("line", position).alias("header"), F.min(position).alias("start")
        )
        file_lookup = LookupTable(
            self.listing.join(headers, "uri", "left").select(
                "uri", "start", *_FILE_COLUMNS
            ),
            "uri",
            self.scratch,
        )
        block_cols = {
            "block": floor((position - col("start")) / landing.LINES_PER_BLOCK),
            "lines": array("line"),
        }
        records = (
            file_lookup.attach_to(lines)
            .filter(position > col("start"))
            .withColumns(block_cols)
        )
        header_blocks = file_lookup.table.withColumns(
            {"block": lit(0), "lines": array().cast("array<string>")}
        )
        blocks = union_all([header_blocks, records]).select(
            *_FILE_COLUMNS, "block", "lines"
        )
        return blocks.repartition("file_name", "block") if spread else blocks

    def fingerprints(self) -> DataFrame:
        """Hash each line with its position in its input split. Identical files are split identically within a scan."""
        lines = (
            self._reader()
            .text(self.paths, lineSep="\n")
            .select(
                landing.file_uri(),
                col("_metadata.file_block_start").alias("split"),
                monotonically_increasing_id().alias("place"),
                xxhash64("value").alias("line"),
            )
        )
        numbered_lines = lines.withColumn(
            "place",
            row_number().over(Window.partitionBy("uri", "split").orderBy("place")),
        )
        digest_parts = [
            bit_xor(xxhash64(lit(salt), "split", "place", "line")) for salt in (0, 1)
        ]
        digests = numbered_lines.groupBy("uri").agg(
            concat_ws(":", *digest_parts).alias("digest")
        )
        counts = (
            read_records(self._reader(), self.paths)
            .groupBy("uri")
            .agg((count("*") - 1).alias("records"))
        )
        file_stats = self.listing.join(digests, "uri").join(
            counts.filter(col("records") > 0), "uri"
        )
        fingerprint = concat_ws(":", "bytes", "digest").alias("fingerprint")
        return file_stats.select("file_name", "landed_at", fingerprint, "records")

    def _reader(self) -> DataFrameReader:
        return self.listing.sparkSession.read.option("recursiveFileLookup", True)


LandingSource = FilesInTable | FilesInFolder


def get_landing_source(
    spark: SparkSession, data_dir: str, feed: Feed, scratch_dir: str
) -> LandingSource:
    """Return the files currently in ``spark.paystrata.landing.<feed>`` if set, otherwise those in the feed's table."""
    if folder := get_setting(spark, f"landing.{feed.name}"):
        return FilesInFolder(
            materialize(landing.list_files(spark, folder), scratch_dir),
            [folder],
            scratch_dir,
        )
    return FilesInTable(read_table(spark, data_dir, feed.landing_input))


def union_all_feeds(
    spark: SparkSession,
    data_dir: str,
    scratch_dir: str,
    get_view: Callable[[LandingSource], DataFrame],
) -> DataFrame:
    """Apply ``get_view`` to each feed's landing source and union the results, tagged with a ``feed`` column."""
    views = {
        feed.name: get_view(get_landing_source(spark, data_dir, feed, scratch_dir))
        for feed in FEEDS
    }
    return union_all(df.withColumn("feed", lit(name)) for name, df in views.items())
