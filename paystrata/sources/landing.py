"""Read landing files from a folder or from a table of ``(file_name, landed_at, content)`` rows.

Files in a table have one record per line. Files in a folder may contain multiline quoted fields.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    greatest,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    substr,
    transform,
    when,
)

from paystrata.feeds import Feed
from paystrata.functions.csv_text import fields_of, parse_multiline_record, lines_of
from paystrata.functions.times import FULL_PRECISION_OPTIONS, as_utc
from paystrata.operators.frames import empty_frame, evaluate_once, union_all
from paystrata.settings import get_setting
from paystrata.sources.tables import file_stream_reader, read_table, stream_table
from paystrata.storage.files import escape_glob, qualify_path

# CSV dialect for landing files written by the warehouse. Any string round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "2000000",
    **FULL_PRECISION_OPTIONS,
}

LINES_PER_BLOCK = 2_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Omit lineSep because incoming files may also use CRLF line endings.
_CSV_READ_OPTIONS = {
    name: value for name, value in CSV_OPTIONS.items() if name != "lineSep"
}


def file_uri() -> Column:
    return col("_metadata.file_path").alias("uri")


def _to_file_metadata(listing: DataFrame, prefix_length: int) -> DataFrame:
    """Derive ``file_name`` by stripping the path prefix, and ``landed_at`` from the modification time."""
    return listing.select(
        "path",
        substr("path", lit(prefix_length + 1)).alias("file_name"),
        as_utc(col("modificationTime")).alias("landed_at"),
        file_uri(),
        col("length").alias("bytes"),
    )


def list_files(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Recursively list the files in a folder without reading their contents."""
    reader = file_stream_reader(spark) if streaming else spark.read
    listing = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return _to_file_metadata(listing, len(qualify_path(spark, folder)) + 1)


def split_header_and_lines(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the ``header`` line (null for an empty file) and the record ``lines``."""
    lines = col("_lines")
    return evaluate_once(files, "_lines", lines_of(col("content"))).select(
        *[name for name in files.columns if name != "content"],
        get(lines, 0).alias("header"),
        F.slice(lines, 2, size(lines)).alias("lines"),
    )


def cut_into_blocks(files: DataFrame) -> DataFrame:
    """Like :func:`split_header_and_lines`, but return one row per numbered ``block`` of lines."""
    block_starts = sequence(
        lit(1), greatest(size("lines"), lit(1)), lit(LINES_PER_BLOCK)
    )
    blocks = transform(
        block_starts, lambda start: F.slice("lines", start, LINES_PER_BLOCK)
    )
    file_lines = split_header_and_lines(files)
    return file_lines.select(
        *file_lines.columns[:-1], posexplode(blocks).alias("block", "lines")
    )


def line_blocks(files: DataFrame) -> DataFrame:
    """Split files into blocks and repartition them evenly for parallel parsing.

    Each file is read by a single task regardless of size, and parsing a line costs far more than shuffling it.
    """
    return cut_into_blocks(files).repartition("file_name", "block")


def headed_blocks(files: DataFrame) -> DataFrame:
    return line_blocks(files).withColumn("names", fields_of(col("header")))


def records_of_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("line", explode("lines")).withColumn(
        "fields", fields_of(col("line"))
    )


def _add_header_names(listing: DataFrame) -> DataFrame:
    """Add each file's header columns as ``names``, dropping files without a header.

    The listing is collected to the stream's driver, which produced it in the first place.
    """
    spark = listing.sparkSession
    arrow_listing = listing.toArrow()
    if len(arrow_listing) == 0:
        return empty_frame(spark, listing.schema).withColumn("names", array(lit("")))
    text_df = spark.read.text(
        [escape_glob(path) for path in arrow_listing["path"].to_pylist()],
        recursiveFileLookup=True,
    )
    first_split = text_df.filter(
        (col("_metadata.file_block_start") == 0) & (col("value") != "")
    )
    lines = first_split.select(
        file_uri(), "value", monotonically_increasing_id().alias("place")
    )
    headers = lines.groupBy("uri").agg(
        fields_of(min_by("value", "place")).alias("names")
    )
    files_with_headers = spark.createDataFrame(arrow_listing, listing.schema).join(
        headers, "uri"
    )
    return spark.createDataFrame(
        files_with_headers.toArrow(), files_with_headers.schema
    )


def _read_by_position(
    spark: SparkSession, paths: list[str], num_columns: int
) -> DataFrame:
    """Read each record's ``fields`` by position, recovering any beyond the header from the raw record text."""
    columns = [f"_c{index}" for index in range(num_columns)]
    schema = ", ".join(f"{name} string" for name in (*columns, "raw"))
    reader = spark.read.options(recursiveFileLookup=True, **_CSV_READ_OPTIONS)
    df = reader.csv(paths, schema, columnNameOfCorruptRecord="raw")
    extra_fields = F.slice(
        parse_multiline_record(col("raw")), num_columns + 1, length("raw")
    )
    fields = when(col("raw").isNull(), array(*columns)).otherwise(
        concat(array(*columns), extra_fields)
    )
    return df.select(file_uri(), fields.alias("fields"))


def _read_csv_records(headed: DataFrame) -> DataFrame:
    """Read files of any size with Spark's CSV reader, using one scan per distinct header column count."""
    spark = headed.sparkSession
    paths_by_column_count = defaultdict(list)
    for path, num_columns in headed.select("path", size("names")).collect():
        paths_by_column_count[num_columns].append(escape_glob(path))
    scans = [
        _read_by_position(spark, paths_by_column_count[num_columns], num_columns)
        for num_columns in paths_by_column_count
    ]
    return union_all(
        scans or [empty_frame(spark, "uri string, fields array<string>")]
    ).join(headed, "uri")


@dataclass(frozen=True)
class Deliveries:
    """A stream of CSV ``files`` and the functions that parse each micro-batch.

    ``headed`` returns rows with ``file_name``, ``landed_at`` and the header's column ``names``. ``records`` expands
    those into one row per record, with its ``fields``.
    """

    files: DataFrame
    headed: Callable[[DataFrame], DataFrame] = _add_header_names
    records: Callable[[DataFrame], DataFrame] = _read_csv_records

    @classmethod
    def of_feed(cls, spark: SparkSession, data_dir: str, feed: Feed) -> "Deliveries":
        """Stream files from ``spark.paystrata.landing.<feed>`` if set, otherwise from the feed's landing table."""
        if folder := get_setting(spark, f"landing.{feed.name}"):
            return cls.below(spark, folder)
        return cls(
            stream_table(spark, data_dir, feed.landing_input),
            headed_blocks,
            records_of_blocks,
        )

    @classmethod
    def below(cls, spark: SparkSession, folder: str) -> "Deliveries":
        """Stream the files under a folder, using their relative paths as file names."""
        return cls(list_files(spark, folder, streaming=True).drop("bytes"))

    @classmethod
    def announced(cls, spark: SparkSession, manifest_dir: str) -> "Deliveries":
        """Stream files from the completed folders listed, one path per line, in text files in ``manifest_dir``."""

        def read_headers(batch: DataFrame) -> DataFrame:
            session = batch.sparkSession
            folders = [escape_glob(folder) for (folder,) in batch.collect()]
            listing = session.read.load(
                folders, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
            )
            return _add_header_names(_to_file_metadata(listing, 0).drop("bytes"))

        return cls(
            file_stream_reader(spark).text(f"{escape_glob(manifest_dir)}/*.txt"),
            read_headers,
        )
