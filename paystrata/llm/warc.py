"""Build, parse, read and write WARC 1.1 records (ISO 28500) as binary columns."""

import io
import re
from collections.abc import Iterator
from gzip import GzipFile
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    endswith,
    get,
    least,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    substring,
    substring_index,
    when,
)

from paystrata.storage import files

CRLF = "\r\n"
BLANK_LINE = 2 * CRLF
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
RECORDS_PER_BATCH = 100

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)


def header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a WARC or HTTP header ending in a blank line. Null fields are omitted and line breaks percent-encoded."""
    values = [
        replace(value.cast("string"), lit("\r"), lit("%0D"))
        for value in fields.values()
    ]
    values = [replace(value, lit("\n"), lit("%0A")) for value in values]
    lines = [
        concat(lit(f"{name}: "), value)
        for name, value in zip(fields, values, strict=True)
    ]
    return concat_ws(CRLF, lit(first_line), *lines, lit(CRLF))


def record_id(name: Column) -> Column:
    """Return a deterministic record id: a version 8 UUID derived from the SHA-256 of ``name``."""
    return regexp_replace(
        sha2(name, 256),
        r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _first_header(data: Column) -> Column:
    """Return everything before the first blank line. The cast and ``substring_index`` preserve invalid UTF-8."""
    return substring_index(data.cast("string"), BLANK_LINE, 1)


def field(record: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing. Field names are case-insensitive."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)"
    return rtrim(get(regexp_extract_all(_first_header(record), lit(pattern), 1), 0))


def split_records(records: DataFrame) -> DataFrame:
    """Split each non-null ``record`` into ``head`` (the WARC header and any HTTP header) and ``payload``.

    A record consists of its head, its payload and a trailing blank line. The job fails if that line is missing.
    """
    record = col("record")
    size = octet_length("record") - len(BLANK_LINE)
    is_terminated = endswith(record, lit(BLANK_LINE.encode()))
    is_http = lower(field(record, "Content-Type")).startswith("application/http")
    headers = when(
        is_http, substring_index(record.cast("string"), BLANK_LINE, 2)
    ).otherwise(_first_header(record))
    head_size = least(octet_length(headers) + len(BLANK_LINE), size)
    validated = when(is_terminated, head_size).otherwise(
        raise_error("a WARC record does not end in a blank line")
    )
    with_head_size = records.filter(record.isNotNull()).select(
        record, validated.alias("cut")
    )
    head = substring(record, 1, col("cut"))
    payload = substring(record, col("cut") + 1, size - col("cut"))
    return with_head_size.select(head.alias("head"), payload.alias("payload"))


def write_warc_files(
    records: DataFrame, path: str, compress: bool = True, records_per_file: int = 10_000
) -> None:
    """Write the ``record`` column as ``.warc`` or ``.warc.gz`` files to a new directory, committed atomically.

    A compressed file is a single gzip stream, so it supports sequential reads but not seeking to a record offset.
    """
    spark = records.sparkSession
    temp_dir = files.make_temp_path(path)
    record = col("record")
    bodies = records.filter(record.isNotNull()).select(
        substring(record, 1, octet_length(record) - len(BLANK_LINE))
    )
    writer = bodies.select(bodies[0].cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(temp_dir, "gzip" if compress else "none", lineSep=BLANK_LINE)
    for name in files.list_matching_paths(spark, temp_dir, "part-*"):
        files.commit_path(
            spark, f"{temp_dir}/{name}", f"{temp_dir}/{name.replace('.txt', '.warc')}"
        )
    files.commit_path(spark, temp_dir, path)


def _iter_records(content: bytes, path: str) -> Iterator[bytes]:
    stream = (
        GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while head := stream.readline():
        while not head.endswith(BLANK_LINE.encode()) and (line := stream.readline()):
            head += line
        length_match = _CONTENT_LENGTH_PATTERN.search(head)
        if not head.startswith(b"WARC/") or not length_match:
            raise ValueError(
                f"{path} holds something that is no WARC header: {head[:80]!r}"
            )
        body = stream.read(int(length_match[1]) + len(BLANK_LINE))
        if body[int(length_match[1]) :] != BLANK_LINE.encode():
            raise ValueError(
                f"{path} holds a record that does not have its stated length"
            )
        yield head + body


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every ``record`` from the WARC files in ``input_dir``, byte for byte. A corrupt file fails the job.

    Files may be uncompressed, or gzipped per file or per record. Each file is loaded by a single task and must be
    under 2 GB; the standard recommends 1 GB.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, path in zip(batch["content"], batch["path"], strict=True):
                record_iter = _iter_records(content.as_py(), path.as_py())
                while records := list(islice(record_iter, RECORDS_PER_BATCH)):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})

    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files_df.select("content", "path").mapInArrow(parse_files, "record binary")
