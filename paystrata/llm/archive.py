"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores each distinct payload once, keyed by SHA-256.
``heads`` stores each record's exact header bytes and its payload digest, which is null if there is no payload.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    raise_error,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from paystrata.llm import warc
from paystrata.llm.columns import text_bytes
from paystrata.operators.frames import evaluate_once
from paystrata.operators.lookups import LookupTable
from paystrata.storage import files

PAGE_ID_FIELD = "WARC-Page-ID"
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def _payload_digest() -> Column:
    return when(octet_length("payload") > 0, unhex(sha2("payload", 256))).alias(
        "sha256"
    )


def _deduplicate_payloads(payloads: DataFrame, duplicates: LookupTable) -> DataFrame:
    """Deduplicate payloads by comparing bytes. Only duplicates are shuffled if their digests can be broadcast."""
    hashed = evaluate_once(
        payloads.select("payload"), "sha256", _payload_digest()
    ).filter(col("sha256").isNotNull())
    if not duplicates.is_broadcast:
        return hashed.distinct()
    return duplicates.attach_to(hashed, "left_anti").unionByName(
        duplicates.attach_to(hashed, "left_semi").distinct()
    )


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return (
        df.filter(col("sha256").isNotNull())
        .groupBy("sha256")
        .count()
        .filter(col("count") > 1)
    )


def _write(
    headers: DataFrame, payloads: DataFrame, duplicates: LookupTable, path: str
) -> None:
    spark = headers.sparkSession
    staging_path = files.make_temp_path(path)
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists, and an archive is never overwritten")
    headers.select("head", "sha256").write.parquet(
        f"{staging_path}/heads", compression="zstd"
    )
    _deduplicate_payloads(payloads, duplicates).write.parquet(
        f"{staging_path}/payloads", compression="zstd"
    )
    if not _find_duplicate_digests(
        spark.read.parquet(f"{staging_path}/payloads")
    ).isEmpty():
        raise ValueError(
            "different payloads have the same digest, or the input changed while it was archived"
        )
    files.commit_path(spark, staging_path, path)


def archive_records(records: DataFrame, path: str, scratch_dir: str) -> None:
    """Atomically write a new archive containing every WARC ``record``.

    Null records are skipped, duplicates are kept, and other columns are ignored. ``records`` is scanned several
    times, so materialize it first if it is expensive to compute.
    """
    parsed = warc.split_records(records)
    with files.temporary_folder(records.sparkSession, scratch_dir) as work_dir:
        headers = files.materialize(parsed.select("head", _payload_digest()), work_dir)
        _write(
            headers,
            parsed,
            LookupTable(_find_duplicate_digests(headers), "sha256", work_dir),
            path,
        )


def _build_page_header(is_revisit: Column, captured_at: datetime) -> Column:
    def build_record_id(page_id_col: str) -> Column:
        return warc.record_id(concat_ws(":", page_id_col, F.hex("sha256")))

    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    http_header = warc.header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, warc.IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(warc.header("WARC/1.1", warc_fields), http_header).cast("binary")


def archive_pages(
    pages: DataFrame,
    path: str,
    scratch_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
) -> None:
    """Write a new archive with one WARC record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Among pages that share a payload of at least
    ``min_revisit_bytes``, the one with the largest id gets a response record and the rest get revisit records that
    reference it. All other pages get response records, and their payloads are still deduplicated in storage.

    Null ids sort lowest, a null URL is written as ``about:blank``, and duplicate rows produce duplicate records.
    Other columns are ignored, and empty input produces an empty archive. Headers are built from digests and
    sizes alone, so identifying revisits does not shuffle payloads.
    """
    payloads = pages.select("page_id", "url", text_bytes("html").alias("payload"))
    metadata_cols = (
        _payload_digest(),
        sha1("payload").alias("sha1"),
        octet_length("payload").alias("size"),
    )
    with files.temporary_folder(pages.sparkSession, scratch_dir) as work_dir:
        metadata = files.materialize(
            payloads.select("page_id", "url", *metadata_cols), work_dir
        )
        groups = metadata.groupBy("sha256").agg(
            F.max("page_id").alias("original"), count("*").alias("count")
        )
        duplicates = LookupTable(groups.filter(col("count") > 1), "sha256", work_dir)
        has_original = col("original").isNotNull() & ~col("original").eqNullSafe(
            col("page_id")
        )
        is_revisit = has_original & (col("size") >= min_revisit_bytes)
        headers = duplicates.attach_to(metadata, "left").select(
            _build_page_header(is_revisit, captured_at).alias("head"),
            when(~is_revisit, col("sha256")).alias("sha256"),
        )
        _write(headers, payloads, duplicates, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct every ``record`` byte for byte. A missing payload or a digest mismatch fails the job.

    Both sides of the join are plain scans, so Spark can split partitions skewed by a very common payload.
    """
    headers = spark.read.parquet(f"{path}/heads")
    terminator = lit(warc.BLANK_LINE.encode())
    integrity_error = raise_error(
        concat(lit("missing or damaged payload "), F.hex("sha256"))
    )
    payload = when(_payload_digest() == col("sha256"), col("payload")).otherwise(
        integrity_error
    )
    joined = headers.filter(col("sha256").isNotNull()).join(
        spark.read.parquet(f"{path}/payloads"), "sha256", "left"
    )
    header_only = headers.filter(col("sha256").isNull()).select(
        concat("head", terminator).alias("record")
    )
    return joined.select(
        concat("head", payload, terminator).alias("record")
    ).unionByName(header_only)


def list_captures(records: DataFrame, scratch_dir: str) -> DataFrame:
    """List metadata for WARC response and revisit records, resolving each revisit to its referenced payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1, computed from the bytes), ``record_type``,
    ``refers_to`` (the response's page id) and ``url``. Missing fields and unresolved references yield nulls.
    """
    header = col("head")
    metadata = warc.split_records(records).select(
        warc.field(header, PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc.field(header, "WARC-Type").alias("record_type"),
        warc.field(header, "WARC-Target-URI").alias("url"),
        warc.field(header, "WARC-Record-ID").alias("record_id"),
        warc.field(header, "WARC-Refers-To").alias("original_id"),
    )
    captures = files.materialize(metadata, scratch_dir)
    responses = captures.filter(col("record_type") == "response")
    revisits = captures.filter(col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    referenced = responses.join(
        revisits.select(col("original_id").alias("record_id")).distinct(), "record_id"
    )
    original = F.max(
        struct(col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    )
    originals = referenced.groupBy("record_id").agg(original.alias("original"))
    lookup = LookupTable(
        originals.select(col("record_id").alias("original_id"), "original.*"),
        "original_id",
        scratch_dir,
    )
    resolved = responses.unionByName(
        lookup.attach_to(revisits, "left"), allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
