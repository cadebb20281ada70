import gzip
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from paystrata.llm.archive import (
    archive_pages,
    archive_records,
    list_captures,
    read_archive,
)
from paystrata.llm.definitions import ARCHIVED_PAGES_SQL
from paystrata.llm.queries import archived_pages
from paystrata.llm.warc import read_warc_files, write_warc_files
from tests.llm.corpus import run_duckdb_query, table, with_conflicting_columns
from tests.support import assert_tables_equal, collect_multiset, data_dir

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block: bytes, *headers: bytes) -> bytes:
    return b"\r\n".join(
        [
            b"WARC/1.0",
            *headers,
            b"content-length:  %d" % len(block),
            b"",
            block,
            b"",
            b"",
        ]
    )


# Synthetic records with unusual header formatting and non-text bytes.
BINARY_PAYLOAD = bytes(range(256)) * 5 + b"\r\n\r\nWARC/1.0\r\n\r\n"
HTTP_CONTENT_TYPE_HEADER = b"CONTENT-TYPE:application/http;msgtype=response"
WARC_RECORDS = [
    record(b"software: test", b"WARC-Type: warcinfo"),
    record(
        b"HTTP/1.1 200 OK\r\nX-Name: caf\xe9\r\n\r\n" + BINARY_PAYLOAD,
        b"WARC-Type: response",
        HTTP_CONTENT_TYPE_HEADER,
    ),
    record(
        b"HTTP/1.0 404 Not Found\r\n\r\n" + BINARY_PAYLOAD,
        b"warc-type: response",
        "X-Note: é".encode(),
        HTTP_CONTENT_TYPE_HEADER,
    ),
    *[record(BINARY_PAYLOAD, b"WARC-Type: resource")] * 2,
    record(b"HTTP/1.1 200 OK\r\ncut off\r\n", HTTP_CONTENT_TYPE_HEADER),
    record(b""),
]


def test_sample_pages_match_sql_definition(spark):
    input_dir = data_dir("sf0.01")
    assert_tables_equal(
        archived_pages(spark, input_dir),
        run_duckdb_query(ARCHIVED_PAGES_SQL, input_dir, "pages"),
    )


def test_handles_edge_case_pages_and_payload_skew(spark, tmp_path, either_size):
    bodies = [
        None,
        "",
        "é" * 500,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\n\r\n" * 99,
        "long " * 500_000,
    ]
    rows = [
        (10 * body_index + copy_index, "http://example.com/", body)
        for body_index, body in enumerate(bodies)
        for copy_index in range(3)
    ]
    rows += [(page_id, None, "hot" * 400) for page_id in range(100, 400)]
    rows += [(None, None, "hot" * 400), (None, None, "y" * 2_000), rows[-1], rows[-2]]
    rows += [(-7, "http://example.com/\r\nWARC-Type: revisit\r\n\r\n", "alone")]
    with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_tables_equal(
        archived_pages(spark, str(tmp_path)),
        run_duckdb_query(ARCHIVED_PAGES_SQL, str(tmp_path), "pages"),
    )


def test_archive_round_trips_records_and_deduplicates_payloads(
    spark, tmp_path, scratch, either_size
):
    input_df = table(
        spark, "record binary", [[value] for value in (*WARC_RECORDS, None)]
    )
    archive_records(
        with_conflicting_columns(input_df), str(tmp_path / "archive"), scratch
    )
    assert collect_multiset(read_archive(spark, str(tmp_path / "archive"))) == Counter(
        (value,) for value in WARC_RECORDS
    )
    assert sorted(
        pq.read_table(tmp_path / "archive/payloads")["payload"].to_pylist()
    ) == [BINARY_PAYLOAD, b"software: test"]
    with pytest.raises(FileExistsError):
        archive_records(input_df, str(tmp_path / "archive"), scratch)


@pytest.mark.parametrize("compress", [False, True])
def test_page_archive_exports_valid_warc_files(spark, tmp_path, scratch, compress):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (1, "http://example.com/a", "é" * 600),
            (2, "http://example.com/b", "é" * 600),
        ],
    )
    archive_pages(
        pages_df,
        str(tmp_path / "archive"),
        scratch,
        captured_at=datetime(2024, 4, 1, tzinfo=UTC),
    )
    restored_df = read_archive(spark, str(tmp_path / "archive"))
    write_warc_files(restored_df, str(tmp_path / "files"), compress)
    warc_df = read_warc_files(spark, str(tmp_path / "files"))
    assert collect_multiset(warc_df) == collect_multiset(restored_df)
    revisit, response = sorted(
        (value for (value,) in collect_multiset(warc_df)), key=len
    )
    assert (
        b"\r\nWARC-Date: 2024-04-01T00:00:00Z\r\n" in revisit
        and b"identical-payload-digest" in revisit
    )
    assert response.endswith(
        ("Content-Length: 1200\r\n\r\n" + "é" * 600 + "\r\n\r\n").encode()
    )
    captures = sorted(
        collect_multiset(
            list_captures(restored_df, scratch).select(
                "url", "payload_bytes", "refers_to"
            )
        )
    )
    assert captures == [
        ("http://example.com/a", 1_200, 2),
        ("http://example.com/b", 1_200, None),
    ]


def test_reads_per_record_gzip_and_rejects_truncated_files(spark, tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(map(gzip.compress, WARC_RECORDS)))
    assert collect_multiset(read_warc_files(spark, str(tmp_path))) == Counter(
        (value,) for value in WARC_RECORDS
    )
    (tmp_path / "cut.warc").write_bytes(WARC_RECORDS[1][:-9])
    with pytest.raises(PySparkException, match="stated length"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_detects_corrupted_payload(spark, tmp_path, scratch):
    archive_pages(
        table(spark, PAGES_SCHEMA, [(1, None, "text")]),
        str(tmp_path / "sound"),
        scratch,
    )
    # Copy the archive with a deliberately corrupted payload.
    payloads = pq.read_table(tmp_path / "sound/payloads").drop_columns("payload")
    pq.write_to_dataset(
        payloads.append_column("payload", pa.array([b"tent"])),
        tmp_path / "damaged/payloads",
    )
    pq.write_to_dataset(
        pq.read_table(tmp_path / "sound/heads"), tmp_path / "damaged/heads"
    )
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, str(tmp_path / "damaged")).collect()


def test_handles_empty_input(spark, tmp_path, scratch):
    archive_pages(table(spark, PAGES_SCHEMA, []), str(tmp_path / "archive"), scratch)
    assert list_captures(
        read_archive(spark, str(tmp_path / "archive")), scratch
    ).isEmpty()
