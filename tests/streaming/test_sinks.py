from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paystrata.operators.changes import ChangeSpec
from paystrata.sources.tables import stream_table
from paystrata.streaming.merges import upsert_versions, apply_changes
from paystrata.streaming.sinks import BatchSink, FileSink, process_available_input
from tests.support import collect_multiset, append_input_file, settings, collect_tuples


def append_and_read_stream(spark, inputs, *rows):
    """Append one input file of ``(city, row_id, avg_income)`` rows and return a stream over all such files."""
    columns = ["city", "row_id", "avg_income"]
    folder = append_input_file(
        inputs,
        "source_customers",
        [dict(zip(columns, row, strict=True)) for row in rows],
    )
    return stream_table(spark, folder, "source_customers").select(columns)


def test_max_files_per_batch_limits_micro_batch_size(spark, inputs, lake):
    with settings(spark, {"maxFilesPerBatch": 2}):
        for row_id in range(5):
            stream_df = append_and_read_stream(spark, inputs, ("a", row_id, 1))
    batch_sizes_df = BatchSink(
        stream_df, lake.log, lambda batch_df: batch_df.groupBy().count()
    ).run()
    assert sorted(collect_tuples(batch_sizes_df)) == [(1,), (2,), (2,)]


@pytest.mark.parametrize(
    ("scd_type", "expected"),
    [
        (1, [("a", 30, 3)]),
        (
            2,
            [
                ("a", 10, 1, 2, False),
                ("a", None, 2, 3, False),
                ("a", 30, 3, None, True),
            ],
        ),
    ],
)
def test_apply_changes_supports_custom_key_and_sequence_columns(
    spark, inputs, lake, scd_type, expected
):
    spec = ChangeSpec(["city"], "row_id", ["avg_income"])
    for rows in ([("a", 1, 10), ("a", 3, 30)], [("a", 2, None)]):
        target_df = apply_changes(
            append_and_read_stream(spark, inputs, *rows), lake.silver, spec, scd_type
        ).run()
    assert collect_multiset(target_df) == Counter(expected)


def test_running_sink_processes_new_input(spark, inputs, lake):
    sink = upsert_versions(
        append_and_read_stream(spark, inputs, (None, 1, 5)).drop("row_id"),
        lake.gold,
        ["city"],
        avg_income=F.max("avg_income"),
    )
    query = sink.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_tuples(sink.read()) == [(None, 5)]
        append_and_read_stream(spark, inputs, (None, 2, 9))
        query.processAllAvailable()
        assert collect_tuples(sink.read()) == [(None, 9)]
    finally:
        query.stop()


def test_sink_failure_leaves_no_active_queries(spark, inputs, lake):
    stream_df = append_and_read_stream(spark, inputs, ("a", 1, 0))
    with pytest.raises(StreamingQueryException):
        process_available_input(
            FileSink(stream_df.selectExpr("1 / avg_income AS rate"), lake.gold),
            FileSink(stream_df, lake.silver),
        )
    assert spark.streams.active == []
