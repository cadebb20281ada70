from datetime import datetime

from pyspark.sql.functions import spark_partition_id

from paystrata.operators.rescue import parse_by_header, cast_with_rescue
from paystrata.sources.landing import LINES_PER_BLOCK, headed_blocks, records_of_blocks
from paystrata.sources.tables import SCHEMAS
from tests.support import make_df, session_conf, collect_tuples

COLUMN_TYPES = {"full name": "string", "age": "int"}


def parse_csv_by_header(spark, content: str):
    files_df = make_df(
        spark, SCHEMAS["fact_landing"], [("é.csv", datetime(2024, 4, 1), content)]
    )
    return parse_by_header(
        headed_blocks(files_df), COLUMN_TYPES, records_of_blocks
    ).drop("file_name", "landed_at")


def test_columns_are_matched_by_exact_header_name(spark):
    assert collect_tuples(
        parse_csv_by_header(spark, 'age,"full name"\n 7 ," a, b"\n8\n,\n')
    ) == [
        (" a, b", 7, None),
        (None, 8, None),
        (None, None, None),
    ]


def test_schema_mismatches_are_rescued_in_column_name_order(spark):
    assert collect_tuples(
        parse_csv_by_header(spark, 'zone,age,AGE,age\n"{""q""}",1.5,3,4,,\\\n,9,,,,\n')
    ) == [
        (
            None,
            None,
            r'{"AGE":"3","_c5":"\\","age":"1.5","age":"4","zone":"{\"q\"}","_file_path":"é.csv"}',
        ),
        (None, 9, None),
    ]


def test_large_file_is_fully_parsed_across_multiple_partitions(spark):
    ages = range(5 * LINES_PER_BLOCK + 1)
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        parsed = collect_tuples(
            parse_csv_by_header(spark, "\n".join(["age", *map(str, ages)])).select(
                "age", spark_partition_id()
            )
        )
    assert sorted(age for age, _ in parsed) == list(ages)
    assert len({partition_id for _, partition_id in parsed}) > 2


def test_cast_with_rescue_rescues_uncastable_values(spark):
    raw_df = make_df(
        spark, "file_name string, age string", [("f", "4"), ("f", "old"), ("f", None)]
    )
    assert collect_tuples(cast_with_rescue(raw_df, {"age": "int"})) == [
        ("f", 4, None),
        ("f", None, '{"age":"old","_file_path":"f"}'),
        ("f", None, None),
    ]
