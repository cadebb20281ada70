"""Helpers for building input tables and comparing results."""

import io
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from paystrata.plans.definitions import definition
from paystrata.settings import CONF_PREFIX
from paystrata.sources.tables import SCHEMAS
from paystrata.storage.lake import Lake

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "timestamp_ntz": pa.timestamp("us"),
}

# Force the large-scale code paths on small test tables: split hot keys and disable broadcast joins.
LARGE_SCALE_CONF = {
    f"{CONF_PREFIX}hotKeyRows": 8,
    f"{CONF_PREFIX}edgesPerChunk": 50,
    f"{CONF_PREFIX}broadcastBytes": -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _schema(schema_ddl: str) -> pa.Schema:
    fields = [column.split() for column in schema_ddl.split(",")]
    return pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])


def arrow_schema(table_name: str) -> pa.Schema:
    return _schema(SCHEMAS[table_name])


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema string such as ``"key int, text string"``."""
    schema = _schema(schema_ddl)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema), schema_ddl)


def evaluate(
    spark: SparkSession,
    column_func: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each of ``values`` and return the results."""
    df = make_df(spark, f"value {data_type}", [[value] for value in values])
    return df.select(column_func(col("value"))).toArrow()[0].to_pylist()


def append_input_file(
    folder: Path, table_name: str, rows: Iterable[dict] | pa.Table
) -> str:
    """Append ``rows`` as one Parquet file to an input table under ``folder``; omitted columns are null."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(list(rows), arrow_schema(table_name))
    )
    pq.write_table(arrow_table, table_dir / "_draft")
    (table_dir / "_draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(folder)


def stop(*_arguments, **_options) -> None:
    """Simulate a job crash when patched in for a pipeline step."""
    raise InterruptedError("stopped for the test")


def drop_last_checkpoint_commits(lake: Lake) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(lake.gold).parent.rglob("*_checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(statement).arrow())


def run_sql_definition(name: str, folder: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the tables in ``folder``."""
    return run_sql(definition(name), folder)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _iter_scan_shuffle_flags(
    node, folder: str, is_shuffled: bool = False
) -> Iterator[bool]:
    name, children = node.nodeName(), node.children()
    if name == "AdaptiveSparkPlan":
        yield from _iter_scan_shuffle_flags(node.executedPlan(), folder)
    if name.startswith("Scan parquet") and any(
        folder in file for file in node.relation().inputFiles()
    ):
        yield is_shuffled
    is_broadcast_semi_join = (
        name == "BroadcastHashJoin" and node.joinType().toString() == "LeftSemi"
    )
    for i in range(children.size()):
        yield from _iter_scan_shuffle_flags(
            children.apply(i),
            folder,
            name == "Exchange" or (is_shuffled and not is_broadcast_semi_join),
        )


@contextmanager
def shuffled_scans(spark: SparkSession, folder: str) -> Iterator[list[bool]]:
    """Record whether each scan of ``folder`` in the block's Parquet writes feeds a shuffle.

    Scans filtered by a broadcast semi join before the shuffle do not count as shuffled.
    Automatic broadcast joins are disabled within the block to mimic large batches.
    """
    shuffle_flags = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffle_flags.extend(
            _iter_scan_shuffle_flags(
                writer._df._jdf.queryExecution().executedPlan(), folder
            )
        )
        original_write(writer, *args, **kwargs)

    no_broadcast = session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with no_broadcast, patch.object(DataFrameWriter, "parquet", record_scans_and_write):
        yield shuffle_flags


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return list(
        zip(
            *[column.to_pylist() for column in _to_arrow_table(data).columns],
            strict=True,
        )
    )


def collect_multiset(data: DataFrame | pa.Table) -> Counter:
    return Counter(collect_tuples(data))


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual_table = _to_arrow_table(actual)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    exact_columns = [
        field.name for field in actual_table.schema if field.type != pa.float64()
    ]
    actual_rows = collect_multiset(actual_table.select(exact_columns))
    expected_rows = collect_multiset(expected.select(exact_columns))
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected}, missing rows {missing}"
    sort_keys = [(name, "ascending") for name in exact_columns]
    for name in set(actual_table.column_names) - set(exact_columns):
        for actual_value, expected_value in zip(
            *[
                table.sort_by(sort_keys)[name].to_pylist()
                for table in (actual_table, expected)
            ],
            strict=True,
        ):
            assert actual_value == expected_value or math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            ), name


@contextmanager
def session_conf(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def settings(spark: SparkSession, values: dict[str, object]):
    """Return a context manager that temporarily overrides paystrata settings."""
    return session_conf(
        spark, {CONF_PREFIX + name: value for name, value in values.items()}
    )
