"""Helpers for building small test corpora."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import data_dir, physical_plan

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names the operators use internally, plus edge cases such as mixed case and dots.
CONFLICTING_COLUMNS = """document spans key row found statistics slice carried draw rank start digest size count copies first
    label score n_words epoch quality weight Target Sequence_ID piece a.b""".split()


def table(
    spark: SparkSession,
    schema_ddl: str,
    rows: Iterable[Sequence],
    num_partitions: int = 3,
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def sample(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir(scale), f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def run_duckdb_query(query: str, input_dir: str, table_name: str) -> pa.Table:
    path = Path(input_dir, f"{table_name}.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
        return pa.table(connection.sql(query).arrow())


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=num_words)
    )


def has_no_python_operators(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(df))
