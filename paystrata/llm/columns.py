"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def text_bytes(name: str = "text") -> Column:
    return text_or_empty(name).cast("binary")


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row instead of per element in an array function."""
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def document_key(*extra_cols: Column | str) -> Column:
    """Build a non-null key shared only by rows with the same ``doc_id``, ``text`` and ``extra_cols``."""
    return concat_ws(
        ":", "doc_id", *[xxhash64(column) for column in ("text", *extra_cols)]
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
