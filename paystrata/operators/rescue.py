"""Cast string records to a schema, preserving nonconforming values as rescued data."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from paystrata.functions.json_text import to_json_object
from paystrata.functions.text import empty_to_null, named, parse_as

RESCUED_DATA_COLUMN = "_rescued_data"
FILE_PATH_COLUMN = "_file_path"

# Headers are single lines, so names containing a newline cannot collide with source columns.
_TEXT = "\ntext"
_UNFIT = "\nunfit"
_IRREGULAR = "\nirregular"


def _member_struct(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), text.alias("text"))


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``types`` and list failed casts in ``_UNFIT``, which is null if there are none."""
    cast_cols = [name for name, data_type in types.items() if data_type != "string"]
    raw_cols = {name: f"{_TEXT}{index}" for index, name in enumerate(cast_cols)}
    typed_df = df.withColumns(
        {raw_cols[name]: named(name) for name in cast_cols}
        | {name: parse_as(named(name), types[name]) for name in cast_cols}
    )
    members = array().cast("array<struct<name: string, text: string>>")
    any_cast_failed = lit(False)
    for name, raw_col in raw_cols.items():
        cast_failed = named(name).isNull() & col(raw_col).isNotNull()
        members = concat(
            members,
            array_repeat(
                _member_struct(lit(name), col(raw_col)), cast_failed.cast("int")
            ),
        )
        any_cast_failed |= cast_failed
    return typed_df.withColumn(_UNFIT, when(any_cast_failed, members)).drop(
        *raw_cols.values()
    )


def _rescued_data(*member_arrays: Column) -> Column:
    members = concat(
        *[coalesce(member_array, array()) for member_array in member_arrays]
    )
    members_with_path = concat(
        sort_array(members),
        array(_member_struct(lit(FILE_PATH_COLUMN), col("file_name"))),
    )
    return when(
        coalesce(*member_arrays).isNotNull() & (size(members) > 0),
        to_json_object(members_with_path),
    )


def cast_with_rescue(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``types`` and add ``_rescued_data``.

    Values that fail to cast become null and are preserved in ``_rescued_data``: a JSON object sorted by
    name, ending with the record's ``file_name`` as ``_file_path``. It is null for a clean record.
    """
    return (
        _cast_columns(df, types)
        .withColumn(RESCUED_DATA_COLUMN, _rescued_data(col(_UNFIT)))
        .drop(_UNFIT)
    )


def _unmapped_fields(record: Column) -> Column:
    """Return a record's non-empty ``fields`` whose indices are not in ``places``, paired with their ``names``."""

    def to_unmapped_member(text: Column, index: Column) -> Column:
        name = coalesce(
            get(record["names"], index), concat(lit("_c"), index.cast("string"))
        )
        return when(
            (text != "") & ~array_contains(record["places"], index),
            _member_struct(name, text),
        )

    return array_compact(transform(record["fields"], to_unmapped_member))


def parse_by_header(
    headers_df: DataFrame,
    types: Mapping[str, str],
    read_records: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse CSV files into typed records, resolving columns by name from each file's header.

    ``headers_df`` has the header ``names`` for each file or file split, and ``read_records`` expands each row into one
    row per record with its ``fields``. Spark's CSV reader maps by position and silently swaps the values of reordered
    columns. Here, missing columns are null. Failed casts are rescued as in :func:`cast_with_rescue`, as are non-empty
    fields of unknown columns: under their header name, or as ``_c<position>`` for fields beyond the header.
    """
    names = col("names")
    field_indices = col("places")
    fields = col("fields")
    indexed_df = headers_df.withColumn(
        "places",
        array(*[(array_position(names, name) - 1).cast("int") for name in types]),
    )
    fields_df = read_records(
        indexed_df.withColumn(
            "all_bound", size(array_remove(field_indices, -1)) == size(names)
        )
    )
    # Only the last step runs outside codegen, and fully mapped records do not carry their header into it.
    is_fully_mapped = col("all_bound") & (size(fields) <= size(names))
    records_df = fields_df.select(
        "file_name",
        "landed_at",
        *[
            empty_to_null(get(fields, field_indices[index])).alias(name)
            for index, name in enumerate(types)
        ],
        when(~is_fully_mapped, struct(names, field_indices, fields)).alias(_IRREGULAR),
    )
    rescued_data = _rescued_data(col(_UNFIT), _unmapped_fields(col(_IRREGULAR)))
    return (
        _cast_columns(records_df, types)
        .withColumn(RESCUED_DATA_COLUMN, rescued_data)
        .drop(_UNFIT, _IRREGULAR)
    )
