"""Extract JSON object members as columns. Input that is not a single JSON object never raises an error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    is_valid_utf8,
    lit,
    map_keys,
    split,
    struct,
    transform,
    when,
)

from paystrata.functions.json_text import (
    parse_json_object,
    parse_number_literals,
    extract_plain_values,
    restore_number_literals,
)
from paystrata.functions.text import empty_to_null
from paystrata.operators.frames import evaluate_once


def _parsed(text: Column) -> Column:
    return struct(
        parse_json_object(text).alias("members"),
        parse_number_literals(text).alias("written"),
    )


def with_json_members(df: DataFrame, text: Column, names: Sequence[str]) -> DataFrame:
    """Add ``is_object`` and a string column per named top-level member (null if missing, null or empty).

    Most objects contain exactly these members in this order and take a fast path that skips the JSON parser.
    """

    def extract_values(parsed: Column) -> Column:
        values = [
            restore_number_literals(parsed["members"][name], parsed["written"][name])
            for name in names
        ]
        return when(parsed["members"].isNotNull(), array(*values))

    plain_values = col("_plain")
    values = col("_values")
    matched_df = df.withColumn(
        "_plain", when(is_valid_utf8(text), extract_plain_values(text, names))
    )
    values_expr = when(plain_values != text, split(plain_values, '"')).otherwise(
        transform(array(_parsed(text)), extract_values)[0]
    )
    return evaluate_once(matched_df, "_values", values_expr).select(
        *df.columns,
        values.isNotNull().alias("is_object"),
        *[empty_to_null(values[index]).alias(name) for index, name in enumerate(names)],
    )


def with_member_names(
    df: DataFrame, text: Column, expected_names: list[str]
) -> DataFrame:
    """Add each object's distinct ``member_names``. Objects with exactly ``expected_names`` skip the JSON parser."""
    is_plain = is_valid_utf8(text) & (
        extract_plain_values(text, expected_names) != text
    )
    names = when(is_plain, lit(expected_names)).otherwise(
        array_distinct(map_keys(parse_json_object(text)))
    )
    return evaluate_once(df, "member_names", names)


def explode_members(df: DataFrame, text: Column) -> DataFrame:
    """Return one row per top-level member with its ``name``, its ``text`` and the object's full ``members`` map."""
    parsed_df = evaluate_once(df, "_parsed", _parsed(text))
    return parsed_df.select(
        "*", explode("_parsed.members").alias("name", "text")
    ).select(
        *df.columns,
        "name",
        restore_number_literals(col("text"), col("_parsed.written")[col("name")]).alias(
            "text"
        ),
        "_parsed.members",
    )
