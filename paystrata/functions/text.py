"""Strict number parsing and escaping of free text."""

import string

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    replace,
    to_json,
    translate,
    when,
)

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
NUMBER_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
}

# Escape the ampersand first, since the other entities contain one.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that non-ASCII characters never map to ASCII letters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_as(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null for invalid or out-of-range values.

    Numbers consist of an optional sign and ASCII digits, optionally padded with spaces; a double may also have
    a fractional part. This is stricter than Spark's cast, which also accepts tabs, exponents and ``NaN``.
    """
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    return (
        when(text.rlike(NUMBER_PATTERNS[data_type]), value)
        if data_type in NUMBER_PATTERNS
        else value
    )


def html_escaped(value: Column) -> Column:
    """HTML-escape a value, rendering null as an empty string."""
    text = coalesce(value.cast("string"), lit(""))
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def safe_name(text: Column, also: str = "") -> Column:
    """Sanitize text for use as a directory or namespace name: keep safe names and hash all others.

    Distinct inputs get distinct names even on a case-insensitive file system or catalog. ``also`` lists
    the punctuation allowed in a safe name in addition to the underscore.
    """
    digest = concat(lit("x_"), md5(to_json(array(text))))
    return when(
        text.rlike(rf"\A(?!x_)[a-z][a-z0-9_{re.escape(also)}]{{0,63}}\z"), text
    ).otherwise(digest)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of all conditions that are true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def first_matching_name(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])
