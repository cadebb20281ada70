"""Column expressions for parsing CSV text whose header is not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
    zip_with,
)

QUOTED_OR_BARE_FIELD = r'"((?:[^"]++|"")*+)",|([^,]*+),'
BARE_PART_OR_DOUBLED_QUOTE = r'\n([^\n]*+)(?:\n\z|(\n))|(")"'


def lines_of(content: Column) -> Column:
    """Split file content on LF or CRLF, dropping empty lines."""
    return array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")


def to_single_field_record(text: Column) -> Column:
    """Encode ``text`` as a single-field CSV record, quoting it if necessary."""
    quoted = concat_ws("", lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'\A[^",\r\n]+\z'), text).otherwise(quoted)


def mask_newlines(record: Column) -> Column:
    """Replace each LF with a visible placeholder, preserving the record's field count and types."""
    return replace(record, lit("\n"), lit("\N{SYMBOL FOR LINE FEED}"))


def fields_of(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields.

    Double-quoted fields may contain commas and escape a quote by doubling it. Any other quote is treated
    as a literal. Lines without quotes, by far the most common case, skip the regex parsing.
    """
    # A line contains no LF, so LF can delimit each field's quoted and unquoted parts; one of the two is empty.
    parts = regexp_replace(concat(line, lit(",")), QUOTED_OR_BARE_FIELD, "$1\n$2\n")
    field_per_line = regexp_replace(parts, BARE_PART_OR_DOUBLED_QUOTE, "$1$2$3")
    return when(line.contains('"'), split(field_per_line, "\n")).otherwise(
        split(line, ",")
    )


def parse_multiline_record(record: Column) -> Column:
    """Parse a CSV record that may have embedded or surrounding line breaks. Slower than :func:`fields_of`."""
    text = concat(btrim(record, lit("\r\n")), lit(","))
    quoted, unquoted = (
        regexp_extract_all(text, lit(QUOTED_OR_BARE_FIELD), group) for group in (1, 2)
    )
    return zip_with(
        quoted, unquoted, lambda q, u: concat(replace(q, lit('""'), lit('"')), u)
    )
