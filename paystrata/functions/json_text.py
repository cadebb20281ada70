"""Strict parsing and compact serialization of JSON objects."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    create_map,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_MAP_TYPE = "map<string, string>"

PLAIN_VALUE_PATTERN = (
    r'(?:"([^"\\\x00-\x1f]*)"|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?)|null)'
)
NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
FRACTIONAL_VALUE_PATTERN = r"[:,\[]\s*(-?[0-9]+[.eE]|-0)"
# A Unicode noncharacter that distinguishes quoted number literals from real strings.
NUMBER_SENTINEL = "﷐"


def extract_plain_values(text: Column, names: Sequence[str]) -> Column:
    """Extract a flat JSON object's values as a quote-delimited string; non-matching text is returned unchanged.

    The object must have exactly the keys in ``names``, in order, with no escapes or nesting. This regex fast path
    is much cheaper than a full parse.
    """
    members_pattern = ", ?".join(
        rf'"\Q{name}\E": ?{PLAIN_VALUE_PATTERN}' for name in names
    )
    replacement = '"'.join(
        f"${2 * index + 1}${2 * index + 2}" for index in range(len(names))
    )
    return regexp_replace(text, rf"\A\{{{members_pattern}\}}\z", replacement)


def parse_json_object(text: Column) -> Column:
    """Parse the top-level members into a string map; return null unless ``text`` is exactly one UTF-8 JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is wrapped in an
    array that ends with a sentinel, which is the second element only if the text is a single value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"mark":"'), sentinel, lit('"}]'))

    def extract_single_object(elements: Column) -> Column:
        return when(
            (size(elements) == 2) & (get(elements, 1)["mark"] == sentinel),
            get(elements, 0),
        )

    parsed = from_json(wrapped, f"array<{STRING_MAP_TYPE}>", STRICT_JSON_OPTIONS)
    return when(is_valid_utf8(text), transform(array(parsed), extract_single_object)[0])


def parse_number_literals(text: Column) -> Column:
    """Parse an object with its numbers as sentinel-prefixed strings if Spark would reformat them; else return null.

    This is rarely needed. When read as a string, ``310.00`` becomes ``310.0`` and ``20000000.5`` becomes
    ``2.00000005E7``.
    """
    quoted = regexp_replace(text, NEXT_NUMBER_PATTERN, f'$1"{NUMBER_SENTINEL}$2"')
    return when(
        text.rlike(FRACTIONAL_VALUE_PATTERN),
        from_json(quoted, STRING_MAP_TYPE, STRICT_JSON_OPTIONS),
    )


def restore_number_literals(member: Column, marked: Column) -> Column:
    """Restore a member's original number formatting, including nested numbers, from :func:`parse_number_literals`."""
    unmarked = regexp_replace(
        marked, f'"{NUMBER_SENTINEL}([^"]*)"|{NUMBER_SENTINEL}', "$1"
    )
    return when(
        marked.isNotNull() & ~member.contains(NUMBER_SENTINEL), unmarked
    ).otherwise(member)


def to_json_object(members: Column) -> Column:
    """Serialize an array of ``(name, text)`` as a compact JSON object, preserving order and duplicate keys."""

    def serialize_member(member: Column) -> Column:
        member_json = to_json(create_map(member["name"], member["text"]))
        return btrim(member_json, lit("{}"))

    return concat(
        lit("{"), array_join(transform(members, serialize_member), ","), lit("}")
    )
