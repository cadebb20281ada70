"""Lossless chat templating and loss masking for training conversations."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    ceil,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from paystrata.llm.columns import bind_once, index_range

SPANS_TYPE = "array<struct<start: int, length: int>>"
TURNS_PER_BLOCK = 64


def _prefix_sums(values: Column) -> Column:
    """Return the prefix sums of ``values``, starting at 0. Works in blocks to avoid copying a long array per step."""

    def append_value(acc: Column, value: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + value)

    def append_block(acc: Column, block_index: Column) -> Column:
        block = F.slice(values, block_index * TURNS_PER_BLOCK + 1, TURNS_PER_BLOCK)
        return concat(
            acc,
            F.slice(
                aggregate(block, F.slice(acc, -1, 1), append_value), 2, TURNS_PER_BLOCK
            ),
        )

    block_indices = index_range(ceil(size(values) / TURNS_PER_BLOCK).cast("int"))
    return aggregate(block_indices, array(lit(0)).cast("array<int>"), append_block)


def _case_when(key: Column, cases: Mapping[str, str], default: Column) -> Column:
    return coalesce(
        *[when(key == name, value) for name, value in cases.items()], default
    )


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a conversation and its turns.

    ``markers`` maps each role to its opening and closing strings. Any other role is written between the first two
    strings of ``other``, and its turn ends with the third. Within texts and roles, ``escape`` is inserted after the
    first character of every control string and is itself escaped by doubling. This prevents text from injecting
    a turn and keeps the encoding reversible.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)
    trains_closing: bool = False

    def __post_init__(self):
        for left, right in product(self.controls, repeat=2):
            if (
                len(left) < 2
                or left[0] in right[1:]
                or (left != right and right.startswith(left))
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} could overlap"
                )
        if len(self.escape) != 1 or self.escape in "".join(self.controls):
            raise ValueError(
                "the escape must be one character that no control string holds"
            )
        if len(set(self._openings)) < len(self._openings) or {*self._openings} & {
            self.begin,
            *self._closings,
        }:
            raise ValueError("every role needs an opening string of its own")

    @property
    def controls(self) -> list[str]:
        return sorted({self.begin, self.other[1], *self._openings, *self._closings})

    @property
    def _openings(self) -> list[str]:
        return [self.other[0], *(opening for opening, _ in self.markers.values())]

    @property
    def _closings(self) -> list[str]:
        return [self.other[2], *(closing for _, closing in self.markers.values())]

    def escaped(self, text: Column) -> Column:
        text = replace(coalesce(text, lit("")), lit(self.escape), lit(2 * self.escape))
        for control in self.controls:
            text = replace(
                text, lit(control), lit(control[0] + self.escape + control[1:])
            )
        return text

    def unescaped(self, text: Column) -> Column:
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def written(self, turn: Column) -> Column:
        """Render a turn as prefix, body and suffix. The loss mask covers the body for roles in ``trained_roles``."""
        role = turn["role"]
        text = self.escaped(turn["text"])
        fallback_opening = concat(
            lit(self.other[0]), self.escaped(role), lit(self.other[1])
        )
        opening = _case_when(
            role,
            {name: pair[0] for name, pair in self.markers.items()},
            fallback_opening,
        )
        closing = _case_when(
            role,
            {name: pair[1] for name, pair in self.markers.items()},
            lit(self.other[2]),
        )
        if self.trains_closing:
            return array(opening, concat(text, closing), lit(""))
        return array(opening, text, closing)

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""
        opening, closing = (
            "|".join(map(re.escape, strings))
            for strings in (self._openings, self._closings)
        )
        pattern = (
            rf"(?s)\A({opening})(?:(.*){re.escape(self.other[1])})?(.*)(?:{closing})\z"
        )
        role_by_marker = {pair[0]: name for name, pair in self.markers.items()}

        def parse_turn(turn: Column) -> Column:
            marker, role, text = (
                regexp_extract(turn, pattern, group) for group in (1, 2, 3)
            )
            role = _case_when(marker, role_by_marker, self.unescaped(role))
            return struct(role.alias("role"), self.unescaped(text).alias("text"))

        return transform(
            F.filter(split(formatted, f"(?={opening})"), lambda _, index: index > 0),
            parse_turn,
        )


def format_conversations(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Replace ``turns``, an array of ``(role, text)`` structs, with the ``formatted`` text and its ``loss_spans``.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of the text of a turn whose role is in
    ``trained_roles``. Null roles and texts are treated as empty, and null or empty ``turns`` yields only
    ``template.begin``. Rows are formatted independently. Existing ``formatted`` and ``loss_spans`` columns are
    overwritten, and other columns pass through.
    """
    turns = coalesce("turns", array())

    def build_loss_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            start = offsets[3 * index + 1]
            stop = offsets[3 * index + 2]
            is_trained = turn["role"].isin(list(template.trained_roles))
            return when(is_trained, struct(start + len(template.begin), stop - start))

        return array_compact(transform(turns, build_span)).cast(SPANS_TYPE)

    segments = flatten(transform(turns, lambda turn: template.written(turn)))
    lengths = transform(segments, lambda segment: length(segment))
    output_cols = {
        "formatted": concat(lit(template.begin), array_join(segments, "")),
        "loss_spans": bind_once(bind_once(lengths, _prefix_sums), build_loss_spans),
    }
    return conversations.withColumns(output_cols).drop("turns")


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Concatenate the text covered by the loss mask, without unescaping it.

    UTF-32 is fixed-width, so spans can be sliced without scanning from the start. Decoding strips one byte order
    mark, so one is prepended to each slice.
    """

    def concat_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = substring(
                utf32_bytes, 4 * span["start"] + 1, 4 * span["length"]
            )
            return decode(concat(lit(b"\x00\x00\xfe\xff"), span_bytes), "UTF-32")

        return array_join(transform(spans, extract_span), "")

    return bind_once(encode(formatted, "UTF-32"), concat_spans)
