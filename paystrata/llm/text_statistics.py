"""Column expressions that compute text statistics for quality filtering."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from paystrata.llm.columns import (
    WORD_PATTERN,
    bind_once,
    count_matches,
    index_range,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return bind_once(values, lambda array: size(array) - size(array_distinct(array)))


def _repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start offsets of duplicated windows. ``windows`` must be sorted by text."""

    def is_duplicate(window: Column, index: Column) -> Column:
        return window["text"].isin(
            get(windows, index - 1)["text"], get(windows, index + 1)["text"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _covered(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated windows. A hash check lets most texts, which have none, skip the sort."""

    def slice_window(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def build_window_struct(start: Column) -> Column:
        return struct(
            array_join(slice_window(start), " ").alias("text"), start.alias("start")
        )

    starts = index_range(size(words) - REPEAT_WINDOW + 1)
    may_repeat = (
        _count_duplicates(
            transform(starts, lambda start: xxhash64(slice_window(start)))
        )
        > 0
    )
    windows = sort_array(transform(starts, build_window_struct))
    return when(
        may_repeat, bind_once(bind_once(windows, _repeated_window_starts), _covered)
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 if it is null. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words``: total and distinct words
    - ``word_chars``: code points in words
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``
    - ``n_capitals``: uppercase letters
    - ``n_lines``: lines with at least one word
    - ``n_dup_lines``: such lines that duplicate an earlier one
    - ``n_repeat_words``: words covered by a repeated eight-word window, including its first occurrence
    """
    text = coalesce(text, lit(""))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeat_words(words),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    nonblank = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        split_words(text),
        lambda words: bind_once(nonblank, lambda lines: compute_counts(words, lines)),
    )
