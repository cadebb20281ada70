"""Deduplicate spans of consecutive lines across the corpus, following C4 (Raffel et al., JMLR 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    get,
    inline_outer,
    lit,
    ltrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from paystrata.llm.columns import (
    bind_once,
    document_key,
    index_range,
    unique_column_name,
)
from paystrata.storage.files import materialize

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def _lines() -> Column:
    return split("text", "\n")


def _hash_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per non-blank window with its position and a 128-bit hash, since 64 bits would collide at scale."""

    def hash_window(start: Column, lines: Column) -> Column:
        digest = xxhash64(lit(0), lines).alias("high"), xxhash64(lit(1), lines).alias(
            "low"
        )
        has_text = exists(lines, lambda line: ltrim(line, lit(" \t\v\f\r")) != "")
        return when(has_text, struct(start.alias("start"), *digest))

    def build_windows(lines: Column) -> Column:
        def hash_window_at(start: Column) -> Column:
            return hash_window(start, F.slice(lines, start + 1, window_size))

        return array_compact(
            transform(index_range(size(lines) - window_size + 1), hash_window_at)
        )

    doc_windows = docs.select(
        "doc_id",
        document_key().alias("document"),
        bind_once(_lines(), build_windows).alias("windows"),
    )
    return doc_windows.select("doc_id", "document", inline_outer("windows")).filter(
        col("start").isNotNull()
    )


def _find_duplicate_windows(windows: DataFrame, scratch_dir: str) -> DataFrame:
    position = struct("doc_id", "document", "start")
    occurrences = windows.groupBy("high", "low").agg(
        F.min(position).alias("first"), count("*").alias("times")
    )
    # Materialize so that both sides of the join are plain shuffles and Spark can split partitions skewed by a hot key.
    duplicate_hashes = materialize(occurrences.filter(col("times") > 1), scratch_dir)
    return windows.join(duplicate_hashes, ["high", "low"]).filter(
        position != col("first")
    )


def _merge_spans(starts: Column, window_size: int) -> Column:
    """Return the spans covered by the windows at the sorted ``starts``, merging overlapping or adjacent windows."""

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            starts,
            lambda start, i: coalesce(
                F.abs(get(starts, i + offset) - start) > window_size, lit(True)
            ),
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first, last + window_size),
    ).cast(SPANS_TYPE)


def _remove_spans(lines: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], size(lines))
    retained_segments = zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return array_join(flatten(retained_segments), "\n")


def remove_repeated_lines(
    docs: DataFrame, scratch_dir: str, window_size: int = 3
) -> DataFrame:
    """Remove from each ``text`` all lines covered by a sliding window that duplicates an earlier one.

    Lines are split on line feeds and compared exactly. Windows are ordered by ``doc_id`` (nulls first), then by
    position within the document. Every row is returned with its updated ``text``, plus ``removed_spans``
    (0-based line numbers, ``stop`` exclusive) and ``n_removed_lines``, which overwrite any existing columns with
    those names. Other columns pass through.

    Null texts, texts shorter than the window and windows of blank lines are left unchanged. An exact duplicate of
    a whole text becomes empty. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. Empty input produces empty output.

    Windows are shuffled as hashes after map-side aggregation; texts are shuffled once.
    """
    duplicates = _find_duplicate_windows(
        materialize(_hash_windows(docs, window_size), scratch_dir), scratch_dir
    )
    merged_spans = bind_once(
        sort_array(collect_set("start")),
        lambda starts: _merge_spans(starts, window_size),
    )
    join_key = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "spans")
    spans_by_doc = (
        duplicates.groupBy("document").agg(merged_spans).toDF(join_key, spans_col)
    )
    spans = coalesce(spans_col, array().cast(SPANS_TYPE))
    deduplicated_text = bind_once(_lines(), lambda lines: _remove_spans(lines, spans))
    output_cols = {
        "text": when(size(spans) > 0, deduplicated_text).otherwise(col("text")),
        "removed_spans": spans,
        "n_removed_lines": aggregate(
            spans, lit(0), lambda total, span: total + span["stop"] - span["start"]
        ),
    }
    return (
        docs.withColumn(join_key, document_key())
        .join(spans_by_doc, join_key, "left")
        .withColumns(output_cols)
        .drop(join_key, spans_col)
    )
