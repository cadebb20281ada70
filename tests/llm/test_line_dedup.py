import random
from collections import Counter

import pytest

from paystrata.llm.line_dedup import remove_repeated_lines
from paystrata.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    has_no_python_operators,
    sample,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset, data_dir, records


def reference_line_dedup(rows: list[tuple], window_size: int = 3) -> Counter:
    seen_windows, result = set(), Counter()
    for doc_id, text in sorted(rows):
        lines, duplicate_positions = text.split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window = "\n".join(lines[start : start + window_size])
            if window in seen_windows and words(window):
                duplicate_positions.update(range(start, start + window_size))
            seen_windows.add(window)
        result[
            doc_id,
            "\n".join(
                line
                for position, line in enumerate(lines)
                if position not in duplicate_positions
            ),
            len(duplicate_positions),
        ] += 1
    return result


@pytest.mark.parametrize("size", [1, 3])
def test_random_texts_with_few_distinct_lines_match_reference(spark, scratch, size):
    rng = random.Random(size)
    rows = [
        (
            doc_id,
            "\n".join(rng.choices(["a", "b", "ab", "é", "", " "], k=rng.randrange(15))),
        )
        for doc_id in range(150)
    ]
    result_df = remove_repeated_lines(table(spark, DOCS_SCHEMA, rows), scratch, size)
    assert collect_multiset(
        result_df.select("doc_id", "text", "n_removed_lines")
    ) == reference_line_dedup(rows, size)


def test_sample_corpus_matches_reference(spark):
    result_df = deduplicated_lines(spark, data_dir("sf0.01"))
    assert collect_multiset(result_df.drop("removed_spans")) == reference_line_dedup(
        sample("documents", "doc_id", "text")
    )
    assert has_no_python_operators(result_df)


def test_handles_edge_case_rows(spark, scratch):
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    rows = [
        (None, "a\nb\nc\nd"),
        (1, "x\na\nb\nc\nd\ny\nb\nc\nd"),
        (2, None),
        (3, ""),
        *[(4, "p\nq\nr")] * 2,
        *[(5, "p\nq\nr")] * 2,
        (6, f"{long_text}\n{long_text}"),
    ]
    result_df = remove_repeated_lines(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, rows)), scratch
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_spans",
        "n_removed_lines",
    ]
    result_rows = sorted(records(result_df), key=lambda row: row["doc_id"] or 0)
    assert [row["text"] for row in result_rows] == [
        "a\nb\nc\nd",
        "x\ny",
        None,
        "",
        "p\nq\nr",
        "p\nq\nr",
        "",
        "",
        long_text,
    ]
    assert result_rows[1]["removed_spans"] == [
        {"start": 1, "stop": 5},
        {"start": 6, "stop": 9},
    ]
    assert {row[name] for row in result_rows for name in CONFLICTING_COLUMNS} == {
        "extra"
    }


def test_handles_empty_input(spark, scratch):
    assert remove_repeated_lines(table(spark, DOCS_SCHEMA, []), scratch).isEmpty()
