from collections import Counter

from hypothesis import example, given, settings
from hypothesis import strategies as st

from paystrata.operators.changes import (
    ChangeSpec,
    merge_history,
    merge_newest,
    get_rows_to_upsert,
    build_scd2_history,
    version_timeline,
)
from tests.support import collect_multiset, make_df, collect_tuples

SCHEMA = "shop string, item int, step int, label string, price int"
SPEC = ChangeSpec(["shop", "item"], "step", ["label", "price"])

CHANGES = st.lists(
    st.tuples(
        st.sampled_from(["a", "A"]),
        st.integers(1, 2),
        st.integers(0, 4),
        st.sampled_from([None, "", "x", "￮", "😀"]),
        st.sampled_from([None, -1, 3]),
    ),
    min_size=5,
    max_size=30,
)


def null_lowest(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def history_of(changes: list[tuple]) -> set[tuple]:
    versions = {row[:3]: row for row in sorted(changes, key=null_lowest)}
    rows = set()
    for shop, item, step, *values in versions.values():
        valid_to = min(
            (
                other_step
                for *key, other_step in versions
                if key == [shop, item] and other_step > step
            ),
            default=None,
        )
        rows.add((shop, item, *values, step, valid_to, valid_to is None))
    return rows


def newest_of(changes: list[tuple]) -> set[tuple]:
    return {row[:5] for row in history_of(changes) if row[-1]}


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(CHANGES, CHANGES)
@example([], [])
def test_incremental_merge_matches_full_rebuild_diff(spark, first_batch, second_batch):
    for merge, rebuild in ((merge_history, history_of), (merge_newest, newest_of)):
        target_df = get_rows_to_upsert(
            merge(None, make_df(spark, SCHEMA, first_batch), SPEC)
        )
        assert collect_multiset(target_df) == Counter(rebuild(first_batch))
        upserts_df = get_rows_to_upsert(
            merge(target_df, make_df(spark, SCHEMA, second_batch), SPEC)
        )
        assert collect_multiset(upserts_df) == Counter(
            rebuild(first_batch + second_batch) - rebuild(first_batch)
        )


def test_initial_load_matches_merge_into_empty_table_with_null_sequence_values(
    spark, either_size
):
    rows = [
        ("a", item, step, "x", price)
        for item, step in [(1, None), (1, 2), (2, None)]
        for price in range(5)
    ]
    changes = make_df(spark, SCHEMA, rows)
    initial_df = merge_history(None, changes, SPEC)
    assert collect_multiset(initial_df) == collect_multiset(
        merge_history(get_rows_to_upsert(initial_df).limit(0), changes, SPEC)
    )
    assert collect_multiset(initial_df.select("price")) == {(4,): 3}


def test_merge_reports_action_for_each_changed_version(spark, either_size):
    first_batch = [("a", 1, 1, "x", 5), ("a", 1, 3, "x", 5), ("a", 1, 4, "x", 5)]
    second_batch = [
        ("a", 1, 2, "late", 1),
        ("a", 1, 3, "x", 6),
        ("a", 1, 4, "x", None),
    ] * 5
    target_df = get_rows_to_upsert(
        merge_history(None, make_df(spark, SCHEMA, first_batch), SPEC)
    )
    merged_df = merge_history(target_df, make_df(spark, SCHEMA, second_batch), SPEC)
    assert sorted(
        collect_tuples(
            merged_df.select("valid_from", "valid_to", "old_valid_to", "action")
        )
    ) == [
        (1, 2, 3, "closed"),
        (2, 3, None, "inserted"),
        (3, 4, 4, "replaced"),
    ]


def test_only_tracked_column_changes_create_scd2_versions(spark):
    states = [("A", 1), ("A", None), (None, 3), (None, 4), ("A", 5)]
    changes = make_df(
        spark, SCHEMA, [("a", 1, step, *state) for step, state in enumerate(states)]
    )
    history = (
        build_scd2_history(version_timeline(changes, SPEC), SPEC, ["label"])
        .drop(*SPEC.keys)
        .orderBy("valid_from")
    )
    assert collect_tuples(history) == [
        ("A", None, 0, 2, 1, 2),
        (None, 4, 2, 4, 3, 2),
        ("A", 5, 4, None, 4, 1),
    ]
