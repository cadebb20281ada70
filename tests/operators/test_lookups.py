from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from paystrata.operators.hot_keys import find_hot_keys
from paystrata.operators.lookups import LookupTable
from tests.support import (
    LARGE_SCALE_CONF,
    collect_multiset,
    make_df,
    physical_plan,
    session_conf,
    settings,
)

NAMES_BY_KEY = {"hot": "H", "": "empty", "k1": None, "unused": "U"}
SKEWED_KEYS = ["hot"] * 900 + [None] * 600 + [""] + [f"k{i}" for i in range(500)]


@pytest.fixture
def rows(spark):
    return make_df(spark, "id int, key string", enumerate(SKEWED_KEYS))


def names(spark, lake) -> LookupTable:
    return LookupTable(
        make_df(spark, "key string, name string", NAMES_BY_KEY.items()),
        "key",
        lake.scratch,
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [(10_000, "BroadcastHashJoin"), (100, "ShuffledHashJoin"), (1, "SortMergeJoin")],
)
def test_lookup_size_selects_join_strategy_without_changing_result(
    spark, lake, rows, limit, join
):
    with session_conf(spark, LARGE_SCALE_CONF), settings(
        spark, {"broadcastBytes": limit}
    ):
        lookup = names(spark, lake)
        inner_df = lookup.attach_to(rows)
        left_df = lookup.attach_to(rows, "left")
        assert f"{join} Inner" in physical_plan(inner_df)
        assert collect_multiset(left_df) == Counter(
            (key, row_id, NAMES_BY_KEY.get(key))
            for row_id, key in enumerate(SKEWED_KEYS)
        )
        assert collect_multiset(inner_df) == Counter(
            row for row in collect_multiset(left_df) if row[0] in NAMES_BY_KEY
        )


def test_hot_keys_are_spread_across_partitions_including_nulls_and_duplicate_rows(
    spark, lake, rows
):
    with session_conf(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        joined_df = names(spark, lake).attach_to(
            rows.repartition(8, "id").drop("id"), "left"
        )
        key_partition_counts = collect_multiset(
            joined_df.select("key", spark_partition_id())
        )
    assert max(key_partition_counts.values()) < 400


def test_find_hot_keys_flags_only_keys_above_row_threshold(spark, rows):
    assert find_hot_keys(rows, ["key"]) is None
    with settings(spark, {"hotKeyRows": 100}):
        assert set(
            collect_multiset(
                rows.filter(find_hot_keys(rows, ["key"]).is_hot).select("key")
            )
        ) == {("hot",), (None,)}
        assert find_hot_keys(rows.limit(0), ["key"]) is None
