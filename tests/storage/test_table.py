import json
import random
from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import count, lit, pmod, xxhash64

from paystrata.storage.table import (
    MAX_FILES_PER_BUCKET,
    INITIAL_BUCKETS,
    SMALL_TABLE_BYTES,
    Table,
)
from tests.support import (
    collect_multiset,
    make_df,
    settings,
    shuffled_scans,
    collect_tuples,
)

SCHEMA = "shop string, item int, price int"
SHOPS = ["a", "b", "c", "d", "", None]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "prices"), ["shop", "item"], bucket_by=["shop"])


@pytest.mark.parametrize("small_bytes", [0, SMALL_TABLE_BYTES])
def test_upserts_match_dict_update_semantics(spark, table, small_bytes):
    rng, prices = random.Random(0), {}
    with settings(spark, {"smallTableBytes": small_bytes}):
        for step in range(8):
            changes = {
                (rng.choice(SHOPS), rng.choice([0, 1, None])): -step
                for _ in range(2 * step)
            }
            prices |= changes
            table.upsert(
                make_df(
                    spark, SCHEMA, [(*key, price) for key, price in changes.items()]
                )
            )
    expected = [(*key, price) for key, price in prices.items()]
    assert len(table.folders()) == (1 if small_bytes else 2)
    assert collect_multiset(table.read()) == Counter(expected)
    keys_df = make_df(
        spark,
        "shop string",
        [[shop] for shop in (*SHOPS, "a", "unknown") if shop != ""],
    )
    assert collect_multiset(table.matching(keys_df)) == Counter(
        row for row in expected if row[0] != ""
    )
    table.upsert(make_df(spark, SCHEMA, [("a", 0, 0)]), instead_of=keys_df)
    assert collect_multiset(table.read()) == Counter(
        [("a", 0, 0), *(row for row in expected if row[0] == "")]
    )


def test_small_batch_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = Table(spark, str(tmp_path / "large"), ["id"])
    table.upsert(spark.range(2_000_000).withColumn("value", xxhash64("id")))
    initial_folders = set(table.folders())
    batch_df = make_df(
        spark, "id int, value bigint", [(key, None) for key in range(10)]
    )
    matched_df = table.matching(batch_df.select("id"))
    assert (
        len(initial_folders) >= INITIAL_BUCKETS
        and 0 < len({Path(file).parent for file in matched_df.inputFiles()}) <= 10
    )
    assert matched_df.count() == 10
    table.upsert(batch_df.to(table.read().schema))
    assert len(initial_folders - set(table.folders())) <= 10
    assert initial_folders - set(table.folders()) <= set(table.superseded_folders())
    assert not set(table.superseded_folders()) & set(table.folders())
    assert collect_tuples(table.read().agg(count("*"), count("value"))) == [
        (2_000_000, 2_000_000 - 10)
    ]


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_upsert_shuffles_existing_rows_only_when_replaced_keys_exceed_broadcast_limit(
    spark, table, broadcast_bytes
):
    initial_prices = {(shop, item): 0 for shop in SHOPS for item in (None, *range(50))}
    changes = {(shop, item): 1 for shop in SHOPS for item in (None, *range(49, 100))}
    with settings(spark, {"smallTableBytes": 0, "broadcastBytes": broadcast_bytes}):
        table.upsert(
            make_df(
                spark, SCHEMA, [(*key, price) for key, price in initial_prices.items()]
            )
        )
        with shuffled_scans(spark, table.path) as shuffle_flags:
            table.upsert(
                make_df(
                    spark, SCHEMA, [(*key, price) for key, price in changes.items()]
                )
            )
    assert shuffle_flags and any(shuffle_flags) == (broadcast_bytes < 0)
    assert collect_multiset(table.read()) == Counter(
        (*key, price) for key, price in (initial_prices | changes).items()
    )


def test_file_count_per_bucket_stays_bounded(spark, table):
    with settings(spark, {"smallTableBytes": 0}):
        for item in range(2 * MAX_FILES_PER_BUCKET):
            table.upsert(make_df(spark, SCHEMA, [(shop, item, 0) for shop in SHOPS]))
            assert len(table.read().inputFiles()) <= (MAX_FILES_PER_BUCKET + 1) * len(
                table.folders()
            )
    assert collect_multiset(table.read()) == Counter(
        (shop, item, 0) for shop in SHOPS for item in range(2 * MAX_FILES_PER_BUCKET)
    )


def test_upsert_preserves_bucketing_when_commit_omits_hash_function(spark, tmp_path):
    df = spark.range(40).withColumn("value", lit(0))
    df.withColumn("_bucket", pmod(xxhash64("id"), 8)).write.parquet(
        f"{tmp_path}/data/old", partitionBy="_bucket"
    )
    buckets = [f"data/old/_bucket={bucket_id}" for bucket_id in range(8)]
    commit = {
        "version": 1,
        "buckets": buckets,
        "size": 20_000,
        "keys": ["id"],
        "bucket_by": ["id"],
    }
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "0000000001.json").write_text(
        json.dumps(commit | {"schema": df.schema.jsonValue()})
    )
    table = Table(spark, str(tmp_path))
    table.upsert(spark.range(3).withColumn("value", lit(1)))
    assert collect_multiset(table.read()) == Counter(
        (key, int(key < 3)) for key in range(40)
    )


def test_table_instance_removes_only_superseded_folders_it_wrote(spark, table):
    Table(spark, table.path).replace(make_df(spark, SCHEMA, [("a", 1, 1)]))
    unowned_folders = table.folders()
    for price in (2, 3):
        table.replace(make_df(spark, SCHEMA, [("a", 1, price)]))
    table.remove_own_superseded()
    assert (table.superseded_folders(), collect_tuples(table.read())) == (
        unowned_folders,
        [("a", 1, 3)],
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("a", 1, 1)]), batch_id=0)
    failing_df = spark.range(100).selectExpr(
        "'a' AS shop", "int(id) AS item", "int(1 / (99 - id)) AS price"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, batch_id=1)
    assert collect_tuples(table.read()) == [("a", 1, 1)]
    assert table.has_applied(0) and not table.has_applied(1)


def test_reader_keeps_snapshot_when_another_writer_replaces_table(spark, table):
    snapshot_df = table.replace(make_df(spark, SCHEMA, [("a", 1, 1)]))
    Table(spark, table.path).replace(make_df(spark, SCHEMA, [("b", 2, 2)]))
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [("a", 1, 1)],
        [("b", 2, 2)],
    )


def test_upsert_fails_on_concurrent_commit(spark, table, monkeypatch):
    def write_with_concurrent_commit(*args):
        Table(spark, table.path, table.keys).upsert(
            make_df(spark, SCHEMA, [("a", 1, 1)])
        )
        return Table._write(table, *args)

    monkeypatch.setattr(table, "_write", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.upsert(make_df(spark, SCHEMA, [("b", 2, 2)]))
    assert collect_tuples(table.read()) == [("a", 1, 1)]


def test_rejects_stream_after_checkpoint_loss(spark, table):
    table.upsert(make_df(spark, SCHEMA, []), batch_id=5)
    with pytest.raises(ValueError, match="ahead of its stream"):
        table.has_applied(0)


def test_table_without_commits_cannot_be_read(spark, table):
    assert table.matching(make_df(spark, "shop string", [["a"]])) is None
    with pytest.raises(FileNotFoundError):
        table.read()
