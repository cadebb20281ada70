from types import SimpleNamespace

import pytest

from paystrata.storage.lake import Lake, open_lake


def test_open_lake_defaults_to_new_lake_under_checkpoint_dir(spark):
    first_lake = open_lake(spark)
    second_lake = open_lake(spark)
    assert first_lake != second_lake
    assert first_lake.scratch.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_open_lake_uses_explicit_path(spark):
    assert open_lake(spark, "hdfs://cluster/lake/") == Lake.under("hdfs://cluster/lake")


def test_open_lake_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        open_lake(cluster_session)
