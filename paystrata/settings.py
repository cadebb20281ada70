"""Settings, read from the Spark session so that ``spark-submit --conf`` can supply them."""

import tempfile

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.paystrata."


def get_setting(
    spark: SparkSession, name: str, default: str | None = None
) -> str | None:
    """Return the value of ``spark.paystrata.<name>``."""
    return spark.conf.get(CONF_PREFIX + name, default)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paystrata-"))
    return sc.getCheckpointDir()
