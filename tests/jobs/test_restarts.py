"""Streaming jobs produce the same result regardless of input order, batch boundaries and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from paystrata.jobs import discover_jobs
from paystrata.settings import CONF_PREFIX
from paystrata.storage.table import Table
from tests.odd_tables import write_input_split
from tests.support import assert_tables_equal, run_sql_definition, stop

JOBS = discover_jobs()
BRONZE = ("fact_bronze", "dim_bronze")
LANDING = ("fact_landing", "dim_landing")
TOPIC = ("topic_messages",)

STREAMED_TABLES = {
    "publish_transactions": BRONZE,
    "topic_to_landing": TOPIC,
    "topic_dead_letters": TOPIC,
    "landing_compaction": LANDING,
    "fact_bronze_ingest": LANDING,
    "dim_bronze_ingest": LANDING,
    "rescued_data_log": BRONZE,
    "fact_silver_staging": BRONZE,
    "dim_silver_staging": BRONZE,
    "fact_silver_scd2": BRONZE,
    "dim_silver_scd1": BRONZE,
    "fact_scd2_changes_only": BRONZE,
    "fact_quarantine": BRONZE,
    "expectation_metrics": BRONZE,
    "stream_redelivery_dedup": TOPIC,
    "stream_hourly_category_spend": TOPIC,
    "stream_enrich_transactions": TOPIC,
    "stream_customer_sessions": TOPIC,
    "stream_overdue_runs": ("run_events",),
    "stream_gold_incremental": BRONZE,
    "landing_to_gold_strict": LANDING,
    "topic_to_gold": TOPIC,
    "continuous_topic_to_silver": TOPIC,
    "rescued_issue_resolution": BRONZE,
}
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def bucketing(spark):
    """Return a session that uses multiple buckets even for small keyed tables."""
    session = spark.newSession()
    session.conf.set(f"{CONF_PREFIX}smallTableBytes", "0")
    return session


def test_incremental_gold_recovers_from_failures_between_table_commits(
    spark, inputs, lake, monkeypatch
):
    job = JOBS["stream_gold_incremental"]
    original_commit = Table._commit
    job(spark, write_input_split(inputs, BRONZE, 0, 2), lake)
    input_dir = write_input_split(inputs, BRONZE, 1, 2)
    for _ in range(3):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                Table,
                "_commit",
                lambda table, change: stop(original_commit(table, change)),
            )
            job(spark, input_dir, lake)
    assert_tables_equal(
        job(spark, input_dir, lake),
        run_sql_definition("stream_gold_incremental", input_dir),
    )
    assert not list(Path(lake.scratch).iterdir())
