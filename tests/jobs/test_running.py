"""Long-running jobs process input that arrives while they are idle and shut down on request."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

from paystrata.cli import main
from paystrata.feeds import FACT
from paystrata.plans.flows.warehouse import (
    continuous_topic_to_silver,
    landing_to_gold_strict,
)
from paystrata.plans.gold.tables import TOTAL_SPEND
from paystrata.plans.live.runs import stream_overdue_runs
from paystrata.plans.silver.views import silver_table
from paystrata.plans.topic.consumers import topic_to_landing
from tests.jobs.test_consumers import message
from tests.support import append_input_file, settings, collect_tuples

TRIGGER_INTERVAL = "200 milliseconds"
PURCHASE_MESSAGE = message(
    0, 0, 15, b'{"customer_id": "CUS1", "category": "a\\nb", "transaction_id": 7}'
)


def wait_until(condition: Callable[[], object], job: Future) -> None:
    deadline = time.monotonic() + 180
    while not condition():
        assert not job.done(), job.result()
        assert time.monotonic() < deadline
        time.sleep(0.2)


@contextmanager
def in_the_background(
    spark, lake, streams: int, job: Callable, folder: str, **options
) -> Iterator[Future]:
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, folder, lake, every=TRIGGER_INTERVAL, **options
        )
        try:
            wait_until(lambda: len(spark.streams.active) == streams, future)
            yield future
        finally:
            main(["stop", "--lake", str(Path(lake.gold).parent)])
    assert spark.streams.active == []


def test_running_job_writes_new_message_to_silver_history(spark, inputs, lake):
    history_table = silver_table(spark, lake.silver, FACT)
    input_dir = append_input_file(inputs, "topic_messages", [])
    with in_the_background(
        spark, lake, 5, continuous_topic_to_silver, input_dir, until_stopped=True
    ) as job:
        append_input_file(inputs, "topic_messages", [PURCHASE_MESSAGE])
        wait_until(
            lambda: history_table.version() and history_table.read().count(), job
        )
    assert collect_tuples(history_table.read().select(FACT.key, "category")) == [
        (7, "a\nb")
    ]
    assert collect_tuples(job.result()) == [("CUS1", None, "a\nb", None, None, 7)]


def test_running_graph_propagates_new_file_to_silver_and_gold(
    spark, inputs, tmp_path, lake
):
    customer_file = {
        "file_name": "first",
        "landed_at": datetime(2024, 4, 1),
        "content": "customer_id,gender\nCUS1,F",
    }
    input_dir = append_input_file(inputs, "dim_landing", [customer_file])
    gold_table = TOTAL_SPEND.stored_in(spark, lake)
    (tmp_path / "facts").mkdir()
    with settings(spark, {"landing.fact": tmp_path / "facts"}):
        with in_the_background(
            spark, lake, 7, landing_to_gold_strict, input_dir
        ) as job:
            (tmp_path / "draft").write_text(
                "customer_id,spend,transaction_id\nCUS1,5,7\n"
            )
            (tmp_path / "draft").rename(tmp_path / "facts/new.csv")
            wait_until(
                lambda: gold_table.version()
                and collect_tuples(gold_table.read()) == [(None, "F", 5)],
                job,
            )
    assert job.result().count() == 3


def test_running_consumer_writes_new_messages_to_landing(spark, inputs, lake):
    with in_the_background(
        spark,
        lake,
        1,
        topic_to_landing,
        append_input_file(inputs, "topic_messages", []),
    ) as job:
        append_input_file(inputs, "topic_messages", [PURCHASE_MESSAGE])
        spark.streams.active[0].processAllAvailable()
    assert job.result().count() == 1


def test_run_is_overdue_only_after_deadline(spark, inputs, lake):
    start_event = {
        "load_id": "run",
        "kind": "started",
        "log_timestamp": "2024-04-01 10:00:00",
    }
    input_dir = append_input_file(inputs, "run_events", [start_event])
    for as_of, expected_count in (
        (datetime(2024, 4, 1, 12), 0),
        (datetime(2024, 4, 1, 12, 0, 1), 1),
    ):
        assert (
            stream_overdue_runs(spark, input_dir, lake, as_of).count() == expected_count
        )
