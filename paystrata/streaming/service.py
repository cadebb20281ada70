"""Long-running streaming queries with graceful shutdown."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

from pyspark.sql import SparkSession

from paystrata.storage import files
from paystrata.storage.lake import Lake
from paystrata.streaming.sinks import Sink, running

POLL_SECONDS = 1.0


def _stop_requests_path(lake: Lake) -> str:
    return f"{lake.metadata}/stop_requests"


def request_stop(spark: SparkSession, lake: Lake) -> None:
    """Signal all jobs currently running on ``lake``, in any process, to finish processing ingested data and stop."""
    files.write_text(spark, f"{_stop_requests_path(lake)}/{uuid.uuid4().hex}.txt", "")


def watch_for_stop(spark: SparkSession, lake: Lake) -> Callable[[], bool]:
    """Return a predicate that checks whether a stop has been requested since this call."""
    initial_count = files.count_matching(spark, _stop_requests_path(lake), "*.txt")
    return (
        lambda: files.count_matching(spark, _stop_requests_path(lake), "*.txt")
        > initial_count
    )


def run_until_stopped(
    ingestion_sinks: Sequence[Sink],
    downstream_sinks: Iterable[Sink],
    every: str,
    should_stop: Callable[[], bool] | None,
    on_poll: Callable[[], object] = lambda: None,
) -> None:
    """Run all sinks concurrently, even when idle, until ``should_stop()``, or until input is drained if it is None.

    On shutdown, ``ingestion_sinks`` stop first, then each of ``downstream_sinks`` drains its upstream output in order.
    ``on_poll`` is called about once per second. If any sink fails, all sinks are stopped and its error is raised.
    """
    with running(chain(ingestion_sinks, downstream_sinks), every) as queries:
        while should_stop and not should_stop():
            for query in queries:
                if query.awaitTermination(POLL_SECONDS / len(queries)):
                    raise InterruptedError(
                        f"stream {query.id} was stopped from outside"
                    )
            on_poll()
        for index, query in enumerate(queries):
            if should_stop is None or index >= len(ingestion_sinks):
                query.processAllAvailable()
            query.stop()
