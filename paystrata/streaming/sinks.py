"""Streaming sinks. Each pairs a stream with an output path and an adjacent checkpoint folder."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager, nullcontext
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from paystrata.operators.expectations import Rules, expect_or_drop, fails
from paystrata.operators.frames import cached, empty_frame
from paystrata.sources.tables import file_stream_reader
from paystrata.storage import files
from paystrata.storage.table import Table

RULE_COUNTS_SCHEMA = "batch_id bigint, rule_name string, passed_rows bigint, dropped_rows bigint, counted_at timestamp_ntz"


class Sink(ABC):
    """Base class for sinks. ``choices`` records the settings that produced the rows and must match on restart."""

    def __init__(self, rows: DataFrame, path: str, choices: dict | None = None):
        self.rows = rows
        self.path = path
        self.choices = choices
        self.spark = rows.sparkSession

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer, without a checkpoint location or trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows written so far."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start a query that processes available input and stops, or triggers at an interval such as ``"1 minute"``."""
        self._claim()
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = self._writer().option("checkpointLocation", f"{self.path}_checkpoint")
        return writer.trigger(**trigger).start()

    def run(self) -> DataFrame:
        """Process all available input and return the sink's full contents."""
        process_available_input(self)
        return self.read()

    def _claim(self) -> None:
        stored_choices = self.choices and files.get_or_create_json(
            self.spark, f"{self.path}_choices.json", lambda: self.choices
        )
        if stored_choices != self.choices:
            raise ValueError(
                f"{self.path} was begun with {stored_choices}, not {self.choices}; give this job its own lake"
            )

    def _no_input(self) -> DataFrame:
        return empty_frame(self.spark, self.rows.schema)


@contextmanager
def running(sinks: Iterable[Sink], every: str | None) -> Iterator[list[StreamingQuery]]:
    """Start the sinks in order, yield their queries, and stop them all on exit, even on failure."""
    with ExitStack() as stack:
        queries = []
        for sink in sinks:
            queries.append(sink.start(every))
            stack.callback(queries[-1].stop)
        yield queries


def process_available_input(*sinks: Sink) -> None:
    """Run sinks concurrently until each has processed its available input."""
    with running(sinks, None) as queries:
        for query in queries:
            query.awaitTermination()


class FileSink(Sink):
    """Writes an append-only table using Spark's file sink."""

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        file_format: str = "parquet",
        options: dict | None = None,
    ):
        super().__init__(rows, path, {"columns": rows.columns})
        self.file_format = file_format
        self.options = options or {}

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format(self.file_format).options(
            path=self.path, **self.options
        )

    def read(self) -> DataFrame:
        return self.spark.read.load(
            self.path, self.file_format, self.rows.schema, **self.options
        )


class KafkaSink(Sink):
    """Writes to a Kafka topic with at-least-once delivery: a retried task resends its rows."""

    def __init__(
        self, messages: DataFrame, path: str, topic: str, connection: dict[str, str]
    ):
        super().__init__(messages, path)
        self.topic = topic
        self.connection = connection

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("kafka").options(
            topic=self.topic, **self.connection
        )

    def read(self) -> DataFrame:
        return self.spark.read.load(
            format="kafka", subscribe=self.topic, **self.connection
        ).select(self.rows.columns)


class BatchSink(Sink):
    """Writes ``transform(batch_df)`` to an append-only table, for operations that streaming does not support.

    Each micro-batch is committed to a folder named after its batch ID, so replays are idempotent.
    Set ``cache_batch`` when the batch is expensive to compute and the transform reads it more than once.
    """

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        transform: Callable[[DataFrame], DataFrame],
        cache_batch: bool = False,
        choices: dict | None = None,
    ):
        super().__init__(rows, path, choices)
        self.transform = transform
        self.cache_batch = cache_batch
        self._batches = f"{files.escape_glob(path)}/batch=*"

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if self.cache_batch else nullcontext():
            files.write_once(
                self.spark,
                self._folder(batch_id),
                lambda temp_path: self._write(batch_df, batch_id, temp_path),
            )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _write(self, batch_df: DataFrame, batch_id: int, folder: str) -> None:
        files.write_table(self.transform(batch_df), folder)

    def newest_schema(self) -> StructType | None:
        batch_count = files.count_matching(self.spark, self.path, "batch=[0-9]*")
        return (
            self.spark.read.parquet(self._folder(batch_count - 1)).schema
            if batch_count
            else None
        )

    def schema(self) -> StructType:
        return self.newest_schema() or self.transform(self._no_input()).schema

    def read(self) -> DataFrame:
        """Read all batches using the latest schema. Columns added later are null in older batches."""
        if not files.count_matching(self.spark, self.path, "batch=*"):
            return empty_frame(self.spark, self.schema())
        return self.spark.read.schema(self.schema()).parquet(self._batches)

    def stream(self) -> DataFrame:
        """Read the table as a stream for a downstream stage, using its current schema."""
        return (
            file_stream_reader(self.spark).schema(self.schema()).parquet(self._batches)
        )


class RuleSink(BatchSink):
    """Writes ``filter_rows(batch_df, rules)`` and counts the rows that fail each rule in the same pass.

    Counts are written under ``counts_path`` before the rows are committed, keyed by batch ID to prevent duplicates.
    """

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        rules: Rules,
        filter_rows: Callable[[DataFrame, Rules], DataFrame],
        counts_path: str,
        choices: dict | None = None,
    ):
        super().__init__(
            rows, path, lambda batch_df: filter_rows(batch_df, rules), choices=choices
        )
        self.rules = rules
        self.counts = counts_path

    def schema(self) -> StructType:
        return self.rows.schema

    def _write(self, batch_df: DataFrame, batch_id: int, folder: str) -> None:
        observation = Observation()
        path = f"{self.counts}/batch-{batch_id}.json"
        failure_counts = [
            count_if(fails(condition)).alias(name)
            for name, condition in self.rules.items()
        ]
        super()._write(
            batch_df.observe(observation, count("*").alias("_rows"), *failure_counts),
            batch_id,
            folder,
        )
        metrics = dict.fromkeys(["_rows", *self.rules], 0) | observation.get
        batch_metadata = {
            "batch_id": batch_id,
            "counted_at": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S.%f}",
        }
        rule_counts = [
            batch_metadata
            | {
                "rule_name": name,
                "passed_rows": metrics["_rows"] - metrics[name],
                "dropped_rows": metrics[name],
            }
            for name in self.rules
        ]
        if not files.exists(self.spark, path):
            files.write_text(self.spark, path, "\n".join(map(json.dumps, rule_counts)))


def read_rule_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Read the counts recorded by a :class:`RuleSink`, with one row per batch and rule."""
    return spark.read.json(counts_path, RULE_COUNTS_SCHEMA)


class UpsertSink(Sink):
    """Upserts the updated rows of a streaming aggregation into a keyed table."""

    def __init__(self, rows: DataFrame, path: str, keys: list[str]):
        super().__init__(rows, path)
        self.table = Table(self.spark, path, keys)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )

    def read(self) -> DataFrame:
        return self.table.read() if self.table.version() else self._no_input()


class MergeSink(Sink):
    """Merges micro-batches into a keyed table that holds state too large or long-lived for a state store.

    ``merge(stored_df, batch_df)`` receives the stored rows that match the batch on ``match_on``, or None if the
    table does not exist yet, and returns the rows to upsert for those keys. The batch ID is committed
    with the rows, so replays are idempotent. ``prepare`` is applied to each batch before the merge.
    If set, ``quarantine`` receives every batch, and rows that fail its rules are not merged.
    """

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        keys: list[str],
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
        match_on: list[str] | None = None,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        quarantine: RuleSink | None = None,
    ):
        super().__init__(rows, path)
        self.table = Table(self.spark, path, keys, match_on)
        self.quarantine = quarantine
        self.merge = merge
        self.match_on = match_on or keys
        self.prepare = prepare or (lambda batch_df: batch_df)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            return
        if self.quarantine:
            self.quarantine.apply(batch_df, batch_id)
            batch_df = expect_or_drop(batch_df, self.quarantine.rules)
        batch_df = self.prepare(batch_df)
        with cached(batch_df) if self.table.version() else nullcontext():
            stored_df = self.table.matching(batch_df.select(self.match_on))
            self.table.upsert(
                self.merge(stored_df, batch_df), batch_id, among=stored_df
            )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.version()
            else self.merge(None, self.prepare(self._no_input()))
        )
