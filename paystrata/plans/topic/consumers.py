"""Topic consumers. Each resumes from its own checkpoint after a restart."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, when, zeroifnull

from paystrata.feeds import FACT
from paystrata.functions.text import first_matching_name, parse_as
from paystrata.functions.times import timestamp_literal
from paystrata.sources.landing import CSV_OPTIONS
from paystrata.sources.topic import (
    Topic,
    read_captured_messages,
    parse_messages,
    stream_topic,
)
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table
from paystrata.streaming.service import run_until_stopped, watch_for_stop
from paystrata.streaming.sinks import FileSink

POSITION_COLUMNS = ["msg_partition", "msg_offset", "msg_time"]
CONSUMER_START_TIME = datetime(2024, 4, 18)


def create_landing_sink(
    messages: DataFrame, lake: Lake, extra_columns: Sequence[str] = ()
) -> FileSink:
    """Create a sink that appends each message's six transaction fields to the landing folder as CSV."""
    records = parse_messages(messages).select(*FACT.header, *extra_columns)
    return FileSink(records, f"{lake.landing}/topic", "csv", CSV_OPTIONS)


def topic_to_landing(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    every: str = "",
    messages_per_batch: int = 10,
) -> DataFrame:
    """Write each new message to landing as a CSV record of six strings, all null if the message is malformed.

    Kafka micro-batches are capped at ``messages_per_batch`` (0 means no limit). If ``every`` is set to a trigger
    interval such as "10 seconds", the job keeps polling until a stop is requested.
    """
    lake = open_lake(spark, lake)
    sink = create_landing_sink(
        stream_topic(spark, data_dir, max_messages_per_batch=messages_per_batch), lake
    )
    if not every:
        return sink.run()
    run_until_stopped([sink], [], every, watch_for_stop(spark, lake))
    return sink.read()


def topic_dead_letters(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Dead-letter the raw bytes of messages that cannot reach silver; return their positions and rejection reasons."""
    reason = first_matching_name(
        {
            "no_value": zeroifnull(octet_length("msg_value")) == 0,
            "not_json_object": ~col("is_object"),
            "no_customer": col("customer_id").isNull(),
            "bad_transaction_id": parse_as(col("transaction_id"), "bigint").isNull(),
            "bad_spend": col("spend").isNotNull()
            & parse_as(col("spend"), "int").isNull(),
        }
    )
    validated = parse_messages(stream_topic(spark, data_dir)).withColumn(
        "reason", reason
    )
    dead_letters = validated.filter(col("reason").isNotNull()).select(
        *POSITION_COLUMNS, "reason", "msg_key", "msg_value"
    )
    return (
        FileSink(dead_letters, f"{open_lake(spark, lake).log}/dead_letters")
        .run()
        .select(*POSITION_COLUMNS, "reason")
    )


def get_starting_offsets(backlog: DataFrame, started_at: datetime) -> DataFrame:
    """Return each partition's first offset at or after ``started_at``, falling back to its last offset plus one."""
    first_offset = F.min(
        when(col("msg_time") >= timestamp_literal(started_at), col("msg_offset"))
    )
    start_offset = coalesce(first_offset, F.max("msg_offset") + 1)
    return backlog.groupBy("msg_partition").agg(start_offset.alias("start_offset"))


def topic_start_from_latest(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    started_at: datetime = CONSUMER_START_TIME,
) -> DataFrame:
    """Consume only messages published since the consumer first started, skipping the backlog.

    Starting offsets are saved once. Later runs ignore ``started_at``, resume from the checkpoint and read
    newly added partitions from the earliest offset. With a Kafka broker, the first run starts from the current
    latest offsets, which Spark stores in the checkpoint.
    """
    lake = open_lake(spark, lake)
    messages = stream_topic(spark, data_dir, starting_offsets="latest")
    if not Topic.configured(spark).servers:
        offsets_table = Table(spark, f"{lake.metadata}/topic_start_positions")
        if offsets_table.version() == 0:
            offsets_table.replace(
                get_starting_offsets(
                    read_captured_messages(spark, data_dir), started_at
                )
            )
        should_consume = col("start_offset").isNull() | (
            col("msg_offset") >= col("start_offset")
        )
        messages = messages.join(offsets_table.read(), "msg_partition", "left").filter(
            should_consume
        )
    received = messages.select(
        *POSITION_COLUMNS, octet_length("msg_value").alias("value_bytes")
    )
    return FileSink(received, f"{lake.log}/received_messages").run()
