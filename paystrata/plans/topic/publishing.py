"""Producers that publish transactions to the topic."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.feeds import FACT
from paystrata.plans.silver.views import drop_rescued_rows
from paystrata.sources.generator import stream_transactions
from paystrata.sources.tables import stream_table
from paystrata.sources.topic import Topic, encode_messages
from paystrata.storage.lake import Lake, open_lake
from paystrata.streaming.sinks import KafkaSink, FileSink, Sink


def create_publish_sink(
    transactions: DataFrame, topic: Topic, lake: Lake, producer_id: str
) -> Sink:
    """Create a Kafka sink for a transaction stream, or a file sink if no broker is configured.

    Each ``producer_id`` has its own checkpoint.
    """
    messages = encode_messages(transactions, topic.name)
    path = f"{lake.landing}/published/{topic.name}/{producer_id}"
    if topic.servers:
        return KafkaSink(messages, path, topic.name, topic.connection_options())
    return FileSink(messages, path)


def send_random_transactions(
    spark: SparkSession,
    lake: Lake | str | None = None,
    seconds: int = 60,
    rows_per_second: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Publish random transactions for the given duration to test the consumers, and return the messages."""
    transactions = stream_transactions(spark, rows_per_second, seed)
    sink = create_publish_sink(
        transactions,
        Topic.configured(spark),
        open_lake(spark, lake),
        f"random-{uuid.uuid4().hex}",
    )
    query = sink.start(every="1 second")
    try:
        query.awaitTermination(seconds)
    finally:
        query.stop()
    return sink.read()


def publish_transactions(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Publish each new, clean bronze transaction as a keyed JSON message and return the messages as strings."""
    transactions = drop_rescued_rows(stream_table(spark, data_dir, FACT.bronze_input))
    published = create_publish_sink(
        transactions, Topic.configured(spark), open_lake(spark, lake), "bronze"
    ).run()
    return published.select(
        "topic",
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )
