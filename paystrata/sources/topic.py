"""The transactions topic, backed by a Kafka broker or by messages captured in the ``topic_messages`` table."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from paystrata.feeds import FACT
from paystrata.functions.text import parse_as
from paystrata.functions.times import as_utc
from paystrata.operators.json_objects import with_json_members
from paystrata.settings import get_setting
from paystrata.sources.tables import read_table, stream_table

PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
# Topic partitions with more messages than this in a batch are split across multiple tasks.
MESSAGES_PER_TASK = 1_000_000


def _quote_jaas_value(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclass(frozen=True)
class Topic:
    """Kafka topic and connection settings. If ``servers`` is unset, files are used instead of a broker."""

    name: str = "transactions"
    servers: str | None = None
    username: str | None = None
    password: str = field(default="", repr=False)
    max_messages_per_batch: int = 0
    starting_offsets: str = "earliest"

    @classmethod
    def configured(cls, spark: SparkSession, **defaults) -> "Topic":
        """Build a topic from the ``spark.paystrata.topic.*`` settings, falling back to the consumer's ``defaults``."""
        fallback = cls(**defaults)
        return cls(
            name=get_setting(spark, "topic.name", fallback.name),
            servers=get_setting(spark, "topic.servers"),
            username=get_setting(spark, "topic.username"),
            password=get_setting(spark, "topic.password", fallback.password),
            max_messages_per_batch=int(
                get_setting(
                    spark,
                    "topic.maxMessagesPerBatch",
                    str(fallback.max_messages_per_batch),
                )
            ),
            starting_offsets=get_setting(
                spark, "topic.startingOffsets", fallback.starting_offsets
            ),
        )

    def connection_options(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                f"{PLAIN_LOGIN_MODULE} required {credentials};"
            )
        return options

    def consumer_options(self) -> dict[str, str]:
        """Return the streaming consumer options. Starting offsets apply only when there is no checkpoint."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_messages_per_batch)}
            if self.max_messages_per_batch
            else {}
        )
        return (
            self.connection_options()
            | rate_limit
            | {
                "subscribe": self.name,
                "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
                "startingOffsets": self.starting_offsets,
            }
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the ``topic_messages`` schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        as_utc(col("timestamp")).alias("msg_time"),
    )


def stream_topic(spark: SparkSession, data_dir: str, **defaults) -> DataFrame:
    """Subscribe to the configured topic, by default from the earliest offset and with no rate limit."""
    topic = Topic.configured(spark, **defaults)
    if topic.servers:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **topic.consumer_options())
        )
    return stream_table(spark, data_dir, "topic_messages").filter(
        col("topic") == topic.name
    )


def read_captured_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages currently in ``topic_messages`` for the configured topic."""
    return read_table(spark, data_dir, "topic_messages").filter(
        col("topic") == Topic.configured(spark).name
    )


def encode_messages(transactions: DataFrame, topic: str) -> DataFrame:
    """Serialize transactions as Kafka records, with the ID as the key and the row as a JSON value, both UTF-8."""
    return transactions.select(
        lit(topic).alias("topic"),
        col(FACT.key).cast("string").cast("binary").alias("key"),
        to_json(struct(*FACT.header), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("value"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the six transaction fields as strings; all six are null for a malformed payload."""
    return with_json_members(messages, col("msg_value").cast("string"), FACT.header)


def parse_customer_messages(messages: DataFrame) -> DataFrame:
    """Parse messages, keep those with a ``customer_id`` and cast ``spend`` to an integer (null if invalid)."""
    customer_messages = parse_messages(messages).filter(col("customer_id").isNotNull())
    return customer_messages.withColumn("spend", parse_as(col("spend"), "int"))
