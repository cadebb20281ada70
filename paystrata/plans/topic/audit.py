"""Audit the captured topic for offset gaps, out-of-order messages and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, greatest, lit

from paystrata.feeds import FACT
from paystrata.functions.times import elapsed
from paystrata.operators.json_objects import with_member_names
from paystrata.operators.timeline import Timeline, max_before
from paystrata.sources.tables import read_table
from paystrata.sources.topic import read_captured_messages


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets and out-of-order messages per topic partition."""
    partition_cols = ["topic", "msg_partition"]
    offset = col("msg_offset")
    msg_time = col("msg_time")
    messages = read_table(spark, data_dir, "topic_messages").select(
        *partition_cols, offset, msg_time
    )
    timeline = Timeline.of(messages, partition_cols, ["msg_offset"])
    with_previous = timeline.with_looks(
        offset_before=max_before(offset), latest_before=max_before(msg_time)
    )
    max_previous_time = col("latest_before")
    return with_previous.groupBy(*partition_cols).agg(
        count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(offset - col("offset_before") > 1).alias("gaps"),
        (F.max(offset) - F.min(offset) + 1 - count("*")).alias("missing_offsets"),
        count_if(msg_time < max_previous_time).alias("late_messages"),
        greatest(
            F.max(elapsed(msg_time, max_previous_time, "millisecond")), lit(0)
        ).alias("max_lateness_ms"),
    )


def topic_member_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON member's frequency and first/last seen times. The consumer drops unexpected members."""
    messages = with_member_names(
        read_captured_messages(spark, data_dir),
        col("msg_value").cast("string"),
        FACT.header,
    )
    members = messages.select("msg_time", explode("member_names").alias("member"))
    return members.groupBy("member").agg(
        col("member").isin(FACT.header).alias("expected"),
        count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
