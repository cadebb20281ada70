"""Streaming jobs that consume the topic.

None of these jobs sets a watermark, because messages can arrive days late and must still be counted. Instead,
each job either keeps its state small or stores it in a table from which a micro-batch reads only its own keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    lit,
    make_dt_interval,
    sha2,
    struct,
    unhex,
    window,
    zeroifnull,
)

from paystrata.functions.times import EPOCH, elapsed, floor_div, timestamp_literal
from paystrata.operators.lookups import LookupTable
from paystrata.plans.silver.views import SilverTables
from paystrata.sources.topic import parse_customer_messages, stream_topic
from paystrata.storage.lake import Lake, open_lake
from paystrata.streaming.merges import upsert_versions
from paystrata.streaming.sinks import BatchSink, UpsertSink

SESSION_GAP_MINUTES = 30


def stream_redelivery_dedup(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Deduplicate messages with no time limit, keeping the first delivery and a delivery count for each."""
    key_digest = coalesce(sha2(col("msg_key"), 256), lit("no key")).cast("binary")
    messages_df = stream_topic(spark, data_dir).filter(col("msg_value").isNotNull())
    deliveries_df = messages_df.select(
        # Hash the key and value to get a fixed-size key for grouping and lookups, regardless of message length.
        unhex(sha2(concat(key_digest, "msg_value"), 256)).alias("digest"),
        struct("msg_time", "msg_partition", "msg_offset", "msg_key", "msg_value").alias(
            "first"
        ),
        lit(1).alias("deliveries"),
        col("msg_time").alias("last_time"),
    )
    dedup_sink = upsert_versions(
        deliveries_df,
        f"{open_lake(spark, lake).bronze}/distinct_messages",
        ["digest"],
        first=F.min("first"),
        deliveries=F.sum("deliveries"),
        last_time=F.max("last_time"),
    )
    return dedup_sink.run().select(
        "first.msg_partition",
        "first.msg_offset",
        "first.msg_time",
        "deliveries",
        "last_time",
    )


def stream_hourly_category_spend(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Aggregate spend by category and hourly event-time window; late messages update their original window."""
    hourly_groups = parse_customer_messages(stream_topic(spark, data_dir)).groupBy(
        window("msg_time", "1 hour"), "category"
    )
    totals_df = hourly_groups.agg(
        count("*").alias("messages"),
        F.sum("spend").alias("total_spend"),
        F.max("spend").alias("max_spend"),
    )
    hourly_spend_df = totals_df.select(
        col("window.start").alias("hour_start"), *totals_df.columns[1:]
    )
    return UpsertSink(
        hourly_spend_df,
        f"{open_lake(spark, lake).gold}/hourly_category_spend",
        ["hour_start", "category"],
    ).run()


def stream_enrich_transactions(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Append new messages enriched with customer attributes, flagging customers missing from the dimension."""
    lake = open_lake(spark, lake)
    attribute_cols = ["age_group", "city", "occupation", "gender"]
    is_known_customer = lit(True).alias("known_customer")
    customers_df = (
        SilverTables(spark, data_dir)
        .customers()
        .select("customer_id", is_known_customer, *attribute_cols)
    )
    customer_lookup = LookupTable(customers_df, "customer_id", lake.scratch)

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        joined_df = customer_lookup.attach_to(batch_df, "left")
        return joined_df.select(
            *batch_df.columns, "known_customer", *attribute_cols
        ).fillna({"known_customer": False})

    messages_df = parse_customer_messages(stream_topic(spark, data_dir)).select(
        "msg_partition", "msg_offset", "customer_id", "category", "spend"
    )
    return BatchSink(
        messages_df,
        f"{lake.silver}/enriched_messages",
        enrich_batch,
        cache_batch=not customer_lookup.is_broadcast,
    ).run()


def _sessionize(buckets_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each customer's time buckets into sessions. The time span bounds the bucket count, even for hot keys."""
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    inactivity_gap = col("first_time") - lag("last_time").over(customer_window)
    return (
        buckets_df.withColumn(
            "opens", inactivity_gap > make_dt_interval(mins=lit(gap_minutes))
        )
        .withColumn("session", count_if("opens").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            *[agg_expr.alias(name) for name, agg_expr in _session_aggregates().items()]
        )
        .drop("session")
    )


def _session_aggregates() -> dict[str, Column]:
    return {
        "first_time": F.min("first_time"),
        "last_time": F.max("last_time"),
        "messages": F.sum("messages"),
        "total_spend": F.sum("total_spend"),
    }


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Sessionize each customer's messages, starting a new session after more than ``gap_minutes`` of inactivity.

    The stream maintains totals per customer and time bucket of ``gap_minutes``. A bucket cannot span two sessions,
    so the derived sessions are exact, and a late message that merges two sessions updates only one row.
    """
    event_time = col("msg_time")
    messages_df = parse_customer_messages(stream_topic(spark, data_dir)).select(
        "customer_id",
        floor_div(
            elapsed(timestamp_literal(EPOCH), event_time, "minute"), gap_minutes
        ).alias("slot"),
        event_time.alias("first_time"),
        event_time.alias("last_time"),
        lit(1).alias("messages"),
        zeroifnull("spend").alias("total_spend"),
    )
    path = (
        f"{open_lake(spark, lake).silver}/customer_activity_per_{gap_minutes}_minutes"
    )
    return _sessionize(
        upsert_versions(
            messages_df, path, ["customer_id", "slot"], **_session_aggregates()
        ).run(),
        gap_minutes,
    )
