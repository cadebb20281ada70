"""Point-in-time snapshots and change history for transactions and customers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from paystrata.feeds import DIM, FACT
from paystrata.functions.times import timestamp_literal
from paystrata.operators.changes import build_scd2_history, version_timeline
from paystrata.operators.timeline import previous
from paystrata.plans.silver.views import SilverTables, change_spec
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table

DEFAULT_SNAPSHOT_TIME = datetime(2024, 3, 1)
TRACKED_ATTRIBUTES = ("city", "occupation", "marital_status")


def fact_snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_SNAPSHOT_TIME
) -> DataFrame:
    """Return the version of each transaction that was valid at ``as_of``, and when it was superseded."""
    is_loaded_as_of = col("load_time") <= timestamp_literal(as_of)

    def get_version_as_of(versions: DataFrame) -> DataFrame:
        return versions.groupBy(FACT.key).agg(
            F.max(when(is_loaded_as_of, struct("load_time", *FACT.values))).alias(
                "version"
            ),
            count_if(is_loaded_as_of).alias("version_number"),
            F.min(when(~is_loaded_as_of, col("load_time"))).alias("superseded_at"),
        )

    timeline = version_timeline(
        SilverTables(spark, data_dir).fact_changes, change_spec(FACT)
    )
    snapshot = (
        timeline.transform(get_version_as_of).rows().filter(col("version_number") > 0)
    )
    return snapshot.select(
        FACT.key,
        *[f"version.{name}" for name in FACT.values],
        col("version.load_time").alias("valid_from"),
        "version_number",
        "superseded_at",
    )


def daily_transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's versions as new transactions, unchanged redeliveries or corrections.

    ``reassigned`` counts the corrections that change the customer ID. Over all days, ``new_spend`` and the
    net ``corrected_spend`` add up to the spend of the current versions.
    """
    values = struct(*FACT.values)
    prev_values = col("before")
    timeline = version_timeline(
        SilverTables(spark, data_dir).fact_changes, change_spec(FACT)
    )
    by_date = timeline.with_looks(before=previous(values)).groupBy(
        col("load_time").cast("date").alias("load_date")
    )
    spend_delta = zeroifnull("spend").cast("bigint") - zeroifnull("before.spend")
    return by_date.agg(
        count_if(prev_values.isNull()).alias("new_transactions"),
        count_if(prev_values == values).alias("redeliveries"),
        count_if(prev_values != values).alias("corrections"),
        count_if(prev_values["customer_id"] != col("customer_id")).alias("reassigned"),
        F.sum(when(prev_values.isNull(), spend_delta).otherwise(0)).alias("new_spend"),
        F.sum(when(prev_values.isNotNull(), spend_delta).otherwise(0)).alias(
            "corrected_spend"
        ),
    )


def dim_scd2_history(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    tracked: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Write an SCD Type 2 customer history, versioned by default on city, occupation and marital status.

    Attributes that are not ``tracked`` are overwritten within their version.
    """
    spec = change_spec(DIM)
    history = build_scd2_history(
        version_timeline(SilverTables(spark, data_dir).dim_changes, spec), spec, tracked
    )
    versions = history.drop("last_seen", "deliveries").withColumn(
        "is_current", col("valid_to").isNull()
    )
    return Table(
        spark, f"{open_lake(spark, lake).silver}/{DIM.table('history')}"
    ).replace(versions)


def dim_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every customer attribute change with old and new values, which the SCD Type 1 dimension does not track."""
    timeline = version_timeline(
        SilverTables(spark, data_dir).dim_changes, change_spec(DIM)
    )
    updates = timeline.with_looks(before=previous(struct(*DIM.values))).filter(
        col("before").isNotNull()
    )
    attributes = [
        struct(
            lit(name).alias("attribute"),
            col("before")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in DIM.values
    ]
    unpivoted = updates.select(
        DIM.key, col("load_time").alias("changed_at"), inline(array(*attributes))
    )
    return unpivoted.filter(~col("old_value").eqNullSafe(col("new_value")))
