"""Detect accounts that share transaction IDs and therefore overwrite each other's history in silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from paystrata.feeds import FACT
from paystrata.operators.components import connected_components
from paystrata.operators.lookups import LookupTable
from paystrata.plans.silver.views import SilverTables
from paystrata.storage.files import materialize
from paystrata.storage.lake import Lake, open_lake


def linked_customer_groups(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Group customers into connected components linked by shared transaction IDs.

    Customers sharing an ID are linked to a single hub (the lowest customer ID) instead of pairwise,
    so the number of edges per transaction ID is linear in its number of customers.
    """
    scratch = open_lake(spark, lake).scratch
    id_pairs = SilverTables(spark, data_dir).fact_changes.select(
        FACT.key, "customer_id"
    )
    id_bounds = id_pairs.groupBy(FACT.key).agg(
        F.min("customer_id").alias("hub"), F.max("customer_id").alias("last")
    )
    hub_lookup = LookupTable(
        id_bounds.filter(col("hub") != col("last")).drop("last"), FACT.key, scratch
    )
    edges = materialize(
        hub_lookup.attach_to(id_pairs).distinct().groupBy("customer_id", "hub").count(),
        scratch,
    )

    counts = edges.groupBy("customer_id").agg(
        F.sum("count").alias("shared_transactions")
    )
    components = connected_components(edges.select("customer_id", "hub"), scratch)
    members = materialize(
        counts.join(components.withColumnRenamed("node", "customer_id"), "customer_id"),
        scratch,
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    joined = LookupTable(groups, "component", scratch).attach_to(members)
    return joined.select("customer_id", "group_id", "group_size", "shared_transactions")
