"""Customer segmentation by purchase behavior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, lit, when

from paystrata.operators.kmeans import fit_kmeans
from paystrata.plans.silver.views import SilverTables
from paystrata.storage.files import materialize
from paystrata.storage.lake import Lake, open_lake


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    segments: int = 5,
    categories: int = 9,
) -> DataFrame:
    """Cluster customers with k-means on their share of transactions in each of the top categories.

    ``distance`` is the distance from a customer's feature vector to the centroid of their segment.
    """
    scratch = open_lake(spark, lake).scratch
    categorised = (
        SilverTables(spark, data_dir, lake)
        .transactions()
        .filter(col("category").isNotNull())
    )
    counts = materialize(
        categorised.groupBy("customer_id", "category").count(), scratch
    )
    ranked_categories = (
        counts.groupBy("category")
        .agg(F.sum("count").alias("size"))
        .orderBy(desc("size"), "category")
    )
    top_categories = [row.category for row in ranked_categories.take(categories)]

    total = F.sum("count")
    shares = [
        F.sum(when(col("category") == name, col("count")).otherwise(0)) / total
        for name in top_categories
    ]
    profiles = (
        counts.filter(col("category").isin(top_categories))
        .groupBy("customer_id")
        .agg(
            total.alias("transactions"),
            array(*shares).cast("array<double>").alias("point"),
        )
    )
    profiles = materialize(profiles, scratch)
    model = fit_kmeans(
        materialize(profiles.groupBy("point").agg(count("*").alias("weight")), scratch),
        segments,
    )
    if model is None:
        return profiles.drop("point").withColumns(
            {"segment": lit(0), "distance": lit(0.0)}
        )
    return model.assign(profiles).drop("point").withColumnRenamed("cluster", "segment")
