"""Human-annotated document labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, labels other than 0 or 1, and ids with conflicting labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("least"), F.max("label").alias("greatest")
    )
    return bounds.filter(col("least") == col("greatest")).select(
        "doc_id", col("least").cast("int").alias("label")
    )
