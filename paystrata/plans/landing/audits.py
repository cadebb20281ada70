"""Data quality checks on landing files before ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from paystrata.feeds import FEEDS
from paystrata.functions.csv_text import fields_of, mask_newlines
from paystrata.functions.text import first_matching_name
from paystrata.functions.times import elapsed
from paystrata.operators.lookups import LookupTable
from paystrata.sources.landed import union_all_feeds
from paystrata.storage.files import materialize
from paystrata.storage.lake import Lake, open_lake


def _join_sorted_names(names: Column) -> Column:
    return when(size(names) > 0, array_join(sort_array(names), ","))


def landing_header_drift(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Compare each file's header with the expected one, and count records with fewer or more fields than their header."""
    actual_header = col("names")
    field_count_diff = size(fields_of(mask_newlines(col("line")))) - size(actual_header)
    file_stats_df = (
        union_all_feeds(
            spark,
            data_dir,
            open_lake(spark, lake).scratch,
            lambda source: source.blocks(spread=True),
        )
        .withColumn("names", fields_of(col("header")))
        .withColumn("line", explode_outer("lines"))
        .withColumn("surplus", when(col("line").isNotNull(), field_count_diff))
        .groupBy("feed", "file_name", actual_header)
        .agg(
            count("line").alias("records"),
            count_if(col("surplus") < 0).alias("short_records"),
            count_if(col("surplus") > 0).alias("long_records"),
        )
    )
    expected_header = coalesce(
        *[when(col("feed") == feed.name, lit(feed.header)) for feed in FEEDS]
    )
    status = first_matching_name(
        {
            "empty": actual_header.isNull(),
            "same": actual_header == expected_header,
            "reordered": sort_array(actual_header) == sort_array(expected_header),
            "changed": lit(True),
        }
    )
    return file_stats_df.select(
        "feed",
        "file_name",
        status.alias("header_status"),
        _join_sorted_names(array_except(expected_header, actual_header)).alias(
            "missing_columns"
        ),
        _join_sorted_names(array_except(actual_header, expected_header)).alias(
            "unknown_columns"
        ),
        "records",
        "short_records",
        "long_records",
    )


def landing_duplicate_files(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Find files that duplicate an earlier file in the same feed under a different name.

    Files are compared by hash, so their contents are never shuffled.
    """
    scratch_dir = open_lake(spark, lake).scratch
    fingerprints_df = union_all_feeds(
        spark, data_dir, scratch_dir, lambda source: source.fingerprints()
    )
    files_df = materialize(
        fingerprints_df.withColumn("fingerprint", concat("feed", "fingerprint")),
        scratch_dir,
    )
    arrival_sort_key = struct(
        col("landed_at").alias("first_landed_at"),
        col("file_name").alias("original_file"),
    )
    originals_df = (
        files_df.groupBy("fingerprint")
        .agg(F.min(arrival_sort_key).alias("original"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
        .select("fingerprint", "original.*")
    )
    matched_df = LookupTable(originals_df, "fingerprint", scratch_dir).attach_to(
        files_df
    )
    return matched_df.filter(col("file_name") != col("original_file")).select(
        "feed",
        "file_name",
        "original_file",
        col("records").cast("bigint"),
        elapsed(col("first_landed_at"), col("landed_at"), "second").alias(
            "delay_seconds"
        ),
    )
