"""Cross-layer reconciliation that accounts for records missing downstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from paystrata.feeds import DIM, FACT
from paystrata.functions.text import first_matching_name, concat_matching_names
from paystrata.operators.frames import keep_max_per_key, union_all
from paystrata.operators.lookups import LookupTable
from paystrata.operators.timeline import Timeline, lead_monotonic
from paystrata.plans.quality.rules import rejection_reason
from paystrata.plans.silver.views import SilverTables
from paystrata.sources.tables import read_table
from paystrata.storage.lake import Lake, open_lake


def _build_customer_lookup(silver: SilverTables, lake: Lake) -> LookupTable:
    customer_ids = silver.dim_changes.select(
        DIM.key, lit(True).alias("known")
    ).distinct()
    return LookupTable(customer_ids, DIM.key, lake.scratch)


def orphan_transactions(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """List customers missing from the dimension, with the cause and the spend excluded from gold."""
    silver = SilverTables(spark, data_dir)
    customer_lookup = _build_customer_lookup(silver, open_lake(spark, lake))
    orphans = (
        customer_lookup.attach_to(
            silver.versions(), "left_anti", probe=silver.fact_changes
        )
        .groupBy(DIM.key)
        .agg(
            count("*").alias("versions"),
            count_distinct(FACT.key).alias("transactions"),
            F.sum("spend").alias("lost_spend"),
            F.min("load_time").alias("first_load"),
            F.max("load_time").alias("last_load"),
        )
    )

    def read_ids_with_cause(table: str, cause: str) -> DataFrame:
        return (
            read_table(spark, data_dir, table)
            .select(DIM.key)
            .distinct()
            .withColumn(cause, lit(cause))
        )

    return (
        orphans.join(
            read_ids_with_cause(DIM.bronze_input, "only_rescued"), DIM.key, "left"
        )
        .join(read_ids_with_cause("source_customers", "not_loaded"), DIM.key, "left")
        .select(
            DIM.key,
            coalesce("only_rescued", "not_loaded", lit("unknown")).alias("cause"),
            *orphans.columns[1:]
        )
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Assign each bronze transaction row one bronze-to-gold outcome, and sum rows and spend by day and outcome."""
    silver = SilverTables(spark, data_dir)
    classified = read_table(spark, data_dir, FACT.bronze_input).select(
        "load_time", rejection_reason().alias("fate"), lit(1).alias("rows"), "spend"
    )
    versions = (
        Timeline.of(silver.fact_changes, [FACT.key], ["load_time"])
        .merge_ties(
            winner=F.max(struct(*FACT.values)),
            tied_rows=count("*"),
            tied_spend=F.sum("spend"),
        )
        .with_looks(valid_to=lead_monotonic(col("load_time")))
        .select(
            "winner.customer_id",
            "winner.spend",
            "load_time",
            "valid_to",
            "tied_rows",
            "tied_spend",
        )
    )
    joined = _build_customer_lookup(silver, open_lake(spark, lake)).attach_to(
        versions, "left", probe=silver.fact_changes
    )
    outcome = (
        when(col("known").isNull(), "unmatched")
        .when(col("valid_to").isNull(), "gold_current")
        .otherwise("gold_superseded")
    )
    retained = [outcome, lit(1).cast("bigint"), col("spend").cast("bigint")]
    dropped = [
        lit("tie_dropped"),
        col("tied_rows") - 1,
        col("tied_spend") - zeroifnull("spend"),
    ]
    stacked = joined.select(
        "load_time", stack(lit(2), *retained, *dropped).alias("fate", "rows", "spend")
    )
    return (
        union_all(
            [
                classified.filter(col("fate").isNotNull()),
                stacked.filter(col("rows") > 0),
            ]
        )
        .groupBy(col("load_time").cast("date").alias("load_date"), "fate")
        .agg(
            F.sum("rows").alias("bronze_rows"),
            zeroifnull(F.sum("spend")).alias("total_spend"),
        )
    )


def source_dimension_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source databases with the dimension to find missed inserts, updates and deletes."""
    source_rows = read_table(spark, data_dir, "source_customers").filter(
        col(DIM.key).isNotNull()
    )
    source = keep_max_per_key(
        source_rows, [DIM.key], ["updated_at", "row_id", *DIM.values]
    )
    silver = SilverTables(spark, data_dir).customers()
    joined = source.select(
        DIM.key, struct("updated_at", *DIM.values).alias("source")
    ).join(
        silver.select(DIM.key, struct("load_time", *DIM.values).alias("silver")),
        DIM.key,
        "full",
    )
    diff_cols = concat_matching_names(
        {
            name: ~col("source")[name].eqNullSafe(col("silver")[name])
            for name in DIM.values
        }
    )
    diff_type = first_matching_name(
        {
            "only_source": col("silver").isNull(),
            "only_silver": col("source").isNull(),
            "changed": diff_cols != "",
        }
    )
    return joined.filter(diff_type.isNotNull()).select(
        DIM.key,
        diff_type.alias("difference"),
        when(diff_type == "changed", diff_cols).alias("changed_columns"),
        "source.updated_at",
        "silver.load_time",
    )
