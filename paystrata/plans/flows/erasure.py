"""Erasure of customers that have been deleted from the source databases.

An erasure first persists its plan: the customers to erase, the affected versions and the deleted row count per table.
Applying the plan is idempotent, and the erasure is complete only once those counts are committed, so a rerun resumes
an interrupted erasure.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from paystrata.feeds import DIM, FACT, FEEDS, Feed
from paystrata.operators.changes import full_history, newest_rows
from paystrata.operators.frames import run_concurrently, union_all
from paystrata.operators.lookups import LookupTable
from paystrata.plans.flows.graph import STRICT_CONFIG, refresh_gold
from paystrata.plans.silver.views import change_spec, get_keyed_changes, silver_table
from paystrata.sources.tables import read_table
from paystrata.storage import files
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table


def _changed_versions(old_versions: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Return the old versions that were deleted, replaced by another customer's row, or had ``valid_to`` extended."""
    join_keys = [FACT.key, "valid_from"]
    customer = col(DIM.key)
    before = old_versions.select(
        *join_keys,
        customer.alias("old_customer"),
        col("valid_to").alias("old_valid_to"),
    )
    action = (
        when(customer.isNull(), "deleted")
        .when(customer != col("old_customer"), "replaced")
        .when(~col("valid_to").eqNullSafe(col("old_valid_to")), "extended")
    )
    changes = before.join(new_versions, join_keys, "left").filter(action.isNotNull())
    return changes.select(
        *join_keys, action.alias("action"), DIM.key, "spend", "valid_to", "old_valid_to"
    )


class Erasure:
    """The next erasure run for a lake with rewritable bronze and silver tables."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake
        self.bronze = {
            feed.name: Table(spark, f"{lake.bronze}/{feed.table('retained')}")
            for feed in FEEDS
        }
        self.silver = {
            feed.name: silver_table(spark, lake.silver, feed) for feed in FEEDS
        }
        self.losses = Table(spark, f"{lake.log}/erased_rows", ["erasure", "table_name"])

    def begin_with(self, feed: Feed, rows: DataFrame) -> None:
        """Initialize a feed's bronze and silver tables from all its ``rows``, unless they already exist."""
        bronze = self.bronze[feed.name]
        silver = self.silver[feed.name]
        if not bronze.version():
            if silver.version():
                raise ValueError(
                    f"{silver.path} was built from other bronze rows; give this job its own lake"
                )
            bronze.replace(rows)
        if not silver.version():
            build_silver = full_history if feed is FACT else newest_rows
            silver.upsert(
                build_silver(get_keyed_changes(bronze.read(), feed), change_spec(feed))
            )

    def execute(self, source: DataFrame) -> DataFrame:
        """Erase any known customers missing from ``source``, and return the latest erasure's changed versions."""
        run_number = self.losses.version() + 1
        known_ids, source_ids = (
            df.select(DIM.key).dropna().distinct()
            for df in (self.bronze[DIM.name].read(), source)
        )
        with files.temporary_folder(self.spark, self.lake.scratch) as temp_dir:
            is_resuming = files.exists(self.spark, self._plan(run_number))
            missing_ids = (
                self._planned(run_number, "customers")
                if is_resuming
                else known_ids.join(source_ids, DIM.key, "left_anti")
            )
            erased_ids = LookupTable(missing_ids, DIM.key, temp_dir)
            if run_number > 1 and not is_resuming and erased_ids.table.isEmpty():
                return self._planned(run_number - 1, "changes")
            files.write_once(
                self.spark,
                self._plan(run_number),
                lambda staging_dir: self._make_plan(erased_ids, staging_dir, temp_dir),
            )
            self._apply(erased_ids, run_number)
        refresh_gold(self.spark, self.lake, STRICT_CONFIG)
        self.losses.upsert(
            self._planned(run_number, "losses").withColumn("erasure", lit(run_number))
        )
        return self._planned(run_number, "changes")

    def leftover_folders(self) -> list[str]:
        """List superseded directories from earlier runs, which may hold erased rows until retention cleanup."""
        return [path for table in self._tables() for path in table.superseded_folders()]

    def _tables(self) -> list[Table]:
        return [*self.bronze.values(), *self.silver.values()]

    def _plan(self, run_number: int) -> str:
        return f"{self.lake.log}/erasures/run-{run_number}"

    def _planned(self, run_number: int, dataset: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._plan(run_number)}/{dataset}")

    def _make_plan(
        self, erased_ids: LookupTable, output_dir: str, temp_dir: str
    ) -> None:
        """Write the plan, rebuilding history only for affected transactions from the remaining customers' rows."""
        changes = get_keyed_changes(self.bronze[FACT.name].read(), FACT)
        affected_txns = LookupTable(
            erased_ids.attach_to(changes, "left_semi").select(FACT.key).distinct(),
            FACT.key,
            temp_dir,
        )
        retained_changes = files.materialize(
            erased_ids.attach_to(
                affected_txns.attach_to(changes, "left_semi"), "left_anti"
            ),
            temp_dir,
        )
        new_versions = files.store(
            full_history(retained_changes, change_spec(FACT)), f"{output_dir}/versions"
        )
        old_versions = files.materialize(
            self.silver[FACT.name].matching(affected_txns.table), temp_dir
        )
        row_deltas = {
            FACT.table("bronze"): erased_ids.attach_to(
                self.bronze[FACT.name].read(), "left_semi"
            ).select(lit(1)),
            DIM.table("bronze"): erased_ids.attach_to(
                self.bronze[DIM.name].read(), "left_semi"
            ).select(lit(1)),
            FACT.table("silver"): old_versions.select(lit(1)).union(
                new_versions.select(lit(-1))
            ),
            DIM.table("silver"): self.silver[DIM.name]
            .matching(erased_ids.table)
            .select(lit(1)),
        }
        deleted_counts = union_all(
            deltas.agg(
                lit(name).alias("table_name"),
                zeroifnull(F.sum(deltas[0])).alias("lost_rows"),
            )
            for name, deltas in row_deltas.items()
        )
        datasets = {
            "customers": erased_ids.table,
            "transactions": affected_txns.table,
            "losses": deleted_counts,
        }
        datasets["changes"] = _changed_versions(old_versions, new_versions)
        run_concurrently(
            lambda name: datasets[name].write.parquet(f"{output_dir}/{name}"),
            list(datasets),
        )

    def _apply(self, erased_ids: LookupTable, run_number: int) -> None:
        history = self.silver[FACT.name]
        customers = self.silver[DIM.name]
        history.upsert(
            self._planned(run_number, "versions"),
            instead_of=self._planned(run_number, "transactions"),
        )
        customers.upsert(customers.read().limit(0), instead_of=erased_ids.table)
        for bronze in self.bronze.values():
            rows = bronze.read()
            bronze.replace(erased_ids.attach_to(rows, "left_anti").select(rows.columns))
        for table in self._tables():
            table.remove_own_superseded()


def customer_erasure(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Erase customers deleted at the source from bronze, silver and gold, and return the changed versions.

    A new lake is seeded with rewritable copies of the input bronze tables; one populated by another flow is rejected.
    Files containing erased rows are deleted only if this run wrote them. The library never deletes files from
    earlier runs: a warning lists them for cleanup by the retention policy.
    """
    erasure = Erasure(spark, open_lake(spark, lake))
    run_concurrently(
        lambda feed: erasure.begin_with(
            feed, read_table(spark, data_dir, feed.bronze_input)
        ),
        FEEDS,
    )
    changed_versions = erasure.execute(read_table(spark, data_dir, "source_customers"))
    if superseded_dirs := erasure.leftover_folders():
        warnings.warn(
            f"to complete the erasure, remove these superseded folders: {superseded_dirs}",
            stacklevel=2,
        )
    return changed_versions
