"""Bronze-to-silver filters and read views of the silver tables for reports."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.feeds import DIM, FACT, Feed
from paystrata.operators.changes import ChangeSpec, full_history, newest_rows, versions
from paystrata.operators.expectations import Rules, expect_or_drop
from paystrata.operators.lookups import LookupTable
from paystrata.operators.rescue import RESCUED_DATA_COLUMN
from paystrata.settings import get_setting
from paystrata.sources.tables import read_table
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table

CUSTOMER_RULE = {"customer_id_exists": "customer_id IS NOT NULL"}


def key_rule(feed: Feed) -> Rules:
    return {f"{feed.key}_exists": f"{feed.key} IS NOT NULL"}


def change_spec(feed: Feed) -> ChangeSpec:
    return ChangeSpec([feed.key], "load_time", feed.values)


def silver_path(silver_dir: str, feed: Feed) -> str:
    return f"{silver_dir}/{feed.table('silver')}"


def silver_table(spark: SparkSession, silver_dir: str, feed: Feed) -> Table:
    """Return the feed's table in ``silver_dir``: the transaction history or the customer dimension."""
    return Table(
        spark,
        silver_path(silver_dir, feed),
        [FACT.key, "valid_from"] if feed is FACT else [DIM.key],
        [feed.key],
    )


def drop_rescued_rows(bronze: DataFrame) -> DataFrame:
    return bronze.filter(col(RESCUED_DATA_COLUMN).isNull())


def prepare_staging_input(
    bronze: DataFrame, feed: Feed, keep_rescued: bool = False
) -> DataFrame:
    """Return the bronze rows to validate for staging, with columns renamed to the silver schema."""
    df = bronze if keep_rescued else drop_rescued_rows(bronze)
    return df.withColumnsRenamed(feed.silver_renames).select(
        *feed.silver_columns, "load_time"
    )


def get_staged_rows(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the non-rescued bronze rows with a non-null customer ID."""
    return expect_or_drop(prepare_staging_input(bronze, feed), CUSTOMER_RULE)


def get_keyed_changes(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the staged rows with a non-null key, which can be merged into the feed's silver table."""
    return expect_or_drop(get_staged_rows(bronze, feed), key_rule(feed))


@dataclass(frozen=True)
class SilverTables:
    """Reader for the silver tables in the ``spark.paystrata.silver`` directory if set, otherwise in ``lake``.

    A table missing from the lake is derived from the bronze tables in ``data_dir``, which costs each report a
    shuffle of the transactions. Change records are always read from bronze.
    """

    spark: SparkSession
    data_dir: str
    lake: Lake | str | None = None

    @cached_property
    def fact_changes(self) -> DataFrame:
        return get_keyed_changes(
            read_table(self.spark, self.data_dir, FACT.bronze_input), FACT
        )

    @cached_property
    def dim_changes(self) -> DataFrame:
        return get_keyed_changes(
            read_table(self.spark, self.data_dir, DIM.bronze_input), DIM
        )

    def _stored(self, feed: Feed) -> DataFrame | None:
        if silver_dir := get_setting(self.spark, "silver"):
            return silver_table(self.spark, silver_dir, feed).read()
        table = (
            silver_table(self.spark, open_lake(self.spark, self.lake).silver, feed)
            if self.lake
            else None
        )
        return table.read() if table and table.version() else None

    @cached_property
    def _has_history(self) -> bool:
        return self._stored(FACT) is not None

    def history(self) -> DataFrame:
        """Return all transaction versions, each valid from its ``load_time`` until ``valid_to``."""
        history = (
            self._stored(FACT)
            if self._has_history
            else full_history(self.fact_changes, change_spec(FACT))
        )
        return history.withColumnRenamed("valid_from", "load_time").drop("is_current")

    def versions(self) -> DataFrame:
        """Return :meth:`history` without ``valid_to``, making it cheaper to derive."""
        return (
            self.history().drop("valid_to")
            if self._has_history
            else versions(self.fact_changes, change_spec(FACT))
        )

    def transactions(self) -> DataFrame:
        """Return the current version of each transaction."""
        if self._has_history:
            return self.history().filter(col("valid_to").isNull()).drop("valid_to")
        return newest_rows(self.fact_changes, change_spec(FACT))

    def customers(self) -> DataFrame:
        """Return the latest record for each customer."""
        stored = self._stored(DIM)
        return (
            newest_rows(self.dim_changes, change_spec(DIM))
            if stored is None
            else stored
        )

    def transactions_with_customers(
        self, scratch: str, how: str = "inner"
    ) -> DataFrame:
        """Join the current version of each transaction to its customer's attributes."""
        customer_lookup = LookupTable(
            self.customers().drop("load_time"), DIM.key, scratch
        )
        return customer_lookup.attach_to(
            self.transactions(),
            how,
            probe=None if self._has_history else self.fact_changes,
        )
