"""Gold aggregates updated incrementally from the bronze streams, without a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    stack,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from paystrata.feeds import DIM, FACT, FEEDS, Feed
from paystrata.operators.changes import pair_latest_with_stored
from paystrata.operators.frames import empty_frame, union_all
from paystrata.plans.gold.estimates import customer_sketch
from paystrata.plans.silver.views import (
    SilverTables,
    change_spec,
    get_keyed_changes,
    get_staged_rows,
)
from paystrata.sources.tables import stream_table
from paystrata.storage.files import materialize, temporary_folder
from paystrata.storage.lake import Lake, open_lake
from paystrata.storage.table import Table
from paystrata.streaming.merges import upsert_versions
from paystrata.streaming.sinks import Sink

MEASURE_COLUMNS = ("transactions", "total_spend")


def _sum_measures_by(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in MEASURE_COLUMNS])


def _to_signed_deltas(changes: DataFrame, key: str) -> DataFrame:
    """Emit each change's old row with ``sign`` -1 and its new row with +1. Inserts emit only the new row."""
    stacked = changes.select(
        key, stack(lit(2), lit(-1), "old", lit(1), "new").alias("sign", "row")
    )
    return stacked.filter(col("row").isNotNull()).select(key, "sign", "row.*")


class CityCategoryTotals(Sink):
    """Sink that maintains spend by city and category by applying deltas from each micro-batch.

    State tables hold the current transactions, the current customers, and subtotals per customer and
    category. With the subtotals, a city change costs one row per category regardless of transaction count.

    Tables are committed sequentially, each before the tables it depends on. This makes replays idempotent:
    a replayed batch skips the tables it already committed, and the inputs of the rest are unchanged.
    """

    def __init__(self, changes: DataFrame, path: str, scratch: str):
        super().__init__(changes, path)
        self.scratch = scratch
        self.totals = Table(self.spark, f"{path}/totals", ["city", "category"])
        self.subtotals = Table(
            self.spark, f"{path}/subtotals", [DIM.key, "category"], [DIM.key]
        )
        self.customers = Table(self.spark, f"{path}/customers", [DIM.key])
        self.transactions = Table(self.spark, f"{path}/transactions", [FACT.key])

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        if self.totals.version() == 0:
            return empty_frame(
                self.spark,
                "city string, category string, transactions bigint, total_spend bigint",
            )
        return self.totals.read().filter(col("transactions") > 0)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_folder(self.spark, self.scratch) as temp_dir:
            self._apply(batch, batch_id, temp_dir)

    def _apply(self, batch: DataFrame, batch_id: int, temp_dir: str) -> None:
        transactions = materialize(
            self._winners(batch, FACT, self.transactions), temp_dir
        )
        customers = materialize(self._winners(batch, DIM, self.customers), temp_dir)
        subtotal_deltas = materialize(self._subtotal_changes(transactions), temp_dir)
        if not self.totals.has_applied(batch_id):
            self._add(
                self.totals,
                materialize(self._total_changes(subtotal_deltas, customers), temp_dir),
                batch_id,
            )
        if not self.subtotals.has_applied(batch_id):
            self._add(self.subtotals, subtotal_deltas, batch_id)
        for table, updates in (
            (self.customers, customers),
            (self.transactions, transactions),
        ):
            if not table.has_applied(batch_id):
                table.upsert(updates.select(*table.keys, "new.*"), batch_id)

    def _winners(self, batch: DataFrame, feed: Feed, table: Table) -> DataFrame:
        """Return the keys that the batch inserts or updates, with their ``old`` and ``new`` rows."""
        changes = batch.filter(col("feed") == feed.name)
        paired = pair_latest_with_stored(
            table.matching(changes.select(feed.key)), changes, change_spec(feed)
        )
        return paired.filter(col("old").isNull() | (col("new") > col("old")))

    def _subtotal_changes(self, transactions: DataFrame) -> DataFrame:
        measures = {
            "transactions": col("sign"),
            "total_spend": col("sign").cast("bigint") * zeroifnull("spend"),
        }
        deltas = _to_signed_deltas(transactions, FACT.key).withColumns(measures)
        return _sum_measures_by(deltas, self.subtotals.keys)

    def _total_changes(
        self, subtotal_deltas: DataFrame, customers: DataFrame
    ) -> DataFrame:
        """Attribute spend deltas to each customer's stored city, then transfer full subtotals if the city changed."""
        city_changed = col("old").isNull() | ~col("old.city").eqNullSafe(
            col("new.city")
        )
        city_deltas = _to_signed_deltas(customers.filter(city_changed), DIM.key)
        stored_subtotals = self.subtotals.matching(city_deltas.select(DIM.key))
        stored_customers = self.customers.matching(subtotal_deltas.select(DIM.key))
        adjustments = [subtotal_deltas.join(city_deltas, DIM.key)]
        if stored_customers is not None:
            adjustments.append(stored_subtotals.join(city_deltas, DIM.key))
            adjustments.append(
                subtotal_deltas.join(
                    stored_customers.withColumn("sign", lit(1)), DIM.key
                )
            )
        deltas = union_all(adjustments).withColumns(
            {name: col("sign") * col(name) for name in MEASURE_COLUMNS}
        )
        return _sum_measures_by(deltas, self.totals.keys)

    @staticmethod
    def _add(table: Table, deltas: DataFrame, batch_id: int) -> None:
        stored = table.matching(deltas.select(table.keys))
        table.upsert(
            (
                deltas
                if stored is None
                else _sum_measures_by(deltas.unionByName(stored), table.keys)
            ),
            batch_id,
        )


def stream_gold_incremental(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Maintain current spend by city and category, retracting amounts when a transaction or customer changes."""
    changes = union_all(
        get_keyed_changes(
            stream_table(spark, data_dir, feed.bronze_input), feed
        ).withColumn("feed", lit(feed.name))
        for feed in FEEDS
    )
    lake = open_lake(spark, lake)
    return CityCategoryTotals(
        changes, f"{lake.gold}/live_spend_by_city_category", lake.scratch
    ).run()


def stream_approx_customers_by_city_category(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Maintain approximate distinct customer counts by city and category, using a fixed-size HLL sketch per group."""
    lake = open_lake(spark, lake)
    customer_cities = materialize(
        SilverTables(spark, data_dir).customers().select(DIM.key, "city"), lake.scratch
    )

    def build_sketches(batch: DataFrame) -> DataFrame:
        joined = (
            batch.groupBy(DIM.key, "category").count().join(customer_cities, DIM.key)
        )
        return joined.groupBy("city", "category").agg(
            F.sum("count").alias("fact_rows"), customer_sketch().alias("sketch")
        )

    sink = upsert_versions(
        get_staged_rows(stream_table(spark, data_dir, FACT.bronze_input), FACT).select(
            DIM.key, "category"
        ),
        f"{lake.gold}/live_customers_by_city_category",
        ["city", "category"],
        prepare=build_sketches,
        fact_rows=F.sum("fact_rows"),
        sketch=hll_union_agg("sketch"),
    )
    return (
        sink.run()
        .withColumn("approx_customers", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )
