"""Tests for the table graph's intermediate outputs and its recovery from failures at any layer."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paystrata.plans.control.extract import ExtractRun
from paystrata.plans.flows import graph, warehouse
from paystrata.plans.flows.graph import Variant
from paystrata.plans.flows.warehouse import (
    landing_to_gold,
    topic_to_gold,
    warehouse_incremental_run,
)
from paystrata.plans.gold.spend_reports import gold_current_versions
from paystrata.plans.gold.tables import (
    TOTAL_SPEND,
    GoldTable,
    enriched_transactions,
    total_spend_by_occupation_gender,
)
from paystrata.plans.silver.increments import scd1_increment_merge, scd2_increment_merge
from paystrata.plans.silver.staging import fact_silver_staging, rule_counts_path
from paystrata.plans.silver.tables import dim_silver_scd1, fact_silver_scd2
from paystrata.plans.topic.consumers import topic_to_landing
from paystrata.sources.customers import JdbcSource
from paystrata.sources.tables import read_table
from paystrata.storage.table import Table
from paystrata.streaming.sinks import read_rule_counts
from tests.odd_tables import write_input_split
from tests.support import (
    assert_tables_equal,
    collect_multiset,
    run_sql_definition,
    append_input_file,
    run_sql,
    settings,
    shuffled_scans,
    stop,
    collect_tuples,
)


def rule_totals(spark, lake, table_name: str) -> tuple[int, int]:
    counts_df = read_rule_counts(spark, rule_counts_path(lake, table_name))
    return collect_tuples(counts_df.agg(F.sum("passed_rows"), F.sum("dropped_rows")))[0]


def test_rejects_landing_directory_with_incompatible_layout(spark, odd_inputs, lake):
    topic_to_landing(spark, odd_inputs, lake)
    with pytest.raises(ValueError, match="give this job its own lake"):
        topic_to_gold(spark, odd_inputs, lake)


def test_incremental_run_recovers_from_failures_and_appends_only_new_rows(
    spark, inputs, lake, monkeypatch
):
    input_dir = write_input_split(inputs, ["topic_messages"], 0, 2)
    for target, attribute in [
        (ExtractRun, "_store_marks"),
        (graph, "stage"),
        (GoldTable, "refresh"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, attribute, stop)
            warehouse_incremental_run(spark, input_dir, lake)
    assert_tables_equal(
        warehouse_incremental_run(spark, input_dir, lake),
        run_sql_definition("warehouse_incremental_run", input_dir),
    )
    report_df = spark.read.parquet(f"{lake.log}/extract_runs/*/report").filter(
        "job_id = 3"
    )
    assert collect_tuples(report_df.select("error", "new_mark")) == [
        ("the job does not say where to land", None)
    ]

    warehouse_incremental_run(
        spark, write_input_split(inputs, ["topic_messages"], 1, 2), lake
    )
    expected_count = len(run_sql("FROM fact_bronze", input_dir)) + len(
        run_sql_definition("topic_to_landing", input_dir)
    )
    bronze_df = spark.read.parquet(f"{lake.bronze}/fact_transactions_bronze")
    assert bronze_df.count() == expected_count
    assert (
        bronze_df.filter("file_name IS NOT NULL").select("load_time").distinct().count()
        == 2
    )


def test_full_extract_reads_configured_databases(spark, inputs, lake, monkeypatch):
    # The source database is stubbed for this test.
    append_input_file(
        inputs,
        "job_parameters",
        [{"job_id": job_id, "source_db_name": "ledger"} for job_id in (1, 2)],
    )
    source_dir = append_input_file(
        inputs / "live", "source_customers", [{"customer_id": "CUS1"}]
    )
    monkeypatch.setattr(
        JdbcSource, "read", lambda *_: read_table(spark, source_dir, "source_customers")
    )
    with settings(spark, {"source.table": "customers"}):
        topic_to_gold(spark, append_input_file(inputs, "topic_messages", []), lake)
    assert collect_tuples(
        spark.read.parquet(f"{lake.bronze}/dim_transactions_bronze").select(
            "customer_id"
        )
    ) == [("CUS1",)]


def test_graph_config_disables_rescued_log_and_uses_current_versions_only(
    spark, odd_inputs, lake
):
    config = Variant(log_rescued=False, gold=(TOTAL_SPEND,), current_versions_only=True)
    gold_df = landing_to_gold(spark, odd_inputs, lake, config)
    history_df, customers_df = [
        Table(spark, f"{lake.silver}/{feed}_transactions_silver").read()
        for feed in ("fact", "dim")
    ]
    current_df = history_df.filter("valid_to IS NULL").join(customers_df, "customer_id")
    assert collect_multiset(gold_df.drop("report")) == collect_multiset(
        current_df.groupBy("occupation", "gender").sum("spend")
    )
    assert not Path(lake.silver, "rescued_data_log").exists()


def test_recovers_from_successive_failures_at_each_layer(
    spark, odd_inputs, lake, monkeypatch
):
    failure_points = [
        (warehouse, "Bronze"),
        (graph, "stage"),
        (Table, "_commit"),
        (GoldTable, "refresh"),
    ]
    for target, attribute in failure_points:
        with monkeypatch.context() as patch, pytest.raises(
            (InterruptedError, StreamingQueryException)
        ):
            patch.setattr(target, attribute, stop)
            topic_to_gold(spark, odd_inputs, lake)
    assert_tables_equal(
        topic_to_gold(spark, odd_inputs, lake),
        run_sql_definition("topic_to_gold", odd_inputs),
    )
    source_count = len(run_sql("FROM source_customers", odd_inputs))
    assert (
        spark.read.parquet(f"{lake.bronze}/dim_transactions_bronze").count()
        == source_count
    )


def test_keep_rescued_includes_rescued_rows_in_staging(spark, odd_inputs, lake):
    [(total_count, non_null_id_count)] = collect_tuples(
        run_sql("SELECT count(*), count(customer_id) FROM fact_bronze", odd_inputs)
    )
    assert (
        fact_silver_staging(spark, odd_inputs, lake, keep_rescued=True).count()
        == non_null_id_count
    )
    assert rule_totals(spark, lake, "fact_transactions_staging") == (
        non_null_id_count,
        total_count - non_null_id_count,
    )


def test_reports_can_read_materialized_silver_tables_instead_of_bronze(
    spark, inputs, lake
):
    for split_index in range(2):
        input_dir = write_input_split(
            inputs, ["fact_bronze", "dim_bronze"], split_index, 2
        )
        fact_silver_scd2(spark, input_dir, lake)
        dim_silver_scd1(spark, input_dir, lake)
    with settings(spark, {"silver": lake.silver}):
        for report in (
            total_spend_by_occupation_gender,
            gold_current_versions,
            enriched_transactions,
        ):
            assert_tables_equal(
                report(spark, "unused"), run_sql_definition(report.__name__, input_dir)
            )
    for report in (total_spend_by_occupation_gender, enriched_transactions):
        assert_tables_equal(
            report(spark, "unused", lake),
            run_sql_definition(report.__name__, input_dir),
        )


def test_gold_table_is_written_sorted_by_grouping_keys(spark, odd_inputs, lake):
    total_spend_by_occupation_gender(spark, odd_inputs, lake)
    [output_dir] = TOTAL_SPEND.stored_in(spark, lake).folders()
    query = f"FROM '{output_dir}/*.parquet'"
    assert run_sql(query, output_dir) == run_sql(
        f"{query} ORDER BY ALL NULLS FIRST", output_dir
    )


@pytest.mark.parametrize(
    ("merge", "name", "definition"),
    [
        (scd1_increment_merge, "dim", "dim_silver_scd1"),
        (scd2_increment_merge, "fact", "fact_silver_scd2"),
    ],
)
def test_incremental_merge_is_idempotent(
    spark, odd_inputs, lake, merge, name, definition
):
    merge(spark, odd_inputs, lake)
    assert set(collect_multiset(merge(spark, odd_inputs, lake).select("action"))) <= {
        ("stale",),
        ("untouched",),
    }
    assert_tables_equal(
        Table(spark, f"{lake.silver}/{name}_transactions_silver").read(),
        run_sql_definition(definition, odd_inputs),
    )


def test_incremental_merge_scans_history_once_without_shuffling_it(
    spark, odd_inputs, lake, monkeypatch
):
    scanned_row_counts = []
    original_shared_keys = Table._shared_keys

    def spy_shared_keys(table, existing_df, *args):
        scanned_row_counts.append(existing_df.count())
        return original_shared_keys(table, existing_df, *args)

    monkeypatch.setattr(Table, "_shared_keys", spy_shared_keys)
    with settings(spark, {"smallTableBytes": 0}), shuffled_scans(
        spark, lake.silver
    ) as shuffled:
        changes_df = scd2_increment_merge(spark, odd_inputs, lake)
    assert shuffled and not any(shuffled)
    history_count, matched_count = scanned_row_counts
    assert matched_count < history_count
    assert_tables_equal(
        changes_df, run_sql_definition("scd2_increment_merge", odd_inputs)
    )
    assert_tables_equal(
        Table(spark, f"{lake.silver}/fact_transactions_silver").read(),
        run_sql_definition("fact_silver_scd2", odd_inputs),
    )
