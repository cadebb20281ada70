"""Check the physical plan properties that the reports rely on to scale."""

import inspect
import re
from datetime import datetime

import pytest

from paystrata.feeds import FACT
from paystrata.jobs import discover_jobs
from paystrata.operators.changes import merge_history
from paystrata.plans.gold.customer_reports import top_customers_by_city
from paystrata.plans.gold.tables import TOTAL_SPEND, aggregate_matched_spend
from paystrata.plans.quality.ordering import late_arrival_report
from paystrata.plans.silver.tables import fact_silver_scd2, transaction_history
from paystrata.plans.silver.views import (
    SilverTables,
    change_spec,
    silver_table,
    get_staged_rows,
)
from paystrata.plans.topic.audit import topic_offset_audit
from paystrata.sources.tables import read_table
from paystrata.sources.topic import read_captured_messages, parse_customer_messages
from tests.support import (
    LARGE_SCALE_CONF,
    assert_tables_equal,
    collect_multiset,
    run_sql_definition,
    append_input_file,
    physical_plan,
    session_conf,
    settings,
    shuffled_scans,
)

REPORTS = {
    name: job
    for name, job in discover_jobs().items()
    if "lake" not in inspect.signature(job).parameters
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_cross_joins_forced_broadcasts_and_python_udfs(
    spark, odd_inputs, name
):
    with session_conf(spark, LARGE_SCALE_CONF):
        plan = physical_plan(REPORTS[name](spark, odd_inputs))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|BatchEvalPython", plan
    )


def test_gold_pushes_down_filters_and_aggregates_before_join(spark, odd_inputs):
    silver = SilverTables(spark, odd_inputs)
    plan = physical_plan(
        aggregate_matched_spend(silver.versions(), silver.customers(), TOTAL_SPEND)
    )
    assert plan.count("PushedFilters: [IsNull(_rescued_data)") == 2
    assert "committed_at" not in plan
    assert plan.index("partial_sum(spend") < plan.index("Join type")


def test_ties_are_broken_before_shuffle(spark, odd_inputs):
    assert "row_number(), 1, Partial" in physical_plan(
        SilverTables(spark, odd_inputs).versions()
    )


def test_history_merge_pushes_down_valid_to_filter(spark, odd_inputs, lake):
    fact_silver_scd2(spark, odd_inputs, lake)
    changes = SilverTables(spark, odd_inputs).fact_changes
    existing_history = silver_table(spark, lake.silver, FACT).matching(
        changes.select(FACT.key)
    )
    plan = physical_plan(merge_history(existing_history, changes, change_spec(FACT)))
    assert "Or(IsNull(valid_to),GreaterThanOrEqual(valid_to," in plan


def transactions(ids: range, month: int) -> list[dict]:
    timestamp = datetime(2024, month, 1)
    return [
        {
            FACT.key: key,
            "customer_id": "CUS1",
            "load_time": timestamp,
            "committed_at": timestamp,
        }
        for key in ids
    ]


def test_bucketed_history_merge_does_not_shuffle_existing_rows(spark, inputs, lake):
    loads = {
        "first": transactions(range(3000), 1),
        "second": transactions(range(2990, 4000), 4),
    }
    batches = [
        read_table(
            spark,
            append_input_file(inputs / name, "fact_bronze", loads[name]),
            "fact_bronze",
        )
        for name in loads
    ]
    sink = transaction_history(get_staged_rows(batches[0], FACT), lake)
    large_scale_settings = {"smallTableBytes": 0, "rowsPerTask": 1000, "hotKeyRows": 8}
    with settings(spark, large_scale_settings), shuffled_scans(
        spark, sink.path
    ) as shuffled:
        for batch_id, batch in enumerate(batches):
            sink.apply(get_staged_rows(batch, FACT), batch_id)
    assert shuffled and not any(shuffled)
    assert collect_multiset(sink.read().select("is_current")) == {
        (True,): 4000,
        (False,): 10,
    }


def test_late_arrival_report_scales_partitions_with_row_count(spark, inputs):
    late_rows = [
        row | {"committed_at": datetime(2024, 3, 1)}
        for row in transactions(range(1000), 1)
    ]
    append_input_file(inputs, "dim_bronze", [])
    folder = append_input_file(
        inputs, "fact_bronze", [*transactions(range(2000), 2), *late_rows]
    )
    with settings(spark, {"rowsPerTask": 30, "hotKeyRows": 8}):
        report = late_arrival_report(spark, folder)
    [num_partitions] = re.findall(
        r"hashpartitioning\(transaction_id#\w+, (\d+)\)", physical_plan(report)
    )
    assert int(num_partitions) >= 100
    assert_tables_equal(report, run_sql_definition("late_arrival_report", folder))


def test_top_customers_limit_is_applied_before_shuffle(spark, odd_inputs):
    assert "row_number(), 10, Partial" in physical_plan(
        top_customers_by_city(spark, odd_inputs)
    )


def test_offset_audit_prunes_message_value_column(spark, odd_inputs):
    assert "msg_value" not in physical_plan(topic_offset_audit(spark, odd_inputs))


def test_field_filter_does_not_reparse_message_json(spark, odd_inputs):
    assert (
        physical_plan(
            parse_customer_messages(read_captured_messages(spark, odd_inputs))
        ).count("from_json(ArrayType")
        == 1
    )
