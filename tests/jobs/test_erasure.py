from datetime import datetime

import pytest

from paystrata.plans.flows.erasure import customer_erasure
from paystrata.plans.gold.tables import TOTAL_SPEND, GoldTable
from paystrata.plans.silver.tables import dim_silver_scd1
from paystrata.storage.table import Table
from tests.support import append_input_file, run_sql, stop, collect_tuples

DAYS = [datetime(2024, 1, day) for day in (1, 2, 3)]
EXPECTED_CHANGES = [
    (1, DAYS[0], "extended", "KEPT", 10, DAYS[2], DAYS[1]),
    (1, DAYS[1], "deleted", None, None, None, DAYS[2]),
    (2, DAYS[0], "replaced", "KEPT", 1, None, None),
]


@pytest.fixture
def folder(inputs):
    """Write inputs where a deleted customer has a version of one transaction and wins the tie-break in another."""
    facts = [
        (1, 0, "KEPT", 10),
        (1, 1, "LEFT", 20),
        (1, 2, "KEPT", 30),
        (2, 0, "KEPT", 1),
        (2, 0, "LEFT", 2),
    ]
    rows = [
        {
            "transaction_id": key,
            "load_time": DAYS[day],
            "customer_id": customer_id,
            "spend": spend,
        }
        for key, day, customer_id, spend in facts
    ]
    append_input_file(
        inputs,
        "fact_bronze",
        [*rows, {"customer_id": "LEFT", "load_time": DAYS[0], "_rescued_data": "{}"}],
    )
    append_input_file(
        inputs,
        "dim_bronze",
        [
            {"customer_id": customer_id, "load_time": DAYS[0]}
            for customer_id in ("KEPT", "LEFT", None)
        ],
    )
    return append_input_file(
        inputs, "source_customers", [{"customer_id": "KEPT"}, {"customer_id": None}]
    )


def assert_erased(spark, lake) -> None:
    erasure_log = Table(spark, f"{lake.log}/erased_rows").read()
    assert sorted(collect_tuples(erasure_log.select("table_name", "lost_rows"))) == [
        ("dim_transactions_bronze", 1),
        ("dim_transactions_silver", 1),
        ("fact_transactions_bronze", 3),
        ("fact_transactions_silver", 1),
    ]
    assert collect_tuples(TOTAL_SPEND.stored_in(spark, lake).read()) == [
        (None, None, 41)
    ]


def test_erasure_purges_rows_from_data_files_and_is_idempotent(spark, folder, lake):
    for _ in range(2):
        assert (
            sorted(collect_tuples(customer_erasure(spark, folder, lake)))
            == EXPECTED_CHANGES
        )
        assert_erased(spark, lake)
    parquet_globs = [f"{layer}/**/*.parquet" for layer in (lake.bronze, lake.silver)]
    customers = run_sql(
        f"SELECT DISTINCT customer_id FROM read_parquet({parquet_globs}, union_by_name = true)",
        folder,
    )
    assert set(collect_tuples(customers)) == {("KEPT",), (None,)}
    assert TOTAL_SPEND.stored_in(spark, lake).version() == 1


def test_rerun_completes_interrupted_erasure_and_warns_about_superseded_files(
    spark, folder, lake, monkeypatch
):
    for cls, method_name in [(Table, "remove_own_superseded"), (GoldTable, "refresh")]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(cls, method_name, stop)
            customer_erasure(spark, folder, lake)
    with pytest.warns(UserWarning, match="remove these superseded folders"):
        assert (
            sorted(collect_tuples(customer_erasure(spark, folder, lake)))
            == EXPECTED_CHANGES
        )
    assert_erased(spark, lake)


def test_erasure_rejects_lake_populated_by_another_job(spark, folder, lake):
    dim_silver_scd1(spark, folder, lake)
    with pytest.raises(ValueError, match="its own lake"):
        customer_erasure(spark, folder, lake)
