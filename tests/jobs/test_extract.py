from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from paystrata.plans.bronze.ingest import dim_bronze_ingest
from paystrata.plans.control.extract import (
    ExtractRun,
    logged_extract_run,
    prepare_next_extract,
    source_extract_to_landing,
)
from paystrata.plans.control.notices import read_outbox, run_notifications
from paystrata.plans.control.run_log import read_run_log
from paystrata.sources.customers import get_customer_source
from tests.support import (
    assert_tables_equal,
    collect_multiset,
    run_sql_definition,
    append_input_file,
    physical_plan,
    records,
    settings,
    stop,
    collect_tuples,
)


def make_customer(row_id: int, day: int | None) -> dict:
    updated_at = day and datetime(2024, 4, day)
    return {
        "row_id": row_id,
        "source_db_name": "ledger",
        "customer_id": f"CUS{row_id}",
        "updated_at": updated_at,
    }


@pytest.fixture
def folder(inputs):
    """Write inputs where job 1 has a high-water mark of 2 April and job 2 has duplicate parameter rows."""
    job = {
        "source_name": "sqlstore",
        "source_db_name": "ledger",
        "email_id": "duty@mail.invalid",
    }
    job |= {"storage_url": "https://store.invalid/", "container_name": "in-box"}
    append_input_file(
        inputs, "job_parameters", [job | {"job_id": job_id} for job_id in (1, 2, 2)]
    )
    append_input_file(
        inputs, "extract_marks", [{"job_id": 1, "high_water": datetime(2024, 4, 2)}]
    )
    return append_input_file(
        inputs,
        "source_customers",
        [
            make_customer(1, None),
            make_customer(2, 2),
            make_customer(3, 3) | {"city": ' a,"b"'},
        ],
    )


def read_landed_customer_ids(lake) -> list[str]:
    files = Path(lake.landing, "store.invalid/in-box/sqlstore/ledger").rglob("*.csv")
    return sorted(
        line.split(",")[0]
        for path in files
        for line in path.read_text().splitlines()[1:]
    )


def test_incremental_extract_writes_only_changed_rows(spark, inputs, folder, lake):
    assert source_extract_to_landing(spark, folder, lake).count() == 1
    assert source_extract_to_landing(spark, folder, lake).count() == 0
    append_input_file(
        inputs, "source_customers", [make_customer(4, 3), make_customer(5, 4)]
    )
    assert source_extract_to_landing(spark, folder, lake).count() == 1
    assert read_landed_customer_ids(lake) == ["CUS3", "CUS5"]


def test_extracted_files_can_be_ingested(spark, folder, lake):
    source_extract_to_landing(spark, folder, lake)
    [path] = Path(lake.landing).rglob("*.csv")
    assert path.read_text().startswith(
        "customer_id,age_group,city,occupation,gender,marital status,avg_income\n"
    )
    with settings(
        spark, {"landing.dim": f"{lake.landing}/store.invalid/in-box/sqlstore"}
    ):
        bronze = dim_bronze_ingest(spark, folder, lake)
    assert collect_tuples(
        bronze.select("file_name", "customer_id", "city", "_rescued_data")
    ) == [(f"ledger/job-1-run-1/{path.name}", "CUS3", ' a,"b"', None)]


def test_storage_url_resolves_to_configured_folder(spark, folder, lake, tmp_path):
    with settings(spark, {"storage.https://store.invalid/": tmp_path / "mounted"}):
        source_extract_to_landing(spark, folder, lake)
    assert (
        len(list(tmp_path.glob("mounted/in-box/sqlstore/ledger/job-1-run-1/*.csv")))
        == 1
    )
    assert read_landed_customer_ids(lake) == []


def test_high_water_mark_filter_is_pushed_down(spark, folder, lake):
    jobs = prepare_next_extract(spark, folder, lake).jobs.filter("error IS NULL")
    changed_df, _ = get_customer_source(spark, folder).changed_rows(jobs, lake.scratch)
    assert "GreaterThan(updated_at,2024-04-02" in physical_plan(changed_df)


def test_run_notifications_excludes_other_entries_in_shared_outbox(
    spark, odd_inputs, lake
):
    logged_extract_run(spark, odd_inputs, lake)
    notifications = run_notifications(spark, odd_inputs, lake)
    assert_tables_equal(
        notifications.drop("email_body"),
        run_sql_definition("notice_headers", odd_inputs),
    )
    assert read_outbox(spark, lake).count() > notifications.count()


@pytest.mark.parametrize("step", ["_land", "_store_marks"])
def test_rerun_after_interruption_writes_no_duplicates(
    spark, inputs, folder, lake, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ExtractRun, step, stop)
        source_extract_to_landing(spark, folder, lake)
    append_input_file(inputs, "source_customers", [make_customer(5, 4)])
    for _ in range(2):
        source_extract_to_landing(spark, folder, lake)
    assert read_landed_customer_ids(lake) == ["CUS3", "CUS5"]


def test_all_jobs_log_and_notify_with_same_load_id(spark, folder, lake):
    logged_extract_run(spark, folder, lake)
    log = records(read_run_log(spark, lake))
    outbox = records(read_outbox(spark, lake))
    assert [
        row["log_message"]
        for row in sorted(log, key=lambda row: (row["log_time"], row["log_message"]))
    ] == [
        "job 1 started",
        "job 2 started",
        "job 1 completed",
        "job 2 failed: the job has several parameter rows",
    ]
    assert Counter(row["kind"] for row in outbox) == {
        "started": 2,
        "completed": 1,
        "failed": 1,
    }
    assert {row["recipient"] for row in outbox} == {"duty@mail.invalid"}
    assert len({row["load_id"] for row in log + outbox}) == 1


def test_run_is_logged_as_failed_on_exception(spark, folder, lake, monkeypatch):
    monkeypatch.setattr(ExtractRun, "execute", stop)
    with pytest.raises(InterruptedError):
        logged_extract_run(spark, folder, lake)
    assert collect_multiset(read_run_log(spark, lake).select("status")) == {
        ("In Progress",): 2,
        ("Failed",): 2,
    }
