from datetime import datetime

import pytest

from paystrata.plans.control.parameters import (
    get_job_parameters,
    parameters_table_seed,
    seed_parameters,
)
from paystrata.plans.control.run_log import log_event, read_run_log
from paystrata.sources.tables import read_table
from paystrata.storage.lake import Lake
from tests.support import collect_multiset, collect_tuples


def test_seeding_parameters_overwrites_catalog_table(spark, odd_inputs, lake):
    seeded = parameters_table_seed(spark, odd_inputs, lake)
    assert collect_multiset(spark.table("metadata.parameters")) == collect_multiset(
        seeded
    )
    seed_parameters(
        read_table(spark, odd_inputs, "job_parameters").filter("job_id = 1"), lake
    )
    assert collect_tuples(spark.sql("SELECT job_id FROM metadata.parameters")) == [
        ("1",)
    ]


def test_job_requires_exactly_one_parameter_row(spark, odd_inputs):
    parameters = read_table(spark, odd_inputs, "job_parameters")
    assert get_job_parameters(parameters, 1).source_db_name == "ledger_1"
    for job_id, message in ((2, "several parameter rows"), (99, "no parameter row")):
        with pytest.raises(LookupError, match=message):
            get_job_parameters(parameters, job_id)


def test_run_logs_are_isolated_by_environment(spark, lake):
    # The SQL injection payload is synthetic test data.
    sql_injection = "'); DROP TABLE dev_log.run_log; --"
    log_event(
        spark,
        lake,
        env="dev",
        log_message=sql_injection,
        status="can't",
        log_timestamp="2024-03-10 02:30:00",
    )
    log_event(spark, lake, env="dev", log_message="next", log_timestamp="soon")
    log_event(spark, lake, env=sql_injection)
    assert collect_tuples(
        spark.sql(
            "SELECT log_message, status, log_time FROM dev_log.run_log ORDER BY 1"
        )
    ) == [
        (sql_injection, 'can"t', datetime(2024, 3, 10, 2, 30)),
        ("next", "", None),
    ]
    assert collect_multiset(read_run_log(spark, lake).select("env")) == {
        ("dev",): 2,
        (sql_injection,): 1,
    }


def test_append_does_not_drop_log_table(spark, lake, tmp_path):
    log_event(spark, Lake.under(str(tmp_path / "earlier")), env="kept")
    spark.sql("ALTER TABLE kept_log.run_log SET TBLPROPERTIES (mark = 'still here')")
    for append_count in (1, 2):
        log_event(spark, lake, env="kept")
        assert spark.table("kept_log.run_log").count() == append_count
    assert ("mark", "still here") in collect_tuples(
        spark.sql("SHOW TBLPROPERTIES kept_log.run_log")
    )


def test_log_event_rejects_unknown_field(spark, lake):
    with pytest.raises(TypeError, match="no field message"):
        log_event(spark, lake, message="lost")
