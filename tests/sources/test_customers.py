"""Tests for the JDBC source that run without a database. All hosts and credentials are dummy values."""

from datetime import datetime

import pytest
from pyspark.sql import Row

from paystrata.sources.customers import JdbcSource, get_customer_source
from paystrata.sources.tables import read_table
from tests.support import append_input_file, make_df, settings, collect_tuples

JOB = {
    "source_name": "mysql",
    "host_name": "db.invalid",
    "port": 3306,
    "source_db_name": "ledger",
    "source_user_name": "reader",
    "secret_name": "entry-1",
}


@pytest.fixture
def source(spark):
    with settings(spark, {"source.table": "customers", "secret.entry-1": "not-real"}):
        yield get_customer_source(spark, "unused")


def test_builds_jdbc_options_from_job_parameters_and_named_secret(source):
    options = source.options(Row(**JOB))
    assert [options[name] for name in ("url", "dbtable", "user", "password")] == [
        "jdbc:mysql://db.invalid:3306/ledger",
        "customers",
        "reader",
        "not-real",
    ]


@pytest.mark.parametrize(
    "fault",
    [{"host_name": None}, {"source_db_name": "a?option=1"}, {"secret_name": "other"}],
)
def test_rejects_invalid_job_parameters(source, fault):
    with pytest.raises(ValueError):
        source.options(Row(**JOB | fault))


def test_database_failure_does_not_block_other_databases(spark, inputs, lake):
    customer_rows = [
        {"row_id": day, "updated_at": datetime(2024, 4, day)} for day in (1, 2, 3)
    ]
    customers_df = read_table(
        spark,
        append_input_file(inputs, "source_customers", customer_rows),
        "source_customers",
    )

    class FakeJdbcSource(JdbcSource):
        def read(self, spark, job):
            if job.source_db_name == "down":
                raise ValueError("no connection")
            return customers_df

    job_rows = [(1, "down", None), (2, "up", datetime(2024, 4, 2))]
    jobs_df = make_df(
        spark, "job_id bigint, source_db_name string, old_mark timestamp_ntz", job_rows
    )
    changed_df, errors = FakeJdbcSource("customers", {}.get).changed_rows(
        jobs_df, lake.scratch
    )
    assert errors == {1: "no connection"}
    assert collect_tuples(changed_df.select("job_id", "source_db_name", "row_id")) == [
        (2, "up", 3)
    ]
