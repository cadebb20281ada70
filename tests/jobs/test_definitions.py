"""Compare each job with its reference SQL definition on typical, edge-case, mostly null and empty tables."""

import pytest

from paystrata.jobs import discover_jobs
from paystrata.plans.definitions import definition, has_definition
from paystrata.sources.tables import SCHEMAS
from tests.odd_tables import VALUES_BY_COLUMN, odd_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_tables_equal,
    data_dir,
    run_sql_definition,
    append_input_file,
)

JOBS = discover_jobs()
JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_definition(name)]


@pytest.fixture(scope="module")
def empty_inputs(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_input_file(folder, table, [])
    return str(folder)


@pytest.fixture(scope="module")
def bare_inputs(tmp_path_factory):
    """Write the edge-case tables with all customer and transaction attribute columns set to null."""
    folder = tmp_path_factory.mktemp("bare")
    for name, table in odd_tables().items():
        append_input_file(
            folder,
            name,
            table.drop_columns(
                list(VALUES_BY_COLUMN.keys() & set(table.column_names))
            ).to_pylist(),
        )
    return str(folder)


@pytest.fixture(scope="module")
def spark_as_if_large(spark):
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, str(value))
    return session


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_sql_on_typical_tables(spark, side_by_side, name):
    folder = data_dir("sf0.01")
    result = side_by_side(lambda job: JOBS[job](spark, folder).toArrow(), name)
    assert_tables_equal(result, run_sql_definition(name, folder))


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_sql_on_edge_cases_with_large_scale_conf(
    spark_as_if_large, side_by_side, odd_inputs, name
):
    result = side_by_side(
        lambda job: JOBS[job](spark_as_if_large, odd_inputs).toArrow(), name
    )
    assert_tables_equal(result, run_sql_definition(name, odd_inputs))


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL_DEFINITION if "_bronze" in definition(name)]
)
def test_matches_sql_with_null_attributes(spark, side_by_side, bare_inputs, name):
    result = side_by_side(lambda job: JOBS[job](spark, bare_inputs).toArrow(), name)
    assert_tables_equal(result, run_sql_definition(name, bare_inputs))


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, side_by_side, empty_inputs, name):
    result = side_by_side(lambda job: JOBS[job](spark, empty_inputs).toArrow(), name)
    if has_definition(name):
        assert_tables_equal(result, run_sql_definition(name, empty_inputs))
    elif name == "bronze_schema_evolution":
        assert set(result["table_rows"].to_pylist()) == {0}
    else:
        assert len(result) == 0
