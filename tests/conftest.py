import pytest
from pyspark.sql import SparkSession

from paystrata.storage.lake import Lake
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, data_dir, session_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a non-UTC time zone, since results must not depend on the session time zone."""
    root = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(root / "warehouse"))
        .config("spark.checkpoint.dir", str(root / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, spark):
    """Run a test once with default settings and once with the query plans used for large, skewed tables."""
    with session_conf(
        spark, LARGE_SCALE_CONF if request.param == "as_if_large" else {}
    ):
        yield


@pytest.fixture(scope="session")
def odd_inputs(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["usual", "odd"])
def any_inputs(request, odd_inputs):
    return odd_inputs if request.param == "odd" else data_dir("sf0.01")


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture
def inputs(tmp_path):
    """Return the folder where a test writes its input tables."""
    return tmp_path / "inputs"
