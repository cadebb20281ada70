"""Register folders as external catalog tables so that the control tables can be queried in SQL."""

import json
import threading

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from paystrata.storage.files import qualify_path

_DDL_LOCK = threading.Lock()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(location)}"
    )


def _create_if_absent(
    spark: SparkSession, qualified_name: str, schema: StructType, location: str
) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema.toNullable().toDDL()}) USING parquet "
        f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_literal(location)}"
    )


def _get_table_location(spark: SparkSession, qualified_name: str) -> str | None:
    """Return the table's location, or None if it doesn't exist. Reject managed tables, whose files the catalog owns."""
    if not spark.catalog.tableExists(qualified_name):
        return None
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name} AS JSON").first()[0]
    )
    if metadata["type"] != "EXTERNAL":
        raise ValueError(f"{qualified_name} exists and is not an external table")
    return metadata["location"]


def create_or_replace_table(
    spark: SparkSession, namespace: str, table: str, schema: StructType, location: str
) -> None:
    """Register ``namespace.table`` over the Parquet files under ``location``. Only catalog metadata is replaced."""
    qualified_name = f"{_quote_identifier(namespace)}.{_quote_identifier(table)}"
    with _DDL_LOCK:
        if _get_table_location(spark, qualified_name):
            spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        _create_if_absent(spark, qualified_name, schema, location)


def ensure_table(
    spark: SparkSession, namespace: str, table: str, schema: StructType, location: str
) -> None:
    """Ensure ``namespace.table`` exists and points to ``location``, then refresh it. The table is never dropped."""
    qualified_name = f"{_quote_identifier(namespace)}.{_quote_identifier(table)}"
    with _DDL_LOCK:
        current_location = _get_table_location(spark, qualified_name)
        if current_location is None:
            create_namespace(spark, namespace, location)
            _create_if_absent(spark, qualified_name, schema, location)
        elif qualify_path(spark, current_location) != qualify_path(spark, location):
            spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(location)}"
            )
        spark.catalog.refreshTable(qualified_name)
