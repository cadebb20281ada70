"""Input tables, each stored at ``<data_dir>/<name>.parquet`` as a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from paystrata.settings import get_setting
from paystrata.storage import files

_CUSTOMER_SCHEMA = """customer_id string, age_group string, city string, occupation string, gender string,
    marital_status string, avg_income int"""
_INGEST_METADATA_SCHEMA = (
    "_rescued_data string, load_time timestamp_ntz, committed_at timestamp_ntz"
)
_LANDING_SCHEMA = "file_name string, landed_at timestamp_ntz, content string"

SCHEMAS = {
    "topic_messages": """msg_offset bigint, msg_partition int, topic string, msg_key binary,
        msg_value binary, msg_time timestamp_ntz""",
    "fact_landing": _LANDING_SCHEMA,
    "dim_landing": _LANDING_SCHEMA,
    "fact_bronze": f"""customer_id string, month string, category string, payment_type string, spend int,
        transaction_id bigint, {_INGEST_METADATA_SCHEMA}""",
    "dim_bronze": f"{_CUSTOMER_SCHEMA}, {_INGEST_METADATA_SCHEMA}",
    "source_customers": f"row_id bigint, source_db_name string, {_CUSTOMER_SCHEMA}, updated_at timestamp_ntz",
    "run_events": """load_id string, env string, flow_name string, log_message string, status string,
        trigger_type string, log_timestamp string, kind string, job_id bigint, start_time string,
        source_file_name string, error_message string""",
    "job_parameters": """job_id bigint, source_name string, host_name string, port int,
        source_db_name string, source_user_name string, secret_name string, storage_account_name string,
        storage_url string, container_name string, notify_url string, email_id string""",
    "extract_marks": "job_id bigint, high_water timestamp_ntz",
}

BATCH_LIMITS = {
    "maxFilesPerBatch": "maxFilesPerTrigger",
    "maxBytesPerBatch": "maxBytesPerTrigger",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in full."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with the configured micro-batch size limits.

    Files of any age are accepted. By default, Spark skips late-arriving files over a week older than the newest.
    """
    limits = {
        option: limit
        for name, option in BATCH_LIMITS.items()
        if (limit := get_setting(spark, name))
    }
    return spark.readStream.options(maxFileAge="36500d", **limits)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table incrementally, processing each file once per checkpoint."""
    path = f"{data_dir}/{name}.parquet"
    if files.is_file(spark, path):
        # The streaming file source accepts a folder or a glob, but not a single file path.
        path = f"{data_dir}/{{{name}}}.parquet"
    return file_stream_reader(spark).schema(SCHEMAS[name]).parquet(path)
