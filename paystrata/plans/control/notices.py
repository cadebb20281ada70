"""Status notifications for job owners. They are written to an outbox table; nothing is sent."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    when,
)

from paystrata.functions.text import html_escaped
from paystrata.functions.times import to_local_time, parse_log_time, format_timestamp
from paystrata.plans.control.parameters import resolve_jobs
from paystrata.sources.tables import read_table, stream_table
from paystrata.storage.files import write_once
from paystrata.storage.lake import Lake, open_lake
from paystrata.streaming.sinks import BatchSink

# Subject label, body status text and status color for each event kind.
DISPLAY_ATTRIBUTES = {
    "started": {"label": "InProgress", "status": "In Progress", "color": "Red"},
    "completed": {"label": "Completed", "status": "Completed", "color": "Green"},
    "failed": {"label": "Failed", "status": "Failed", "color": "Red"},
    "copy_error": {
        "label": "Source File Copy Failed",
        "status": "Failed",
        "color": "Red",
    },
}
TERMINAL_KINDS = ["completed", "failed"]

HTML_TEMPLATE = "<!DOCTYPE html>\n<html><body>\n<p>Status of %s</p>\n<table>\n%s\n</table>\n</body></html>"


def display_attribute(name: str) -> Column:
    """Return the ``label``, ``status`` or ``color`` for an event's kind."""
    return coalesce(
        *[
            when(col("kind") == kind, attrs[name])
            for kind, attrs in DISPLAY_ATTRIBUTES.items()
        ]
    )


def _render_table_row(label: str, html: Column) -> Column:
    return concat(lit(f"<tr><td>{label}</td><td>"), html, lit("</td></tr>"))


def _render_body() -> Column:
    def render_field(label: str, column: str) -> Column:
        return _render_table_row(label, html_escaped(col(column)))

    is_copy_error = col("kind") == "copy_error"
    rows = concat_ws(
        "\n",
        render_field("JobID", "job_id"),
        _render_table_row(
            "Status",
            format_string(
                '<span style="color:%s">%s</span>', "status_color", "status_text"
            ),
        ),
        render_field("Scheduled", "trigger_type"),
        render_field("LoadID", "load_id"),
        render_field("JobStart", "start_time"),
        when(col("kind").isin(TERMINAL_KINDS), render_field("JobEnd", "job_end")),
        when(is_copy_error, render_field("FileName", "source_file_name")),
        when(is_copy_error, render_field("Error", "error_message")),
    )
    return format_string(HTML_TEMPLATE, html_escaped(col("flow_name")), rows)


def subject() -> Column:
    """Build the notification subject line. Mail filters rely on its leading space."""
    return format_string(" [%s]%s:[%s]", "env", "flow_name", display_attribute("label"))


def render_notices(events: DataFrame) -> DataFrame:
    """Render one notification per run event of a known kind. ``events`` must have a ``recipient`` column."""
    ended_at = to_local_time(parse_log_time(col("log_timestamp")))
    display_cols = {
        "subject": subject(),
        "status_text": display_attribute("status"),
        "status_color": display_attribute("color"),
        "job_end": when(col("kind").isin(TERMINAL_KINDS), format_timestamp(ended_at)),
    }
    formatted_events = events.filter(
        col("kind").isin(list(DISPLAY_ATTRIBUTES))
    ).withColumns(display_cols)
    return formatted_events.select(
        "load_id",
        "kind",
        "recipient",
        *display_cols,
        _render_body().alias("email_body"),
    )


def _outbox_path(lake: Lake) -> str:
    return f"{lake.log}/outbox"


def append_to_outbox(events: DataFrame, lake: Lake) -> None:
    """Render notifications for ``events`` and append them to the outbox."""
    output_dir = f"{_outbox_path(lake)}/posted-{uuid.uuid4().hex}"
    write_once(events.sparkSession, output_dir, render_notices(events).write.parquet)


def read_outbox(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(_outbox_path(lake), recursiveFileLookup=True)


def run_notifications(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Write an outbox notification for each new start, end and copy error, and return this job's notifications.

    Recipients come from the job parameters. Events are read as a stream to avoid duplicate
    notifications.
    """
    recipients = resolve_jobs(read_table(spark, data_dir, "job_parameters")).select(
        "job_id", "recipient"
    )
    events = stream_table(spark, data_dir, "run_events").join(
        recipients, "job_id", "left"
    )
    return BatchSink(events, _outbox_path(open_lake(spark, lake)), render_notices).run()
