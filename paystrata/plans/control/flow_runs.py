"""Run logging and notifications for scheduled flows."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, format_string, lit

from paystrata.functions.times import LOCAL_OFFSET
from paystrata.plans.control.notices import append_to_outbox, display_attribute
from paystrata.plans.control.run_log import append_run_log
from paystrata.storage.lake import Lake


@dataclass(frozen=True)
class FlowRun:
    """A single run of a flow. All its log records and notifications share the same ``load_id``."""

    lake: Lake
    env: str
    flow_name: str
    trigger_type: str = "Manual"
    load_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def announce(
        self, jobs: DataFrame, kind: Column | str, error: Column | str | None = None
    ) -> DataFrame:
        """Log an event for each ``job_id``, queue a notification for its ``recipient``, and return the events."""
        fields = {
            "env": self.env,
            "flow_name": self.flow_name,
            "trigger_type": self.trigger_type,
            "load_id": self.load_id,
            "start_time": f"{self.started_at + LOCAL_OFFSET:%Y-%m-%d %H:%M:%S}",
            "log_timestamp": f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}",
            "kind": kind,
            "source_file_name": None,
            "error_message": error,
        }
        message = concat_ws(
            ": ", format_string("job %s %s", "job_id", "kind"), "error_message"
        )
        events = jobs.withColumns(
            {name: lit(value) for name, value in fields.items()}
        ).withColumns({"status": display_attribute("status"), "log_message": message})
        append_run_log(events, self.lake)
        append_to_outbox(events, self.lake)
        return events

    @contextmanager
    def running(self, jobs: DataFrame) -> Iterator[None]:
        """Emit ``started`` events for ``jobs`` on entry, and ``failed`` events if the block raises."""
        self.announce(jobs, "started")
        try:
            yield
        except Exception as error:
            self.announce(jobs, "failed", str(error))
            raise
