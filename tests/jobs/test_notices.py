import html
import re

from paystrata.plans.control.notices import read_outbox, run_notifications
from tests.odd_tables import write_input_split
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    append_input_file,
    drop_last_checkpoint_commits,
    records,
)


def parse_html_fields(body: str) -> list[tuple[str, str]]:
    return re.findall(r"<tr><td>(\w+)</td><td>(.*?)</td></tr>", body, re.DOTALL)


def test_recipient_subject_and_status_match_sql_definition(spark, any_inputs):
    assert_tables_equal(
        run_notifications(spark, any_inputs).drop("email_body"),
        run_sql_definition("notice_headers", any_inputs),
    )


def test_events_are_written_to_outbox_exactly_once(spark, inputs, lake):
    for split_index in range(2):
        drop_last_checkpoint_commits(lake)
        run_notifications(
            spark, write_input_split(inputs, ["run_events"], split_index, 2), lake
        )
    assert_tables_equal(
        read_outbox(spark, lake).drop("email_body"),
        run_sql_definition("notice_headers", str(inputs)),
    )


def test_email_body_has_html_escaped_fields_for_each_event_kind(spark, inputs):
    # The HTML injection payload is synthetic test data.
    error = "<script>alert('x')</script>\n& 100%s"
    event = {
        "load_id": "run-1",
        "env": "prod",
        "flow_name": "a<b>",
        "trigger_type": "Timer",
        "log_timestamp": "2024-03-09T21:00:00.9Z",
        "job_id": 7,
        "error_message": error,
    }
    append_input_file(inputs, "job_parameters", [])
    folder = append_input_file(
        inputs,
        "run_events",
        [event | {"kind": kind} for kind in ("started", "completed", "copy_error")],
    )
    bodies = {
        row["kind"]: row["email_body"]
        for row in records(run_notifications(spark, folder))
    }

    def build_common_fields(color: str, status: str) -> list[tuple[str, str]]:
        status_html = f'<span style="color:{color}">{status}</span>'
        return [
            ("JobID", "7"),
            ("Status", status_html),
            ("Scheduled", "Timer"),
            ("LoadID", "run-1"),
            ("JobStart", ""),
        ]

    assert {kind: parse_html_fields(body) for kind, body in bodies.items()} == {
        "started": build_common_fields("Red", "In Progress"),
        "completed": [
            *build_common_fields("Green", "Completed"),
            ("JobEnd", "2024-03-10 02:30:00"),
        ],
        "copy_error": [
            *build_common_fields("Red", "Failed"),
            ("FileName", ""),
            ("Error", html.escape(error)),
        ],
    }
    assert all("a&lt;b&gt;" in body for body in bodies.values())
