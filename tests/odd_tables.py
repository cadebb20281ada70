"""Small input tables of edge-case rows. All data is synthetic, including the corrupt text.

Columns have low cardinality, so duplicate keys and ties are common, and one hot key accounts for a third of the rows.
"""

import json
import random
from collections.abc import Collection
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa

from paystrata.feeds import DIM, FACT, Feed
from tests.support import arrow_schema, append_input_file

CUSTOMER_IDS = (
    ["CUS1"] * 12
    + [f"CUS{number}" for number in range(2, 22)]
    + ["cus1", " CUS1", "", None]
)
EDGE_CASE_TEXTS = [
    "",
    " ",
    None,
    "a, b",
    'say "hi"',
    "back\\slash",
    "Café",
    "Café",
    "￮",
    "😀",
    "{x}",
    "#",
]
VALUES_BY_COLUMN = {
    "month": ["January", "May", " may ", "MARCH", "Oct", "Aprİl", "", None],
    "category": ["Food", "Travel", "food"] * 4 + EDGE_CASE_TEXTS,
    "payment_type": ["Card", "Wallet", "", None],
    "spend": [10, 15_000, 9, 250, 250, 0, -250, 2**31 - 1, -(2**31), None],
    "age_group": ["18-26", "62+", "", None],
    "city": ["Telnvara", "Orshvara"] * 6 + EDGE_CASE_TEXTS,
    "occupation": ["Artisan", "Artisan", "Educator", "", None],
    "gender": ["Female", "Male", None],
    "marital_status": ["Single", "Single", "Married", None],
    "avg_income": [30_000, 45_500, 1, 0, -5, None],
}
NUMERIC_STRINGS = [
    " 42 ",
    "+7",
    "-0",
    "007",
    "1,250",
    "12.0",
    "1e3",
    "n/a",
    "４２",
    "\t5",
    "2147483648",
    "9223372036854775808",
    " ",
]

# Timestamps around the job cutoff dates and inside the America/New_York DST gap.
TIMES = [
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 0, 0, 0, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 30),
    *[datetime(2024, 2, 10) + timedelta(days=2 * step) for step in range(20)],
]
DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (-0.5, 0, 20, 20, 3600, 3600.000001, 86_400 * 30)
]
MALFORMED_JSON = [
    "",
    "null",
    "17",
    "[]",
    '[{"customer_id": "CUS1"}]',
    '{"customer_id": "CUS1"',
    "{'spend': '1'}",
    '{"customer_id": "CUS1"} tail',
    '{"spend": "1"},{"spend": "2"}',
    '{"spend": "1"}]',
]


def _fields(rng: random.Random, feed: Feed) -> dict:
    row = {
        name: rng.choice(VALUES_BY_COLUMN[name])
        for name in feed.bronze_columns
        if name in VALUES_BY_COLUMN
    }
    row["customer_id"] = rng.choice(
        CUSTOMER_IDS + (["CUS90", "CUS91", "CUS92"] if feed is FACT else [])
    )
    if feed is FACT:
        typical_id = 1_000_000_000 + rng.randrange(150)
        row["transaction_id"] = rng.choice(
            [7] * 5 + [typical_id] * 9 + [rng.choice([None, -1, 2**63 - 1])]
        )
    return {name: row[name] for name in feed.bronze_columns}


def _bronze(rng: random.Random, feed: Feed, n_rows: int) -> list[dict]:
    amounts = [
        "1,250.00",
        "¤ 99",
        "-3.0",
        "12.50",
        "3.",
        "30000000000",
        "n/a",
        "",
        12,
        None,
    ]
    rescued_payloads = [
        *[json.dumps({"spend": amount, "_file_path": "a.csv"}) for amount in amounts],
        '{"spend":"5"}',
        '{"spend":"5","till note":"say \\"x\\"","_file_path":"b.csv"}',
        "{}",
        *MALFORMED_JSON,
    ]
    rows = []
    for _ in range(n_rows):
        row = (
            dict(rng.choice(rows))
            if rows and rng.random() < 0.3
            else _fields(rng, feed)
        )
        if "load_time" not in row or rng.random() < 0.7:
            row["load_time"] = rng.choice(TIMES)
        row["committed_at"] = row["load_time"] + rng.choice(DELAYS)
        rows.append(row)
    rescued_rows = [
        rng.choice(rows) | {"_rescued_data": payload}
        for payload in rescued_payloads * 2
    ]
    return [*rows, *rescued_rows, rescued_rows[0] | {"customer_id": "CUS90"}]


def _format_csv_line(fields: list) -> str:
    texts = ["" if field is None else str(field) for field in fields]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text
        for text in texts
    )


def _landing(rng: random.Random, feed: Feed) -> list[dict]:
    columns = feed.header
    headers = [columns] * 4 + [
        columns[::-1],
        columns[:-1],
        [*columns, "Zone", "a.b"],
        [*columns, columns[1]],
        [columns[0], columns[1].upper(), *columns[2:]],
        ["\ufeff" + columns[0], *columns[1:]],
    ]
    contents = ["", "\n\r\n", ",".join(columns), ",".join([*columns, "unused"]) + "\n"]
    for header in headers * 2:
        lines = [_format_csv_line(header)]
        for _ in range(rng.randrange(1, 25)):
            record = dict(zip(columns, _fields(rng, feed).values(), strict=True))
            if rng.random() < 0.3:
                record[rng.choice(columns[-2:])] = rng.choice(NUMERIC_STRINGS)
            fields = [record.get(name, rng.choice(["", "3", "2.5"])) for name in header]
            lines.append(
                _format_csv_line(
                    rng.choice(
                        [fields] * 12 + [fields[:2], [*fields, "", "x"], [""] * 3]
                    )
                )
            )
        lines += rng.choice([[], [""], [" "], [lines[0]], ['CUS1,an "odd,quote']])
        line_ending = rng.choice(["\n", "\r\n"])
        contents.append(
            rng.choice(["", line_ending])
            + line_ending.join(lines)
            + rng.choice(["", line_ending])
        )
    contents += [contents[4]] * 8 + [contents[5], contents[2], contents[5] + "\n"]
    return [
        {
            "file_name": f"part {number}é.csv",
            "landed_at": rng.choice(TIMES[:6]),
            "content": content,
        }
        for number, content in enumerate(contents)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    invalid_payloads = [
        None,
        b"\x01\xff\xfe",
        b'{"customer_id": "CUS\xff"}',
        b"{}",
        *[text.encode() for text in MALFORMED_JSON],
    ]
    rows = []
    for i in range(600):
        body = _fields(rng, FACT) | rng.choice(
            [{}] * 8
            + [
                {"spend": rng.choice(NUMERIC_STRINGS)},
                {"transaction_id": rng.choice(NUMERIC_STRINGS)},
            ]
            + [
                {"spend": rng.choice([12.5, 310.0, 20_000_000.5, True])},
                {"device": {"spend": 0.5}},
            ]
            + [
                {
                    "category": rng.choice(
                        ["two\nlines", "cr\r", "crlf\r\n", [1, "a"], {"a": 1.5}]
                    )
                }
            ]
        )
        row = {
            "msg_key": rng.choice([None, b"", b"7"]),
            "msg_value": json.dumps(body).encode(),
        }
        if i % 12 == 0:
            row["msg_value"] = invalid_payloads[i // 12 % len(invalid_payloads)]
        elif i % 3 == 0:
            row = rows[1]
        minutes = rng.choice(
            [30 * (i // 12), 30 * rng.randrange(50), rng.randrange(1500)]
        )
        event_time = datetime(2024, 4, 17, 12) + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 1])
        )
        partition = rng.choice([0, 0, 0, 1, 2])
        metadata = {
            "topic": rng.choice(["transactions"] * 12 + ["Transactions"]),
            "msg_partition": partition,
            "msg_offset": 5_000_000_000 + i,
            "msg_time": rng.choice(TIMES[:6]) if partition == 2 else event_time,
        }
        rows.append(row | metadata)
    return rows


def _generate_source_customers(rng: random.Random) -> list[dict]:
    rows = [
        _fields(rng, DIM)
        | {
            "row_id": row_id,
            "source_db_name": rng.choice(
                ["ledger_1"] * 3 + ["ledger_2", "LEDGER_2", "../a b", ""]
            ),
            "updated_at": rng.choice([*TIMES[:6], None]),
        }
        for row_id in range(70)
    ]
    return [
        *rows,
        rows[0]
        | {
            "row_id": 70,
            "customer_id": "CUS91",
            "occupation": 'two\n"lines"',
            "updated_at": None,
        },
    ]


def _generate_run_events(rng: random.Random) -> list[dict]:
    invalid_timestamps = [
        "",
        "today",
        "2024-02-30 10:00:00",
        "2024-03-09 24:00:00",
        "2024-03-09 23:59:60",
        "2024-03-09",
        "2024-3-9 1:00:00",
        " 2024-03-09 10:00:00",
        "2024-03-09 10:00:00\n",
        "2024-03-09 10:00:00+01:00",
    ]
    rows = []
    for _ in range(500):
        event_time = datetime(2024, 3, 9, 17) + timedelta(
            minutes=30 * rng.randrange(24)
        )
        valid_timestamp = event_time.isoformat(rng.choice(" T")) + rng.choice(
            ["", "", "", "Z", ".0004", ".9999999Z"]
        )
        rows.append(
            {
                "load_id": rng.choice(
                    ["busy"] * 5 + [f"run-{rng.randrange(90)}"] * 9 + [""]
                ),
                "env": rng.choice(
                    ["prod"] * 12 + ["PROD", "", "x'; DROP TABLE y", "007"]
                ),
                "flow_name": rng.choice(["copy", "copy", "a<b> 100%s", ""]),
                "log_message": rng.choice(["it's done", "two\nlines", ""]),
                "status": rng.choice(["Done", "can't 'read'", ""]),
                "trigger_type": rng.choice(["Timer", ""]),
                "log_timestamp": rng.choice(
                    [valid_timestamp] * 9 + [rng.choice(invalid_timestamps)]
                ),
                "kind": rng.choice(
                    ["started", "completed", "failed", "copy_error"] * 4
                    + ["Failed", None]
                ),
                "job_id": rng.choice([1, 1, 1, 2, 3, 4, 99, None]),
                "start_time": rng.choice(["2024-03-09 22:30:00", None]),
                "source_file_name": rng.choice(["a.csv", "b.csv", "", None]),
                "error_message": rng.choice(
                    ["<script>alert('x')</script> & \"more\"\n", None]
                ),
            }
        )
    return rows + rows[:60]


def _generate_job_parameters() -> list[dict]:
    jobs = [
        (1, "ledger_1", "b@mail.invalid"),
        (2, "ledger_2", "z@mail.invalid"),
        (2, "ledger_2", "Z@mail.invalid"),
        (3, "ledger_1", None),
        (4, None, ""),
        (5, "ledger_2", None),
        (5, "ledger_2", None),
        (6, "LEDGER_2", None),
        (7, "../a b", None),
        (-8, "", None),
        (9, "retired", None),
        (None, "ledger_1", "a@mail.invalid"),
    ]
    return [
        {
            "job_id": job_id,
            "source_name": None if job_id == 7 else "sqlstore",
            "source_db_name": database,
            "email_id": email,
        }
        | {
            "storage_url": "https://store.invalid/",
            "container_name": "" if job_id == 3 else "in-box",
        }
        for job_id, database, email in jobs
    ]


@cache
def odd_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    watermarks = [
        (1, TIMES[0]),
        (1, TIMES[2]),
        (1, TIMES[2]),
        (2, TIMES[0]),
        (6, datetime(2030, 1, 1)),
        (77, TIMES[0]),
    ]
    rows_by_table = {
        "topic_messages": _generate_messages(rng),
        "fact_landing": _landing(rng, FACT),
        "dim_landing": _landing(rng, DIM),
        "fact_bronze": _bronze(rng, FACT, 700),
        "dim_bronze": _bronze(rng, DIM, 200),
        "source_customers": _generate_source_customers(rng),
        "run_events": _generate_run_events(rng),
        "job_parameters": _generate_job_parameters(),
        "extract_marks": [
            {"job_id": job_id, "high_water": watermark}
            for job_id, watermark in watermarks
        ],
    }
    return {
        name: pa.Table.from_pylist(rows, arrow_schema(name))
        for name, rows in rows_by_table.items()
    }


def write_edge_case_tables(input_dir: Path, seed: int = 0) -> str:
    for name, table in odd_tables(seed).items():
        append_input_file(input_dir, name, table)
    return str(input_dir)


def write_input_split(
    input_dir: Path, streaming_tables: Collection[str], split_index: int, n_splits: int
) -> str:
    """Write one random split of each table in ``streaming_tables``. Split 0 also writes all other tables in full."""
    for name, table in odd_tables(seed=1).items():
        if name in streaming_tables:
            shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
            append_input_file(
                input_dir, name, table.take(shuffled_indices[split_index::n_splits])
            )
        elif split_index == 0:
            append_input_file(input_dir, name, table)
    return str(input_dir)
