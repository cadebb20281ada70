from datetime import datetime, timedelta

from pyspark.sql.functions import timestamp_seconds

from paystrata.functions.times import (
    as_utc,
    elapsed,
    to_local_time,
    timestamp_literal,
    parse_log_time,
    format_timestamp,
)
from tests.support import evaluate

# This time does not exist in the session time zone because of the daylight saving transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def test_parse_log_time_accepts_only_supported_formats(spark):
    valid = {
        "2024-03-10 02:30:00": DST_GAP_TIME,
        "2024-03-10T02:30:00Z": DST_GAP_TIME,
        "2024-02-29 23:59:59.9999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
    }
    invalid = [
        "",
        "2023-02-29 10:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10",
        "2024-03-10 02:30:00+01:00",
        None,
    ]
    assert evaluate(spark, parse_log_time, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_elapsed_floors_positive_and_negative_durations(spark):
    end_times = [
        DST_GAP_TIME + timedelta(microseconds=offset)
        for offset in (-1001, -1, 0, 999, 3_600_000_000)
    ]
    durations = evaluate(
        spark,
        lambda end: elapsed(timestamp_literal(DST_GAP_TIME), end, "millisecond"),
        end_times,
        "timestamp_ntz",
    )
    assert durations == [-2, -1, 0, 0, 3_600_000]


def test_local_time_ignores_session_time_zone(spark):
    timestamps = [datetime(2024, 3, 9, 21, 0, 0, 999_999), None]
    formatted = evaluate(
        spark,
        lambda ts: format_timestamp(to_local_time(ts)),
        timestamps,
        "timestamp_ntz",
    )
    assert formatted == ["2024-03-10 02:30:00", None]


def test_as_utc_converts_instant_to_utc_timestamp(spark):
    assert evaluate(
        spark,
        lambda epoch_seconds: as_utc(timestamp_seconds(epoch_seconds)),
        [1_710_037_800],
        "bigint",
    ) == [DST_GAP_TIME]


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime.fromisoformat("2024-03-10T08:00:00+05:30")
    assert evaluate(spark, lambda _: timestamp_literal(aware_datetime), [None]) == [
        DST_GAP_TIME
    ]
