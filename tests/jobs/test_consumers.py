import json
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamReader

from paystrata.feeds import FACT
from paystrata.jobs import discover_jobs
from paystrata.plans.bronze.ingest import fact_bronze_ingest
from paystrata.plans.landing.compaction import landing_compaction
from paystrata.plans.topic.consumers import (
    topic_dead_letters,
    topic_start_from_latest,
    topic_to_landing,
)
from paystrata.plans.topic.publishing import send_random_transactions
from paystrata.sources.generator import generate_transactions
from paystrata.sources.topic import encode_messages
from tests.support import (
    collect_multiset,
    append_input_file,
    settings,
    stop,
    collect_tuples,
)

OTHER_CONSUMERS = [
    "topic_to_gold",
    "warehouse_incremental_run",
    "continuous_topic_to_silver",
    "topic_dead_letters",
    "stream_redelivery_dedup",
    "stream_hourly_category_spend",
    "stream_enrich_transactions",
    "stream_customer_sessions",
]


def message(partition: int, offset: int, day: int, value: bytes | None = None) -> dict:
    position = {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": datetime(2024, 4, day),
    }
    return position | {"topic": "transactions", "msg_value": value}


def test_topic_to_landing_writes_csv_with_header_and_checkpoint(spark, inputs, lake):
    value = b'{"customer_id": " CUS1", "category": "a,\\"b", "spend": 310.00}'
    topic_to_landing(
        spark,
        append_input_file(
            inputs, "topic_messages", [message(0, 0, 15, value), message(0, 1, 15)]
        ),
        lake,
    )
    [path] = Path(lake.landing, "topic").glob("*.csv")
    assert path.read_text().splitlines() == [
        "customer_id,month,category,payment_type,spend,transaction_id",
        ' CUS1,,"a,""b",,310.00,',
        ",,,,,",
    ]
    assert Path(lake.landing, "topic_checkpoint").is_dir()


def test_landed_messages_can_be_ingested_and_compacted(spark, inputs, lake):
    with settings(spark, {"landing.fact": f"{lake.landing}/topic"}):
        for offset, value in enumerate([b'{"spend": 5}', b'{"spend": "five"}']):
            topic_to_landing(
                spark,
                append_input_file(
                    inputs, "topic_messages", [message(0, offset, 15, value)]
                ),
                lake,
            )
            bronze = fact_bronze_ingest(spark, "unused", lake)
        compacted = landing_compaction(spark, "unused", lake)
    assert collect_multiset(
        bronze.selectExpr("spend", "get_json_object(_rescued_data, '$.spend')")
    ) == {
        (5, None): 1,
        (None, "five"): 1,
    }
    assert collect_tuples(compacted.groupBy().sum("source_files", "records")) == [
        (2, 2)
    ]


def test_arbitrary_text_round_trips_through_csv_to_bronze(spark, inputs, lake):
    characters = ['"', "\\", ",", "\n", "\r", " ", "\t", "#", "\x00", "\ufeff", "😀"]
    texts = [
        "".join(text)
        for length in (1, 2, 3)
        for text in product(characters, repeat=length)
    ] + ["x" * 2_000_000]
    payloads = [json.dumps(dict.fromkeys(FACT.header, text)).encode() for text in texts]
    folder = append_input_file(
        inputs,
        "topic_messages",
        [message(0, offset, 15, payload) for offset, payload in enumerate(payloads)],
    )
    assert collect_multiset(topic_to_landing(spark, folder, lake)) == {
        (text,) * len(FACT.header): 1 for text in texts
    }
    with settings(spark, {"landing.fact": f"{lake.landing}/topic"}):
        bronze = collect_tuples(
            fact_bronze_ingest(spark, "unused", lake).select(
                *FACT.header[:4], "_rescued_data"
            )
        )
    ingested = [
        (*fields, *list(json.loads(rescued).values())[:-1])
        for *fields, rescued in bronze
    ]
    assert sorted(ingested) == sorted((text,) * len(FACT.header) for text in texts)


def test_dead_letter_preserves_raw_bytes(spark, inputs, lake):
    # The corrupt bytes are synthetic test data.
    corrupt_message = message(0, 0, 15, b"\xff{\x00") | {"msg_key": b"\xfe"}
    topic_dead_letters(
        spark, append_input_file(inputs, "topic_messages", [corrupt_message]), lake
    )
    dead_letters = spark.read.parquet(f"{lake.log}/dead_letters").select(
        "reason", "msg_key", "msg_value"
    )
    assert collect_tuples(dead_letters) == [("not_json_object", b"\xfe", b"\xff{\x00")]


def test_restart_resumes_from_saved_offsets(spark, inputs, lake):
    backlog = [
        message(0, 1, 17),
        message(0, 2, 18),
        message(0, 3, 15),
        message(1, 8, 16),
    ]
    topic_start_from_latest(
        spark, append_input_file(inputs, "topic_messages", backlog), lake
    )
    folder = append_input_file(
        inputs,
        "topic_messages",
        [message(0, 4, 19), message(1, 9, 19), message(2, 0, 19)],
    )
    received = topic_start_from_latest(
        spark, folder, lake, started_at=datetime(2024, 4, 30)
    )
    assert sorted(collect_tuples(received.select("msg_partition", "msg_offset"))) == [
        (0, 2),
        (0, 3),
        (0, 4),
        (1, 9),
        (2, 0),
    ]


@pytest.mark.parametrize(
    ("name", "limit", "start"),
    [
        ("topic_to_landing", "10", "earliest"),
        ("topic_start_from_latest", None, "latest"),
        *[(name, None, "earliest") for name in OTHER_CONSUMERS],
    ],
)
def test_consumer_sets_expected_kafka_options(
    spark, odd_inputs, monkeypatch, name, limit, start
):
    read_options = {}
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda _, **options: stop(read_options.update(options)),
    )
    # The broker address is a dummy value.
    with settings(spark, {"topic.servers": "broker.invalid:9092"}), pytest.raises(
        InterruptedError
    ):
        discover_jobs()[name](spark, odd_inputs)
    assert (
        read_options["format"],
        read_options.get("maxOffsetsPerTrigger"),
        read_options["startingOffsets"],
    ) == ("kafka", limit, start)


def test_random_transactions_are_sent_until_timeout(spark, lake):
    sent = collect_multiset(
        send_random_transactions(spark, lake, seconds=8, rows_per_second=5, seed=3)
    )
    assert sent and spark.streams.active == []
    assert sent == collect_multiset(
        encode_messages(
            generate_transactions(spark, sent.total(), seed=3), "transactions"
        )
    )
