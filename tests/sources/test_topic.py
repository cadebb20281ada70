from datetime import datetime

from paystrata.feeds import FACT
from paystrata.sources.topic import (
    Topic,
    encode_messages,
    from_kafka_records,
    parse_messages,
)
from tests.support import make_df, settings, collect_tuples

TRANSACTION_SCHEMA = "customer_id string, month string, category string, payment_type string, spend int, transaction_id bigint"


def test_reads_broker_and_credentials_from_session_conf(spark):
    # The broker address and credentials are dummy values.
    kafka_conf = {
        "topic.servers": "broker.invalid:9092",
        "topic.username": "reader",
        "topic.password": 'not"real\\',
    }
    with settings(spark, kafka_conf):
        topic = Topic.configured(
            spark, max_messages_per_batch=10, starting_offsets="latest"
        )
    options = topic.consumer_options()
    assert options.pop("kafka.sasl.jaas.config").endswith(
        r'required username="reader" password="not\"real\\";'
    )
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "subscribe": "transactions",
        "maxOffsetsPerTrigger": "10",
        "maxRecordsPerPartition": "1000000",
        "startingOffsets": "latest",
    }
    assert "real" not in repr(topic)


def test_omits_security_options_without_credentials():
    assert Topic(servers="broker.invalid:1").connection_options() == {
        "kafka.bootstrap.servers": "broker.invalid:1"
    }


def test_message_round_trip_preserves_values(spark):
    encoded_df = encode_messages(
        make_df(
            spark, TRANSACTION_SCHEMA, [(" é😀", 'a"\\\n', None, "/", -5, 2**63 - 1)]
        ),
        "t",
    )
    payload_template = r'{"customer_id":" é😀","month":"a\"\\\n","category":null,"payment_type":"/","spend":-5,"transaction_id":%d}'
    assert collect_tuples(encoded_df) == [
        ("t", b"9223372036854775807", (payload_template % (2**63 - 1)).encode())
    ]

    kafka_df = encoded_df.selectExpr(
        "*", "3 AS partition", "7L AS offset", "timestamp_seconds(60) AS timestamp"
    )
    parsed_df = parse_messages(from_kafka_records(kafka_df))
    assert collect_tuples(
        parsed_df.select("msg_partition", "msg_offset", "msg_time", *FACT.header)
    ) == [
        (
            3,
            7,
            datetime(1970, 1, 1, 0, 1),
            " é😀",
            'a"\\\n',
            None,
            "/",
            "-5",
            "9223372036854775807",
        )
    ]
