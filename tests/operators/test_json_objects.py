"""Test JSON parsing against Python's ``json`` module. The corrupted messages are synthetic."""

import json
import random

from pyspark.sql.functions import col

from paystrata.operators.json_objects import explode_members, with_json_members
from tests.support import make_df, collect_tuples

FIELD_NAMES = ["who", "amount"]


def refuse(constant: str):
    raise ValueError(constant)


def expected_members(message: bytes) -> tuple:
    try:
        body = json.loads(
            message.decode(), parse_int=str, parse_float=str, parse_constant=refuse
        )
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return False, None, None
    return True, *[
        {True: "true", False: "false", "": None}.get(body.get(name), body.get(name))
        for name in FIELD_NAMES
    ]


def members(spark, messages: list) -> list[tuple]:
    df = make_df(spark, "message binary", [[message] for message in messages])
    return collect_tuples(
        with_json_members(df, col("message").cast("string"), FIELD_NAMES).drop(
            "message"
        )
    )


def test_parsing_matches_strict_parser_on_corrupted_messages(spark):
    rng = random.Random(0)
    valid_json = [
        '{"who": "CUS1", "amount": 310.00}',
        '{"who":"é, $1 😀","amount":null}',
        '{"who": "", "amount": -0}',
        '{"amount": " 7", "who": "a\\"b\\n", "WHO": true}',
        ' {"who": 2.5e10, "amount": 123456789012345678901234567890}\n',
    ]
    messages = [text.encode() for text in valid_json]
    for _ in range(4000):
        message = rng.choice(valid_json).encode()
        offset = rng.randrange(len(message) + 1)
        noise = bytes(rng.choices(b'"\\{},:01.-e \t\n\x00\xff', k=rng.randrange(3)))
        messages.append(message[:offset] + noise + message[offset + rng.randrange(2) :])
    assert members(spark, messages) == [
        expected_members(message) for message in messages
    ]


def test_rejects_input_that_is_not_a_single_json_object(spark):
    texts = [
        "",
        "null",
        "[]",
        '[{"who": "a"}]',
        '{"who": "a"},{"who": "b"}',
        '{"who": "a"}]',
        "{'who': 'a'}",
        'a"1',
    ]
    assert set(members(spark, [None, *[text.encode() for text in texts]])) == {
        (False, None, None)
    }


def test_nested_and_long_members_are_not_truncated(spark):
    long_value = "x" * 300_000
    texts = [
        '{"who": {"amount":[1,"a"]}}',
        f'{{"who": "{long_value}", "amount": 1}}',
        f'{{"amount": 1.50, "who": "{long_value}"}}',
    ]
    assert members(spark, [text.encode() for text in texts]) == [
        (True, '{"amount":[1,"a"]}', None),
        (True, long_value, "1"),
        (True, long_value, "1.50"),
    ]


def test_preserves_formatting_of_nested_numbers(spark):
    values = [
        '{"x":1.50}',
        "[1e3,-0,20000000.5]",
        '{"1.0":["2.50","\\"3.0",true,null,{"y":[0.10]}]}',
        '["﷐1"]',
    ]
    texts = [
        f'{{"who": {value}, "amount": {amount}}}'.encode()
        for value in values
        for amount in ("7", "7.00")
    ]
    assert members(spark, texts) == [
        (True, value, amount) for value in values for amount in ("7", "7.00")
    ]


def test_explode_members_returns_one_row_per_member(spark):
    df = make_df(
        spark,
        "body string",
        [['{"a.b": "x\\ty", "n": 1.10, "z": null}'], ["{}"], ["no"], [None]],
    )
    exploded_df = explode_members(df, col("body")).select("name", "text")
    assert collect_tuples(exploded_df) == [("a.b", "x\ty"), ("n", "1.10"), ("z", None)]
