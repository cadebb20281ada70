import html
import re

import pytest

from paystrata.functions.text import ascii_lower, html_escaped, parse_as, safe_name
from tests.support import evaluate

NON_NUMERIC_CASES = dict.fromkeys(
    [
        "",
        " ",
        "-",
        "1 2",
        "1,250",
        "1e3",
        "\t5",
        "5\n",
        "４２",
        "NaN",
        "0x1F",
        "1.",
        ".5",
        None,
    ]
)


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                " 42 ": 42,
                "+7": 7,
                "-0": 0,
                "0" * 30 + "7": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
            },
        ),
        (
            "bigint",
            {
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
                "12.0": None,
            },
        ),
        ("double", {"12.50": 12.5, " -3 ": -3.0}),
    ],
)
def test_numbers_are_parsed_strictly(spark, data_type, cases):
    cases = cases | NON_NUMERIC_CASES
    assert evaluate(spark, lambda text: parse_as(text, data_type), cases) == list(
        cases.values()
    )


def test_html_escaping_matches_standard_library(spark):
    texts = ["<a href='x'>\"&amp;\"</a>", "plain", ""]
    assert evaluate(spark, html_escaped, [*texts, None]) == [
        *map(html.escape, texts),
        "",
    ]


def test_safe_names_are_valid_identifiers_without_collisions(spark):
    texts = [
        "prod",
        "PROD",
        "",
        None,
        "null",
        "../up",
        "_hidden",
        "a b",
        "x_1",
        "prod\n",
        "a" * 500,
    ]
    names = evaluate(spark, safe_name, texts)
    assert names[0] == "prod"
    assert len(set(names)) == len(texts)
    assert all(re.fullmatch("[a-z][a-z0-9_]{0,63}", name) for name in names)


def test_only_ascii_letters_are_lowercased(spark):
    assert evaluate(spark, ascii_lower, ["MAY", "APRİL", None]) == [
        "may",
        "aprİl",
        None,
    ]
