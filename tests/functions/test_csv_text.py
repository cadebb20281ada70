import csv
import io
import itertools

from paystrata.functions.csv_text import fields_of, lines_of
from tests.support import evaluate


def written(fields: tuple[str, ...], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_csv_fields_round_trip(spark):
    texts = [
        "",
        "a",
        " ",
        ",",
        '"',
        '""',
        '",',
        ',"',
        'a"b',
        "$1",
        "\\",
        "é😀",
        "\r",
        "\u2028",
    ]
    rows = [
        fields
        for field_count in (1, 2, 3)
        for fields in itertools.product(texts, repeat=field_count)
    ]
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        assert evaluate(spark, fields_of, [written(row, quoting) for row in rows]) == [
            list(row) for row in rows
        ]


def test_non_enclosing_quotes_are_treated_as_literals(spark):
    cases = {
        'a""b,"c""d"': ['a""b', 'c"d'],
        '"open,b': ['"open', "b"],
        '"a"x,b': ['"a"x', "b"],
        ' "a,b"': [' "a', 'b"'],
        '"': ['"'],
        None: None,
    }
    assert evaluate(spark, fields_of, cases) == list(cases.values())


def test_long_quoted_field_is_not_split(spark):
    text = 'a, "b" ' * 50_000
    assert evaluate(spark, fields_of, [written((text, "x"), csv.QUOTE_MINIMAL)]) == [
        [text, "x"]
    ]


def test_splits_on_lf_or_crlf_and_skips_empty_lines(spark):
    cases = {
        "": [],
        "\n\r\n": [],
        "a\r\n\r\nb\n": ["a", "b"],
        "a\rb\n \nc": ["a\rb", " ", "c"],
    }
    assert evaluate(spark, lines_of, cases) == list(cases.values())
