from paystrata.operators.expectations import expect_or_drop, fails_any, rule_counts
from tests.support import collect_multiset, make_df, collect_tuples

RULES = {"named": "name IS NOT NULL", "priced": "price > 0 OR price = -1"}
ROWS = [("a", 1), ("", -1), (None, 1), ("b", None), ("c", 0), (None, None)]


def test_row_fails_when_rule_evaluates_to_false_or_null(spark):
    df = make_df(spark, "name string, price int", ROWS)
    valid_df = expect_or_drop(df, RULES)
    assert collect_tuples(valid_df) == ROWS[:2]
    assert collect_multiset(valid_df) + collect_multiset(
        df.filter(fails_any(RULES))
    ) == collect_multiset(df)
    assert collect_tuples(rule_counts(df, RULES)) == [
        ("named", 6, 2, 1),
        ("priced", 6, 3, 2),
    ]
