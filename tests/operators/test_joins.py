from collections import Counter

from pyspark.sql import functions as F

from paystrata.operators.joins import with_group_totals
from tests.support import collect_multiset, make_df


def test_group_totals_include_null_keys(spark):
    df = make_df(
        spark,
        "key string, amount int",
        [("a", 1), ("a", 2), (None, 4), (None, 8), ("", None)],
    )
    assert collect_multiset(
        with_group_totals(df, ["key"], total=F.sum("amount"))
    ) == Counter(
        [("a", 1, 3), ("a", 2, 3), (None, 4, 12), (None, 8, 12), ("", None, None)]
    )
