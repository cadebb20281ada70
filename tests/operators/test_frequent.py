from paystrata.operators.frequent import find_frequent_values
from tests.support import make_df, collect_tuples


def test_frequency_threshold_is_inclusive(spark):
    values = (
        ["hot"] * 700
        + [""] * 20
        + ["almost"] * 19
        + [str(number) for number in range(1261)]
        + [None] * 500
    )
    frequent_df = find_frequent_values(
        make_df(spark, "value string", [[value] for value in values]), "value", 0.01
    )
    assert sorted(collect_tuples(frequent_df)) == [("", 20, 2000), ("hot", 700, 2000)]
