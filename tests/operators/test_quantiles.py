import math
import random
import statistics

from paystrata.operators.quantiles import exact_median, exact_percentile, rank_values
from tests.support import make_df, collect_tuples


def test_quantiles_match_python_reference(spark, either_size):
    rng = random.Random(0)
    groups = {
        "odd": rng.choices(range(-50, 50), k=401),
        None: rng.sample(range(999), 200),
        "one": [3],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [("no values", None)]
    ranked_df = rank_values(
        make_df(spark, "key string, value int", rows), ["key"], "value"
    )
    result = ranked_df.groupBy("key").agg(
        exact_median("value"), exact_percentile("value", 95)
    )
    assert set(collect_tuples(result)) == {("no values", None, None)} | {
        (
            key,
            statistics.median(values),
            sorted(values)[math.ceil(95 * len(values) / 100) - 1],
        )
        for key, values in groups.items()
    }
