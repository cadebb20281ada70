import random

import pytest

from paystrata.operators.clipping import clip_outliers
from tests.brute_force import sigma_clip_stats
from tests.support import make_df, collect_tuples


def test_clipping_matches_exact_arithmetic_reference(spark, lake):
    rng = random.Random(0)
    groups = {
        "long tail": [int(rng.lognormvariate(6, 1.5)) for _ in range(2000)],
        "limits inside bins": [int(rng.gauss(1e9, 1e5)) for _ in range(2000)],
        "exactly at the limit": [0] * 9 + [10],
        "just beyond the limit": [0] * 10 + [10],
        "extremes": [-(2**31), 2**31 - 1] + [5] * 40,
        "single": [7],
        None: [-3, -3, 4],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [("no values", None)]
    result = collect_tuples(
        clip_outliers(
            make_df(spark, "kind string, amount int", rows),
            "kind",
            "amount",
            lake.scratch,
        )
    )
    assert len(result) == len(groups)
    for key, *stats in result:
        assert stats == pytest.approx(sigma_clip_stats(groups[key]), rel=1e-12), key
