import random
from itertools import pairwise

import pytest

from paystrata.operators.components import connected_components
from paystrata.settings import CONF_PREFIX
from tests.support import make_df, session_conf, collect_tuples


def brute_force_components(edges: list[tuple]) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize(
    ("edges_per_chunk", "one_task"), [(1_000, True), (100, True), (3, False)]
)
def test_components_match_brute_force_on_chains_stars_and_random_edges(
    spark, lake, edges_per_chunk, one_task
):
    rng = random.Random(0)
    edges = [
        *pairwise(f"chain{number}" for number in range(150)),
        *[("hub", f"leaf{number}") for number in range(200)],
        *[(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(200)],
        *[("", "😀"), ("😀", ""), ("alone", "alone")],
    ]
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": one_task,
        f"{CONF_PREFIX}edgesPerChunk": edges_per_chunk,
    }
    with session_conf(spark, conf):
        result = collect_tuples(
            connected_components(
                make_df(spark, "one string, other string", edges), lake.scratch
            )
        )
    labels = dict(result)
    assert len(labels) == len(result)
    assert all(labels[label] == label for label in labels.values())
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == brute_force_components(edges)


def test_self_loop_produces_no_components(spark, lake):
    components = connected_components(
        make_df(spark, "one bigint, other bigint", [(1, 1)]), lake.scratch
    )
    assert components.dtypes == [("node", "bigint"), ("component", "bigint")]
    assert components.isEmpty()
