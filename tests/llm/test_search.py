import math
from collections import Counter

import numpy as np
import pytest

from paystrata.llm.definitions import NEAREST_EMBEDDINGS_SQL
from paystrata.llm.queries import nearest_embeddings
from paystrata.llm.search import _Tile, top_k
from tests.llm.corpus import run_duckdb_query, table, with_conflicting_columns
from tests.support import (
    assert_tables_equal,
    collect_multiset,
    data_dir,
    collect_tuples,
)

INT_EMBEDDING_SCHEMA = "vec_id bigint, embedding array<int>"
FLOAT_EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def random_walks(n_vectors: int, n_dims: int) -> np.ndarray:
    return np.random.default_rng(0).integers(-3, 4, (n_vectors, n_dims)).cumsum(axis=1)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_matches_brute_force_with_many_tiles_and_duplicate_vectors(
    spark, scratch, metric
):
    vectors = random_walks(900, 21)
    vectors[::3] = vectors[0]
    expected = Counter()
    for query_id in range(0, len(vectors), 20):
        scores = (
            vectors @ vectors[query_id]
            if metric == "inner_product"
            else -((vectors - vectors[query_id]) ** 2).sum(1)
        )
        neighbor_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:7]
        expected.update(
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbor_ids, 1)
        )
    df = table(spark, INT_EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    assert (
        collect_multiset(
            top_k(
                df.filter("vec_id % 20 = 0"), df, scratch, 7, metric, block_values=6_000
            )
        )
        == expected
    )


def test_distance_bounds_prune_most_candidates_on_smooth_vectors():
    tile = _Tile(random_walks(2_000, 64), 5, "euclidean", (1, 4, 16))
    candidates = np.arange(1, 2_000)
    candidate_counts = []
    for summaries in tile.levels:
        candidates, _ = tile.prune(
            summaries, np.array([0]), candidates, np.ones((1, len(candidates)), bool)
        )
        candidate_counts.append(len(candidates))
    assert (
        1_999 > candidate_counts[0] > candidate_counts[1] > candidate_counts[2]
        and candidate_counts[2] < 40
    )


def test_nearest_embeddings_match_duckdb_on_sample_vectors(spark):
    input_dir = data_dir("sf0.01")
    assert_tables_equal(
        nearest_embeddings(spark, input_dir),
        run_duckdb_query(NEAREST_EMBEDDINGS_SQL, input_dir, "embeddings"),
    )


def test_nearest_embeddings_match_duckdb_on_edge_case_vectors(spark, tmp_path):
    edge_case_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf],
        [],
        [0.5],
        [0.5, -0.26],
        [0.5, -0.26],
        [1e4, 0.3, 2.0],
    ]
    rows = [
        (20 * i + id_offset, vector)
        for i, vector in enumerate(edge_case_vectors)
        for id_offset in (0, -201)
    ]
    with_conflicting_columns(table(spark, FLOAT_EMBEDDING_SCHEMA, rows)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_tables_equal(
        nearest_embeddings(spark, str(tmp_path)),
        run_duckdb_query(NEAREST_EMBEDDINGS_SQL, str(tmp_path), "embeddings"),
    )


def test_top_k_handles_null_ids_duplicate_rows_and_empty_inputs(spark, scratch):
    df = table(
        spark,
        FLOAT_EMBEDDING_SCHEMA,
        [(1, [0.5]), (1, [0.5]), (2, [3.0]), (None, [9.0])],
    )
    result = top_k(df.filter("vec_id = 1"), df, scratch, 5, exclude_self=False)
    assert sorted(collect_tuples(result)) == [(1, 1, 2, 1.5), (1, 2, 1, 0.25)]
    assert top_k(df, df.limit(0), scratch, 5).isEmpty()
    assert top_k(df.limit(0), df, scratch, 5).isEmpty()


def test_top_k_raises_on_score_overflow(spark, scratch):
    df = table(spark, INT_EMBEDDING_SCHEMA, [(1, [2**31 - 1] * 4)])
    with pytest.raises(OverflowError):
        top_k(df, df, scratch, 1)
