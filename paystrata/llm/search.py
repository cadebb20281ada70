"""Exact top-k search that prunes by segment means and standard deviations (Hwang, Han and Ahn, CVPR 2012).

When two vectors are split into the same segments of length L, their squared distance is at least L times the
squared distance between their segment means and standard deviations. Finer segments give a tighter bound.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from paystrata.storage.files import materialize

METRICS = ("inner_product", "euclidean")
# Vector components per candidate block; query blocks are one eighth of this size.
VALUES_PER_BLOCK = 1 << 19
QUERY_BATCH_SIZE = 32
# Bounds are widened by this fraction of the squared norms so that rounding error never prunes a top-k result.
ROUNDING_TOLERANCE = 1e-9


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix


def _reduce_dimensions(matrix: np.ndarray, n_segments: int) -> np.ndarray:
    """Reduce each row to scaled segment statistics, preserving norms and never increasing pairwise distances."""
    segments = matrix.reshape(len(matrix), n_segments, -1)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
        segments.shape[2]
    )


class _Tile:
    """The vectors of one query block and one candidate block, addressed by row index."""

    def __init__(
        self, vectors: np.ndarray, k: int, metric: str, segment_counts: Sequence[int]
    ):
        self.vectors = vectors
        self.k = k
        self.metric = metric
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        self.levels = [_reduce_dimensions(vectors, count) for count in segment_counts]

    def search(
        self, queries: np.ndarray, rows: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, row indices and scores for each query's top k rows among those allowed by ``mask``.

        Pairs are pruned using the reduced vectors and then the full vectors, and only the remaining pairs are
        rescored exactly. Ties go to the earlier row.
        """
        for level in (*self.levels, self.vectors):
            rows, mask = self.prune(level, queries, rows, mask)
        query_idx, row_idx = np.nonzero(mask)
        scores = self._exact(queries[query_idx], rows[row_idx])
        order = np.lexsort((-scores, query_idx))
        top_idx = order[
            np.arange(len(order)) - query_idx.searchsorted(query_idx) < self.k
        ]
        return queries[query_idx[top_idx]], rows[row_idx[top_idx]], scores[top_idx]

    def prune(
        self, level: np.ndarray, queries: np.ndarray, rows: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop pairs whose upper bound is below the exact scores of the query's k rows with the highest bounds."""
        if len(rows) <= self.k:
            return rows, mask
        query_idx = queries[:, None]
        products = np.matmul(level[queries], level[rows].T, dtype=float)
        tolerance = ROUNDING_TOLERANCE * (self.squares[query_idx] + self.squares[rows])
        bounds = np.where(
            mask, self._scores(products, query_idx, rows) + tolerance, -np.inf
        )
        top_idx = np.argpartition(bounds, -self.k, axis=1)[:, -self.k :]
        exact_scores = np.where(
            np.take_along_axis(mask, top_idx, 1),
            self._exact(query_idx, rows[top_idx]),
            -np.inf,
        )
        mask = mask & (bounds >= exact_scores.min(axis=1, keepdims=True))
        is_candidate = mask.any(axis=0)
        return rows[is_candidate], mask.compress(is_candidate, axis=1)

    def _exact(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._scores(
            np.einsum("...j,...j", self.vectors[queries], self.vectors[rows]),
            queries,
            rows,
        )

    def _scores(
        self, products: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        return (
            products
            if self.metric == "inner_product"
            else 2 * products - self.squares[rows] - self.squares[queries]
        )


def is_finite(vector: Column) -> Column:
    """Check that a vector has no null, NaN or infinite components. Never true for a null vector."""
    return forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)


def _filter_valid_vectors(df: DataFrame, dtype: str) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast(f"array<{dtype}>")
    )
    return typed.filter(col("vec_id").isNotNull() & is_finite(col("embedding")))


def _vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum squared norm."""
    sq_norm = aggregate("embedding", lit(0.0), lambda acc, value: acc + F.pow(value, 2))
    count, max_dim, max_sq_norm = df.agg(
        F.count("*"), F.max(size("embedding")), F.max(sq_norm)
    ).first()
    return count, max_dim or 1, max_sq_norm or 0.0


def _replicate_across_blocks(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
) -> DataFrame:
    """Hash each row into one block of ``block_col`` and replicate it across all blocks of ``other_col``."""
    blocked = df.withColumn(
        block_col, pmod(xxhash64("vec_id", "embedding"), lit(n_blocks))
    )
    return blocked.withColumn(other_col, explode(sequence(lit(0), lit(n_other - 1))))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    scratch_dir: str,
    k: int,
    metric: str = "inner_product",
    segment_counts: Sequence[int] = (1, 4, 16),
    exclude_self: bool = True,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an ``embedding``; other columns are ignored. The score is the inner product,
    or the negative squared distance for the "euclidean" metric. It is an exact integer if both inputs hold integers.
    Ties go to the smaller id, and ``exclude_self`` skips candidates with the query's own id. ``segment_counts`` gives
    the number of segments per pruning level, from coarse to fine; it affects runtime but never the result.

    Rows with a null id, a null vector or a null or non-finite component are dropped, and duplicate rows count once.
    Shorter vectors are zero-padded. Different vectors with the same id are ranked separately as candidates, and
    share one ranking as queries. The result is empty if there are no queries or no candidates.

    Each task pairs one query block with one candidate block, so ``block_values`` bounds its memory, and emits ``k``
    rows per query.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "bigint"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, candidates = (
        materialize(_filter_valid_vectors(df, dtype).distinct(), scratch_dir)
        for df in (queries, candidates)
    )
    (n_queries, n_candidates), dims, sq_norms = zip(
        _vector_stats(queries), _vector_stats(candidates), strict=True
    )
    if max(sq_norms) >= (2.0**61 if dtype == "bigint" else 1e300):
        raise OverflowError(f"the vectors are too long for scores of type {dtype}")

    dim_multiple = math.lcm(*segment_counts)
    padded_dim = math.ceil(max(dims) / dim_multiple) * dim_multiple

    def search_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        tile = _Tile(
            _to_matrix(table["embedding"], padded_dim), k, metric, segment_counts
        )
        ids = table["vec_id"].to_numpy()
        is_query = table["is_query"].to_numpy()
        candidate_idx = np.flatnonzero(~is_query)
        hits = []
        for batch in np.array_split(
            np.flatnonzero(is_query), 1 + is_query.sum() // QUERY_BATCH_SIZE
        ):
            hits.append(
                tile.search(
                    batch,
                    candidate_idx,
                    (ids[batch, None] != ids[candidate_idx]) | (not exclude_self),
                )
            )
        query_idx, row_idx, scores = map(np.concatenate, zip(*hits, strict=True))
        return pa.table(
            {"query_id": ids[query_idx], "vec_id": ids[row_idx], "score": scores}
        )

    query_blocks = 1 + 8 * n_queries * padded_dim // block_values
    candidate_blocks = 1 + n_candidates * padded_dim // block_values
    query_df = _replicate_across_blocks(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_df = _replicate_across_blocks(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    tiles = query_df.withColumn("is_query", lit(True)).unionByName(
        candidate_df.withColumn("is_query", lit(False))
    )
    output_schema = f"query_id bigint, vec_id bigint, score {dtype}"
    local_top_k = tiles.groupBy("query_block", "candidate_block").applyInArrow(
        search_tile, output_schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
