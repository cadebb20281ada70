"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from paystrata.operators.lookups import LookupTable
from paystrata.settings import get_setting
from paystrata.storage.files import materialize

# Number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        least(*pairs.columns).alias("one"), greatest(*pairs.columns).alias("other")
    )
    return ordered.filter(col("one") != col("other"))


def _contract_to_stars(edges: DataFrame, level: int, chunk_size: int) -> DataFrame:
    """Rewrite edges as star graphs with the same connectivity, linking each ``node`` to a ``root`` and its ``rank``.

    Nodes are ranked by a hash salted with ``level``. A node's root is the lowest-ranked node reachable within its
    chunk of edges. Chunking depends on row order, so the result must be materialized before it is used.
    """

    # Defined locally so that workers need not import this package.
    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for first_batch in filter(len, batches):
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < chunk_size
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
            yield pa.Table.from_batches(buffer)

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            endpoints = pa.concat_arrays(
                chunk["one"].chunks + chunk["other"].chunks
            ).dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[endpoints.indices] = np.concatenate(
                [chunk["one_rank"], chunk["other_rank"]]
            )
            rank_order = np.argsort(ranks)
            src, dst = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)
            root = np.arange(len(ranks))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(rank_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes.take(root),
                    "rank": ranks[rank_order][root],
                }
            )

    ranked = edges.withColumns(
        {f"{column}_rank": xxhash64(lit(level), column) for column in edges.columns}
    )
    node_type = edges.dtypes[0][1]
    return ranked.mapInArrow(
        build_stars, f"node {node_type}, root {node_type}, rank bigint"
    )


def connected_components(pairs: DataFrame, scratch_dir: str) -> DataFrame:
    """Assign every ``node`` that has an edge to a ``component``, identified by one of its member nodes.

    At each level, every node is labelled with its lowest-ranked root, and nodes with the same label are merged.
    This shrinks the graph by a constant factor regardless of topology, so a chain of n nodes needs O(log n)
    levels, whose total cost is a small multiple of the first level's. Once the remaining edges fit in one chunk,
    a single task processes them. Intermediate levels are materialized under ``scratch_dir``.
    """
    chunk_size = int(
        get_setting(pairs.sparkSession, "edgesPerChunk", str(EDGES_PER_CHUNK))
    )
    edges = materialize(_normalize_edges(pairs), scratch_dir)
    levels = []
    while edges.count() > chunk_size:
        stars = materialize(
            _contract_to_stars(edges.distinct(), len(levels), chunk_size), scratch_dir
        )
        min_rank_root = F.min(struct("rank", "root"))["root"]
        labels = LookupTable(
            stars.groupBy("node").agg(min_rank_root.alias("label")), "node", scratch_dir
        )
        levels.append(labels.table)
        by_root = labels.attach_to(stars).select(
            col("root").alias("node"), col("label").alias("other_label")
        )
        edges = materialize(
            _normalize_edges(labels.attach_to(by_root).drop("node")), scratch_dir
        )

    final_stars = materialize(
        _contract_to_stars(edges.coalesce(1), len(levels), chunk_size), scratch_dir
    )
    components = final_stars.drop("rank").toDF("node", "component")
    for level_labels in reversed(levels):
        joined = LookupTable(
            components.toDF("label", "component"), "label", scratch_dir
        ).attach_to(level_labels, "left")
        components = joined.select(
            "node", coalesce("component", "label").alias("component")
        )
    return components
