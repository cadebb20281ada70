"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Deduplicate documents with identical shingle sets, so each set is processed once.
2. Assign sets to blocks by blocking keys that similar sets must share. Most sets fall in no block and need no
   comparison. A pair that shares several blocks is counted only in the largest.
3. In a large block, mark the sets near the centroid as its core. Core sets are linked to each other without comparison.
4. Partition each block into bands by set size, and split large bands into slices. Two slices from the same or
   adjacent bands form a tile, unless both belong to the core.
5. For each tile, prune pairs by bitmap signature and intersect the rest. Tasks return one row per set, not per pair.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from paystrata.llm.blocking import assign_blocks
from paystrata.llm.columns import (
    document_key,
    index_range,
    text_bytes,
    unique_column_name,
)
from paystrata.llm.shingles import (
    SortedSets,
    blocking_keys,
    compute_centroid,
    is_near_centroid,
    shingle_set,
    find_similar_sets,
)
from paystrata.llm.sifting import split_by_key_hash
from paystrata.operators.components import connected_components
from paystrata.operators.lookups import LookupTable
from paystrata.storage.files import materialize, temporary_folder

# Target number of shingles per slice when splitting a band, which bounds task memory.
SHINGLES_PER_SLICE = 2_000_000
# For parallelism, bands are also split into slices of about ``SPREAD_SETS`` sets, up to ``SPREAD_SLICES`` slices.
SPREAD_SETS, SPREAD_SLICES = 64, 16
# Sets sampled for the centroid of a block larger than ``SPREAD_SETS``. The centroid only affects which pairs are compared.
CENTROID_SAMPLE_SIZE = 32

_SIGNATURE_SCHEMA = """doc_id bigint, document string, n_shingles bigint, digest binary,
    lists array<struct<keys: array<bigint>, spare: int>>"""


def _build_blocking_key_lists(
    docs: DataFrame, n: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document and blocking key list; ``is_first`` flags one row per document."""
    schema = to_arrow_schema(StructType.fromDDL(_SIGNATURE_SCHEMA))

    def compute_signature(text: pa.Scalar) -> tuple:
        shingles = shingle_set(text.as_py(), n)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            [*blocking_keys(shingles, threshold)],
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            signature_cols = zip(*map(compute_signature, batch["text"]), strict=True)
            yield pa.record_batch(
                [batch["doc_id"], batch["document"], *signature_cols], schema=schema
            )

    texts = docs.select(
        col("doc_id").cast("bigint"),
        document_key().alias("document"),
        text_bytes().alias("text"),
    )
    key_lists = texts.mapInArrow(process_batches, _SIGNATURE_SCHEMA).select(
        "*", posexplode_outer("lists").alias("place", "list")
    )
    metadata_cols = monotonically_increasing_id().alias("list_id"), (
        zeroifnull("place") == 0
    ).alias("is_first")
    return key_lists.select(
        "doc_id", "document", "n_shingles", "digest", "list.*", *metadata_cols
    )


def _unpack_shingles(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.uint64)


def _build_candidates(
    docs: DataFrame, members: DataFrame, n: int, work_dir: str
) -> DataFrame:
    """Return one row per set and ``block``, with the block size (``block_sets``), ``shingles`` and ``earlier`` blocks."""

    @arrow_udf("binary")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text.as_py(), n).tobytes() for text in texts], pa.binary()
        )

    texts = docs.select(document_key().alias("document"), text_bytes().alias("text"))
    candidate_texts, _ = split_by_key_hash(texts, members, "document", work_dir)
    shingled = (
        candidate_texts.dropDuplicates(["document"])
        .join(members, "document")
        .withColumn("shingles", compute_shingles("text"))
    )
    exploded = shingled.select("*", posexplode("blocks").alias("place", "own"))
    block_cols = (
        "own.block",
        col("own.sets").alias("block_sets"),
        F.slice("blocks.block", 1, "place").alias("earlier"),
    )
    return exploded.select(*block_cols, "digest", "copies", "n_shingles", "shingles")


def _with_core_flag(
    candidates: DataFrame, threshold: Fraction, work_dir: str
) -> DataFrame:
    """Add ``is_core``, which keeps the cost of a large cluster of near-duplicates linear in its size.

    A set can only be in the core of its first block, where all of its pairs are counted.
    """

    @arrow_udf("binary")
    def compute_centroids(samples: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_centroid([*map(_unpack_shingles, sets)]).tobytes()
                for sets in samples
            ],
            pa.binary(),
        )

    @arrow_udf("boolean")
    def is_core(sets: pa.Array, centroids: pa.Array) -> pa.Array:
        pairs = zip(
            map(_unpack_shingles, sets),
            map(_unpack_shingles, centroids.fill_null(b"")),
            strict=True,
        )
        return pa.array(
            [
                is_near_centroid(shingles, centroid, threshold)
                for shingles, centroid in pairs
            ],
            pa.bool_(),
        )

    is_large_block = col("block_sets") > SPREAD_SETS
    samples = candidates.where(
        is_large_block
        & (pmod(xxhash64("digest"), col("block_sets")) < CENTROID_SAMPLE_SIZE)
    )
    centroids = LookupTable(
        samples.groupBy("block").agg(
            compute_centroids(collect_list("shingles")).alias("centre")
        ),
        "block",
        work_dir,
    )
    is_eligible = is_large_block & (size("earlier") == 0)
    eligible = centroids.attach_to(candidates.where(is_eligible), "left")
    flagged = materialize(
        eligible.select(
            *candidates.columns, is_core("shingles", "centre").alias("is_core")
        ),
        work_dir,
    )
    return flagged.unionByName(
        candidates.where(~is_eligible).withColumn("is_core", lit(False))
    )


def _core_links(candidates: DataFrame, work_dir: str) -> DataFrame:
    members = candidates.where("is_core")
    cores = members.groupBy("block").agg(
        F.min("digest").alias("root"), F.sum("copies").alias("documents")
    )
    n_links = (col("documents") - col("copies")).alias("links")
    return (
        LookupTable(cores, "block", work_dir)
        .attach_to(members)
        .select("digest", "root", n_links)
    )


def _assign_tiles(
    candidates: DataFrame, threshold: Fraction, slice_shingles: int, work_dir: str
) -> DataFrame:
    """Replicate each set to all of its tiles, keyed by ``block`` and the ``left`` and ``right`` slices."""
    # Slightly wider than the maximum size ratio of similar sets, so rounding never puts them more than one band apart.
    band_width = math.log(1.01 / min(threshold, 0.9))
    banded = candidates.withColumn("band", floor(log("n_shingles") / band_width))
    slices_by_size = ceil(F.sum("n_shingles") / slice_shingles)
    slices_by_count = ceil(count("*") / SPREAD_SETS)
    n_slices = greatest(
        slices_by_size, least(slices_by_count, lit(SPREAD_SLICES))
    ).alias("slices")
    partitions = banded.groupBy("block", "band", "is_core").agg(
        n_slices, count("*").alias("sets")
    )
    partition = struct("band", "is_core", "slices")

    def needs_comparison(other: Column) -> Column:
        return ~(col("is_core") & other["is_core"]) & (
            (other != partition) | (col("sets") > 1)
        )

    adjacent = collect_list(partition).over(
        Window.partitionBy("block").orderBy("band").rangeBetween(-1, 1)
    )
    partition_pairs = partitions.withColumn("nearby", adjacent).withColumn(
        "met", explode(F.filter("nearby", needs_comparison))
    )
    replicated = banded.join(
        materialize(partition_pairs.drop("nearby"), work_dir),
        ["block", "band", "is_core"],
    )
    replicated = replicated.withColumn("slice", explode(index_range(col("met.slices"))))
    this_slice = struct(
        partition.alias("part"), pmod(xxhash64("digest"), col("slices")).alias("slice")
    )
    other_slice = struct(col("met").alias("part"), "slice")
    tile_cols = (
        least(this_slice, other_slice).alias("left"),
        greatest(this_slice, other_slice).alias("right"),
        (this_slice > other_slice).alias("is_right"),
    )
    return replicated.select(
        "block", *tile_cols, "digest", "copies", "shingles", "earlier"
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set in the tile with its count of linked documents and its tile-local component ``root``."""
    tile = tile.sort_by("is_right")
    copies = tile["copies"].to_numpy()
    n_left = len(tile) - int(tile["is_right"].to_numpy().sum())
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    if tile["left"][0] == tile["right"][0] or 0 < n_left < len(tile):
        earlier_blocks = SortedSets(
            [np.sort(blocks) for blocks in tile["earlier"].to_numpy()]
        )
        for idx, matches in find_similar_sets(
            [*map(_unpack_shingles, tile["shingles"])], n_left, threshold
        ):
            matches = matches[earlier_blocks.shared(idx, matches) == 0]
            link_counts[idx] += copies[matches].sum()
            link_counts[matches] += copies[idx]
            should_merge = np.zeros(len(roots), bool)
            should_merge[roots[matches]] = True
            roots[should_merge[roots]] = roots[idx]
    return pa.table(
        {
            "digest": tile["digest"],
            "root": tile["digest"].take(roots),
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _compute_groups(
    docs: DataFrame, scratch_dir: str, n: int, threshold: float, slice_shingles: int
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles``, ``n_links`` and the ``first`` document of its group."""
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sort_key = struct(col("doc_id").isNull().alias("is_unnamed"), "doc_id", "document")
    with temporary_folder(docs.sparkSession, scratch_dir) as work_dir:
        key_lists = materialize(
            _build_blocking_key_lists(docs, n, exact_threshold), work_dir
        )
        signatures = key_lists.where("is_first").select(
            "doc_id", "document", "n_shingles", "digest"
        )
        non_empty_docs = signatures.where(col("n_shingles") > 0)
        distinct_sets = non_empty_docs.groupBy("digest", "n_shingles").agg(
            F.min(sort_key).alias("own"), count("*").alias("copies")
        )
        sets = materialize(distinct_sets, work_dir)

        blocked_sets = sets.join(assign_blocks(key_lists, work_dir), "digest")
        members = materialize(
            blocked_sets.select(
                "blocks", "digest", "copies", "n_shingles", "own.document"
            ),
            work_dir,
        )
        candidates = _with_core_flag(
            materialize(_build_candidates(docs, members, n, work_dir), work_dir),
            exact_threshold,
            work_dir,
        )
        tiles = _assign_tiles(
            candidates, exact_threshold, slice_shingles, work_dir
        ).groupBy("block", "left", "right")
        tile_links = tiles.applyInArrow(
            lambda tile: _link_tile(tile, exact_threshold),
            "digest binary, root binary, links bigint",
        )
        edges = materialize(
            tile_links.unionByName(_core_links(candidates, work_dir)), work_dir
        )

        components = connected_components(
            edges.drop("links"), work_dir
        ).withColumnRenamed("node", "digest")
        link_counts = edges.groupBy("digest").agg(F.sum("links").alias("links"))
        linked_sets = materialize(
            sets.join(components, "digest").join(link_counts, "digest"), work_dir
        )
        canonical_docs = (
            linked_sets.groupBy("component")
            .agg(F.min("own").alias("first"))
            .select("component", "first.*")
        )
        with_canonical = (
            LookupTable(canonical_docs, "component", work_dir)
            .attach_to(linked_sets)
            .select("digest", "links", sort_key.alias("first"))
        )
        n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
        set_groups = sets.join(with_canonical, "digest", "left").select(
            "digest", n_links, coalesce("first", "own").alias("first")
        )
        empty_docs = signatures.where(col("n_shingles") == 0).withColumns(
            {"n_links": lit(0), "first": sort_key}
        )
        return materialize(
            non_empty_docs.join(
                materialize(set_groups, work_dir), "digest"
            ).unionByName(empty_docs),
            scratch_dir,
        )


def similarity_groups(
    docs: DataFrame,
    scratch_dir: str,
    n: int = 5,
    threshold: float = 0.8,
    slice_shingles: int = SHINGLES_PER_SLICE,
) -> DataFrame:
    """Link all documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component,
    including its own) and ``n_links`` (the number of directly linked rows, including exact duplicates). There are no
    false negatives; shingles are compared by 64-bit hash. Words are split on ASCII whitespace, and A-Z is lowercased.

    A text with fewer than ``n`` words is a single shingle. A null or blank text has no shingles and no links. Repeated
    rows count as duplicates of each other, ``component_id`` is null only if every id in the group is null, and other
    columns are ignored. Empty input produces empty output.

    Exact duplicates and pairs within a block's core need no comparisons. Counting links requires checking all other
    pairs within a band of a block, but this is done in tiles of bounded size that run in parallel.
    """
    groups = _compute_groups(docs, scratch_dir, n, threshold, slice_shingles)
    return groups.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, scratch_dir: str, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`similarity_groups`, preserving all columns.

    Rows with the same id and text count as one document and are kept or dropped together.
    """
    join_key = unique_column_name(docs, "document")
    duplicates = _compute_groups(
        docs, scratch_dir, n, threshold, SHINGLES_PER_SLICE
    ).where(col("document") != col("first.document"))
    duplicate_keys = LookupTable(
        duplicates.select(col("document").alias(join_key)).distinct(),
        join_key,
        scratch_dir,
    )
    keyed_docs = docs.withColumn(join_key, document_key())
    if duplicate_keys.is_broadcast:
        return duplicate_keys.attach_to(keyed_docs, "left_anti").drop(join_key)
    candidates, unmatched = split_by_key_hash(
        keyed_docs, duplicate_keys.table, join_key, scratch_dir
    )
    return unmatched.drop(join_key).unionByName(
        duplicate_keys.attach_to(candidates, "left_anti").drop(join_key)
    )
