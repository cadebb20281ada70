"""Pack document pieces into training sequences without splitting them further."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from paystrata.llm.layouts import Layout, plan_layouts
from paystrata.llm.prefix_sums import with_prefix_sum
from paystrata.settings import get_shuffle_partitions
from paystrata.storage.files import materialize

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "stop_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def _assign_slots(layouts: list[Layout]) -> pa.Table:
    """Build a table that maps pieces to layout slots by length and by rank range within that length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for n_sequences, contents in layouts:
        offset = 0
        for length, n_pieces in contents:
            slot = (
                length,
                next_rank[length],
                next_rank[length] + n_sequences * n_pieces,
                n_pieces,
                sequence_id,
                offset,
            )
            rows.append(dict(zip(_SLOT_COLUMNS, slot, strict=True)))
            next_rank[length] += n_sequences * n_pieces
            offset += length * n_pieces
        sequence_id += n_sequences
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    )


def pack_pieces(
    pieces: DataFrame, scratch_dir: str, capacity: int, n_groups: int = 256
) -> DataFrame:
    """Bin-pack rows by ``length``, aiming for the fewest sequences, and add their ``sequence_id`` and ``offset``.

    Sequences are numbered from 0, hold at most ``capacity`` and have no gaps. Duplicate rows are packed separately,
    and pieces of equal length are ordered by a hash of their columns, so reruns are deterministic. Both new columns
    are null if the length is null or not between 1 and ``capacity``. Existing columns with those names are
    overwritten, and others pass through.

    The plan is built from a histogram of piece lengths; see :func:`plan_layouts`. Regardless of corpus size, the
    histogram has at most ``capacity`` rows and the broadcast plan has a few layouts per length and group.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    staged = materialize(
        pieces.select(col("length").cast("bigint"), struct("*").alias("piece")),
        scratch_dir,
    )
    has_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    histogram = dict(
        staged.filter(has_valid_length).groupBy("length").count().collect()
    )
    slots = spark.createDataFrame(
        _assign_slots(plan_layouts(histogram, capacity, n_groups))
    )

    hashed = staged.filter(has_valid_length).withColumn("draw", xxhash64("piece"))
    hash_bucket = floor(col("draw") / 2.0**64 * get_shuffle_partitions(spark))
    ranked = with_prefix_sum(hashed, "rank", lit(1), "length", ["draw"], hash_bucket)
    join_condition = expr(
        "length = slot_length AND first_rank <= rank AND rank < stop_rank"
    )
    packed = ranked.join(broadcast(slots), join_condition).select(
        "piece.*",
        expr("first_sequence + (rank - first_rank) div times").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % times * length").alias("offset"),
    )
    return packed.unionByName(
        staged.filter(~has_valid_length).select("piece.*"), allowMissingColumns=True
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    grouped = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(pieces)
    )
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
