"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from paystrata.llm.columns import (
    WORD_PATTERN,
    count_matches,
    document_key,
    text_or_empty,
    unique_column_name,
)
from paystrata.llm.prefix_sums import with_prefix_sum
from paystrata.operators.hot_keys import Cuts
from paystrata.operators.lookups import LookupTable
from paystrata.settings import get_shuffle_partitions
from paystrata.storage.files import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
SourceWeights = Callable[[DataFrame], DataFrame]

LEAST_QUALITY, GREATEST_QUALITY = 1e-12, 1e12


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> SourceWeights:
    """Look up each source's weight by name, falling back to ``default_weight``."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def round_robin_weights(weights: Sequence[float]) -> SourceWeights:
    """Assign ``weights`` to sources round-robin, ordered by name with null last.

    Every web host may be a source, so names are range-partitioned on sampled split points and indexed in parallel.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        named = sources.filter(col("source").isNotNull()).select("source")
        splits = Cuts(
            named.orderBy(xxhash64("source")).limit(
                get_shuffle_partitions(sources.sparkSession)
            )
        )
        bucketed = splits.with_slice(sources, "slice").withColumn(
            "is_named", col("source").isNotNull()
        )
        indexed = with_prefix_sum(
            bucketed, "place", lit(1), "is_named", ["source"], col("slice")
        )
        index = when(col("is_named"), col("place")).otherwise(named.count())
        weight = lit([*map(float, weights)])[(index % len(weights)).cast("int")]
        return indexed.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources (water-filling).

    The allocation per unit of weight only increases, so a capped source stays capped and the loop terminates.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    unit_share = 0.0
    while True:
        is_capped = cap <= weight * unit_share
        budget, capped_total, uncapped_weight = sources.agg(
            F.sum("source_size") * budget_share,
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_unit_share = (
            (budget - (capped_total or 0.0)) / uncapped_weight
            if uncapped_weight
            else unit_share
        )
        if next_unit_share <= unit_share * (1 + 1e-12):
            return sources.withColumn("target", least(cap, weight * unit_share))
        unit_share = next_unit_share


def _clamp_quality(quality: Column) -> Column:
    cleaned = nanvl(quality.cast("double"), lit(0.0))
    return least(greatest(cleaned, lit(LEAST_QUALITY)), lit(GREATEST_QUALITY))


def _exponential_key(seed: int) -> Column:
    """Return an exponential variate with rate ``quality``, derived from a hash so that reruns are deterministic."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "document"), 12) + 0.5) / float(
        1 << 52
    )
    return -log(uniform) / col("quality")


def plan_mix(
    docs: DataFrame,
    scratch_dir: str,
    source_weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: float = 4,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The budget, ``budget_share`` times the total size, is split across sources by weight, with each ``target``
    capped at ``max_epochs`` times the source's size. A source first contributes as many full epochs as fit its
    target. The remainder is filled as closely as possible by sampling documents in exponential-key order, i.e.
    with probability proportional to ``quality``. Each source ends up within half a document of its target.

    Returns ``document`` (a key), ``doc_id``, ``source``, ``size`` (in words by default), ``n_rows``,
    ``source_size``, ``target`` and ``copies``. Rows with the same id, text and source form one document with
    ``n_rows`` above 1: all count towards the size, and they are sampled together using their highest quality. Null
    sources and ids are treated as regular values, and a null text or size counts as size 0. Documents with a null,
    NaN or non-positive quality are sampled last, and sources with such a weight get no budget. Empty input
    produces an empty plan.
    """
    size = (
        count_matches(text_or_empty(), WORD_PATTERN)
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    metadata = docs.select(
        document_key("source").alias("document"),
        "doc_id",
        "source",
        to_json(struct("source")).alias("source_key"),
        size.alias("size"),
        _clamp_quality(lit(1) if quality is None else quality).alias("quality"),
    )
    deduplicated = metadata.groupBy("document", "doc_id", "source", "source_key").agg(
        F.max("size").alias("size"),
        F.max("quality").alias("quality"),
        count("*").alias("n_rows"),
    )
    keyed = materialize(
        deduplicated.withColumn("key", _exponential_key(seed)), scratch_dir
    )

    total_size = col("size") * col("n_rows")
    source_sizes = keyed.groupBy("source_key", "source").agg(
        F.sum(total_size).alias("source_size")
    )
    sources = source_weights(materialize(source_sizes, scratch_dir))
    weighted = sources.withColumn(
        "weight", greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    )
    targets = _allocate_budget(
        materialize(weighted, scratch_dir), budget_share, max_epochs
    )
    budgeted = LookupTable(
        targets.select("source_key", "source_size", "target"), "source_key", scratch_dir
    ).attach_to(keyed)

    # For any quality distribution, a bucket of width 1/n in log(key) holds less than 1/n of a source.
    key_bucket = floor(log("key") * get_shuffle_partitions(docs.sparkSession))
    cumulative = with_prefix_sum(
        budgeted, "before", total_size, "source_key", ["key", "document"], key_bucket
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    is_sampled = col("before") + total_size / 2 < col("target") - epochs * col(
        "source_size"
    )
    copies = (epochs + is_sampled.cast("int")).cast("int").alias("copies")
    return cumulative.select(
        "document",
        "doc_id",
        "source",
        "size",
        "n_rows",
        "source_size",
        "target",
        copies,
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its ``copies`` in ``plan``, adding a 0-based ``epoch``. Other columns pass through."""
    key = unique_column_name(docs, "document")
    copies = unique_column_name(docs, "copies")
    sampled = plan.filter(col("copies") > 0).select(
        col("document").alias(key), col("copies").alias(copies)
    )
    epoch = explode(sequence(lit(0), col(copies) - 1))
    return (
        docs.withColumn(key, document_key("source"))
        .join(sampled, key)
        .withColumn("epoch", epoch)
        .drop(key, copies)
    )
