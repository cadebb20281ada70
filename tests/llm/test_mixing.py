from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from paystrata.llm.mixing import (
    round_robin_weights,
    weights_by_name,
    plan_mix,
    apply_mix,
)
from paystrata.llm.queries import source_mix
from tests.llm.corpus import (
    generate_text,
    has_no_python_operators,
    sample,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import (
    LARGE_SCALE_CONF,
    collect_multiset,
    data_dir,
    physical_plan,
    records,
    session_conf,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def reference_mixing_targets(
    source_sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped_targets = {}
    while True:
        budget_per_weight = (budget - sum(capped_targets.values())) / sum(
            weights[source] for source in source_sizes if source not in capped_targets
        )
        targets = {
            source: budget_per_weight * weights[source] for source in source_sizes
        } | capped_targets
        newly_capped = {
            source: max_epochs * source_sizes[source]
            for source in source_sizes
            if targets[source] > max_epochs * source_sizes[source]
        }
        if not newly_capped:
            return targets
        capped_targets |= newly_capped


def test_sample_corpus_matches_reference(spark):
    result_df = source_mix(spark, data_dir("sf0.01"))
    docs = sample("documents", "doc_id", "text", "source")
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in docs:
        source_sizes[source] += len(words(text))
    targets = reference_mixing_targets(
        source_sizes,
        dict(zip(sorted(source_sizes), cycle([5, 2, 1]))),
        1.5 * source_sizes.total(),
        2,
    )
    assert collect_multiset(result_df.select("doc_id", "size")) == Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in docs
    )
    for row in records(result_df):
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        rows_by_source[row["source"]].append(row)
    for source, rows in rows_by_source.items():
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2
        )
        full_epochs = int(targets[source] // source_sizes[source])
        assert {row["copies"] for row in rows} <= {full_epochs, min(full_epochs + 1, 2)}
    assert has_no_python_operators(result_df)


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark, scratch):
    rows = [(doc_id, "word", "only") for doc_id in range(20_000)]
    quality_col = when(col("doc_id") % 2 == 0, 4).otherwise(1)

    def sample_doc_ids(num_partitions: int, seed: int = 0) -> set[int]:
        docs_df = table(spark, DOCS_SCHEMA, rows, num_partitions)
        plan_df = plan_mix(
            docs_df,
            scratch,
            round_robin_weights([1]),
            budget_share=0.05,
            quality=quality_col,
            seed=seed,
        )
        return {row["doc_id"] for row in records(plan_df.filter("copies = 1"))}

    sampled_ids = sample_doc_ids(2)
    assert len(sampled_ids) == 1_000
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) == pytest.approx(795, abs=40)
    assert sample_doc_ids(2, seed=1) != sampled_ids
    with session_conf(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": 23}):
        assert sample_doc_ids(5) == sampled_ids


def test_handles_edge_case_rows(spark, scratch):
    rows = [
        (None, "a b", "x"),
        (1, None, "x"),
        *[(2, "c d e", "x")] * 2,
        (3, "", "empty"),
        (4, "f", "unwanted"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, [*rows, (5, generate_text(0, 200_000), None)])
    )
    weights = weights_by_name({"x": 1, None: 1, "empty": 1, "unwanted": float("nan")})
    plan_df = plan_mix(
        docs_df,
        scratch,
        weights,
        budget_share=9,
        max_epochs=2,
        quality=nullif("doc_id", lit(2)) - 1,
    )
    assert collect_multiset(plan_df.drop("document")) == Counter(
        [
            (None, "x", 2, 1, 8, 16.0, 2),
            (1, "x", 0, 1, 8, 16.0, 2),
            (2, "x", 3, 2, 8, 16.0, 2),
            (3, "empty", 0, 1, 0, 0.0, 0),
            (4, "unwanted", 1, 1, 1, 0.0, 0),
            (5, None, 200_000, 1, 200_000, 400_000.0, 2),
        ]
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert collect_multiset(mixed_df.select("doc_id", "epoch")) == Counter(
        (doc_id, epoch) for doc_id in (None, 1, 2, 2, 5) for epoch in (0, 1)
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources_df = table(spark, "source string", [["é"], [None], ["a"], ["Z"], [""]])
    assert dict(
        collect_multiset(round_robin_weights([5, 2, 1])(sources_df)).keys()
    ) == {"": 5, "Z": 2, "a": 1, "é": 5, None: 2}


def test_round_robin_weights_avoid_single_partition_shuffle(spark):
    sources = [f"https://www.host{i}.example" for i in range(5_000)]
    weights_df = round_robin_weights([5, 2, 1])(
        table(spark, "source string", [[source] for source in (None, *sources)])
    )
    assert "SinglePartition" not in physical_plan(weights_df)
    assert dict(collect_multiset(weights_df).keys()) == dict(
        zip([*sorted(sources), None], cycle([5, 2, 1]))
    )


def test_handles_empty_input(spark, scratch):
    docs_df = table(spark, DOCS_SCHEMA, [])
    assert apply_mix(
        docs_df, plan_mix(docs_df, scratch, round_robin_weights([1]))
    ).isEmpty()
