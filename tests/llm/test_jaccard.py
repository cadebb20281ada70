import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paystrata.llm.blocking import assign_blocks
from paystrata.llm.jaccard import drop_near_duplicates, similarity_groups
from paystrata.llm.queries import similar_documents
from paystrata.llm.shingles import blocking_keys
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    sample,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset, data_dir, records


def reference_groups(docs: list[tuple], n: int, threshold_percent: int) -> Counter:
    shingles = {}
    for doc_id, text in docs:
        tokens = words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            " ".join(tokens[start : start + n])
            for start in range(max(1, len(tokens) - n + 1))
            if tokens
        }
    components, degrees = {doc_id: doc_id for doc_id in shingles}, Counter()
    for left_id, right_id in combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        if shingles[left_id] and 100 * len(
            shingles[left_id]
        ) >= threshold_percent * len(shingles[right_id]):
            overlap = len(shingles[left_id] & shingles[right_id])
            if 100 * overlap >= threshold_percent * (
                len(shingles[left_id]) + len(shingles[right_id]) - overlap
            ):
                degrees.update([left_id, right_id])
                min_label, max_label = sorted(
                    [components[left_id], components[right_id]]
                )
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return Counter(
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def generate_near_duplicates(num_docs: int) -> list[tuple]:
    """Generate near-duplicate clusters by slightly editing earlier texts, so many pairs fall near any threshold."""
    rng = random.Random(num_docs)
    texts = [generate_text(length, length, 300) for length in (1, 3, 9, 33, 66, 130)]
    while len(texts) < num_docs:
        tokens = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(tokens) + 1)
            tokens[position : position + rng.randrange(2)] = generate_text(
                rng.random(), rng.randrange(3), 300
            ).split()
        texts.append(" ".join(tokens))
    return list(enumerate(rng.sample(texts, len(texts))))


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 300), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_blocking_key_overlap_exceeds_slack_at_threshold(
    overlap, threshold_percent, left_fraction, seed
):
    symmetric_diff_size = overlap * (100 - threshold_percent) // threshold_percent
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, overlap + symmetric_diff_size, np.uint64
    )
    num_left_only = round(symmetric_diff_size * left_fraction)
    hash_sets = np.sort(hashes[: num_left_only + overlap]), np.sort(
        hashes[num_left_only:]
    )
    left, right = (
        [*blocking_keys(hash_set, Fraction(threshold_percent, 100))]
        for hash_set in hash_sets
    )
    assert any(
        len({*left_keys} & {*right_keys}) > max(left_slack, right_slack)
        for left_keys, left_slack in left
        for right_keys, right_slack in right
    )


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (1, 45), (2, 100)])
def test_near_duplicate_groups_match_brute_force(spark, scratch, n, percent):
    docs = generate_near_duplicates(500)
    assert collect_multiset(
        similarity_groups(table(spark, DOCS_SCHEMA, docs), scratch, n, percent / 100)
    ) == reference_groups(docs, n, percent)


def test_skewed_groups_match_reference_when_split_into_tiles(
    spark, scratch, either_size
):
    base_tokens = generate_text(1, 60).split()
    passage = generate_text(2, 50)
    near_duplicates = [
        " ".join([*base_tokens[: i % 60], f"edit{i}", *base_tokens[i % 60 + 1 :]])
        for i in range(200)
    ]
    texts = [
        *near_duplicates,
        *[near_duplicates[0]] * 200,
        *[f"{passage} {generate_text(i, i % 30)}" for i in range(200)],
    ]
    docs = list(enumerate(texts))
    assert collect_multiset(
        similarity_groups(
            table(spark, DOCS_SCHEMA, docs), scratch, slice_shingles=1_500
        )
    ) == reference_groups(docs, 5, 80)


def test_dense_cluster_with_outliers_matches_reference(spark, scratch, either_size):
    base_tokens = generate_text(1, 150).split()
    docs = []
    for doc_id in range(400):
        edited_positions = set(
            random.Random(doc_id).sample(range(150), 1 if doc_id % 3 else doc_id % 11)
        )
        docs.append(
            (
                doc_id,
                " ".join(
                    f"e{doc_id}" if position in edited_positions else word
                    for position, word in enumerate(base_tokens)
                ),
            )
        )
    assert collect_multiset(
        similarity_groups(table(spark, DOCS_SCHEMA, docs), scratch)
    ) == reference_groups(docs, 5, 80)


def test_near_duplicate_chain_counts_each_edge_once(spark, scratch):
    docs = [
        (
            doc_id,
            " ".join(
                f"w{position}" for position in range(3 * doc_id, 3 * doc_id + 110)
            ),
        )
        for doc_id in range(500)
    ]
    assert collect_multiset(
        similarity_groups(table(spark, DOCS_SCHEMA, docs), scratch)
    ) == reference_groups(docs, 5, 80)


def test_assigns_chain_to_small_blocks_and_dense_cluster_to_one_block(
    spark, scratch, either_size
):
    chain = [(n, [n, n + 1, n + 2], 0, f"chain {n}") for n in range(2_000)]
    cluster = [
        (n, [key for key in range(-20, 0) if (n + key) % 20], 0, f"family {n}")
        for n in range(5_000, 5_300)
    ]
    key_lists_df = table(
        spark,
        "list_id bigint, keys array<bigint>, spare int, digest string",
        chain + cluster,
    )
    blocks = {
        row["digest"]: row["blocks"]
        for row in records(assign_blocks(key_lists_df, scratch))
    }
    for n in range(1_998):
        assert all(block["sets"] < 10 for block in blocks[f"chain {n}"])
        assert any(block in blocks[f"chain {n + 2}"] for block in blocks[f"chain {n}"])
    assert all(
        [block["sets"] for block in blocks[digest]] == [300] for *_, digest in cluster
    )


def test_sample_corpus_matches_reference(spark):
    expected = reference_groups(sample("documents", "doc_id", "text"), 3, 90)
    assert collect_multiset(similar_documents(spark, data_dir("sf0.01"))) == expected


def test_handles_edge_case_rows(spark, scratch):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A\tb"),
        (4, "A\tb"),
        (None, "a b"),
        (5, "a b"),
        (6, "É"),
        (7, "é"),
    ]
    docs_df = with_conflicting_columns(
        table(
            spark,
            DOCS_SCHEMA,
            [*rows, (9, long_text), (8, f"{long_text} more"), (None, "alone")],
        )
    )
    assert collect_multiset(similarity_groups(docs_df, scratch)) == Counter(
        [
            *[(doc_id, 0, doc_id, 0) for doc_id in (1, 2, 3)],
            *[(doc_id, 1, 4, 3) for doc_id in (4, 4, None, 5)],
            *[(doc_id, 1, doc_id, 0) for doc_id in (6, 7, None)],
            (8, 199_997, 8, 1),
            (9, 199_996, 8, 1),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df, scratch)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df.select("doc_id")) == Counter(
        (doc_id,) for doc_id in (1, 2, 3, 4, 4, 6, 7, 8, None)
    )


def test_handles_empty_input(spark, scratch):
    assert drop_near_duplicates(table(spark, DOCS_SCHEMA, []), scratch).isEmpty()
