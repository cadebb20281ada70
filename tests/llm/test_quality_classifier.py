import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from paystrata.llm.attention import AttentionModel, fit_attention
from paystrata.llm.passages import N_FEATURES, PASSAGE_BYTES, passage_features
from paystrata.llm.quality_classifier import (
    _sample_training_data,
    fit_quality_model,
    passage_attention,
    quality_score,
)
from paystrata.llm.queries import read_corpus_table, quality_scores
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    sample,
    table,
    with_conflicting_columns,
)
from tests.support import collect_multiset, data_dir, records, collect_tuples

LABELS_SCHEMA = "doc_id bigint, label int"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = [rng.normal(size=(size, 5)) for size in (1, 4, 7)]
    labels = np.array([1, 0, 1])
    model = AttentionModel(
        *[
            rng.normal(0, 0.4, weights.shape)
            for weights in fit_attention(bags, labels, 5, 0, 0)
        ]
    )

    def log_loss(perturbed_model: AttentionModel) -> float:
        probabilities = np.array([perturbed_model.predict([bag])[0] for bag in bags])
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, weights, gradient in zip(
        model._fields, model, model.gradient(bags, labels), strict=True
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        loss_delta = log_loss(model._replace(**{name: weights + step})) - log_loss(
            model._replace(**{name: weights - step})
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_held_out_accuracy_on_sample_corpus(spark):
    rows = records(quality_scores(spark, data_dir("sf0.01")))
    labels = dict(sample("labels", "doc_id", "quality"))
    assert sorted((row["doc_id"],) for row in rows) == sorted(
        sample("documents", "doc_id")
    )
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_scores_are_independent_of_held_out_labels_and_extra_columns(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    flipped = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("quality")
    ).otherwise(col("quality"))
    read_corpus_table(spark, input_dir, "labels").withColumn(
        "quality", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        read_corpus_table(spark, input_dir, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    with_conflicting_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_multiset(quality_scores(spark, str(tmp_path))) == collect_multiset(
        quality_scores(spark, input_dir)
    )


def test_attention_identifies_single_corrupt_passage_in_long_text(spark, scratch):
    def make_text(seed: int, n_passages: int, corrupt_index: int | None) -> str:
        passages = [
            generate_text(1_000 * seed + i, 200)[:PASSAGE_BYTES]
            for i in range(n_passages)
        ]
        # Inject synthetic noise to simulate a low-quality passage.
        return "".join(
            passage.replace("w", "$") if i == corrupt_index else passage
            for i, passage in enumerate(passages)
        )

    rng = random.Random(0)
    docs = [
        (n, make_text(n, 3 + n % 9, None if n % 2 else rng.randrange(3)))
        for n in range(200)
    ]
    model = fit_quality_model(
        table(spark, DOCS_SCHEMA, docs),
        table(spark, LABELS_SCHEMA, [(n, n % 2) for n, _ in docs]),
        scratch,
    )
    held_out_df = table(
        spark, DOCS_SCHEMA, [(0, make_text(300, 25, 24)), (1, make_text(300, 25, None))]
    )
    corrupt, clean = sorted(
        collect_tuples(
            held_out_df.select("doc_id", quality_score(model), passage_attention(model))
        )
    )
    assert corrupt[1] < 0.3 < 0.7 < clean[1]
    assert np.argmax(corrupt[2]) == 24 and sum(corrupt[2]) == pytest.approx(1)


def test_training_sample_respects_row_and_byte_limits_without_truncating_texts(
    spark, scratch
):
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(n, "x" * (5_000 if n % 4 == 0 else 10)) for n in range(100)] * 2,
    )
    labels = table(spark, LABELS_SCHEMA, [(n, 1) for n in range(1_000)])
    assert (
        len(
            set(
                _sample_training_data(docs, labels, scratch, 30, 10**6, 0)[
                    "doc_id"
                ].to_pylist()
            )
        )
        == 30
    )
    assert (
        _sample_training_data(docs, labels, scratch, 30, 55, 0)["text"].to_pylist()
        == [b"x" * 10] * 5
    )


def test_passages_cover_every_byte_of_long_text():
    features = np.concatenate([*passage_features(b"a " * 400_000 + b"$")])
    assert features.shape == (pytest.approx(800_000 / PASSAGE_BYTES, abs=3), N_FEATURES)
    assert np.flatnonzero(features[:, ord("$")]).tolist() == [len(features) - 1]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0.5),
        ([(1, 1), (1, 1), (2, 1), (3, 0), (3, 1), (4, None), (5, 7), (None, 0)], 0.75),
    ],
)
def test_empty_or_single_class_labels_give_constant_score_on_edge_case_rows(
    spark, scratch, labels, expected
):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, " "),
        (4, "\x00"),
        (5, "x" * 600_000),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
    score = quality_score(
        fit_quality_model(
            docs, with_conflicting_columns(table(spark, LABELS_SCHEMA, labels)), scratch
        )
    )
    assert collect_tuples(docs.select(score)) == [(pytest.approx(expected),)] * len(
        rows
    )
    assert table(spark, DOCS_SCHEMA, []).select(score).isEmpty()
