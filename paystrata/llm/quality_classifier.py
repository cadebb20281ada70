"""Score document quality from passage features, using only document-level labels (multiple-instance learning)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, lit, octet_length, xxhash64

from paystrata.llm.attention import AttentionModel, fit_attention
from paystrata.llm.columns import text_bytes
from paystrata.llm.labels import deduplicate_labels
from paystrata.llm.passages import N_FEATURES, passage_features
from paystrata.storage import files


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    scratch_dir: str,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> pa.Table:
    """Sample labelled texts by a hash of their ids. Sizes are collected before the texts to enforce both limits."""
    labelled = deduplicate_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = (
        labelled.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(broadcast(sampled), "doc_id")
        .distinct()
    )
    with files.temporary_folder(docs.sparkSession, scratch_dir) as temp_dir:
        staged = files.materialize(
            texts.withColumn("draw", xxhash64("draw", "text")), temp_dir
        )
        selected_keys, remaining_bytes = [], max_bytes
        for sample_key, size in (
            staged.select("draw", octet_length("text"))
            .orderBy("draw")
            .take(max_documents)
        ):
            if size <= remaining_bytes:
                selected_keys.append(sample_key)
                remaining_bytes -= size
        selected = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_keys, pa.int64())})
        )
        return staged.join(broadcast(selected), "draw").toArrow().sort_by("draw")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    scratch_dir: str,
    max_documents: int = 5_000,
    max_bytes: int = 32 << 20,
    steps: int = 1_000,
    seed: int = 0,
) -> AttentionModel:
    """Fit a classifier that predicts ``label`` (0 or 1) from ``text`` alone, joining the inputs on ``doc_id``.

    The model is fitted on a random sample of at most ``max_documents`` untruncated, labelled documents totalling at
    most ``max_bytes`` of text. The sample does not depend on row order or partitioning. Labels are resolved by
    :func:`deduplicate_labels`, duplicate rows count once, null text is treated as empty, and other columns are ignored.
    Unless both classes are present, all texts get the same score, which is 0.5 if there are no examples at all.
    """
    sample = _sample_training_data(
        docs, labels, scratch_dir, max_documents, max_bytes, seed
    )
    bags = [
        np.concatenate([*passage_features(text.as_py())]) for text in sample["text"]
    ]
    return fit_attention(bags, sample["label"].to_numpy(), N_FEATURES, steps, seed)


def quality_score(model: AttentionModel, text_col: str = "text") -> Column:
    """Return the predicted probability that the full text has label 1. Null text is scored as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(passage_features(text.as_py()))[0] for text in texts],
            pa.float64(),
        )

    return score(text_bytes(text_col))


def passage_attention(model: AttentionModel, text_col: str = "text") -> Column:
    """Return per-passage attention weights, which sum to 1 and show which passages drive the score."""

    @arrow_udf("array<float>")
    def attention_weights(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(passage_features(text.as_py()))[1] for text in texts],
            pa.list_(pa.float32()),
        )

    return attention_weights(text_bytes(text_col))
