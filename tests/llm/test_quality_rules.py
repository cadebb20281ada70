import random
from collections import Counter

from pyspark.sql.functions import col, expr

from paystrata.llm.decision_list import DecisionList, learn_decision_list
from paystrata.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    with_statistics,
)
from paystrata.llm.queries import read_corpus_table, quality_verdicts
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    has_no_python_operators,
    sample,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset, data_dir, collect_tuples

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, label int"
POINTS_SCHEMA = "x double, y double, z double, hit boolean"


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 8]) for start in range(len(doc_words) - 7)
    ]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(doc_words) < 20 or 100 * n_repeat_words > 30 * len(doc_words)
    return (
        doc_id,
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_points(seed: int, noise_rate: float) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for _ in range(4_000):
        x = rng.uniform(-1, 1)
        y = rng.expovariate(0.01)
        z = rng.random()
        rows.append(
            (x, y, z, (x > 0.5 and y <= 80 or x <= -0.8) != (rng.random() < noise_rate))
        )
    return rows


def test_statistics_match_reference_on_sample_corpus(spark):
    result = quality_verdicts(spark, data_dir("sf0.01"))
    assert collect_multiset(result.select(COUNT_COLUMNS)) == Counter(
        reference_counts(*row) for row in sample("documents", "doc_id", "text")
    )
    assert result.filter("base_failed AND kept").isEmpty()
    assert has_no_python_operators(result)


def test_held_out_accuracy_on_sample_corpus(spark):
    stats_df = with_statistics(
        read_corpus_table(spark, data_dir("sf0.01"), "documents")
    )
    labels = table(spark, LABELS_SCHEMA, sample("labels", "doc_id", "quality"))
    result = apply_quality_rules(
        stats_df, learn_quality_rules(stats_df, labels.filter("doc_id % 3 > 0"))
    )
    assert has_no_python_operators(result)
    held_out_df = result.filter("NOT base_failed").join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    confusion = collect_multiset(held_out_df.select("label", "kept"))
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.2 * confusion[0, False]
    )


def test_recovers_conjunctions_from_noisy_labels_regardless_of_row_order(spark):
    noisy_rows = [
        *generate_points(0, 0.05),
        (None, 1.0, 1.0, True),
        (float("nan"), 1.0, 1.0, True),
        (0.0, 0.0, 0.0, None),
    ]
    rules = learn_decision_list(
        table(spark, POINTS_SCHEMA, noisy_rows), ["x", "y", "z"], col("hit")
    )
    assert 2 <= len(rules.rules) <= 4
    held_out_df = table(spark, POINTS_SCHEMA, generate_points(1, 0))
    assert held_out_df.filter(expr(str(rules)).isNotNull() != col("hit")).count() < 40
    assert (
        learn_decision_list(
            table(spark, POINTS_SCHEMA, noisy_rows[::-1], 7),
            ["x", "y", "z"],
            col("hit"),
        )
        == rules
    )


def test_statistics_match_reference_on_edge_case_rows(spark):
    rng = random.Random(0)
    parts = ["a ", "b\t", "\n", "\r\n", "É\U0001f600\xa0<|> ", "\x1c"]
    weights = [20, 6, 2, 1, 1, 1]
    texts = [
        None,
        "",
        " \n \n ",
        "a " * 8,
        "a " * 9,
        generate_text(0, 50_000) * 2,
        "x" * 500_000,
    ]
    texts += [
        "".join(rng.choices(parts, weights, k=rng.randrange(90))) for _ in range(200)
    ]
    docs = [*enumerate(texts), (None, generate_text(1, 20)), (4, texts[4])]
    stats_df = with_statistics(
        with_conflicting_columns(table(spark, DOCS_SCHEMA, docs))
    )
    result = apply_quality_rules(stats_df, DecisionList(()))
    assert collect_multiset(result.select(COUNT_COLUMNS)) == Counter(
        reference_counts(*row) for row in docs
    )
    assert set(
        collect_tuples(result.select("statistics", col("kept") != col("base_failed")))
    ) == {("extra", True)}


def test_learns_no_rules_from_empty_input_or_single_class_labels(spark):
    stats_df = with_statistics(
        table(
            spark,
            DOCS_SCHEMA,
            [(doc_id, generate_text(doc_id, 30 + doc_id)) for doc_id in range(9)],
        )
    )
    for label in (0, 1, None):
        labels = table(spark, LABELS_SCHEMA, [(doc_id, label) for doc_id in range(9)])
        assert learn_quality_rules(stats_df, labels) == DecisionList(())
    assert apply_quality_rules(
        stats_df.limit(0), learn_quality_rules(stats_df.limit(0), labels)
    ).isEmpty()
