"""Filter documents using two fixed base rules and a decision list learned from labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, zeroifnull

from paystrata.llm.columns import unique_column_name
from paystrata.llm.decision_list import DecisionList, learn_decision_list
from paystrata.llm.labels import deduplicate_labels
from paystrata.llm.text_statistics import text_statistics
from paystrata.operators.frames import evaluate_once

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Ratio features available to the rules in addition to the word count, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the :func:`text_statistics` of ``text`` and the derived ``RATIOS``, which are 0 if the denominator is 0.

    Statistics are computed per row, without a shuffle. Existing columns with the same names are overwritten.
    """
    stats_col = unique_column_name(docs, "statistics")
    doc_stats = evaluate_once(docs, stats_col, text_statistics(col("text")))
    counts = {
        name: col(stats_col)[name]
        for name in doc_stats.schema[stats_col].dataType.names
    }
    ratios = {
        name: zeroifnull(try_divide(counts[numer], counts[denom]))
        for name, (numer, denom) in RATIOS.items()
    }
    return doc_stats.withColumns(counts | ratios).drop(stats_col)


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def learn_quality_rules(doc_stats: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn rules that detect ``label`` 0, training on all labelled documents that pass the base rules.

    ``doc_stats`` is the output of :func:`with_statistics`. Labels are resolved by :func:`deduplicate_labels`.
    """
    features = ["n_words", *RATIOS]
    examples = (
        doc_stats.filter(~_fails_base_rules())
        .select("doc_id", *features)
        .join(deduplicate_labels(labels), "doc_id")
    )
    return learn_decision_list(examples, features, col("label") == 0)


def apply_quality_rules(doc_stats: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``failed_rule`` (the number of the first matching learned rule, or null) and ``kept``.

    The base rules reject text with fewer than 20 words, including null or empty text, or with over 30% of its words
    in repeated windows. Each row is evaluated independently, including duplicates. Existing columns with these three
    names are overwritten.
    """
    flagged = doc_stats.withColumns(
        {"base_failed": _fails_base_rules(), "failed_rule": rules.first_match()}
    )
    return flagged.withColumn("kept", ~col("base_failed") & col("failed_rule").isNull())
