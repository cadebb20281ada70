"""Learn an ordered list of threshold rules by sequential covering, as in IREP and RIPPER (Cohen, ICML 1995).

Each step is a single aggregation over the examples not yet covered by a rule. Only histograms are collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    floor,
    lit,
    log10,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from paystrata.operators.frames import cached


class Condition(NamedTuple):
    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"`{self.feature}` {self.comparison} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _rule_predicate(rule: Rule) -> Column:
    return reduce(and_, [expr(str(condition)) for condition in rule], lit(True))


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. The string form is a SQL expression that can be stored and edited."""

    rules: tuple[Rule, ...]

    def __str__(self) -> str:
        predicates = [" AND ".join(map(str, rule)) for rule in self.rules]
        cases = [
            f"  WHEN {predicate} THEN {rule_number}\n"
            for rule_number, predicate in enumerate(predicates, 1)
        ]
        return f"CASE\n{''.join(cases)}END" if cases else "CAST(NULL AS INT)"

    def first_match(self) -> Column:
        """Return the 1-based index of the first rule that matches a row, or null if none does."""
        return expr(str(self))


def _round_between(low: float, high: float) -> float:
    """Return a value with few significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if low < value < high and abs(value - midpoint) <= (high - low) / 4
        ),
        low,
    )


def _compute_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Count positives and rows per feature and bin. Values are binned by two significant digits, or 90 bins per decade."""
    values = examples.select(
        "is_hit", posexplode(array(*features)).alias("feature", "value")
    )
    exponent = floor(log10(F.abs("value")))
    bins = values.groupBy(
        "feature", exponent, floor(try_divide("value", F.pow(10, exponent - 1)))
    )
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    histograms = bins.agg(
        *bounds, count_if("is_hit").alias("hits"), count("*").alias("rows")
    )
    return sorted(histograms.collect(), key=lambda row: (row.feature, row.low))


def _candidate_splits(
    histograms: list[Row], features: Sequence[str]
) -> Iterator[tuple[float, float, Condition, bool]]:
    """Yield (FOIL gain, relative margin, condition, covers only positives) for each split that improves precision."""
    for feature_idx, feature_bins in groupby(histograms, lambda row: row.feature):
        bins = list(feature_bins)
        total_hits = sum(row.hits for row in bins)
        total_rows = sum(row.rows for row in bins)
        hits_below = rows_below = 0
        for lower_bin, upper_bin in pairwise(bins):
            hits_below = hits_below + lower_bin.hits
            rows_below = rows_below + lower_bin.rows
            margin = (upper_bin.low - lower_bin.high) / (
                abs(upper_bin.low) + abs(lower_bin.high)
            )
            sides = ("<=", hits_below, rows_below), (
                ">",
                total_hits - hits_below,
                total_rows - rows_below,
            )
            for comparison, hits, rows in sides:
                if hits * total_rows > total_hits * rows:
                    condition = Condition(
                        features[feature_idx],
                        comparison,
                        _round_between(lower_bin.high, upper_bin.low),
                    )
                    yield hits * math.log2(
                        hits * total_rows / (total_hits * rows)
                    ), margin, condition, hits == rows


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    rule, is_pure = (), False
    while not is_pure and len(rule) < max_conditions:
        best = max(
            _candidate_splits(
                _compute_histograms(examples.filter(_rule_predicate(rule)), features),
                features,
            ),
            default=None,
        )
        if best is None:
            break
        *_, condition, is_pure = best
        rule += (condition,)
    return rule


def _prune_rule(rule: Rule, examples: DataFrame, min_net_hits: float) -> Rule:
    """Return the prefix of ``rule`` that scores best on the holdout set, or an empty rule if it scores too low."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    coverage = examples.groupBy("is_kept_back", "is_hit").agg(
        *[count_if(_rule_predicate(prefix)) for prefix in prefixes]
    )
    prefix_counts = [Counter() for _ in prefixes]
    for is_holdout, is_hit, *match_counts in coverage.collect():
        for counts, n_matches in zip(prefix_counts, match_counts, strict=True):
            counts[is_holdout, is_hit] = n_matches

    def score(counts: Counter, is_holdout: bool) -> int:
        return counts[is_holdout, True] - counts[is_holdout, False]

    best, counts = max(
        zip(prefixes, prefix_counts, strict=True),
        key=lambda pair: (score(pair[1], True), score(pair[1], False)),
    )
    is_accepted = (
        score(counts, True) >= 0
        and score(counts, True) + score(counts, False) >= min_net_hits
    )
    return best if is_accepted else ()


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    is_hit: Column,
    max_conditions: int = 4,
    min_support: float = 0.005,
) -> DecisionList:
    """Learn rules over numeric ``features`` that identify the positive examples, those where ``is_hit`` is true.

    Each rule is grown on two thirds of the uncovered examples by adding the condition with the highest FOIL gain, until
    it covers only positives or reaches ``max_conditions``. It is then pruned to the prefix that is most accurate on the
    remaining third, the holdout set. Learning stops at the first rule that lowers holdout accuracy, or whose true
    positives exceed its false positives by less than a fraction ``min_support`` of all positives.

    The holdout set is chosen by a hash of the features, so duplicate rows land in the same split and row order does not
    matter. Examples with a null label or a null or non-finite feature are dropped. The list is empty if there are no
    positives or no negatives.
    """
    feature_cols = [F.col(name).cast("double") for name in features]
    is_valid = reduce(
        and_, [F.abs(col) < math.inf for col in feature_cols], is_hit.isNotNull()
    )
    is_holdout = (pmod(xxhash64(*feature_cols), lit(3)) == 0).alias("is_kept_back")
    rules = []
    with cached(
        examples.filter(is_valid).select(
            *feature_cols, is_hit.alias("is_hit"), is_holdout
        )
    ) as uncovered:
        min_net_hits = max(1, min_support * uncovered.filter("is_hit").count())
        while grown_rule := _grow_rule(
            uncovered.filter(~F.col("is_kept_back")), features, max_conditions
        ):
            if not (rule := _prune_rule(grown_rule, uncovered, min_net_hits)):
                break
            rules.append(rule)
            uncovered = uncovered.filter(~_rule_predicate(rule))
    return DecisionList(tuple(rules))
