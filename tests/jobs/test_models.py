"""Evaluate the models on held-out data."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from paystrata.plans.models.predictions import (
    income_imputation,
    payment_type_prediction,
    spend_prediction,
)
from paystrata.plans.models.segments import customer_segments
from tests.brute_force import distances_to_centroids
from tests.support import (
    collect_multiset,
    data_dir,
    run_sql_definition,
    append_input_file,
    records,
)

MARCH = datetime(2024, 3, 1)


def transactions(folder: str) -> pd.DataFrame:
    return (
        run_sql_definition("current_transactions", folder)
        .to_pandas()
        .set_index("transaction_id")
        .fillna({"category": "none"})
    )


def mean_absolute_error(predicted, actual) -> float:
    return (predicted - actual).abs().mean()


def test_income_imputation_outperforms_training_mean_baseline(spark):
    result = income_imputation(spark, data_dir("sf0.01")).toArrow().to_pandas()
    train, test = (result[result.data_split == split] for split in ("train", "test"))
    assert len(test) >= 100
    baseline = mean_absolute_error(train.avg_income.mean(), test.avg_income)
    assert mean_absolute_error(test.predicted_income, test.avg_income) <= 0.7 * baseline


def test_held_out_incomes_do_not_leak_into_training(spark, tmp_path):
    def predict_incomes(held_out_income: int) -> dict:
        customers = [
            ("CUS1", "Artisan", 100),
            ("CUS2", "Educator", 900),
            ("CUS5 ", None, 300),
            ("", "Artisan", 120),
            ("CUS5", "Artisan", held_out_income),
            ("CUS10", "Artisan", 0),
            ("CUS11", "unseen", None),
        ]
        columns = ["load_time", "customer_id", "occupation", "avg_income"]
        rows = [
            dict(zip(columns, (MARCH, *customer), strict=True))
            for customer in customers
        ]
        result = records(
            income_imputation(
                spark,
                append_input_file(tmp_path / str(held_out_income), "dim_bronze", rows),
            )
        )
        return {
            row["customer_id"]: (row["data_split"], row["predicted_income"])
            for row in result
        }

    predictions = predict_incomes(1)
    assert predictions == predict_incomes(2**31 - 1)
    assert Counter(split for split, _ in predictions.values()) == {
        "train": 4,
        "test": 1,
        "impute": 2,
    }
    assert predictions["CUS1"][1] == predictions["CUS5"][1] == predictions["CUS10"][1]
    assert all(0 < income < math.inf for _, income in predictions.values())


def test_spend_prediction_outperforms_category_mean_baseline(spark):
    labeled = transactions(data_dir("sf0.01")).query("10 <= spend <= 15000")
    train = labeled[labeled.load_time < MARCH]
    test = labeled[labeled.load_time >= MARCH]
    predicted = (
        spend_prediction(spark, data_dir("sf0.01"))
        .toArrow()
        .to_pandas()
        .set_index("transaction_id")
    )
    assert sorted(predicted.index) == sorted(test.index)
    baseline = test.category.map(train.groupby("category").spend.mean()).fillna(
        train.spend.mean()
    )
    assert mean_absolute_error(
        predicted.predicted_spend, test.spend
    ) <= 0.95 * mean_absolute_error(baseline, test.spend)


def test_payment_type_accuracy_meets_category_mode_baseline(spark):
    labeled = transactions(data_dir("sf0.01")).dropna(subset="payment_type")
    train = labeled[labeled.load_time < MARCH]
    test = labeled[labeled.load_time >= MARCH]
    result = payment_type_prediction(spark, data_dir("sf0.01")).toArrow().to_pandas()
    predicted = result.set_index("transaction_id").loc[test.index]
    baseline = test.category.map(
        train.groupby("category").payment_type.agg(lambda types: types.mode()[0])
    )
    accuracy = (predicted.predicted_type == test.payment_type).mean()
    assert accuracy >= (baseline == test.payment_type).mean() - 0.01
    assert predicted.confidence.mean() == pytest.approx(accuracy, abs=0.03)


def test_income_imputation_handles_high_cardinality_city(spark, inputs):
    customers = [
        {
            "customer_id": f"CUS{n}",
            "city": f"city{n // 20}",
            "avg_income": 1_000 + 90 * (n // 20),
            "load_time": MARCH,
        }
        for n in range(20_000)
    ]
    result = (
        income_imputation(spark, append_input_file(inputs, "dim_bronze", customers))
        .toArrow()
        .to_pandas()
    )
    test = result[result.data_split == "test"]
    baseline = mean_absolute_error(result.avg_income.mean(), test.avg_income)
    assert mean_absolute_error(test.predicted_income, test.avg_income) <= 0.2 * baseline


def test_spend_and_payment_type_models_handle_high_cardinality_category(spark, inputs):
    transaction_rows = [
        {
            "customer_id": "CUS1",
            "transaction_id": n,
            "load_time": datetime(2024, 2 if n < 12_000 else 3, 2),
        }
        | {
            "category": f"category{n % 400}",
            "spend": 100 + 30 * (n % 400),
            "payment_type": f"type{n % 4}",
        }
        for n in range(18_000)
    ]
    append_input_file(inputs, "dim_bronze", [])
    folder = append_input_file(inputs, "fact_bronze", transaction_rows)
    assert (
        payment_type_prediction(spark, folder)
        .where("predicted_type = payment_type")
        .count()
        == 6_000
    )
    result = spend_prediction(spark, folder).toArrow().to_pandas()
    assert mean_absolute_error(
        result.predicted_spend, result.spend
    ) <= 0.1 * mean_absolute_error(result.spend.mean(), result.spend)


def test_predicted_spend_is_in_range_for_edge_cases(spark, odd_inputs):
    result = spend_prediction(spark, odd_inputs).toArrow().to_pandas()
    test = transactions(odd_inputs).query(
        "10 <= spend <= 15000 and load_time >= @MARCH"
    )
    assert sorted(result.transaction_id) == sorted(test.index)
    assert result.predicted_spend.between(10, 15_000).all()


def test_predicted_payment_type_is_a_training_label_for_edge_cases(spark, odd_inputs):
    result = payment_type_prediction(spark, odd_inputs).toArrow().to_pandas()
    transactions_df = transactions(odd_inputs)
    train_mask = transactions_df.payment_type.notna() & (
        transactions_df.load_time < MARCH
    )
    assert sorted(result.transaction_id) == sorted(transactions_df[~train_mask].index)
    assert set(result.predicted_type) <= set(transactions_df[train_mask].payment_type)
    assert result.confidence.between(0, 1).all()


def test_segments_are_compact_converged_and_deterministic(
    spark, any_inputs, odd_inputs
):
    transactions_df = run_sql_definition("current_transactions", any_inputs).to_pandas()
    top_categories = (
        transactions_df.groupby("category")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index[:9]
    )
    counts = pd.crosstab(transactions_df.customer_id, transactions_df.category)[
        top_categories
    ].loc[lambda df: df.sum(axis=1) > 0]
    features = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    segments = customer_segments(spark, any_inputs).toArrow()
    assert collect_multiset(segments) == collect_multiset(
        customer_segments(spark, any_inputs)
    )
    result = segments.to_pandas().set_index("customer_id").sort_index()
    assert result.transactions.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.segment) == set(range(5))
    distances = distances_to_centroids(features, result.segment.to_numpy())
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.segment]
    )
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    if any_inputs != odd_inputs:
        assert (result.distance**2).sum() <= 0.5 * (
            (features - features.mean(axis=0)) ** 2
        ).sum()
