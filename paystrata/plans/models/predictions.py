"""Predictions for imputing missing silver values and detecting anomalous transactions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    right,
    when,
    zeroifnull,
)

from paystrata.feeds import FACT, SPEND_RANGE
from paystrata.functions.times import timestamp_literal
from paystrata.operators.learning import predict_amount, predict_class
from paystrata.plans.silver.views import SilverTables
from paystrata.storage.files import materialize
from paystrata.storage.lake import Lake, open_lake

TRAINING_END = datetime(2024, 3, 1)
ATTRIBUTES = ["age_group", "city", "occupation", "gender", "marital_status"]
TRANSACTION_FEATURES = ["transaction_month", "category", "income_band", *ATTRIBUTES]
BANDS_PER_DOUBLING = 3


def _log_scale_band(amount_col: str) -> Column:
    """Bucket an amount on a logarithmic scale, returning null for non-positive values."""
    return floor(log2(amount_col) * BANDS_PER_DOUBLING).cast("string")


def _build_transaction_features(silver: SilverTables, scratch: str) -> DataFrame:
    joined = silver.transactions_with_customers(scratch, "left").drop("customer_id")
    return materialize(joined, scratch).withColumns(
        {
            "income_band": _log_scale_band("avg_income"),
            "spend_band": _log_scale_band("spend"),
        }
    )


def income_imputation(
    spark: SparkSession, data_dir: str, lake: Lake | str | None = None
) -> DataFrame:
    """Predict every customer's income from their other attributes to impute missing values.

    Customers whose ID ends in 0 or 5 are held out as a test set for measuring prediction error.
    """
    scratch = open_lake(spark, lake).scratch
    data_split = (
        when(zeroifnull("avg_income") <= 0, "impute")
        .when(right("customer_id", lit(1)).isin("0", "5"), "test")
        .otherwise("train")
    )
    customers = materialize(
        SilverTables(spark, data_dir, lake)
        .customers()
        .withColumn("data_split", data_split),
        scratch,
    )
    training_set = customers.filter(col("data_split") == "train")
    predicted_income = greatest(F.round("prediction", 2), lit(1.0))
    return predict_amount(
        training_set, customers, ATTRIBUTES, "avg_income", scratch
    ).select(
        "customer_id",
        "avg_income",
        "data_split",
        predicted_income.alias("predicted_income"),
    )


def spend_prediction(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on transactions loaded before ``training_end`` and return actual and predicted spend for later ones."""
    scratch = open_lake(spark, lake).scratch
    low, high = SPEND_RANGE
    in_range = _build_transaction_features(
        SilverTables(spark, data_dir, lake), scratch
    ).filter(col("spend").between(low, high))
    is_train = col("load_time") < timestamp_literal(training_end)
    features = ["payment_type", *TRANSACTION_FEATURES]
    scored = predict_amount(
        in_range.filter(is_train),
        in_range.filter(~is_train),
        features,
        "spend",
        scratch,
    )
    predicted_spend = least(greatest(F.round("prediction", 2), lit(low)), lit(high))
    return scored.select(FACT.key, "spend", predicted_spend.alias("predicted_spend"))


def payment_type_prediction(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on transactions loaded before ``training_end`` and predict payment type for later or unlabeled ones."""
    scratch = open_lake(spark, lake).scratch
    transactions = _build_transaction_features(
        SilverTables(spark, data_dir, lake), scratch
    )
    is_train = col("payment_type").isNotNull() & (
        col("load_time") < timestamp_literal(training_end)
    )
    features = ["spend_band", *TRANSACTION_FEATURES]
    scored = predict_class(
        transactions.filter(is_train),
        transactions.filter(~is_train),
        features,
        "payment_type",
        scratch,
    )
    return scored.select(
        FACT.key,
        "payment_type",
        col("prediction").alias("predicted_type"),
        "confidence",
    )
