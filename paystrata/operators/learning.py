"""Spark ML models for categorical features that handle nulls and categories unseen in training.

Each category seen in training gets a coefficient, so model size grows with cardinality rather than row count.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IndexToString,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, count, exp, lit, log

from paystrata.storage.files import materialize

# L2 regularization strength, expressed as an equivalent number of rows. It only matters for rare categories.
PRIOR_ROWS = 1.0
# Maximum training iterations. The job fails if the loss has not converged before this limit.
GIVE_UP_AFTER = 5_000


def require_converged(iterations: int) -> None:
    if iterations >= GIVE_UP_AFTER:
        raise RuntimeError(f"training has not settled after {iterations} iterations")


def _fit_one_hot_encoder(df: DataFrame, columns: Sequence[str]) -> PipelineModel:
    """Fit a pipeline that adds a one-hot ``_features`` vector. A column's null and unseen values share one index."""
    name_cols, index_cols, vector_cols = [
        [f"_{kind}_{column}" for column in columns]
        for kind in ("name", "level", "vector")
    ]
    # Prefix the values because the encoder rejects empty category names.
    prefixed_sql = ", ".join(
        f"concat('=', `{column}`) AS `{name}`"
        for column, name in zip(columns, name_cols, strict=True)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {prefixed_sql} FROM __THIS__"),
        StringIndexer(inputCols=name_cols, outputCols=index_cols, handleInvalid="keep"),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=False),
        VectorAssembler(inputCols=vector_cols, outputCol="_features"),
    ]
    return Pipeline(stages=stages).fit(df)


def _aggregate_training_rows(
    training: DataFrame, columns: Sequence[str], scratch: str, *aggregates: Column
) -> tuple[DataFrame, int]:
    """Return one weighted row per combination of values, along with the original training row count."""
    weighted_df = materialize(
        training.groupBy(*columns).agg(count("*").alias("_weight"), *aggregates),
        scratch,
    )
    return weighted_df, weighted_df.agg(F.sum("_weight")).first()[0] or 0


def _ridge_options(row_count: int) -> dict:
    columns = {
        "featuresCol": "_features",
        "labelCol": "_label",
        "weightCol": "_weight",
        "predictionCol": "_predicted",
    }
    return columns | {
        "regParam": PRIOR_ROWS / row_count,
        "standardization": False,
        "maxIter": GIVE_UP_AFTER,
    }


def predict_amount(
    training: DataFrame,
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    scratch: str,
) -> DataFrame:
    """Add a ``prediction`` of a positive amount to ``rows``, modelled as a base amount times one factor per feature.

    Uses ridge regression on the log-transformed target, which estimates the median and is robust to large outliers.
    Spark solves narrow models directly and wide ones with L-BFGS. The prediction is null if ``training`` is empty.
    """
    weighted_df, row_count = _aggregate_training_rows(
        training, features, scratch, avg(log(target)).alias("_label")
    )
    if row_count == 0:
        return rows.withColumn("prediction", lit(None).cast("double"))
    encoder = _fit_one_hot_encoder(weighted_df, features)
    model = LinearRegression(tol=1e-12, **_ridge_options(row_count)).fit(
        encoder.transform(weighted_df)
    )
    require_converged(model.summary.totalIterations)
    return model.transform(encoder.transform(rows)).select(
        *rows.columns, exp("_predicted").alias("prediction")
    )


def predict_class(
    training: DataFrame,
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    scratch: str,
) -> DataFrame:
    """Add the most likely ``target`` class to ``rows`` as ``prediction``, and its probability as ``confidence``.

    Uses multinomial logistic regression. Both columns are null if ``training`` is empty.
    """
    weighted_df, row_count = _aggregate_training_rows(
        training, [*features, target], scratch
    )
    if row_count == 0:
        return rows.withColumns(
            {
                "prediction": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    encoder = _fit_one_hot_encoder(weighted_df, features)
    label_indexer = StringIndexer(inputCol=target, outputCol="_label").fit(weighted_df)
    regression = LogisticRegression(
        family="multinomial", tol=1e-4, **_ridge_options(row_count)
    )
    model = regression.fit(label_indexer.transform(encoder.transform(weighted_df)))
    require_converged(model.summary.totalIterations)
    label_decoder = IndexToString(
        inputCol="_predicted",
        outputCol="prediction",
        labels=label_indexer.labelsArray[0],
    )
    scored_df = label_decoder.transform(model.transform(encoder.transform(rows)))
    return scored_df.select(
        *rows.columns,
        "prediction",
        array_max(vector_to_array("probability")).alias("confidence"),
    )
