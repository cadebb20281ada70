import pytest

from paystrata.operators import learning
from paystrata.operators.learning import predict_amount, predict_class
from tests.support import make_df, collect_tuples

FEATURES = ["size", "colour"]


def make_features_df(spark, *rows):
    return make_df(spark, "size string, colour string", rows)


def test_predict_amount_generalizes_to_held_out_feature_combination(spark, lake):
    train_rows = [
        ("small", 'r"ed', 10),
        ("small", "", 30),
        ("large", 'r"ed', 100),
    ] * 500
    train_df = make_df(spark, "size string, colour string, price int", train_rows)
    test_df = make_features_df(spark, ("large", ""), (None, "unseen"))
    held_out, unknown = collect_tuples(
        predict_amount(train_df, test_df, FEATURES, "price", lake.scratch)
    )
    assert held_out[-1] == pytest.approx(300, rel=0.02)
    assert 10 < unknown[-1] < 300


def test_confidence_is_probability_of_predicted_class(spark, lake):
    counts = {("small", "cash"): 800, ("small", "card"): 150, ("small", ""): 50}
    counts |= {("large", "cash"): 100, ("large", "card"): 300, ("large", ""): 600}
    train_rows = [
        (size, None, label)
        for (size, label), count in counts.items()
        for _ in range(count)
    ]
    train_df = make_df(spark, "size string, colour string, paid string", train_rows)
    result = predict_class(
        train_df,
        make_features_df(spark, ("small", None), ("large", "new")),
        FEATURES,
        "paid",
        lake.scratch,
    )
    assert collect_tuples(result.drop(*FEATURES)) == [
        ("cash", pytest.approx(0.8, abs=0.01)),
        ("", pytest.approx(0.6, abs=0.01)),
    ]


@pytest.mark.parametrize("classes", [1, 220])
def test_predicts_most_frequent_label_regardless_of_class_count(spark, lake, classes):
    train_rows = [("small", None, "usual")] * 5 + [
        ("small", None, f"rare{i}") for i in range(1, classes)
    ]
    train_df = make_df(spark, "size string, colour string, paid string", train_rows)
    [(*_, prediction, confidence)] = collect_tuples(
        predict_class(
            train_df,
            make_features_df(spark, ("small", None)),
            FEATURES,
            "paid",
            lake.scratch,
        )
    )
    assert (prediction, confidence) == (
        "usual",
        pytest.approx(5 / len(train_rows), abs=0.01),
    )


def test_models_fit_high_cardinality_features(spark, lake):
    train_rows = [
        (f"size{n}", None, 10 + n % 97 * 50, f"type{n % 4}") for n in range(5_000)
    ]
    train_df = make_df(
        spark, "size string, colour string, price int, paid string", train_rows * 30
    )
    distinct_df = train_df.distinct()
    prices = collect_tuples(
        predict_amount(train_df, distinct_df, FEATURES, "price", lake.scratch).select(
            "price", "prediction"
        )
    )
    assert all(
        prediction == pytest.approx(price, rel=0.2) for price, prediction in prices
    )
    assert (
        predict_class(train_df, distinct_df, FEATURES, "paid", lake.scratch)
        .filter("paid <> prediction")
        .isEmpty()
    )


def test_predict_class_supports_hundreds_of_classes(spark, lake):
    df = make_df(
        spark,
        "size string, colour string, paid string",
        [(f"s{n}", "", f"p{n}") for n in range(300)] * 9,
    )
    assert (
        predict_class(df, df, FEATURES, "paid", lake.scratch)
        .filter("paid <> prediction")
        .isEmpty()
    )


def test_raises_when_training_does_not_converge(spark, lake, monkeypatch):
    monkeypatch.setattr(learning, "GIVE_UP_AFTER", 1)
    df = make_df(
        spark,
        "size string, colour string, paid string",
        [("a", "", "x"), ("b", "", "y"), ("b", "", "z")] * 9,
    )
    with pytest.raises(RuntimeError, match="not settled"):
        predict_class(df, df, FEATURES, "paid", lake.scratch)


@pytest.mark.parametrize(
    ("predict", "kind"), [(predict_amount, "int"), (predict_class, "string")]
)
def test_empty_training_set_yields_null_prediction(spark, lake, predict, kind):
    train_df = make_df(spark, f"size string, colour string, target {kind}", [])
    result = predict(
        train_df,
        make_features_df(spark, ("small", None)),
        FEATURES,
        "target",
        lake.scratch,
    )
    assert collect_tuples(result.select("prediction")) == [(None,)]
