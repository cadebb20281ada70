from paystrata.feeds import MONTHS
from paystrata.operators.expectations import fails_any
from paystrata.plans.quality.rules import TRANSACTION_RULES
from paystrata.sources.generator import CATEGORIES, PAYMENT_TYPES, generate_transactions
from tests.support import collect_tuples


def test_generated_transactions_pass_all_rules_and_cover_all_values(spark):
    transactions_df = generate_transactions(spark, 100_000)
    assert transactions_df.filter(fails_any(TRANSACTION_RULES)).isEmpty()
    distinct_values = {
        name: set(column)
        for name, column in transactions_df.toArrow().to_pydict().items()
    }
    assert distinct_values["customer_id"] == {f"CUS{i}" for i in range(1, 4001)}
    assert [
        distinct_values[name] for name in ("month", "category", "payment_type")
    ] == [set(choices) for choices in (MONTHS, CATEGORIES, PAYMENT_TYPES)]


def test_generated_rows_depend_only_on_seed_and_row_index(spark):
    baseline = collect_tuples(generate_transactions(spark, 20, seed=1))
    assert baseline == collect_tuples(generate_transactions(spark, 500, seed=1))[:20]
    assert baseline != collect_tuples(generate_transactions(spark, 20, seed=2))
