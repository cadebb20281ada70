"""Check approximate aggregations against exact counts, and spend bounds against exact rational arithmetic."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable
from datetime import date, timedelta

import pytest

from paystrata.plans.gold.estimates import (
    estimate_active_customers,
    approx_rolling_active_customers,
    approx_spend_quantiles,
    daily_customer_sketches,
)
from paystrata.plans.live.totals import stream_approx_customers_by_city_category
from paystrata.plans.quality.profiles import spend_bounds_by_category
from tests.brute_force import sigma_clip_stats
from tests.odd_tables import write_input_split
from tests.support import (
    run_sql_definition,
    drop_last_checkpoint_commits,
    collect_tuples,
)


def group_values_by_key(
    rows: list[dict], key: Callable[[dict], object], column: str
) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        if row[column] is not None:
            groups[key(row)].append(row[column])
    return dict(groups)


def assert_estimate_close(estimate: int, customers: list[str]) -> None:
    assert estimate == pytest.approx(len(set(customers)), rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(spark, any_inputs):
    transactions = run_sql_definition("current_transactions", any_inputs).to_pylist()
    groups = group_values_by_key(
        transactions, lambda row: (row["category"], row["payment_type"]), "spend"
    )
    for category, payment_type, count, *estimates in collect_tuples(
        approx_spend_quantiles(spark, any_inputs)
    ):
        amounts = sorted(groups.pop((category, payment_type)))
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )
    assert not groups


def test_estimates_active_customers_for_rolling_windows_and_date_ranges(
    spark, any_inputs, lake
):
    staged = run_sql_definition("fact_silver_staging", any_inputs).to_pylist()
    daily_customers = group_values_by_key(
        staged, lambda row: (row["load_time"].date(), row["category"]), "customer_id"
    )

    def get_active_customers(category: str, end_date: date, days: int) -> list[str]:
        return [
            customer
            for lag in range(days)
            for customer in daily_customers.get(
                (end_date - timedelta(lag), category), []
            )
        ]

    result = collect_tuples(approx_rolling_active_customers(spark, any_inputs, lake))
    assert len(result) == len(daily_customers) and {row[:2] for row in result} == set(
        daily_customers
    )
    for day, category, *estimates in result:
        for days, estimate in zip((1, 7, 30), estimates, strict=True):
            assert_estimate_close(estimate, get_active_customers(category, day, days))

    sketches = daily_customer_sketches(spark, lake).read()
    february_estimates = collect_tuples(
        estimate_active_customers(sketches, date(2024, 2, 1), date(2024, 2, 29))
    )
    assert february_estimates
    for category, estimate in february_estimates:
        assert_estimate_close(
            estimate, get_active_customers(category, date(2024, 2, 29), 29)
        )


def assert_live_customers(result, folder: str) -> None:
    cities = dict(
        collect_tuples(
            run_sql_definition("dim_silver_scd1", folder).select(
                ["customer_id", "city"]
            )
        )
    )
    matched = [
        row
        for row in run_sql_definition("fact_silver_staging", folder).to_pylist()
        if row["customer_id"] in cities
    ]
    groups = group_values_by_key(
        matched,
        lambda row: (cities[row["customer_id"]], row["category"]),
        "customer_id",
    )
    for city, category, row_count, estimate in collect_tuples(result):
        customers = groups.pop((city, category))
        assert row_count == len(customers)
        assert_estimate_close(estimate, customers)
    assert not groups


def test_streaming_customer_estimates_are_within_tolerance(spark, any_inputs):
    assert_live_customers(
        stream_approx_customers_by_city_category(spark, any_inputs), any_inputs
    )


def test_streaming_customer_estimates_do_not_double_count_after_restart(
    spark, inputs, lake
):
    for split_index in range(2):
        drop_last_checkpoint_commits(lake)
        result = stream_approx_customers_by_city_category(
            spark, write_input_split(inputs, ["fact_bronze"], split_index, 2), lake
        )
    assert_live_customers(result, str(inputs))


def test_spend_bounds_match_reference_sigma_clipping(spark, any_inputs):
    groups = group_values_by_key(
        run_sql_definition("current_transactions", any_inputs).to_pylist(),
        lambda row: row["category"],
        "spend",
    )
    for category, *stats in collect_tuples(spend_bounds_by_category(spark, any_inputs)):
        assert stats == pytest.approx(sigma_clip_stats(groups.pop(category)), rel=1e-12)
    assert not groups
