"""Argument checks of the serving queries, and data checks that must catch violations."""

import datetime as dt
from decimal import Decimal

import pytest

from macroseries.operators import checks
from macroseries.plans import jobs, quality, serving
from support import data_dir

D = dt.date


@pytest.fixture(scope="module")
def fx(spark):
    return spark.createDataFrame(
        [(1, "USD", "NGN", Decimal("1"), D(2026, 1, 2), None, None)],
        "id bigint, base_currency string, target_currency string, rate decimal(18,6), "
        "rate_date date, source string, loaded_at timestamp_ntz")


@pytest.mark.parametrize("kwargs, message", [
    ({"base": "JPY"}, "base currency"),
    ({"base": " usd"}, "base currency"),          # upper-cased, not trimmed
    ({"limit": 0}, "limit"),
    ({"limit": 5001}, "limit"),
    ({"start": D(2026, 2, 1), "end": D(2026, 1, 1)}, "after"),
])
def test_rate_history_rejects_bad_arguments(fx, kwargs, message):
    args = {"base": "usd", "start": D(2026, 1, 1), "end": D(2026, 6, 30), **kwargs}
    with pytest.raises(ValueError, match=message):
        serving.rate_history(fx, **args)


def test_base_is_case_insensitive(fx):
    assert serving.rate_history(fx, "uSd", D(2026, 1, 1), D(2026, 1, 31)).count() == 1
    assert serving.latest_rates(fx, "usd").count() == 1


def test_year_range_order_is_checked(spark):
    inflation = spark.createDataFrame([], "id bigint, country string, year int, "
                                          "inflation decimal(18,14), source string, "
                                          "loaded_at timestamp_ntz")
    with pytest.raises(ValueError):
        serving.inflation_series(inflation, "NG", 2024, 2020)


def test_latest_interest_rate_breaks_ties_by_type(spark):
    rates = spark.createDataFrame(
        [(1, "NG", 2024, "lending", Decimal("30")), (2, "NG", 2024, "deposit", None),
         (3, "NG", 2023, "deposit", Decimal("9"))],
        "id bigint, country string, year int, rate_type string, rate_pct decimal(18,14)")
    r = serving.latest_interest_rate(rates, "ng").first()
    assert (r.year, r.rate_type, r.rate_pct) == (2024, "deposit", None)


def test_each_check_catches_a_seeded_violation(spark):
    df = spark.createDataFrame(
        [(1, "USD", -5.0), (1, "JPY", 50.0), (2, None, 150.0), (3, "EUR", None)],
        "id bigint, code string, v double")
    assert checks.check_not_null(df, "code").count() == 1
    assert [tuple(r) for r in checks.check_unique(df, "id").collect()] == [(1, 2)]
    assert [tuple(r) for r in checks.check_accepted_values(df, "code", ["USD", "EUR"]).collect()] \
        == [("JPY", 1)]
    assert sorted(r.v for r in checks.check_range(df, "v", 0, 100).collect()) == [-5.0, 150.0]
    assert checks.check_range(df, "v", None, 100).count() == 1
    assert [tuple(r) for r in checks.check_unique_combination(df, ["id"]).collect()] == [(1, 2)]


def _markets(spark):
    return spark.createDataFrame([("USD",), ("NGN",)], "currency string")


def test_only_currencies_of_a_market_are_accepted(spark):
    rates = spark.createDataFrame(
        [(1, "USD", "NGN", 1.0, dt.date(2026, 1, 1)), (2, "NGN", "USD", 1.0, dt.date(2026, 1, 1)),
         (3, "XXX", "USD", 1.0, dt.date(2026, 1, 1))],
        "id long, base_currency string, target_currency string, rate double, rate_date date")
    report = quality.quality_report({"stg_exchange_rates": rates}, _markets(spark)).collect()
    assert {r["check"]: r["failures"] for r in report if r["column"] == "base_currency"} == {"accepted_values": 1}


def test_quality_report_flags_violations_in_a_model(spark):
    bad = spark.createDataFrame(
        [(1, 2020, None), (1, 2021, 2.0)],
        "id bigint, year int, inflation_rate_pct double").selectExpr(
        "id", "'NG' AS country", "year", "inflation_rate_pct", "current_timestamp() AS loaded_at")
    report = {(r.check, r.column): (r.failures, r.passed)
              for r in quality.quality_report({"stg_inflation": bad}, _markets(spark)).collect()}
    assert report == {("not_null", "id"): (0, True),
                      ("not_null", "inflation_rate_pct"): (1, False),
                      ("unique", "id"): (1, False)}


def test_quality_report_runs_every_declared_check(spark):
    report = jobs.quality_report(spark, data_dir("sf0.001")).collect()
    declared = sum(len(c) for c in quality.MODEL_CHECKS.values())
    assert len(report) == declared == 67
    by_check = {(r.model, r.check, r.column): r for r in report}
    assert by_check[("index_drawdown", "accepted_range", "drawdown_from_peak_pct")].passed
    assert by_check[("returns_comparison", "unique", "country,price_date")].passed
