"""Marts on a small worked example whose results were calculated by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from macroseries.operators import staging
from macroseries.plans import marts, serving

D = dt.date
L = dt.datetime(2026, 6, 30, 6)

OBS = [(D(2020, 11, 30), "400", "1800", "40000"), (D(2020, 12, 31), "440", "1890", "30000"),
       (D(2021, 1, 29), "418", "1701", "44000"), (D(2021, 2, 15), "500", "2000", "33000")]


@pytest.fixture(scope="module")
def frames(spark):
    fx = spark.createDataFrame(
        [(i, "USD", "NGN", Decimal(r), d, "frankfurter", L) for i, (d, r, _, _) in enumerate(OBS)]
        + [(9, "USD", "NGN", Decimal("0"), D(2021, 2, 1), "frankfurter", L)],  # dropped by cleaning
        "id bigint, base_currency string, target_currency string, rate decimal(18,6), "
        "rate_date date, source string, loaded_at timestamp_ntz")
    gold = spark.createDataFrame(
        [(i, d, Decimal(g), "stooq", L) for i, (d, _, g, _) in enumerate(OBS)],
        "id bigint, price_date date, close_usd decimal(10,2), source string, "
        "loaded_at timestamp_ntz")
    index = spark.createDataFrame(
        [(i, "NG-ASI", d, Decimal(a), "ngxpulse", L) for i, (d, _, _, a) in enumerate(OBS)],
        "id bigint, index_code string, index_date date, asi_value decimal(14,2), source string, "
        "loaded_at timestamp_ntz")
    inflation = spark.createDataFrame(
        [(1, "NG", 2019, Decimal("50"), "worldbank", L), (2, "NG", 2020, Decimal("10"), None, L),
         (3, "NG", 2021, Decimal("25"), None, L), (4, "NG", 2022, Decimal("20"), None, L),
         (5, "NG", 2023, None, None, L)],
        "id bigint, country string, year int, inflation decimal(18,14), source string, "
        "loaded_at timestamp_ntz")
    rates = spark.createDataFrame(
        [(1, "NG", 2020, "deposit", Decimal("12"), None, L),
         (2, "NG", 2021, "deposit", Decimal("5"), None, L),
         (3, "NG", 2022, "deposit", Decimal("20"), None, L),
         (4, "NG", 2022, "lending", Decimal("30"), None, L)],
        "id bigint, country string, year int, rate_type string, rate_pct decimal(18,14), "
        "source string, loaded_at timestamp_ntz")
    markets = spark.createDataFrame([("NG", "NGN", "NG-ASI", "Example")],
                                    "country string, currency string, index_code string, "
                                    "market_name string")
    return (markets, staging.clean_fx(fx), staging.clean_gold(gold), staging.clean_index(index),
            staging.clean_inflation(inflation), staging.clean_deposit_rates(rates))


def test_returns_comparison(frames):
    m, fx, gold, index, _, _ = frames
    out = marts.returns_comparison(m, fx, gold, index).orderBy("price_date").collect()
    assert len(out) == 78  # every calendar day from 30 Nov 2020 to 15 Feb 2021
    by_date = {r.price_date: r for r in out}
    expect = {D(2020, 11, 30): (1000000.0, 1000000.0, 1000000.0),
              D(2020, 12, 31): (1100000.0, 1155000.0, 750000.0),
              D(2021, 1, 29): (1045000.0, 987525.0, 1100000.0),
              D(2021, 2, 15): (1250000.0, 1388888.89, 825000.0)}
    for day, values in expect.items():
        r = by_date[day]
        assert (r.usd_position_ngn, r.gold_position_ngn, r.ngx_position_ngn) == values
    # A day between observations repeats the earlier one.
    assert by_date[D(2021, 1, 1)].usd_position_ngn == 1100000.0


def test_fx_volatility(frames):
    _, fx, _, _, _, _ = frames
    out = marts.fx_volatility(fx).orderBy("rate_date").collect()
    assert [(r.rate_date, r.rolling_30d_annualized_volatility_pct) for r in out] == [
        (D(2020, 12, 31), None), (D(2021, 1, 29), 164.56), (D(2021, 2, 15), 185.14)]


def test_gold_in_local_currency(frames):
    _, fx, gold, _, _, _ = frames
    out = marts.gold_in_local_currency(gold, fx).orderBy("price_date").collect()
    assert [r.gold_price_ngn_per_gram for r in out] == [23148.52, 26736.54, 22859.74, 32150.72]
    assert out[0].gold_price_ngn_per_oz == 720000.0


def test_index_drawdown(frames):
    _, _, _, index, _, _ = frames
    out = marts.index_drawdown(index).orderBy("index_date").collect()
    assert [r.drawdown_from_peak_pct for r in out] == [0.0, -25.0, 0.0, -25.0]


def test_annual_summary(frames):
    out = marts.annual_summary(*frames).orderBy("year").collect()
    assert [(r.year, r.naira_depreciation_yoy_pct, r.gold_return_yoy_pct, r.asi_return_yoy_pct)
            for r in out] == [(2020, None, None, None), (2021, 13.64, 5.82, 10.0)]
    assert float(out[1].inflation_rate_pct) == 25 and float(out[1].deposit_rate_pct) == 5


def test_asset_correlation(frames):
    m, fx, gold, index, _, _ = frames
    r = marts.asset_correlation(m, fx, gold, index).first()
    assert (r.usd_gold_correlation, r.usd_asi_correlation, r.gold_asi_correlation,
            r.months_used) == (0.997, -0.922, -0.89, 3)


def test_asset_correlation_without_data_gives_nulls_and_zero(spark, frames):
    m, fx, gold, index, _, _ = frames
    other = spark.createDataFrame([("ZZ", "ZZZ", "ZZ-ASI", "None")],
                                  "country string, currency string, index_code string, "
                                  "market_name string")
    r = marts.asset_correlation(other, fx, gold, index).first()
    assert (r.country, r.usd_gold_correlation, r.months_used) == ("ZZ", None, 0)


def test_purchasing_power_and_real_savings(frames):
    _, _, _, _, inflation, deposits = frames
    pp = marts.purchasing_power(inflation).orderBy("year").collect()
    assert [(r.year, round(r.cumulative_inflation_factor, 12), r.real_value_of_1m_naira)
            for r in pp] == [(2020, 1.0, 1000000.0), (2021, 1.1, 909090.91),
                             (2022, 1.375, 727272.73)]
    rs = marts.real_savings_return(inflation, deposits).orderBy("year").collect()
    assert [(r.approx_real_return_pct, r.fisher_real_return_pct, r.real_return_flag)
            for r in rs] == [(2.0, 1.82, "positive_real_return"),
                             (-20.0, -16.0, "negative_real_return"),
                             (0.0, 0.0, "negative_real_return")]


def test_filters_on_a_mart_do_not_move_the_anchor(frames):
    m, fx, gold, index, inflation, _ = frames
    page = serving.query_returns(marts.returns_comparison(m, fx, gold, index), "ng",
                                 D(2021, 2, 15), D(2021, 2, 15)).collect()
    assert page[0].usd_position_ngn == 1250000.0
    pp = serving.query_purchasing_power(marts.purchasing_power(inflation), "NG", 2022).collect()
    assert pp[0].real_value_of_1m_naira == 727272.73


def test_fx_history_lag_counts_rows(spark):
    rows = [(i, "USD", "NGN", Decimal(100 + m), D(2020 + (m - 1) // 12, (m - 1) % 12 + 1, 3),
             None, L) for i, m in enumerate(range(1, 16)) if m != 5]   # May 2020 is missing
    fx = spark.createDataFrame(rows, "id bigint, base_currency string, target_currency string, "
                                     "rate decimal(18,6), rate_date date, source string, "
                                     "loaded_at timestamp_ntz")
    out = marts.fx_history(fx).orderBy("month").collect()
    assert all(r.yoy_change_pct is None for r in out[:12])
    # The 13th month row (Feb 2021, value 114) compares with the first row (Jan 2020, 101).
    assert out[12].month == D(2021, 2, 1)
    assert out[12].yoy_change_pct == round((114 - 101) / 101 * 100, 2)
