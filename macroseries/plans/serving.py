"""Parameterised read queries over raw tables and finished marts.

Arguments are validated on the driver before any data is read; every query
returns a lazy DataFrame that the caller executes. Queries over marts
filter the finished mart, so a date or year filter never restarts a window
or moves an anchor. "First page" queries are top-k sorts with a limit of
1 to 5000 rows (default 1000).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroseries.operators.ordering import check_limit, check_order, filter_range, top_one

BASE_CURRENCIES = ("USD", "GBP", "EUR")
DEFAULT_LIMIT = 1000


def check_base(base: str | None, required: bool = False) -> str | None:
    """Upper-case a base currency and require it to be USD, GBP or EUR."""
    if base is None:
        if required:
            raise ValueError("a base currency is required")
        return None
    code = str(base).upper()
    if code not in BASE_CURRENCIES:
        raise ValueError(f"base currency must be one of {', '.join(BASE_CURRENCIES)}, got {base!r}")
    return code


def _page(df: DataFrame, order: list[str], limit: int) -> DataFrame:
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(limit)


# ----------------------------------------------------------------- raw tables

def latest_rates(fx: DataFrame, base: str | None = None) -> DataFrame:
    """Newest raw rate of every currency pair, optionally of one base."""
    code = check_base(base)
    rows = fx if code is None else fx.filter(F.col("base_currency") == code)
    best = (rows.groupBy("base_currency", "target_currency")
            .agg(F.max_by(F.struct("rate", "rate_date"), "rate_date").alias("_r")))
    return best.select("base_currency", "target_currency", "_r.rate", "_r.rate_date")


def rate_history(fx: DataFrame, base: str, start: dt.date, end: dt.date,
                 limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Raw rates of one base over ``[start, end]``, first page by date then target."""
    code = check_base(base, required=True)
    check_limit(limit)
    check_order(start, end)
    rows = filter_range(fx, "rate_date", start, end, base_currency=code)
    return _page(rows.select("base_currency", "target_currency", "rate", "rate_date"),
                 ["rate_date", "target_currency"], limit)


def latest_gold(gold: DataFrame) -> DataFrame:
    """The newest raw gold price."""
    return top_one(gold, "price_date").select("price_date", "close_usd")


def gold_history(gold: DataFrame, start: dt.date, end: dt.date,
                 limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Raw gold prices over ``[start, end]``, first page by date."""
    check_limit(limit)
    check_order(start, end)
    return _page(filter_range(gold, "price_date", start, end).select("price_date", "close_usd"),
                 ["price_date"], limit)


def latest_inflation(inflation: DataFrame, country: str = "NG") -> DataFrame:
    """The newest raw inflation figure of a country (null values pass through)."""
    rows = inflation.filter(F.col("country") == country.upper())
    return top_one(rows, "year").select("country", "year",
                                        F.col("inflation").alias("inflation_rate_pct"))


def inflation_series(inflation: DataFrame, country: str = "NG", start_year: int | None = None,
                     end_year: int | None = None) -> DataFrame:
    """Raw inflation figures of a country over an optional year range, by year."""
    check_order(start_year, end_year, "start_year")
    rows = filter_range(inflation, "year", start_year, end_year, country=country.upper())
    return rows.select("country", "year", F.col("inflation").alias("inflation_rate_pct")) \
        .orderBy("year")


def latest_interest_rate(rates: DataFrame, country: str = "NG") -> DataFrame:
    """The newest raw interest rate of a country; ties in a year go to the first type."""
    rows = rates.filter(F.col("country") == country.upper())
    return (rows.orderBy(F.col("year").desc(), F.col("rate_type").asc()).limit(1)
            .select("country", "year", "rate_type", "rate_pct"))


def interest_rate_series(rates: DataFrame, country: str = "NG", start_year: int | None = None,
                         end_year: int | None = None) -> DataFrame:
    """Raw interest rates of a country, all types, by year then type."""
    check_order(start_year, end_year, "start_year")
    rows = filter_range(rates, "year", start_year, end_year, country=country.upper())
    return rows.select("country", "year", "rate_type", "rate_pct").orderBy("year", "rate_type")


def latest_index(index: DataFrame, index_code: str = "NG-ASI") -> DataFrame:
    """The newest raw level of one share index."""
    rows = index.filter(F.col("index_code") == index_code)
    return top_one(rows, "index_date").select("index_date", "asi_value")


def index_history(index: DataFrame, index_code: str, start: dt.date, end: dt.date,
                  limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Raw levels of one index over ``[start, end]``, first page by date."""
    check_limit(limit)
    check_order(start, end)
    rows = filter_range(index, "index_date", start, end, index_code=index_code)
    return _page(rows.select("index_date", "asi_value"), ["index_date"], limit)


# ---------------------------------------------------------------------- marts

def query_purchasing_power(mart: DataFrame, country: str = "NG", start_year: int | None = None,
                           end_year: int | None = None) -> DataFrame:
    """Purchasing-power rows of one country over an optional year range."""
    check_order(start_year, end_year, "start_year")
    rows = filter_range(mart, "year", start_year, end_year, country=country.upper())
    return rows.select("year", "inflation_rate_pct", "cumulative_inflation_factor",
                       "real_value_of_1m_naira").orderBy("year")


def query_real_savings(mart: DataFrame, country: str = "NG") -> DataFrame:
    """Real savings of one country by year, the Fisher figure as the real return."""
    rows = mart.filter(F.col("country") == country.upper())
    return rows.select("year", "inflation_rate_pct", "deposit_rate_pct",
                       F.col("fisher_real_return_pct").alias("real_return_pct"),
                       "real_return_flag").orderBy("year")


def query_returns(mart: DataFrame, country: str = "NG", start: dt.date | None = None,
                  end: dt.date | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Daily asset comparison of one country, first page by date."""
    check_limit(limit)
    check_order(start, end)
    rows = filter_range(mart, "price_date", start, end, country=country.upper())
    return _page(rows.select("price_date", "usd_ngn_rate", "gold_close_usd", "asi_value",
                             "usd_position_ngn", "gold_position_ngn", "ngx_position_ngn"),
                 ["price_date"], limit)


def query_volatility(mart: DataFrame, base: str | None = None, start: dt.date | None = None,
                     end: dt.date | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Rolling volatility rows, one or all bases, first page across bases."""
    code = check_base(base)
    check_limit(limit)
    check_order(start, end)
    rows = filter_range(mart, "rate_date", start, end, base_currency=code)
    return _page(rows.select("base_currency", "target_currency", "rate_date", "rate",
                             "rolling_30d_annualized_volatility_pct"),
                 ["base_currency", "rate_date", "target_currency"], limit)


def query_gold_local(mart: DataFrame, currency: str = "NGN", start: dt.date | None = None,
                     end: dt.date | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Gold in one local currency, first page by date."""
    check_limit(limit)
    check_order(start, end)
    rows = filter_range(mart, "price_date", start, end, target_currency=currency.upper())
    return _page(rows.select("price_date", "gold_close_usd", "usd_ngn_rate",
                             "gold_price_ngn_per_oz", "gold_price_ngn_per_gram"),
                 ["price_date"], limit)


def query_drawdown(mart: DataFrame, index_code: str = "NG-ASI", start: dt.date | None = None,
                   end: dt.date | None = None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Drawdown rows of one index, first page by date."""
    check_limit(limit)
    check_order(start, end)
    rows = filter_range(mart, "index_date", start, end, index_code=index_code)
    return _page(rows.select("index_date", "asi_value", "running_peak_to_date",
                             "drawdown_from_peak_pct"), ["index_date"], limit)


def query_annual_summary(mart: DataFrame, country: str = "NG", start_year: int | None = None,
                         end_year: int | None = None) -> DataFrame:
    """Annual summary rows of one country over an optional year range."""
    check_order(start_year, end_year, "start_year")
    rows = filter_range(mart, "year", start_year, end_year, country=country.upper())
    return rows.drop("country").orderBy("year")


def query_correlation(mart: DataFrame, country: str = "NG") -> DataFrame:
    """The asset correlation row of one country."""
    return mart.filter(F.col("country") == country.upper()).drop("country")
