"""The nine analytical marts.

Each mart is a function of cleaned frames (see ``operators.staging``) and
returns a lazy DataFrame; nothing here reads or writes files. Marts never
read each other. Series are keyed (currency pair, index, country), so one
call computes every series and each window runs per key.

Numbers are kept in decimal where the arithmetic stays exact (levels,
products, single ratios) and rounded once, half away from zero, at the
end; logarithms, standard deviations and correlations are doubles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macroseries.functions.numeric import pct_change, round_to
from macroseries.operators import staging, windows
from macroseries.operators.aggregates import correlation
from macroseries.operators.calendar import (date_bounds, daily_spine, fill_forward,
                                            month_end_spine)

PAIR = ("base_currency", "target_currency")
TROY_OUNCE_GRAMS = "31.1035"  # grams in one troy ounce


def _principal(value: int) -> Column:
    return F.lit(value).cast(T.DecimalType(len(str(int(value))), 0))


# --------------------------------------------------------------------- M1

def purchasing_power(inflation: DataFrame, principal: int = 1_000_000,
                     start_year: int = 2020, keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """Real value of cash at the start of each year after earlier inflation.

    Per country, years from ``start_year`` on are compounded in year
    order; the factor covers strictly earlier kept years (1 for the first),
    and the real value is ``principal / factor``.
    """
    kept = inflation.filter(F.col("year") >= start_year)
    compounded = windows.compound_factor(kept, "year", "inflation_rate_pct", keys,
                                         name="cumulative_inflation_factor")
    return compounded.select(
        *keys, "year", "inflation_rate_pct", "cumulative_inflation_factor",
        round_to(F.lit(float(principal)) / F.col("cumulative_inflation_factor"), 2)
        .alias("real_value_of_1m_naira"))


# --------------------------------------------------------------------- M2

def fx_history(fx: DataFrame, keys: tuple[str, ...] = PAIR) -> DataFrame:
    """Monthly mean rate per pair and its change against 12 month-rows earlier.

    The change uses unrounded means; the lag counts rows that exist, so a
    missing month shifts the comparison.
    """
    monthly = (fx.groupBy(*keys, F.trunc("rate_date", "month").alias("month"))
               .agg(F.avg("rate").alias("_shown"), (F.sum("rate").cast("double") / F.count("rate")).alias("_mean")))
    prev = F.lag("_mean", 12).over(Window.partitionBy(*keys).orderBy("month"))
    return monthly.select(
        *keys, "month",
        round_to(F.col("_shown"), 2).alias("avg_monthly_rate"),
        round_to(pct_change(F.col("_mean"), prev), 2).alias("yoy_change_pct"))


# --------------------------------------------------------------------- M3

def join_annual(inflation: DataFrame, deposits: DataFrame,
                keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """Inner join of clean inflation and clean deposit rates on keys and year."""
    return (inflation.select(*keys, "year", "inflation_rate_pct")
            .join(deposits.select(*keys, "year", "deposit_rate_pct"), [*keys, "year"]))


def real_savings_return(inflation: DataFrame, deposits: DataFrame,
                        keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """Deposit rate net of inflation, simple and by the Fisher formula, with a flag.

    The flag is positive only when the deposit rate strictly exceeds
    inflation; a tie is negative.
    """
    d, i = F.col("deposit_rate_pct"), F.col("inflation_rate_pct")
    fisher = ((1 + d.cast("double") / 100) / (1 + i.cast("double") / 100) - 1) * 100
    return join_annual(inflation, deposits, keys).select(
        *keys, "year", "inflation_rate_pct", "deposit_rate_pct",
        round_to(d - i, 2).alias("approx_real_return_pct"),
        round_to(fisher, 2).alias("fisher_real_return_pct"),
        F.when(d > i, "positive_real_return").otherwise("negative_real_return")
        .alias("real_return_flag"))


# ------------------------------------------------------- country alignment

def usd_rates(fx: DataFrame) -> DataFrame:
    """Clean rates quoted per US dollar: ``(target_currency, rate_date, rate)``."""
    return fx.filter(F.col("base_currency") == "USD").select("target_currency", "rate_date", "rate")


def align_series(markets: DataFrame, fx: DataFrame, gold: DataFrame, index: DataFrame,
                 include_usd: bool = False) -> DataFrame:
    """Each market's dollar rate, gold and index carried onto a daily calendar.

    The calendar runs from the earliest to the latest date over the
    market's three series (FX rows of its currency under any base). Each
    series is joined on its own dates and carried forward in one window per
    country; days before any series starts are dropped. Every observation
    lies inside the calendar, so joining on the exact date and filling
    forward equals an as-of lookup.
    """
    m = markets if include_usd else markets.filter(F.col("currency") != "USD")
    bounds = date_bounds(m, fx, gold, index)
    spine = daily_spine(bounds, "cal_date")
    usd = usd_rates(fx).withColumnRenamed("target_currency", "currency")
    joined = (spine
              .join(usd.select("currency", F.col("rate_date").alias("cal_date"),
                               F.col("rate").alias("usd_rate")),
                    ["currency", "cal_date"], "left")
              .join(gold.select(F.col("price_date").alias("cal_date"), "gold_close_usd"),
                    "cal_date", "left")
              .join(index.select("index_code", F.col("index_date").alias("cal_date"),
                                 "asi_value"),
                    ["index_code", "cal_date"], "left"))
    filled = fill_forward(joined, ["country"], "cal_date",
                          ["usd_rate", "gold_close_usd", "asi_value"])
    return (filled
            .filter(F.col("usd_rate").isNotNull() & F.col("gold_close_usd").isNotNull()
                    & F.col("asi_value").isNotNull())
            .select("country", "cal_date", "usd_rate", "gold_close_usd", "asi_value"))


# --------------------------------------------------------------------- M4

def returns_comparison(markets: DataFrame, fx: DataFrame, gold: DataFrame, index: DataFrame,
                       principal: int = 1_000_000) -> DataFrame:
    """Daily value of ``principal`` local units held in dollars, gold or the index.

    Starts on each country's first day on which all three series are
    known; the positions are relative to that day's values.
    """
    aligned = align_series(markets, fx, gold, index)
    fx0 = windows.first_value("usd_rate", ["country"], "cal_date")
    g0 = windows.first_value("gold_close_usd", ["country"], "cal_date")
    a0 = windows.first_value("asi_value", ["country"], "cal_date")
    p = _principal(principal)
    fx_ratio = (F.col("usd_rate") / fx0).cast(T.DecimalType(30, 20))
    gold_ratio = (F.col("gold_close_usd") / g0).cast(T.DecimalType(30, 20))
    both = (fx_ratio * gold_ratio).cast(T.DecimalType(38, 17))
    return aligned.select(
        "country", F.col("cal_date").alias("price_date"),
        F.col("usd_rate").alias("usd_ngn_rate"), "gold_close_usd", "asi_value",
        round_to(fx_ratio * p, 2).alias("usd_position_ngn"),
        round_to(both * p, 2).alias("gold_position_ngn"),
        round_to((F.col("asi_value") / a0).cast(T.DecimalType(30, 20)) * p, 2)
        .alias("ngx_position_ngn"))


# --------------------------------------------------------------------- M5

def fx_volatility(fx: DataFrame, window: int = 30, periods_per_year: int = 252,
                  keys: tuple[str, ...] = PAIR) -> DataFrame:
    """Rolling annualised volatility of daily log returns for every pair."""
    vol = windows.rolling_volatility(
        fx.select(*keys, "rate_date", "rate"), "rate_date", "rate", window, periods_per_year,
        keys, name="rolling_30d_annualized_volatility_pct")
    return vol.select(*keys, "rate_date", "rate", "rolling_30d_annualized_volatility_pct")


# --------------------------------------------------------------------- M6

def gold_in_local_currency(gold: DataFrame, fx: DataFrame) -> DataFrame:
    """Gold per troy ounce and per gram in every currency quoted per dollar.

    For each currency, a daily calendar from its first dollar rate to the
    last gold date carries the latest rate forward; gold rows then join it
    on the date. Gold dates before a currency's first rate are dropped.
    """
    usd = usd_rates(fx)
    last_gold = gold.agg(F.max("price_date")).scalar()
    starts = usd.groupBy("target_currency").agg(F.min("rate_date").alias("min_date"))
    calendar = daily_spine(starts.withColumn("max_date", last_gold), "price_date")
    rates = (calendar
             .join(usd.select("target_currency", F.col("rate_date").alias("price_date"),
                              F.col("rate").alias("usd_ngn_rate")),
                   ["target_currency", "price_date"], "left"))
    filled = fill_forward(rates, ["target_currency"], "price_date", ["usd_ngn_rate"])
    per_oz = F.col("gold_close_usd") * F.col("usd_ngn_rate")
    return (gold.select("price_date", "gold_close_usd")
            .join(filled, "price_date")
            .select("target_currency", "price_date", "gold_close_usd", "usd_ngn_rate",
                    round_to(per_oz, 2).alias("gold_price_ngn_per_oz"),
                    round_to(per_oz / F.lit(TROY_OUNCE_GRAMS).cast(T.DecimalType(6, 4)), 2)
                    .alias("gold_price_ngn_per_gram")))


# --------------------------------------------------------------------- M7

def index_drawdown(index: DataFrame, keys: tuple[str, ...] = ("index_code",)) -> DataFrame:
    """Running peak and percentage drawdown for every trading day of every index."""
    dd = windows.drawdown(index.select(*keys, "index_date", "asi_value"), "index_date",
                          "asi_value", keys, peak_name="running_peak_to_date",
                          name="drawdown_from_peak_pct")
    return dd.select(*keys, "index_date", "asi_value", "running_peak_to_date",
                     "drawdown_from_peak_pct")


# --------------------------------------------------------------------- M8

def _year_end(df: DataFrame, keys: list[str], date: str, value: str, name: str) -> DataFrame:
    return (df.groupBy(*keys, F.year(date).alias("year"))
            .agg(F.max_by(value, date).alias(name)))


def enrich_years(markets: DataFrame, fx: DataFrame, gold: DataFrame, index: DataFrame,
                 inflation: DataFrame, deposits: DataFrame) -> DataFrame:
    """Each market's index years with that year's rates and year-end levels.

    Index years decide the rows; inflation and deposit rates are the
    country's for the year, and the dollar rate and gold are their last
    observations inside the year. A missing side gives null and nothing is
    carried across years.
    """
    years = (_year_end(index, ["index_code"], "index_date", "asi_value", "year_end_asi")
             .join(markets.select("country", "currency", "index_code"), "index_code"))
    usd = _year_end(usd_rates(fx).withColumnRenamed("target_currency", "currency"),
                    ["currency"], "rate_date", "rate", "year_end_usd_ngn")
    gold_ye = _year_end(gold, [], "price_date", "gold_close_usd", "year_end_gold_usd")
    return (years
            .join(inflation.select("country", "year", "inflation_rate_pct"),
                  ["country", "year"], "left")
            .join(deposits.select("country", "year", "deposit_rate_pct"),
                  ["country", "year"], "left")
            .join(usd, ["currency", "year"], "left")
            .join(gold_ye, "year", "left")
            .select("country", "year", "year_end_asi", "inflation_rate_pct",
                    "deposit_rate_pct", "year_end_usd_ngn", "year_end_gold_usd"))


def annual_summary(markets: DataFrame, fx: DataFrame, gold: DataFrame, index: DataFrame,
                   inflation: DataFrame, deposits: DataFrame) -> DataFrame:
    """Year-end levels, their yearly changes and the year's annual rates.

    Changes compare with the country's previous output row, so a null
    level nulls the change into and out of that year.
    """
    years = enrich_years(markets, fx, gold, index, inflation, deposits)
    w = Window.partitionBy("country").orderBy("year")

    def change(column: str) -> Column:
        return round_to(pct_change(F.col(column), F.lag(column, 1).over(w)), 2)

    return years.select(
        "country", F.col("year").cast("int").alias("year"),
        "inflation_rate_pct", "deposit_rate_pct",
        "year_end_usd_ngn", change("year_end_usd_ngn").alias("naira_depreciation_yoy_pct"),
        "year_end_gold_usd", change("year_end_gold_usd").alias("gold_return_yoy_pct"),
        "year_end_asi", change("year_end_asi").alias("asi_return_yoy_pct"))


# --------------------------------------------------------------------- M9

def _month_last(df: DataFrame, keys: list[str], date: str, value: str, name: str) -> DataFrame:
    return (df.groupBy(*keys, F.last_day(date).alias("month_end"))
            .agg(F.max_by(value, date).alias(name)))


def month_end_returns(markets: DataFrame, fx: DataFrame, gold: DataFrame,
                      index: DataFrame) -> DataFrame:
    """Simple month-end returns of each market's dollar rate, gold and index.

    Month ends run from the month of the market's earliest date to the
    month of its latest; each takes the latest value on or before it, so
    empty months repeat the previous value (a zero return). Month ends
    where any series is still unknown are dropped, and each return is
    against the previous kept month end. Gold is in dollars.
    """
    bounds = date_bounds(markets, fx, gold, index)
    spine = month_end_spine(bounds, "month_end")
    usd = _month_last(usd_rates(fx).withColumnRenamed("target_currency", "currency"),
                      ["currency"], "rate_date", "rate", "usd")
    gold_m = _month_last(gold, [], "price_date", "gold_close_usd", "gold")
    index_m = _month_last(index, ["index_code"], "index_date", "asi_value", "asi")
    joined = (spine.join(usd, ["currency", "month_end"], "left")
              .join(gold_m, "month_end", "left")
              .join(index_m, ["index_code", "month_end"], "left"))
    filled = fill_forward(joined, ["country"], "month_end", ["usd", "gold", "asi"])
    kept = filled.filter(F.col("usd").isNotNull() & F.col("gold").isNotNull()
                         & F.col("asi").isNotNull())
    w = Window.partitionBy("country").orderBy("month_end")

    def ret(column: str) -> Column:
        return (F.try_divide(F.col(column), F.lag(column, 1).over(w)) - 1).cast("double")

    returns = kept.select("country", "month_end", ret("usd").alias("usd"),
                          ret("gold").alias("gold"), ret("asi").alias("asi"))
    return returns.filter(F.col("usd").isNotNull())


def pairwise_correlation(markets: DataFrame, fx: DataFrame, gold: DataFrame,
                         index: DataFrame) -> DataFrame:
    """Unrounded correlation of each pair of month-end return series per country."""
    returns = month_end_returns(markets, fx, gold, index)
    stats = returns.groupBy("country").agg(
        correlation("usd", "gold").alias("usd_gold"),
        correlation("usd", "asi").alias("usd_asi"),
        correlation("gold", "asi").alias("gold_asi"),
        F.count(F.lit(1)).alias("n_rows"))
    return (markets.select("country").join(stats, "country", "left")
            .select("country", "usd_gold", "usd_asi", "gold_asi",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def asset_correlation(markets: DataFrame, fx: DataFrame, gold: DataFrame,
                      index: DataFrame) -> DataFrame:
    """Correlations of month-end returns, rounded to 3 places, and months used."""
    pc = pairwise_correlation(markets, fx, gold, index)
    return pc.select("country",
                     round_to(F.col("usd_gold"), 3).alias("usd_gold_correlation"),
                     round_to(F.col("usd_asi"), 3).alias("usd_asi_correlation"),
                     round_to(F.col("gold_asi"), 3).alias("gold_asi_correlation"),
                     F.col("n_rows").alias("months_used"))


# Key of each mart, series before date. Published marts are sorted by it.
MART_KEYS: dict[str, tuple[str, ...]] = {
    "purchasing_power": ("country", "year"),
    "fx_history": (*PAIR, "month"),
    "real_savings_return": ("country", "year"),
    "returns_comparison": ("country", "price_date"),
    "fx_volatility": (*PAIR, "rate_date"),
    "gold_in_local_currency": ("target_currency", "price_date"),
    "index_drawdown": ("index_code", "index_date"),
    "annual_summary": ("country", "year"),
    "asset_correlation": ("country",),
}

# Each mart as a function of markets, fx, gold, index, inflation and deposits.
MARTS: dict[str, Callable[..., DataFrame]] = {
    "purchasing_power": lambda m, fx, g, ix, inf, dep: purchasing_power(inf),
    "fx_history": lambda m, fx, g, ix, inf, dep: fx_history(fx),
    "real_savings_return": lambda m, fx, g, ix, inf, dep: real_savings_return(inf, dep),
    "returns_comparison": lambda m, fx, g, ix, inf, dep: returns_comparison(m, fx, g, ix),
    "fx_volatility": lambda m, fx, g, ix, inf, dep: fx_volatility(fx),
    "gold_in_local_currency": lambda m, fx, g, ix, inf, dep: gold_in_local_currency(g, fx),
    "index_drawdown": lambda m, fx, g, ix, inf, dep: index_drawdown(ix),
    "annual_summary": annual_summary,
    "asset_correlation": lambda m, fx, g, ix, inf, dep: asset_correlation(m, fx, g, ix),
}


def build_mart(name: str, raw: dict[str, DataFrame]) -> DataFrame:
    """One mart from the five raw tables and ``markets``."""
    return MARTS[name](
        raw["markets"], staging.clean_fx(raw["exchange_rates"]), staging.clean_gold(raw["gold_prices"]),
        staging.clean_index(raw["share_index"]), staging.clean_inflation(raw["inflation"]),
        staging.clean_deposit_rates(raw["interest_rates"]))


def build_marts(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All nine marts, by name."""
    return {name: build_mart(name, raw) for name in MARTS}
