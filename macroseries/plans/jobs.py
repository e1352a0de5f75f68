"""Runnable jobs over a folder of tables.

Every function here takes ``(spark, source_dir, ...)``: ``source_dir``
holds the warehouse and landed tables as ``<name>.parquet``. Jobs that
change a table or build a mart write the result as a new version in a
``TableStore`` and return the written table; read-only queries return a
lazy DataFrame. The given tables are never overwritten. Pass a ``store`` to
work on tables that last from run to run. Without one, a load starts from the
given tables in a fresh store, and marts are published in the lasting store of
the source folder, both under the session's shared folder.

Defaults of run dates, load times and query arguments are arguments like
any other; a scheduler passes its own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.operators import aggregates as agg_ops
from macroseries.operators import calendar as cal_ops
from macroseries.operators import checks as check_ops
from macroseries.operators import ordering as order_ops
from macroseries.operators import staging
from macroseries.operators import windows as win_ops
from macroseries.plans import insights, loads, marts, quality, serving
from macroseries.schemas import RAW_TABLES
from macroseries.session import materialise, shared_dir
from macroseries.sources import replies
from macroseries.sources.tables import read_table, table_path
from macroseries.store import TableStore
from macroseries.streaming import upserts as stream_ops

PAIR = ["base_currency", "target_currency"]
RAW = ("exchange_rates", "gold_prices", "share_index", "inflation", "interest_rates")


def _read(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in (*RAW, "markets")}


def _store(spark: SparkSession, source_dir: str, label: str, names=RAW) -> TableStore:
    return TableStore.fresh(spark, label, {n: table_path(source_dir, n) for n in names})


def _clean(spark: SparkSession, source_dir: str):
    raw = _raw(spark, source_dir)
    return (raw["markets"], staging.clean_fx(raw["exchange_rates"]),
            staging.clean_gold(raw["gold_prices"]), staging.clean_index(raw["share_index"]),
            staging.clean_inflation(raw["inflation"]),
            staging.clean_deposit_rates(raw["interest_rates"]))


# ------------------------------------------------------------------- checks

def check_not_null(spark, source_dir, table="interest_rates", column="rate_pct"):
    """Rows of a table whose column is null."""
    return check_ops.check_not_null(read_table(spark, source_dir, table), column)


def check_unique(spark, source_dir, table="fx_responses", column="response_id"):
    """Non-null values of a column that occur more than once."""
    return check_ops.check_unique(read_table(spark, source_dir, table), column)


def check_accepted_values(spark, source_dir, table="gold_prices", column="source",
                          values=("stooq", "goldapi")):
    """Values of a column outside an accepted set."""
    return check_ops.check_accepted_values(read_table(spark, source_dir, table), column, values)


def check_range(spark, source_dir, table="interest_rates", column="rate_pct", lo=0, hi=100):
    """Rows whose value lies outside inclusive bounds."""
    return check_ops.check_range(read_table(spark, source_dir, table), column, lo, hi)


def check_unique_combination(spark, source_dir, table="fx_responses",
                             columns=("base", "quote", "req_date")):
    """Combinations of columns that occur more than once."""
    return check_ops.check_unique_combination(read_table(spark, source_dir, table), columns)


def quality_report(spark, source_dir):
    """Every declared check over the staging views and the nine marts."""
    raw = _raw(spark, source_dir)
    return quality.quality_report(quality.all_models(raw), raw["markets"])


def row_counts(spark, source_dir):
    """Row count of each of the five raw tables."""
    order = ("exchange_rates", "inflation", "interest_rates", "share_index", "gold_prices")
    return agg_ops.row_counts({n: read_table(spark, source_dir, n) for n in order})


# ------------------------------------------------------------------ parsers

def fx_daily_from_json(spark, source_dir):
    """Single-day FX replies parsed into one rate row per reply."""
    return replies.fx_daily_from_json(read_table(spark, source_dir, "fx_responses"))


def fx_series_from_json(spark, source_dir):
    """FX range replies parsed into one row per element."""
    return replies.fx_series_from_json(read_table(spark, source_dir, "fx_responses"))


def gold_from_csv(spark, source_dir):
    """The landed gold CSV parsed into dated closes."""
    return replies.gold_from_csv(read_table(spark, source_dir, "gold_csv_lines"))


def gold_from_json(spark, source_dir):
    """Gold replies parsed into one close per usable reply."""
    return replies.gold_from_json(read_table(spark, source_dir, "gold_responses"))


def inflation_from_json(spark, source_dir):
    """Inflation indicator pages parsed into one value per country and year per reply."""
    return replies.inflation_from_json(read_table(spark, source_dir, "indicator_responses"))


def deposit_rates_from_json(spark, source_dir):
    """Deposit-rate pages parsed into one rate per country and year per reply."""
    return replies.deposit_rates_from_json(read_table(spark, source_dir, "indicator_responses"))


def index_from_json(spark, source_dir):
    """Index replies parsed into one level per history element."""
    return replies.index_from_json(read_table(spark, source_dir, "index_responses"))


def conform_fx(spark, source_dir, loaded_at: dt.datetime = loads.LOAD_TIME):
    """Parsed FX rows validated and cast to the exchange_rates types."""
    return loads.conform_fx(read_table(spark, source_dir, "fx_responses"), loaded_at)


# ------------------------------------------------------------------ upserts

def _publish(spark, source_dir, table: str, label: str, build, store: TableStore | None) -> DataFrame:
    """Write the next version of a table, in ``store`` or in one that starts from the source folder."""
    store = store or _store(spark, source_dir, label, (table,))
    return store.publish(table, build(store.read(table)))


def upsert_fx(spark, source_dir, loaded_at: dt.datetime = loads.LOAD_TIME,
              store: TableStore | None = None):
    """Every parsed FX reply merged into exchange_rates, written as a new version."""
    responses = read_table(spark, source_dir, "fx_responses")
    return _publish(spark, source_dir, "exchange_rates", "upsert_fx",
                    lambda t: loads.upsert_fx(t, responses, loaded_at), store)


def upsert_inflation(spark, source_dir, loaded_at: dt.datetime = loads.LOAD_TIME,
                     store: TableStore | None = None):
    """Every parsed inflation record merged into inflation."""
    responses = read_table(spark, source_dir, "indicator_responses")
    return _publish(spark, source_dir, "inflation", "upsert_inflation",
                    lambda t: loads.upsert_inflation(t, responses, loaded_at), store)


def upsert_interest_rates(spark, source_dir, loaded_at: dt.datetime = loads.LOAD_TIME,
                          store: TableStore | None = None):
    """Every parsed deposit-rate record merged into interest_rates."""
    responses = read_table(spark, source_dir, "indicator_responses")
    return _publish(spark, source_dir, "interest_rates", "upsert_interest_rates",
                    lambda t: loads.upsert_interest_rates(t, responses, loaded_at), store)


def upsert_index(spark, source_dir, loaded_at: dt.datetime = loads.LOAD_TIME,
                 store: TableStore | None = None):
    """Every parsed index reply merged into share_index."""
    responses = read_table(spark, source_dir, "index_responses")
    return _publish(spark, source_dir, "share_index", "upsert_index",
                    lambda t: loads.upsert_index(t, responses, loaded_at), store)


def upsert_gold(spark, source_dir, loaded_at: dt.datetime = loads.LOAD_TIME,
                store: TableStore | None = None):
    """The gold CSV and gold replies merged into gold_prices."""
    lines, responses = _read(spark, source_dir, "gold_csv_lines", "gold_responses")
    return _publish(spark, source_dir, "gold_prices", "upsert_gold",
                    lambda t: loads.upsert_gold(t, lines, responses, loaded_at), store)


# -------------------------------------------------------------------- loads

def load_daily_fx(spark, source_dir, run_date: dt.date = loads.RUN_DATE, days_back: int = 1,
                  loaded_at: dt.datetime = loads.LOAD_TIME,
                  store: TableStore | None = None):
    """The day-before FX replies upserted into exchange_rates."""
    responses = read_table(spark, source_dir, "fx_responses")
    return _publish(spark, source_dir, "exchange_rates", "load_daily_fx",
                    lambda t: loads.load_daily_fx(t, responses, run_date, days_back, loaded_at), store)


def backfill_fx(spark, source_dir, start: dt.date = loads.HISTORY_START,
                end: dt.date = loads.RUN_DATE - dt.timedelta(days=1),
                loaded_at: dt.datetime = loads.LOAD_TIME,
                store: TableStore | None = None):
    """Range replies between two dates upserted into exchange_rates."""
    responses = read_table(spark, source_dir, "fx_responses")
    return _publish(spark, source_dir, "exchange_rates", "backfill_fx",
                    lambda t: loads.backfill_fx(t, responses, start, end, loaded_at), store)


def load_gold_csv(spark, source_dir, loaded_at: dt.datetime = loads.LOAD_TIME,
                  store: TableStore | None = None):
    """The landed gold CSV upserted into gold_prices."""
    lines = read_table(spark, source_dir, "gold_csv_lines")
    return _publish(spark, source_dir, "gold_prices", "load_gold_csv",
                    lambda t: loads.load_gold_csv(t, lines, loaded_at), store)


def load_daily_gold(spark, source_dir, run_date: dt.date = loads.RUN_DATE, days_back: int = 1,
                    loaded_at: dt.datetime = loads.LOAD_TIME,
                    store: TableStore | None = None):
    """The day-before gold reply upserted into gold_prices."""
    responses = read_table(spark, source_dir, "gold_responses")
    return _publish(spark, source_dir, "gold_prices", "load_daily_gold",
                    lambda t: loads.load_daily_gold(t, responses, run_date, days_back,
                                                    loaded_at), store)


def load_inflation(spark, source_dir, run_date: dt.date = loads.RUN_DATE,
                   loaded_at: dt.datetime = loads.LOAD_TIME,
                   store: TableStore | None = None):
    """Every inflation page from 2020 to the run year upserted into inflation."""
    responses = read_table(spark, source_dir, "indicator_responses")
    return _publish(spark, source_dir, "inflation", "load_inflation",
                    lambda t: loads.load_inflation(t, responses, run_date, loaded_at), store)


def load_deposit_rates(spark, source_dir, run_date: dt.date = loads.RUN_DATE,
                       loaded_at: dt.datetime = loads.LOAD_TIME,
                       store: TableStore | None = None):
    """Every deposit-rate page from 2020 to the run year upserted into interest_rates."""
    responses = read_table(spark, source_dir, "indicator_responses")
    return _publish(spark, source_dir, "interest_rates", "load_deposit_rates",
                    lambda t: loads.load_deposit_rates(t, responses, run_date, loaded_at), store)


def load_daily_index(spark, source_dir, run_date: dt.date = loads.RUN_DATE, days_back: int = 1,
                     loaded_at: dt.datetime = loads.LOAD_TIME,
                     store: TableStore | None = None):
    """The day-before index replies upserted into share_index."""
    responses = read_table(spark, source_dir, "index_responses")
    return _publish(spark, source_dir, "share_index", "load_daily_index",
                    lambda t: loads.load_daily_index(t, responses, run_date, days_back,
                                                     loaded_at), store)


def backfill_index(spark, source_dir, start: dt.date = loads.HISTORY_START,
                   end: dt.date = loads.RUN_DATE - dt.timedelta(days=1),
                   loaded_at: dt.datetime = loads.LOAD_TIME,
                   store: TableStore | None = None):
    """Index range replies between two dates upserted into share_index."""
    responses = read_table(spark, source_dir, "index_responses")
    return _publish(spark, source_dir, "share_index", "backfill_index",
                    lambda t: loads.backfill_index(t, responses, start, end, loaded_at), store)


def run_initial_backfill(spark: SparkSession, source_dir: str, store: TableStore,
                         start: dt.date = loads.HISTORY_START,
                         end: dt.date = loads.RUN_DATE - dt.timedelta(days=1),
                         run_date: dt.date = loads.RUN_DATE,
                         loaded_at: dt.datetime = loads.LOAD_TIME) -> DataFrame:
    """The five history loads on ``store``; returns ``(tbl, n)`` in load order.

    Each load reads its table's current version and writes the next, so a
    re-run after a stop starts from written tables and reaches the same
    result. The loads write different tables and read none of each other's,
    so they run side by side.
    """
    fx, ix, lines, ind = _read(spark, source_dir, "fx_responses", "index_responses",
                               "gold_csv_lines", "indicator_responses")
    steps = [
        ("exchange_rates", lambda t: loads.backfill_fx(t, fx, start, end, loaded_at)),
        ("share_index", lambda t: loads.backfill_index(t, ix, start, end, loaded_at)),
        ("gold_prices", lambda t: loads.load_gold_csv(t, lines, loaded_at)),
        ("inflation", lambda t: loads.load_inflation(t, ind, run_date, loaded_at)),
        ("interest_rates", lambda t: loads.load_deposit_rates(t, ind, run_date, loaded_at)),
    ]
    written = store.publish_all({table: (lambda t=table, s=step: s(store.read(t)))
                                 for table, step in steps})
    counts = [(table, written[table].count()) for table, _ in steps]
    return spark.createDataFrame(counts, "tbl string, n bigint")


def initial_backfill(spark, source_dir, start: dt.date = loads.HISTORY_START,
                     end: dt.date = loads.RUN_DATE - dt.timedelta(days=1),
                     run_date: dt.date = loads.RUN_DATE,
                     loaded_at: dt.datetime = loads.LOAD_TIME, store: TableStore | None = None):
    """All five history loads onto the given warehouse tables, with table sizes."""
    store = store or _store(spark, source_dir, "initial_backfill")
    return run_initial_backfill(spark, source_dir, store, start, end, run_date, loaded_at)


def _publish_marts(store: TableStore, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish marts side by side, each sorted by its key, and drop versions before the last."""
    written = store.publish_all({name: (lambda df=df: df) for name, df in built.items()}, orders=marts.MART_KEYS)
    for name in written:
        store.drop_superseded(name)
    return written


def run_refresh_marts(spark: SparkSession, raw: dict[str, DataFrame],
                      store: TableStore) -> DataFrame:
    """Rebuild and publish all nine marts; returns ``(mart, row_count)``."""
    written = _publish_marts(store, marts.build_marts(raw))
    counts = [(name, written[name].count()) for name in marts.MARTS]
    return spark.createDataFrame(counts, "mart string, row_count bigint")


def refresh_marts(spark, source_dir, store: TableStore | None = None):
    """All nine marts rebuilt from the raw tables, each replacing its published version."""
    store = store or _warehouse(spark, source_dir)
    return run_refresh_marts(spark, _raw(spark, source_dir), store)


def run_daily_loads(spark: SparkSession, source_dir: str, store: TableStore, run_date: dt.date,
                    loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """The five loads of a run date on the tables of ``store``; returns the new versions."""
    fx, gold, ix, ind = _read(spark, source_dir, "fx_responses", "gold_responses",
                              "index_responses", "indicator_responses")
    steps = {
        "exchange_rates": lambda t: loads.load_daily_fx(t, fx, run_date, 1, loaded_at),
        "gold_prices": lambda t: loads.load_daily_gold(t, gold, run_date, 1, loaded_at),
        "share_index": lambda t: loads.load_daily_index(t, ix, run_date, 1, loaded_at),
        "inflation": lambda t: loads.load_inflation(t, ind, run_date, loaded_at),
        "interest_rates": lambda t: loads.load_deposit_rates(t, ind, run_date, loaded_at),
    }
    return store.publish_all({table: (lambda t=table, s=step: s(store.read(t)))
                              for table, step in steps.items()})


def run_daily(spark: SparkSession, source_dir: str, store: TableStore,
              run_date: dt.date = loads.RUN_DATE, loaded_at: dt.datetime = loads.LOAD_TIME
              ) -> DataFrame:
    """Five loads for ``run_date``, then the marts, then the data checks.

    Each load writes its table before the marts read it. Checks run after
    the marts are published and roll nothing back. Returns the check report.
    """
    raw = run_daily_loads(spark, source_dir, store, run_date, loaded_at)
    raw["markets"] = read_table(spark, source_dir, "markets")
    counting = {name: quality.counting(name, df) for name, df in marts.build_marts(raw).items()}
    built = _publish_marts(store, {name: df for name, (df, _) in counting.items()})
    report = quality.quality_report(quality.all_models(raw, built), raw["markets"],
                                    {name: seen for name, (_, seen) in counting.items()})
    for name in RAW:
        store.drop_superseded(name)
    return store.publish("quality_report", report)


def catch_up_loads(spark, source_dir, first: dt.date = dt.date(2026, 6, 20), last: dt.date = loads.RUN_DATE,
                   store: TableStore | None = None):
    """The daily loads of every run date from ``first`` to ``last``, with a log of what each changed.

    Each run works on the tables that the one before it left, and stamps its rows
    with 6:00 of its own date, by which the log tells them from the others.
    """
    store = store or _store(spark, source_dir, "catch_up")
    log = []
    for run_date in (first + dt.timedelta(days=n) for n in range((last - first).days + 1)):
        stamp = dt.datetime.combine(run_date, dt.time(6))
        before = {name: store.read(name) for name in RAW}
        after = run_daily_loads(spark, source_dir, store, run_date, stamp)

        def changes(name: str) -> tuple:
            loaded = materialise(after[name].where(F.col("loaded_at") == F.lit(stamp).cast("timestamp_ntz")), "loaded")
            spec = RAW_TABLES[name]
            counts = insights.load_changes(before[name], loaded, after[name], spec.key, spec.value_cols[0]).first()
            store.drop_superseded(name)
            return (run_date, name, *counts)

        with ThreadPoolExecutor(len(RAW)) as pool:
            log += pool.map(changes, RAW)
    return spark.createDataFrame(log, "run_date date, tbl string, inserted long, updated long, revised long, n long")


def run_daily_etl(spark, source_dir, run_date: dt.date = loads.RUN_DATE,
                  loaded_at: dt.datetime = loads.LOAD_TIME, store: TableStore | None = None):
    """The daily job; returns the check report.

    With a lasting ``store``, each day works on the tables that the day before left.
    """
    return run_daily(spark, source_dir, store or _store(spark, source_dir, "daily_etl"), run_date, loaded_at)


# ---------------------------------------------------------------- streaming

def _stream(spark, source_dir, table: str, store: TableStore | None) -> DataFrame:
    """Apply what has landed since the last call on the same store.

    Without one, that is the lasting store of the source folder's streams.
    """
    store = store or TableStore(spark, _lasting_root(spark, source_dir, "streams"))
    store.seeds[stream_ops.tracked_spec(RAW_TABLES[table]).name] = table_path(source_dir, table)
    return stream_ops.run_stream_upsert(spark, source_dir, store, table)


def stream_fx_upsert(spark, source_dir, store: TableStore | None = None):
    """Landed FX replies applied to exchange_rates as a file stream."""
    return _stream(spark, source_dir, "exchange_rates", store)


def stream_index_upsert(spark, source_dir, store: TableStore | None = None):
    """Landed index replies applied to share_index as a file stream."""
    return _stream(spark, source_dir, "share_index", store)


def stream_gold_upsert(spark, source_dir, store: TableStore | None = None):
    """Landed gold replies applied to gold_prices as a file stream."""
    return _stream(spark, source_dir, "gold_prices", store)


def stream_inflation_upsert(spark, source_dir, store: TableStore | None = None):
    """Landed inflation pages applied to inflation as a file stream."""
    return _stream(spark, source_dir, "inflation", store)


def stream_interest_rates_upsert(spark, source_dir, store: TableStore | None = None):
    """Landed deposit-rate pages applied to interest_rates as a file stream."""
    return _stream(spark, source_dir, "interest_rates", store)


# -------------------------------------------------------------- staging views

def clean_fx(spark, source_dir):
    """Exchange rates with positive rates, source dropped."""
    return staging.clean_fx(read_table(spark, source_dir, "exchange_rates"))


def clean_gold(spark, source_dir):
    """Gold prices with positive closes."""
    return staging.clean_gold(read_table(spark, source_dir, "gold_prices"))


def clean_inflation(spark, source_dir):
    """Published inflation figures."""
    return staging.clean_inflation(read_table(spark, source_dir, "inflation"))


def clean_deposit_rates(spark, source_dir):
    """Published deposit rates."""
    return staging.clean_deposit_rates(read_table(spark, source_dir, "interest_rates"))


def clean_index(spark, source_dir):
    """Share index levels above zero."""
    return staging.clean_index(read_table(spark, source_dir, "share_index"))


# ----------------------------------------------------------------- operators

def filter_range(spark, source_dir, start=dt.date(2025, 1, 1), end=dt.date(2025, 12, 31),
                 base_currency="USD"):
    """Exchange rates of one base currency between two dates, inclusive."""
    fx = read_table(spark, source_dir, "exchange_rates")
    return order_ops.filter_range(fx, "rate_date", start, end, base_currency=base_currency)


def asof_join(spark, source_dir):
    """Each index day with the latest dollar rate of its country's currency."""
    index, fx, markets = _read(spark, source_dir, "share_index", "exchange_rates", "markets")
    left = (staging.clean_index(index).select("index_code", "index_date", "asi_value")
            .join(markets.select("index_code", "currency"), "index_code", "left"))
    right = marts.usd_rates(staging.clean_fx(fx))
    joined = cal_ops.asof_join(left, right, "index_date", "rate_date", by=["currency"],
                               right_by=["target_currency"], right_cols=["rate_date", "rate"])
    return joined.select("index_code", "index_date", "asi_value", "rate_date", "rate")


def align_series(spark, source_dir):
    """Dollar rate, gold and index carried onto each country's daily calendar."""
    m, fx, gold, index, _, _ = _clean(spark, source_dir)
    return marts.align_series(m, fx, gold, index)


def join_annual(spark, source_dir):
    """Clean inflation inner-joined with clean deposit rates."""
    _, _, _, _, inflation, deposits = _clean(spark, source_dir)
    return marts.join_annual(inflation, deposits)


def enrich_years(spark, source_dir):
    """Index years with that year's rates and year-end levels."""
    return marts.enrich_years(*_clean(spark, source_dir))


def rebase(spark, source_dir, principal: int = 1_000_000):
    """Every index rebased to a principal at its first clean observation."""
    index = staging.clean_index(read_table(spark, source_dir, "share_index"))
    return win_ops.rebase(index.select("index_code", "index_date", "asi_value"), "index_date",
                          "asi_value", principal, ["index_code"])


def date_bounds(spark, source_dir):
    """Per country, the earliest and latest date over its three series."""
    m, fx, gold, index, _, _ = _clean(spark, source_dir)
    return cal_ops.date_bounds(m, fx, gold, index).select("country", "min_date", "max_date")


def daily_spine(spark, source_dir):
    """Every calendar day between each country's bounds."""
    m, fx, gold, index, _, _ = _clean(spark, source_dir)
    bounds = cal_ops.date_bounds(m, fx, gold, index).select("country", "min_date", "max_date")
    return cal_ops.daily_spine(bounds, "cal_date")


def month_end_spine(spark, source_dir):
    """The last day of every month touched by each country's bounds."""
    m, fx, gold, index, _, _ = _clean(spark, source_dir)
    bounds = cal_ops.date_bounds(m, fx, gold, index).select("country", "min_date", "max_date")
    return cal_ops.month_end_spine(bounds, "month_end")


def period_average(spark, source_dir, period: str = "month"):
    """Mean clean rate per pair and period, with the observation count."""
    fx = staging.clean_fx(read_table(spark, source_dir, "exchange_rates"))
    return agg_ops.period_average(fx, "rate_date", "rate", period, PAIR, "avg_rate", period)


def period_last(spark, source_dir, period: str = "year"):
    """Last clean level of each index inside each period."""
    index = staging.clean_index(read_table(spark, source_dir, "share_index"))
    return agg_ops.period_last(index, "index_date", "asi_value", period, ["index_code"], period)


def latest_per_key(spark, source_dir):
    """Newest whole exchange_rates row for every currency pair."""
    fx = read_table(spark, source_dir, "exchange_rates")
    return agg_ops.latest_per_key(fx, PAIR, "rate_date")


def pairwise_correlation(spark, source_dir):
    """Unrounded correlations of the month-end return series per country."""
    m, fx, gold, index, _, _ = _clean(spark, source_dir)
    return marts.pairwise_correlation(m, fx, gold, index)


def pct_change(spark, source_dir, periods: int = 1):
    """Percentage change of each pair's clean rate against its previous row."""
    fx = staging.clean_fx(read_table(spark, source_dir, "exchange_rates"))
    return win_ops.pct_change(fx.select(*PAIR, "rate_date", "rate"), "rate_date", "rate",
                              periods, PAIR)


def simple_return(spark, source_dir):
    """Simple return of each index against its previous row."""
    index = staging.clean_index(read_table(spark, source_dir, "share_index"))
    return win_ops.simple_return(index.select("index_code", "index_date", "asi_value"),
                                 "index_date", "asi_value", ["index_code"])


def log_return(spark, source_dir):
    """Log return of each pair's clean rate against its previous row."""
    fx = staging.clean_fx(read_table(spark, source_dir, "exchange_rates"))
    return win_ops.log_return(fx.select(*PAIR, "rate_date", "rate"), "rate_date", "rate", PAIR)


def rolling_volatility(spark, source_dir, window: int = 30, periods_per_year: int = 252):
    """Rolling annualised volatility of each index's log returns."""
    index = staging.clean_index(read_table(spark, source_dir, "share_index"))
    return win_ops.rolling_volatility(index.select("index_code", "index_date", "asi_value"),
                                      "index_date", "asi_value", window, periods_per_year,
                                      ["index_code"], name="volatility_pct")


def drawdown(spark, source_dir):
    """Running maximum and drawdown of each pair's clean rate."""
    fx = staging.clean_fx(read_table(spark, source_dir, "exchange_rates"))
    return win_ops.drawdown(fx.select(*PAIR, "rate_date", "rate"), "rate_date", "rate", PAIR)


def compound_factor(spark, source_dir):
    """Growth factor of a deposit from compounding earlier years' rates."""
    deposits = staging.clean_deposit_rates(read_table(spark, source_dir, "interest_rates"))
    out = win_ops.compound_factor(deposits.select("country", "year", "deposit_rate_pct"),
                                  "year", "deposit_rate_pct", ["country"], name="factor")
    return out.select("country", "year", "deposit_rate_pct", "factor")


def top_one(spark, source_dir, descending: bool = True):
    """The newest gold price row, or the oldest."""
    return order_ops.top_one(read_table(spark, source_dir, "gold_prices"), "price_date",
                             descending)


def ordered_page(spark, source_dir, limit: int = 1000):
    """First page of share index rows by code and date."""
    return order_ops.ordered_page(read_table(spark, source_dir, "share_index"),
                                  ["index_code", "index_date"], limit)


# -------------------------------------------------------------------- marts

def _lasting_root(spark: SparkSession, source_dir: str, label: str) -> str:
    """Folder that belongs to a source folder, from run to run."""
    name = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/macroseries/{label}-{name}"


def _warehouse(spark: SparkSession, source_dir: str) -> TableStore:
    """The lasting store of a source folder, where its marts are published."""
    return TableStore(spark, _lasting_root(spark, source_dir, "warehouse"), {n: table_path(source_dir, n) for n in RAW})


def _mart(spark, source_dir, name: str, store: TableStore | None) -> DataFrame:
    """Build one mart and publish it in place of its previous version."""
    store = store or _warehouse(spark, source_dir)
    return _publish_marts(store, {name: marts.build_mart(name, _raw(spark, source_dir))})[name]


def _published(spark, source_dir, store: TableStore | None, *names: str) -> list[DataFrame]:
    """Marts as last published; if one of them never was, all nine are published first."""
    store = store or _warehouse(spark, source_dir)
    if not all(store.versions(name) for name in names):
        run_refresh_marts(spark, _raw(spark, source_dir), store)
    return [store.read(name) for name in names]


def purchasing_power(spark, source_dir, store: TableStore | None = None):
    """Real value of one million units of cash per country and year."""
    return _mart(spark, source_dir, "purchasing_power", store)


def fx_history(spark, source_dir, store: TableStore | None = None):
    """Monthly mean rate per pair with its year-on-year change."""
    return _mart(spark, source_dir, "fx_history", store)


def real_savings_return(spark, source_dir, store: TableStore | None = None):
    """Deposit rates net of inflation per country and year."""
    return _mart(spark, source_dir, "real_savings_return", store)


def returns_comparison(spark, source_dir, store: TableStore | None = None):
    """Daily value of one million local units in dollars, gold or equities."""
    return _mart(spark, source_dir, "returns_comparison", store)


def fx_volatility(spark, source_dir, store: TableStore | None = None):
    """Rolling annualised volatility of every pair."""
    return _mart(spark, source_dir, "fx_volatility", store)


def gold_in_local_currency(spark, source_dir, store: TableStore | None = None):
    """Gold per ounce and gram in each currency quoted per dollar."""
    return _mart(spark, source_dir, "gold_in_local_currency", store)


def index_drawdown(spark, source_dir, store: TableStore | None = None):
    """Running peak and drawdown of every index."""
    return _mart(spark, source_dir, "index_drawdown", store)


def annual_summary(spark, source_dir, store: TableStore | None = None):
    """Year-end levels, yearly changes and annual rates per country."""
    return _mart(spark, source_dir, "annual_summary", store)


def asset_correlation(spark, source_dir, store: TableStore | None = None):
    """Correlation of month-end returns of dollar, gold and index per country."""
    return _mart(spark, source_dir, "asset_correlation", store)


# ---------------------------------------------------------- serving queries

def _served(spark, source_dir, name: str, store: TableStore | None) -> DataFrame:
    """A mart to read pages from.

    That is the published one of ``store``. Without a store it is the one
    published for the source folder, or, if a table has changed since, the mart
    built anew from the tables.
    """
    if store is not None:
        return _published(spark, source_dir, store, name)[0]
    store = _warehouse(spark, source_dir)
    if store.versions(name):
        changed = max(store.modified(table_path(source_dir, n)) for n in (*RAW, "markets"))
        if store.modified(f"{store.path(name)}/_SUCCESS") > changed:
            return store.read(name)
    return marts.build_mart(name, _raw(spark, source_dir))


def query_purchasing_power(spark, source_dir, country="NG", start_year=None, end_year=None, store: TableStore | None = None):
    """Purchasing power of one country over an optional year range."""
    mart = _served(spark, source_dir, "purchasing_power", store)
    return serving.query_purchasing_power(mart, country, start_year, end_year)


def query_real_savings(spark, source_dir, country="NG", store: TableStore | None = None):
    """Real savings of one country with a single real return column."""
    mart = _served(spark, source_dir, "real_savings_return", store)
    return serving.query_real_savings(mart, country)


def query_returns(spark, source_dir, country="NG", start=None, end=None, limit=1000, store: TableStore | None = None):
    """First page of one country's daily asset comparison."""
    mart = _served(spark, source_dir, "returns_comparison", store)
    return serving.query_returns(mart, country, start, end, limit)


def query_volatility(spark, source_dir, base=None, start=None, end=None, limit=1000, store: TableStore | None = None):
    """First page of rolling FX volatility rows."""
    mart = _served(spark, source_dir, "fx_volatility", store)
    return serving.query_volatility(mart, base, start, end, limit)


def query_gold_local(spark, source_dir, currency="NGN", start=None, end=None, limit=1000, store: TableStore | None = None):
    """First page of gold in one local currency."""
    mart = _served(spark, source_dir, "gold_in_local_currency", store)
    return serving.query_gold_local(mart, currency, start, end, limit)


def query_drawdown(spark, source_dir, index_code="NG-ASI", start=None, end=None, limit=1000, store: TableStore | None = None):
    """First page of one index's drawdown rows."""
    mart = _served(spark, source_dir, "index_drawdown", store)
    return serving.query_drawdown(mart, index_code, start, end, limit)


def query_annual_summary(spark, source_dir, country="NG", start_year=None, end_year=None, store: TableStore | None = None):
    """Annual summary of one country over an optional year range."""
    mart = _served(spark, source_dir, "annual_summary", store)
    return serving.query_annual_summary(mart, country, start_year, end_year)


def query_correlation(spark, source_dir, country="NG", store: TableStore | None = None):
    """The asset correlation row of one country."""
    mart = _served(spark, source_dir, "asset_correlation", store)
    return serving.query_correlation(mart, country)


def latest_rates(spark, source_dir, base=None):
    """Newest raw rate of every pair, optionally of one base."""
    return serving.latest_rates(read_table(spark, source_dir, "exchange_rates"), base)


def rate_history(spark, source_dir, base="usd", start=dt.date(2026, 1, 1),
                 end=dt.date(2026, 6, 30), limit=1000):
    """First page of one base's raw rates over a date range."""
    return serving.rate_history(read_table(spark, source_dir, "exchange_rates"), base, start,
                                end, limit)


def latest_gold(spark, source_dir):
    """The newest raw gold price."""
    return serving.latest_gold(read_table(spark, source_dir, "gold_prices"))


def gold_history(spark, source_dir, start=dt.date(2025, 6, 1), end=dt.date(2026, 6, 30),
                 limit=1000):
    """First page of raw gold prices over a date range."""
    return serving.gold_history(read_table(spark, source_dir, "gold_prices"), start, end, limit)


def latest_inflation(spark, source_dir, country="ng"):
    """The newest raw inflation figure of one country."""
    return serving.latest_inflation(read_table(spark, source_dir, "inflation"), country)


def inflation_series(spark, source_dir, country="NG", start_year=None, end_year=None):
    """Raw inflation figures of one country in year order."""
    return serving.inflation_series(read_table(spark, source_dir, "inflation"), country,
                                    start_year, end_year)


def latest_interest_rate(spark, source_dir, country="NG"):
    """The newest raw interest rate of one country."""
    return serving.latest_interest_rate(read_table(spark, source_dir, "interest_rates"), country)


def interest_rate_series(spark, source_dir, country="NG", start_year=None, end_year=None):
    """Raw interest rates of one country by year and type."""
    return serving.interest_rate_series(read_table(spark, source_dir, "interest_rates"),
                                        country, start_year, end_year)


def latest_index(spark, source_dir, index_code="NG-ASI"):
    """The newest raw level of one index."""
    return serving.latest_index(read_table(spark, source_dir, "share_index"), index_code)


def index_history(spark, source_dir, index_code="NG-ASI", start=dt.date(2026, 1, 1),
                  end=dt.date(2026, 6, 30), limit=1000):
    """First page of one index's raw levels over a date range."""
    return serving.index_history(read_table(spark, source_dir, "share_index"), index_code,
                                 start, end, limit)


# ----------------------------------------------------------------- insights

def asset_outcomes(spark, source_dir, store: TableStore | None = None):
    """Today's worth of one million put into each asset, by country and month of entry."""
    return insights.asset_outcomes(*_published(spark, source_dir, store, "returns_comparison", "purchasing_power"))


def yearly_asset_ranking(spark, source_dir):
    """Assets ranked by yearly return per country, with their returns after inflation."""
    return insights.yearly_asset_ranking(marts.build_mart("annual_summary", _raw(spark, source_dir)))


def refetch_fx(spark, source_dir):
    """Date ranges per currency pair that were asked for but never answered."""
    return insights.unanswered_fx_ranges(read_table(spark, source_dir, "fx_responses"))


def quality_report_published(spark, source_dir, store: TableStore | None = None):
    """The declared checks on the marts as last published."""
    published = _published(spark, source_dir, store, *marts.MARTS)
    return quality.quality_report(dict(zip(marts.MARTS, published)), read_table(spark, source_dir, "markets"))


def fx_rate_versions(spark, source_dir):
    """Every rate ever known for a currency pair and day, and when it was."""
    return insights.fx_rate_versions(read_table(spark, source_dir, "fx_responses"))


def asset_setbacks(spark, source_dir):
    """Every fall of dollars, gold and shares below an earlier peak, per country."""
    return insights.asset_setbacks(flagship(spark, source_dir))


def balanced_portfolio(spark, source_dir):
    """Daily worth of a mix of dollars, gold and shares that is evened out every year."""
    return insights.balanced_portfolio(flagship(spark, source_dir))


def quarantine_replies(spark, source_dir, store: TableStore | None = None):
    """Set faulty replies aside, with their bodies, in the table ``quarantine``; returns why each is there."""
    store = store or _store(spark, source_dir, "quarantine", ())
    faulty = replies.faulty_replies(*_read(spark, source_dir, "fx_responses", "gold_responses", "index_responses",
                                           "indicator_responses"))
    return store.publish("quarantine", faulty).select("feed", "response_id", "reason")


def published_corrections(spark, source_dir, first: dt.date = dt.date(2026, 6, 20), last: dt.date = loads.RUN_DATE,
                          store: TableStore | None = None):
    """Figures of the marts that catching up on missed loads changes.

    Publishes the marts, catches up on the loads, publishes again and compares.
    Only the current version of each mart is left.
    """
    store = store or _store(spark, source_dir, "corrections")

    def publish() -> dict[str, DataFrame]:
        raw = {name: store.read(name) for name in RAW} | {"markets": read_table(spark, source_dir, "markets")}
        return _publish_marts(store, marts.build_marts(raw))

    before = publish()
    catch_up_loads(spark, source_dir, first, last, store)
    after = publish()
    changes = [insights.corrected_figures(name, key, before[name], after[name]) for name, key in marts.MART_KEYS.items()]
    found = store.publish("corrections", reduce(DataFrame.unionByName, changes))
    for name in marts.MARTS:
        store.drop_superseded(name, keep=1)
    return found


def flagship(spark, source_dir):
    """The daily comparison of cash held in dollars, gold or equities, all countries."""
    m, fx, gold, index, _, _ = _clean(spark, source_dir)
    return marts.returns_comparison(m, fx, gold, index)


__all__ = [name for name, value in list(globals().items())
           if callable(value) and not name.startswith("_")
           and getattr(value, "__module__", None) == __name__]
