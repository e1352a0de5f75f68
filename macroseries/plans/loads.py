"""Load jobs: landed replies into the five warehouse tables.

Each job builds a batch from landed replies (``sources.replies``),
conforms it to the table's declared types (failing the whole batch on a
violation), keeps one winner per natural key - the latest delivery, ties
to the larger reply id - and merges it into the current table
(``operators.merge.upsert``). The functions here are lazy DataFrame
transformations; ``plans.jobs`` reads the inputs and publishes the result
as a new table version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.operators.merge import conform, latest_per_key, upsert
from macroseries.schemas import (EXCHANGE_RATES, GOLD_PRICES, INFLATION, INTEREST_RATES,
                                 SHARE_INDEX)
from macroseries.sources import replies

LOAD_TIME = dt.datetime(2026, 6, 30, 6, 0, 0)
RUN_DATE = dt.date(2026, 6, 30)
HISTORY_START = dt.date(2020, 1, 1)
FIRST_ANNUAL_YEAR = 2020


def latest_delivery() -> Column:
    """Winner order among replies: latest ``fetched_at``, then larger reply id."""
    return F.struct("fetched_at", "response_id")


def _merge(target: DataFrame, rows: DataFrame, spec, loaded_at: dt.datetime,
           priority: Column, id_group=None) -> DataFrame:
    batch = conform(rows, spec, loaded_at,
                    keep=("response_id", "fetched_at", "file_name", "line_no", "pos"))
    winners = latest_per_key(batch, spec.key, priority)
    return upsert(target, winners, spec, F.col("loaded_at"), id_group)


# ----------------------------------------------------------------- exchange rates

def fx_batch_rows(responses: DataFrame) -> DataFrame:
    """Every daily and range FX reply as (pair, date, rate) rows."""
    return replies.fx_rows(responses)


def conform_fx(responses: DataFrame, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Parsed FX rows cast to the exchange_rates types; any violation fails the batch."""
    batch = conform(fx_batch_rows(responses), EXCHANGE_RATES, loaded_at)
    return batch.select("response_id", "base_currency", "target_currency", "rate",
                        "rate_date", "source", "loaded_at", "fetched_at")


def upsert_fx(target: DataFrame, responses: DataFrame,
              loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Merge every parsed FX reply, daily and range, into exchange_rates.

    Choosing the winner of each key also settles copies of a delivery, so the
    elements need no step of their own for that.
    """
    return _merge(target, replies.fx_elements(responses), EXCHANGE_RATES, loaded_at,
                  F.struct("fetched_at", "response_id", "pos"))


def load_daily_fx(target: DataFrame, responses: DataFrame, run_date: dt.date = RUN_DATE,
                  days_back: int = 1, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Upsert the single-day FX replies for ``run_date - days_back``."""
    day = run_date - dt.timedelta(days=days_back)
    rows = replies.fx_daily_rows(responses.filter(F.col("req_date") == F.lit(day)))
    return _merge(target, rows, EXCHANGE_RATES, loaded_at, latest_delivery())


def backfill_fx(target: DataFrame, responses: DataFrame, start: dt.date = HISTORY_START,
                end: dt.date = RUN_DATE - dt.timedelta(days=1),
                loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Upsert every element of the range replies dated in ``[start, end]``.

    A pair whose request failed contributes nothing and does not stop the
    others.
    """
    rows = (replies.fx_series_rows(responses)
            .filter(F.col("rate_date").between(F.lit(start), F.lit(end))))
    return _merge(target, rows, EXCHANGE_RATES, loaded_at, latest_delivery())


# -------------------------------------------------------------------- share index

def _index_rows(responses: DataFrame) -> DataFrame:
    return replies.index_rows(responses).drop("req_from", "req_to")


def upsert_index(target: DataFrame, responses: DataFrame,
                 loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Merge every successful index reply, single-day and range, into share_index."""
    return _merge(target, _index_rows(responses), SHARE_INDEX, loaded_at, latest_delivery())


def load_daily_index(target: DataFrame, responses: DataFrame, run_date: dt.date = RUN_DATE,
                     days_back: int = 1, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Upsert the single-day index replies for ``run_date - days_back``.

    A closed market (empty history) or a failed reply changes nothing.
    """
    day = F.lit(run_date - dt.timedelta(days=days_back))
    daily = responses.filter((F.col("req_from") == day) & (F.col("req_to") == day))
    return _merge(target, _index_rows(daily), SHARE_INDEX, loaded_at, latest_delivery())


def backfill_index(target: DataFrame, responses: DataFrame, start: dt.date = HISTORY_START,
                   end: dt.date = RUN_DATE - dt.timedelta(days=1),
                   loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Upsert the history elements of range replies dated in ``[start, end]``."""
    ranged = responses.filter(F.col("req_from") < F.col("req_to"))
    rows = _index_rows(ranged).filter(F.col("index_date").between(F.lit(start), F.lit(end)))
    return _merge(target, rows, SHARE_INDEX, loaded_at, latest_delivery())


# ----------------------------------------------------------------------- gold

def _gold_csv_rows(lines: DataFrame) -> DataFrame:
    return replies.gold_from_csv(lines)


def gold_csv_priority() -> Column:
    """Among CSV rows of one date, the later file and then the later line wins."""
    return F.struct("file_name", "line_no")


def load_gold_csv(target: DataFrame, lines: DataFrame,
                  loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Upsert the closes of the landed price CSV with source ``stooq``."""
    return _merge(target, _gold_csv_rows(lines), GOLD_PRICES, loaded_at, gold_csv_priority(),
                  id_group=[F.year("price_date")])


def load_daily_gold(target: DataFrame, responses: DataFrame, run_date: dt.date = RUN_DATE,
                    days_back: int = 1, loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Upsert the usable gold reply for ``run_date - days_back``, if any."""
    day = run_date - dt.timedelta(days=days_back)
    rows = replies.gold_from_json(responses.filter(F.col("req_date") == F.lit(day)))
    return _merge(target, rows, GOLD_PRICES, loaded_at, latest_delivery(),
                  id_group=[F.year("price_date")])


def upsert_gold(target: DataFrame, lines: DataFrame, responses: DataFrame,
                loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Merge the CSV history and the gold replies; a reply beats any CSV row.

    Among CSV rows of one date the larger line number wins, then the later file.
    Sources change on a match, unlike the other tables.
    """
    csv = _gold_csv_rows(lines).select(
        "price_date", "close_usd", "source",
        F.struct(F.lit(0).alias("kind"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                 F.lit(None).cast("bigint").alias("response_id"), "line_no", "file_name")
        .alias("_rank"))
    api = replies.gold_from_json(responses).select(
        "price_date", "close_usd", "source",
        F.struct(F.lit(1).alias("kind"), "fetched_at", "response_id",
                 F.lit(None).cast("int").alias("line_no"),
                 F.lit(None).cast("string").alias("file_name")).alias("_rank"))
    rows = csv.unionByName(api)
    batch = conform(rows, GOLD_PRICES, loaded_at, keep=("_rank",))
    winners = latest_per_key(batch, GOLD_PRICES.key, F.col("_rank"))
    return upsert(target, winners, GOLD_PRICES, F.col("loaded_at"), [F.year("price_date")])


# --------------------------------------------------------------- annual series

def _annual_rows(responses: DataFrame, indicator: str, first_year: int | None,
                 last_year: int | None) -> DataFrame:
    rows = replies.indicator_rows(responses, indicator)
    if first_year is not None:
        rows = rows.filter(F.col("year") >= first_year)
    if last_year is not None:
        rows = rows.filter(F.col("year") <= last_year)
    return rows


def upsert_inflation(target: DataFrame, responses: DataFrame,
                     loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Merge every landed inflation record (all pages) into inflation."""
    rows = _annual_rows(responses, "inflation", None, None).withColumnRenamed("value", "inflation")
    return _merge(target, rows, INFLATION, loaded_at, latest_delivery())


def load_inflation(target: DataFrame, responses: DataFrame, run_date: dt.date = RUN_DATE,
                   loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Reload every inflation page for 2020 to the run year; revisions replace values."""
    rows = (_annual_rows(responses, "inflation", FIRST_ANNUAL_YEAR, run_date.year)
            .withColumnRenamed("value", "inflation"))
    return _merge(target, rows, INFLATION, loaded_at, latest_delivery())


def _deposit_rows(responses: DataFrame, first_year, last_year) -> DataFrame:
    return (_annual_rows(responses, "deposit_rate", first_year, last_year)
            .withColumnRenamed("value", "rate_pct")
            .withColumn("rate_type", F.lit("deposit")))


def upsert_interest_rates(target: DataFrame, responses: DataFrame,
                          loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Merge every landed deposit-rate record into interest_rates as type deposit."""
    return _merge(target, _deposit_rows(responses, None, None), INTEREST_RATES, loaded_at,
                  latest_delivery())


def load_deposit_rates(target: DataFrame, responses: DataFrame, run_date: dt.date = RUN_DATE,
                       loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Reload every deposit-rate page for 2020 to the run year."""
    rows = _deposit_rows(responses, FIRST_ANNUAL_YEAR, run_date.year)
    return _merge(target, rows, INTEREST_RATES, loaded_at, latest_delivery())
