"""Calendars, as-of joins and carrying series forward.

Series from different sources have different calendars (FX business days,
index trading days, gold's own days). These operators put them on one
calendar:

* ``asof_join`` - for each left row, the latest right row of the same key
  dated on or before it. Written as one union and one window per key over
  the distinct left dates, then an equi-join back, instead of a correlated
  lookup, so it never becomes a nested-loop join.
* ``date_bounds``, ``daily_spine``, ``month_end_spine`` - per-country
  calendars generated with ``sequence`` and ``explode``.
* ``fill_forward`` - carry the last known value of several columns along a
  calendar in one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
              by: Sequence[str] = (), right_by: Sequence[str] | None = None,
              right_cols: Sequence[str] | None = None) -> DataFrame:
    """Backward as-of left join.

    Every left row is kept and gains ``right_cols`` from the right row with
    the same ``by`` values (matched to ``right_by``) and the greatest
    ``right_on`` that is on or before ``left_on``; no staleness limit.
    Nulls when there is none. Right rows must be unique per key and date.

    The match is found for the distinct (key, date) pairs of the left side
    only: they are unioned with the right rows and sorted once per key (on
    equal dates right rows sort first, so a same-day right row matches).
    Each key's sort therefore holds at most two rows per calendar date, so
    however many left rows one key has, no task receives them all. The
    left side then takes its match with an equi-join on (key, date), which
    adaptive execution broadcasts when the matches are small.
    """
    right_by = list(right_by) if right_by is not None else list(by)
    right_cols = list(right_cols) if right_cols is not None else [
        c for c in right.columns if c not in right_by]
    keys = [f"_k{i}" for i in range(len(by))]
    rstruct = F.struct(*[F.col(c) for c in right_cols])
    probes = (left.select(*[F.col(c).alias(k) for c, k in zip(by, keys)],
                          F.col(left_on).alias("_t"))
              .distinct()
              .select("*", F.lit(1).alias("_side"),
                      F.lit(None).cast(rstruct_type(right, right_cols)).alias("_r")))
    rside = right.select(*[F.col(c).alias(k) for c, k in zip(right_by, keys)],
                         F.col(right_on).alias("_t"), F.lit(0).alias("_side"),
                         rstruct.alias("_r"))
    frame = (Window.partitionBy(*keys).orderBy("_t", "_side")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (probes.unionByName(rside)
               .withColumn("_m", F.last("_r", ignorenulls=True).over(frame))
               .filter(F.col("_side") == 1)
               .select(*keys, "_t", "_m"))
    # Null-safe, so a null key or date meets the match computed for it.
    on = [left[c].eqNullSafe(matched[k]) for c, k in zip(by, keys)]
    on.append(left[left_on].eqNullSafe(matched["_t"]))
    joined = left.join(matched, on, "left")
    return joined.select(*[left[c] for c in left.columns],
                         *[F.col(f"_m.{c}").alias(c) for c in right_cols])


def rstruct_type(df: DataFrame, cols: Sequence[str]):
    """The struct type of ``struct(*cols)`` over ``df``."""
    return df.select(F.struct(*cols).alias("s")).schema["s"].dataType


def fill_forward(df: DataFrame, keys: Sequence[str], order: str,
                 cols: Sequence[str]) -> DataFrame:
    """Replace nulls in ``cols`` by the last earlier non-null value per key."""
    frame = (Window.partitionBy(*keys).orderBy(order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = df
    for c in cols:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(frame))
    return out


def date_bounds(markets: DataFrame, fx: DataFrame, gold: DataFrame, index: DataFrame) -> DataFrame:
    """Per market, the earliest and latest date over its three series.

    ``fx`` rows count when their target is the market's currency (any
    base), ``index`` rows when they are the market's index; gold is global
    and always counts. Inputs are cleaned frames. The per-currency and
    per-index bounds are partial aggregations; gold's bounds are scalar
    subqueries, so no join multiplies rows.
    """
    fx_b = (fx.groupBy(F.col("target_currency").alias("currency"))
            .agg(F.min("rate_date").alias("_fx_lo"), F.max("rate_date").alias("_fx_hi")))
    ix_b = (index.groupBy("index_code")
            .agg(F.min("index_date").alias("_ix_lo"), F.max("index_date").alias("_ix_hi")))
    gold_lo = gold.agg(F.min("price_date")).scalar()
    gold_hi = gold.agg(F.max("price_date")).scalar()
    joined = (markets.select("country", "currency", "index_code")
              .join(fx_b, "currency", "left")
              .join(ix_b, "index_code", "left"))
    return joined.select(
        "country", "currency", "index_code",
        F.least("_fx_lo", gold_lo, "_ix_lo").alias("min_date"),
        F.greatest("_fx_hi", gold_hi, "_ix_hi").alias("max_date"))


def daily_spine(bounds: DataFrame, name: str = "cal_date") -> DataFrame:
    """Every calendar day from ``min_date`` to ``max_date`` per bounds row.

    Null bounds or a minimum after the maximum give no rows.
    """
    keep = [c for c in bounds.columns if c not in ("min_date", "max_date")]
    valid = bounds.filter(F.col("min_date") <= F.col("max_date"))
    return valid.select(*keep, F.explode(F.sequence("min_date", "max_date")).alias(name))


def month_end_spine(bounds: DataFrame, name: str = "month_end") -> DataFrame:
    """The last day of every month touched by ``[min_date, max_date]``."""
    keep = [c for c in bounds.columns if c not in ("min_date", "max_date")]
    valid = bounds.filter(F.col("min_date") <= F.col("max_date"))
    months = F.sequence(F.trunc("min_date", "month"), F.trunc("max_date", "month"),
                        F.expr("interval 1 month"))
    return valid.select(*keep, F.explode(F.transform(months, F.last_day)).alias(name))


def period_start(date: Column | str, period: str) -> Column:
    """First day of the ``period`` ('month', 'quarter' or 'year') containing ``date``."""
    return F.trunc(date, period)
