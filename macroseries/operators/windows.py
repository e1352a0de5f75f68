"""Per-series window operators: changes, returns, volatility, peaks, compounding.

All frames count rows, not calendar time. Each operator takes the series
key columns ``keys`` and partitions its window by them, so series are
processed in parallel. A series holds at most one row per calendar day
(the natural key includes the date), so one window partition is bounded by
the length of the calendar, whatever the total volume: growth in data
means more series, which spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroseries.functions import numeric
from macroseries.operators.merge import assert_rows


def series_window(keys: Sequence[str], order: str | Sequence[str]):
    order_cols = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order_cols)


def pct_change(df: DataFrame, order: str, value: str, periods: int = 1,
               keys: Sequence[str] = (), name: str = "pct_change",
               places: int | None = 2) -> DataFrame:
    """Percentage change against the row ``periods`` rows earlier in the series.

    Null when there is no such row or its value is 0. Rounded half away
    from zero to ``places`` (``None`` keeps full precision).
    """
    prev = F.lag(value, periods).over(series_window(keys, order))
    change = numeric.pct_change(F.col(value), prev)
    return df.withColumn(name, numeric.round_to(change, places) if places is not None
                         else change.cast("double"))


def simple_return(df: DataFrame, order: str, value: str, keys: Sequence[str] = (),
                  name: str = "simple_return") -> DataFrame:
    """``value / previous value - 1`` as a fraction; null on a series' first row."""
    prev = F.lag(value, 1).over(series_window(keys, order))
    return df.withColumn(name, (F.try_divide(F.col(value), F.nullif(prev, F.lit(0))) - 1)
                         .cast("double"))


def log_return(df: DataFrame, order: str, value: str, keys: Sequence[str] = (),
               name: str = "log_return") -> DataFrame:
    """``ln(value / previous value)``; null on a series' first row."""
    prev = F.lag(value, 1).over(series_window(keys, order))
    return df.withColumn(name, numeric.ratio_log(F.col(value), prev))


def rolling_volatility(df: DataFrame, order: str, value: str, window: int = 30,
                       periods_per_year: int = 252, keys: Sequence[str] = (),
                       name: str = "volatility_pct", places: int = 2) -> DataFrame:
    """Annualised rolling volatility of log returns, in percent.

    The first row of each series has no return and is dropped before the
    window runs. The sample standard deviation covers the current return
    and up to ``window - 1`` earlier ones (partial windows count; a single
    return gives null), scaled by ``sqrt(periods_per_year) * 100``.
    """
    with_r = log_return(df, order, value, keys, name="_r").filter(F.col("_r").isNotNull())
    frame = series_window(keys, order).rowsBetween(-(window - 1), Window.currentRow)
    vol = F.stddev_samp("_r").over(frame) * F.sqrt(F.lit(float(periods_per_year))) * 100
    return with_r.withColumn(name, numeric.round_to(vol, places)).drop("_r")


def drawdown(df: DataFrame, order: str, value: str, keys: Sequence[str] = (),
             peak_name: str = "running_max", name: str = "drawdown_pct",
             places: int = 2) -> DataFrame:
    """Running maximum (current row included) and the percentage below it.

    The drawdown is never positive and is 0 on a new peak.
    """
    frame = series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(value).over(frame)
    out = df.withColumn(peak_name, peak)
    return out.withColumn(name, numeric.round_to(
        numeric.pct_change(F.col(value), F.col(peak_name)), places))


def compound_factor(df: DataFrame, order: str, rate_pct: str, keys: Sequence[str] = (),
                    name: str = "factor") -> DataFrame:
    """Growth of one unit from compounding the rates of all earlier rows.

    The product of ``1 + rate / 100`` over strictly earlier rows of the
    series; 1 on its first row. A rate of -100 % or less has no logarithm
    and no meaningful growth, so it fails the job.
    """
    checked = assert_rows(df, [(F.col(rate_pct) <= -100,
                                f"{rate_pct} of -100 or less cannot be compounded")])
    frame = series_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product(numeric.growth_factor(F.col(rate_pct))).over(frame),
                        F.lit(1.0))
    return checked.withColumn(name, factor)


def first_value(value: str | Column, keys: Sequence[str], order: str) -> Column:
    """The value on the first row of each series, on every row of it."""
    frame = series_window(keys, order).rowsBetween(Window.unboundedPreceding,
                                                   Window.unboundedFollowing)
    return F.first(value).over(frame)


def rebase(df: DataFrame, order: str, value: str, principal: float = 1_000_000,
           keys: Sequence[str] = (), name: str = "rebased_value", places: int = 2) -> DataFrame:
    """Scale each series to ``principal`` at its first row: ``P * value / first``."""
    anchor = first_value(value, keys, order)
    scaled = F.try_divide(F.col(value), anchor) * F.lit(principal)
    return df.withColumn(name, numeric.round_to(scaled, places))
