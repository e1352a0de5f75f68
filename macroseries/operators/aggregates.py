"""Grouped aggregations over series.

All have a partial (map-side) step, so a key that
holds a large share of the rows is reduced on every mapper before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroseries.operators.calendar import period_start


def period_average(df: DataFrame, date: str, value: str, period: str = "month",
                   keys: Sequence[str] = (), name: str = "avg_rate",
                   period_name: str = "month") -> DataFrame:
    """Mean of the observed values per series and period, with the count.

    Observed rows only: no gap filling and no weighting. The mean is
    the exact decimal sum divided by the count as a double, since the mean of a
    decimal column would be rounded to a few more places than its values.
    """
    return (df.groupBy(*keys, period_start(date, period).alias(period_name))
            .agg((F.sum(value).cast("double") / F.count(value)).alias(name), F.count(F.lit(1)).alias("n_obs")))


def period_last(df: DataFrame, date: str, value: str, period: str = "year",
                keys: Sequence[str] = (), period_name: str = "year") -> DataFrame:
    """The last observation inside each period: its date and value.

    Nothing is carried from another period; an open period is period to date.
    """
    bucket = (F.year(date) if period == "year"
              else period_start(date, period)).alias(period_name)
    return (df.groupBy(*keys, bucket)
            .agg(F.max(date).alias("last_date"),
                 F.max_by(value, date).alias("last_value")))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str | Column) -> DataFrame:
    """The whole row with the greatest ``order`` for every key."""
    rest = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order_col).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def correlation(x: str, y: str) -> Column:
    """Sample Pearson correlation over rows where both are present.

    Written as covariance over the product of standard deviations so that
    fewer than two rows or a constant column give null instead of an error.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def pairwise_correlation(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
                         count_name: str = "n_rows") -> DataFrame:
    """Correlation of every pair of ``columns`` and the row count, per key."""
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    return df.groupBy(*keys).agg(
        *[correlation(a, b).alias(f"{a}_{b}") for a, b in pairs],
        F.count(F.lit(1)).alias(count_name))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(tbl, n)`` row per named table, every row counted."""
    parts = [df.select(F.lit(name).alias("tbl"), F.lit(1).alias("_one"))
             for name, df in tables.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counted = union.groupBy("tbl").agg(F.count("_one").alias("n"))
    names = union.sparkSession.createDataFrame([(n,) for n in tables], "tbl string")
    # A table with no rows still reports 0.
    return names.join(counted, "tbl", "left").select(
        "tbl", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
