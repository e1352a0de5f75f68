"""Data-quality checks. Each returns the offending rows or values; no rows passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their count."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-null values of ``column`` outside ``values``, with counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


def check_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``column`` below ``lo`` or above ``hi``; bounds and nulls pass."""
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (F.col(column) < F.lit(lo))
    if hi is not None:
        bad = bad | (F.col(column) > F.lit(hi))
    return df.filter(F.coalesce(bad, F.lit(False)))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` occurring more than once (null equals null)."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))
