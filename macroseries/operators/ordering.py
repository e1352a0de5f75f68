"""Filters, ordering and first pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PAGE = 5000


def check_limit(limit: int) -> int:
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be an integer from 1 to {MAX_PAGE}, got {limit!r}")
    return limit


def check_order(start, end, what: str = "start") -> None:
    if start is not None and end is not None and start > end:
        raise ValueError(f"{what} {start} is after the end {end}")


def filter_range(df: DataFrame, column: str, start=None, end=None, **equals) -> DataFrame:
    """Rows with ``start <= column <= end`` and each ``name == value`` given.

    An omitted bound or equality filters nothing; comparisons are exact.
    Each given argument becomes one predicate, which Catalyst pushes into
    the Parquet scan.
    """
    out = df
    if start is not None:
        out = out.filter(F.col(column) >= F.lit(start))
    if end is not None:
        out = out.filter(F.col(column) <= F.lit(end))
    for name, value in equals.items():
        if value is not None:
            out = out.filter(F.col(name) == F.lit(value))
    return out


def top_one(df: DataFrame, order: str, descending: bool = True) -> DataFrame:
    """The single row with the greatest (or least) ``order``."""
    return df.orderBy(F.col(order).desc() if descending else F.col(order).asc()).limit(1)


def ordered_page(df: DataFrame, order: Sequence[str], limit: int = 1000) -> DataFrame:
    """The first ``limit`` rows in ascending ``order``; no offset.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    best ``limit`` rows, so no full sort happens.
    """
    check_limit(limit)
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(limit)
