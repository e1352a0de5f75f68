"""Numeric column helpers.

Reported figures are rounded half away from zero. Spark's ``round``
already rounds that way, on decimals exactly and on doubles by their
shortest decimal form, so ``round_to`` only fixes the output type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to(value: Column, places: int) -> Column:
    """``value`` rounded half away from zero to ``places``, as a double."""
    return F.round(value, places).cast("double")


def pct_change(value: Column, previous: Column) -> Column:
    """``(value - previous) / previous * 100``; null when previous is null or 0."""
    return F.try_divide(value - previous, F.nullif(previous, F.lit(0))) * 100


def ratio_log(value: Column, previous: Column) -> Column:
    """``ln(value / previous)`` as a double; null when previous is null or 0."""
    return F.ln(F.try_divide(value, F.nullif(previous, F.lit(0))).cast("double"))


def growth_factor(pct: Column) -> Column:
    """``1 + pct / 100`` as a double, the growth of one unit over a period."""
    return F.lit(1.0) + pct.cast("double") / 100.0
