"""Helpers that several operators of this package use."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
