"""Staging views: cleaned, renamed raw tables that the marts read.

Each is a projection and a filter on one raw table, so Catalyst pushes the
predicate into the Parquet scan and reads only the listed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_fx(raw: DataFrame) -> DataFrame:
    """Exchange rates with a positive rate; ``source`` dropped."""
    return (raw.filter(F.col("rate").isNotNull() & (F.col("rate") > 0))
            .select("id", "base_currency", "target_currency", "rate", "rate_date", "loaded_at"))


def clean_gold(raw: DataFrame) -> DataFrame:
    """Gold closes above zero, renamed ``gold_close_usd``; ``source`` kept."""
    return (raw.filter(F.col("close_usd").isNotNull() & (F.col("close_usd") > 0))
            .select("id", "price_date", F.col("close_usd").alias("gold_close_usd"),
                    "source", "loaded_at"))


def clean_inflation(raw: DataFrame) -> DataFrame:
    """Published inflation figures (deflation included), ``inflation_rate_pct``."""
    return (raw.filter(F.col("inflation").isNotNull())
            .select("id", "country", "year", F.col("inflation").alias("inflation_rate_pct"),
                    "loaded_at"))


def clean_deposit_rates(raw: DataFrame) -> DataFrame:
    """Published rates of type exactly ``deposit``, renamed ``deposit_rate_pct``."""
    return (raw.filter((F.col("rate_type") == "deposit") & F.col("rate_pct").isNotNull())
            .select("id", "country", "year", F.col("rate_pct").alias("deposit_rate_pct"),
                    "loaded_at"))


def clean_index(raw: DataFrame) -> DataFrame:
    """Share index levels above zero; ``source`` dropped."""
    return (raw.filter(F.col("asi_value").isNotNull() & (F.col("asi_value") > 0))
            .select("id", "index_code", "index_date", "asi_value", "loaded_at"))
