"""The declared data checks over the staging views and the marts.

``quality_report`` runs them all and returns one row per check:
``(model, check, column, failures, passed)``. Checks of one model that
only need row predicates (not-null, ranges) are counted
with ``count_if`` in the same grouped aggregation as the model's first
uniqueness check, so each model is read once for both kinds. Uniqueness of a series table is checked on its full
key (for example index and date), since every series table holds many
series.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from macroseries.operators import staging
from macroseries.plans.marts import build_marts


@dataclass(frozen=True)
class Check:
    kind: str                     # not_null | unique | accepted_values | accepted_range
    columns: tuple[str, ...]
    values: tuple = ()            # accepted values
    lo: float | None = None       # range bounds, inclusive
    hi: float | None = None


def _not_null(*cols: str) -> list[Check]:
    return [Check("not_null", (c,)) for c in cols]


# Stands for the currencies of the configured markets, which a run looks up.
MARKET_CURRENCIES = ("market currencies",)

MODEL_CHECKS: dict[str, list[Check]] = {
    "stg_exchange_rates": [*_not_null("id", "rate", "rate_date"), Check("unique", ("id",)),
                           Check("accepted_values", ("base_currency",), MARKET_CURRENCIES)],
    "stg_gold_prices": [*_not_null("id", "gold_close_usd"), Check("unique", ("id",)),
                        Check("accepted_values", ("source",), ("stooq", "goldapi"))],
    "stg_inflation": [*_not_null("id", "inflation_rate_pct"), Check("unique", ("id",))],
    "stg_interest_rates": [*_not_null("id", "deposit_rate_pct"), Check("unique", ("id",))],
    "stg_share_index": [*_not_null("id", "index_date", "asi_value"), Check("unique", ("id",)),
                        Check("unique", ("index_code", "index_date"))],
    "purchasing_power": [*_not_null("year", "inflation_rate_pct", "cumulative_inflation_factor",
                                    "real_value_of_1m_naira"),
                         Check("unique", ("country", "year"))],
    "fx_history": [*_not_null("month", "base_currency", "avg_monthly_rate"),
                   Check("accepted_values", ("base_currency",), MARKET_CURRENCIES)],
    "real_savings_return": [*_not_null("year", "inflation_rate_pct", "deposit_rate_pct",
                                       "approx_real_return_pct", "fisher_real_return_pct",
                                       "real_return_flag"),
                            Check("unique", ("country", "year")),
                            Check("accepted_values", ("real_return_flag",),
                                  ("positive_real_return", "negative_real_return"))],
    "returns_comparison": [*_not_null("price_date", "usd_ngn_rate", "gold_close_usd",
                                      "asi_value", "usd_position_ngn", "gold_position_ngn",
                                      "ngx_position_ngn"),
                           Check("unique", ("country", "price_date"))],
    "fx_volatility": [*_not_null("base_currency", "rate_date", "rate"),
                      Check("unique", ("base_currency", "target_currency", "rate_date"))],
    "gold_in_local_currency": [*_not_null("price_date", "gold_close_usd", "usd_ngn_rate",
                                          "gold_price_ngn_per_oz", "gold_price_ngn_per_gram"),
                               Check("unique", ("target_currency", "price_date"))],
    "index_drawdown": [*_not_null("index_date", "asi_value", "running_peak_to_date",
                                  "drawdown_from_peak_pct"),
                       Check("unique", ("index_code", "index_date")),
                       Check("accepted_range", ("drawdown_from_peak_pct",), hi=0)],
    "annual_summary": [*_not_null("year"), Check("unique", ("country", "year"))],
    "asset_correlation": [*_not_null("months_used"),
                          *[Check("accepted_range", (c,), lo=-1, hi=1)
                            for c in ("usd_gold_correlation", "usd_asi_correlation",
                                      "gold_asi_correlation")]],
}


def _failing(check: Check) -> Column:
    col = F.col(check.columns[0])
    if check.kind == "not_null":
        return col.isNull()
    if check.kind == "accepted_values":
        return col.isNotNull() & ~col.isin(list(check.values))
    if check.kind == "accepted_range":
        bad = F.lit(False)
        if check.lo is not None:
            bad = bad | (col < F.lit(check.lo))
        if check.hi is not None:
            bad = bad | (col > F.lit(check.hi))
        return F.coalesce(bad, F.lit(False))
    raise ValueError(check.kind)


def _row(model: str, check: Check, failures: Column) -> Column:
    return F.struct(F.lit(model).alias("model"), F.lit(check.kind).alias("check"),
                    F.lit(",".join(check.columns)).alias("column"),
                    failures.cast("bigint").alias("failures"))


def _present(columns: tuple[str, ...]) -> Column:
    present = F.lit(True)
    for name in columns:
        present = present & F.col(name).isNotNull()
    return present


def _duplicated_keys(groups: DataFrame, columns: tuple[str, ...]) -> Column:
    # Keys with a null part are not values, so they never count as repeated.
    return F.count_if(_present(columns) & (F.col("_n") > 1))


def _row_checks(checks: list[Check]) -> list[Check]:
    """Checks that look at one row at a time."""
    return [c for c in checks if c.kind in ("not_null", "accepted_range")]


def counting(model: str, df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df``, and the failures of its model's row checks once it has been written."""
    seen = Observation(model)
    failing = [F.count_if(_failing(c)).alias(f"c{i}") for i, c in enumerate(_row_checks(MODEL_CHECKS[model]))]
    return df.observe(seen, *failing), seen


def check_model(model: str, df: DataFrame, checks: list[Check], counted: Observation | None = None
                ) -> list[DataFrame]:
    """Result rows of one model's checks, as small DataFrames.

    The row checks (not-null, ranges) ride along with the
    model's first uniqueness check: rows are grouped by that check's
    columns, each group counts its rows and its failing rows (a partial
    aggregation), and one global aggregation over the groups gives every
    count. So the model is read once for all of them. Each further
    uniqueness check, and each check of accepted values, is one more aggregation. A model without a
    uniqueness check is counted in a single global aggregation. Row checks that
    were ``counted`` while the model was written need no reading at all.
    """
    row_checks = _row_checks(checks)
    known = []
    if counted is not None:
        rows = [_row(model, c, F.lit(counted.get[f"c{i}"])) for i, c in enumerate(row_checks)]
        known = [df.sparkSession.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")]
        row_checks = []
    unique = [c for c in checks if c.kind == "unique"]
    failing = [F.count_if(_failing(c)).alias(f"_c{i}") for i, c in enumerate(row_checks)]
    if unique:
        first = unique[0]
        groups = df.groupBy(*first.columns).agg(F.count(F.lit(1)).alias("_n"), *failing)
        totals = groups.agg(*[F.coalesce(F.sum(f"_c{i}"), F.lit(0)).alias(f"_c{i}")
                              for i in range(len(row_checks))],
                            _duplicated_keys(groups, first.columns).alias("_u"))
        rows = [_row(model, c, F.col(f"_c{i}")) for i, c in enumerate(row_checks)]
        rows.append(_row(model, first, F.col("_u")))
    elif row_checks:
        totals = df.agg(*failing)
        rows = [_row(model, c, F.col(f"_c{i}")) for i, c in enumerate(row_checks)]
    else:
        rows = []
    parts = known + ([totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")] if rows else [])
    for c in checks:
        if c.kind == "accepted_values":
            parts.append(df.where(_failing(c)).agg(F.count_distinct(c.columns[0]).alias("_f"))
                         .select(_row(model, c, F.col("_f")).alias("r")).select("r.*"))
    for c in unique[1:]:
        groups = df.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(_duplicated_keys(groups, c.columns).alias("_f"))
                     .select(_row(model, c, F.col("_f")).alias("r")).select("r.*"))
    return parts


def quality_report(models: dict[str, DataFrame], markets: DataFrame,
                   counted: dict[str, Observation] | None = None) -> DataFrame:
    """Run every declared check on the given models; one row per check.

    Currency codes are accepted if a row of ``markets`` has them. ``counted`` has
    what ``counting`` gave for models that have been written since.

    ``failures`` counts failing rows (for uniqueness, repeated keys; for accepted values, distinct other values) and
    ``passed`` is true when there are none.
    """
    known = tuple(r["currency"] for r in markets.select("currency").dropna().distinct().collect())
    parts = []
    for model, checks in MODEL_CHECKS.items():
        if model in models:
            checks = [replace(c, values=known) if c.values == MARKET_CURRENCIES else c for c in checks]
            parts.extend(check_model(model, models[model], checks, (counted or {}).get(model)))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0)


def staging_views(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five staging views of the raw tables, by model name."""
    return {
        "stg_exchange_rates": staging.clean_fx(raw["exchange_rates"]),
        "stg_gold_prices": staging.clean_gold(raw["gold_prices"]),
        "stg_inflation": staging.clean_inflation(raw["inflation"]),
        "stg_interest_rates": staging.clean_deposit_rates(raw["interest_rates"]),
        "stg_share_index": staging.clean_index(raw["share_index"]),
    }


def all_models(raw: dict[str, DataFrame], marts: dict[str, DataFrame] | None = None
               ) -> dict[str, DataFrame]:
    """Staging views plus marts (built from ``raw`` unless given)."""
    return {**staging_views(raw), **(marts if marts is not None else build_marts(raw))}
