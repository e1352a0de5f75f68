"""Properties that hold for every input: partitioning, keys, anchors and plans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from macroseries.operators import staging
from macroseries.plans import marts, serving
from macroseries.sources import replies
from macroseries.sources.tables import read_table
from support import data_dir

RAW = ("exchange_rates", "gold_prices", "share_index", "inflation", "interest_rates", "markets")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "MapInArrow", "FlatMapCoGroupsInPandas")


def _raw(spark, scale, partitions=None):
    out = {}
    for name in RAW:
        df = read_table(spark, data_dir(scale), name)
        out[name] = df.repartition(partitions) if partitions else df
    return out


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("mart", ["fx_history", "returns_comparison", "fx_volatility",
                                  "gold_in_local_currency", "index_drawdown", "annual_summary",
                                  "asset_correlation", "purchasing_power"])
def test_marts_do_not_depend_on_partitioning(spark, mart):
    one = marts.build_marts(_raw(spark, "odd", 1))[mart]
    many = marts.build_marts(_raw(spark, "odd", 7))[mart]
    assert _sorted(one) == _sorted(many)


def test_keyed_volatility_equals_separate_runs_per_pair(spark):
    fx = staging.clean_fx(read_table(spark, data_dir("odd"), "exchange_rates"))
    together = _sorted(marts.fx_volatility(fx))
    pairs = fx.select("base_currency", "target_currency").distinct().collect()
    apart = []
    for base, target in pairs:
        one = fx.filter((F.col("base_currency") == base) & (F.col("target_currency") == target))
        apart.extend(_sorted(marts.fx_volatility(one)))
    assert together == sorted(apart, key=repr)


def test_keyed_drawdown_equals_separate_runs_per_index(spark):
    index = staging.clean_index(read_table(spark, data_dir("odd"), "share_index"))
    together = _sorted(marts.index_drawdown(index))
    apart = []
    for (code,) in index.select("index_code").distinct().collect():
        apart.extend(_sorted(marts.index_drawdown(index.filter(F.col("index_code") == code))))
    assert together == sorted(apart, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_positions_start_at_the_principal(spark, scale):
    rc = marts.build_marts(_raw(spark, scale))["returns_comparison"]
    first = (rc.groupBy("country")
             .agg(F.min_by(F.struct("usd_position_ngn", "gold_position_ngn", "ngx_position_ngn"),
                           "price_date").alias("p"))
             .select("p.*").collect())
    assert first
    assert all(tuple(r) == (1_000_000.0, 1_000_000.0, 1_000_000.0) for r in first)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drawdown_is_never_positive(spark, scale):
    dd = marts.build_marts(_raw(spark, scale))["index_drawdown"]
    assert dd.filter(F.col("drawdown_from_peak_pct") > 0).count() == 0


def _plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(True)
    return text.getvalue()


def test_no_python_evaluation_in_any_plan(spark):
    raw = _raw(spark, "sf0.001")
    directory = data_dir("sf0.001")
    frames = list(marts.build_marts(raw).values())
    frames += [
        replies.fx_daily_from_json(read_table(spark, directory, "fx_responses")),
        replies.fx_series_from_json(read_table(spark, directory, "fx_responses")),
        replies.gold_from_json(read_table(spark, directory, "gold_responses")),
        replies.gold_from_csv(read_table(spark, directory, "gold_csv_lines")),
        replies.index_from_json(read_table(spark, directory, "index_responses")),
        replies.inflation_from_json(read_table(spark, directory, "indicator_responses")),
        serving.latest_rates(raw["exchange_rates"]),
    ]
    for df in frames:
        plan = _plan(df)
        assert not [node for node in PYTHON_NODES if node in plan], plan
