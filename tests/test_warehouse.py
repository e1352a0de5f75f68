"""Tables that last from run to run: published marts, served pages and catching up on loads."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from macroseries.operators.merge import upsert
from macroseries.plans import jobs, marts, quality
from macroseries.schemas import INFLATION
from macroseries.sources.tables import read_table, table_path
from macroseries.store import TableStore
from pyspark.sql import functions as F
from support import data_dir

D = dt.date


@pytest.fixture()
def store(spark, scratch):
    source = data_dir("sf0.001")
    return TableStore(spark, f"{scratch}/warehouse", {n: table_path(source, n) for n in jobs.RAW})


def test_marts_are_replaced_and_pages_read_the_published_one(spark, store):
    source = data_dir("sf0.001")
    jobs.refresh_marts(spark, source, store)
    jobs.purchasing_power(spark, source, store)
    assert store.versions("purchasing_power") == [1, 2] and store.versions("fx_history") == [1]
    marked = store.read("purchasing_power").withColumn("real_value_of_1m_naira", F.lit(1.0))
    store.publish("purchasing_power", marked)  # made up, to tell the published mart from a new one
    page = jobs.query_purchasing_power(spark, source, store=store).collect()
    assert page and {r.real_value_of_1m_naira for r in page} == {1.0}


def test_report_on_published_marts_covers_every_check(spark, store):
    report = jobs.quality_report_published(spark, data_dir("sf0.001"), store).collect()
    assert len(report) == 47 and {r.model for r in report} == set(marts.MARTS)
    bad = store.read("fx_history").limit(3).withColumn("base_currency", F.lit("XXX"))  # made-up currency
    store.publish("fx_history", bad.withColumn("month", F.lit(None).cast("date")))
    report = {(r.model, r.check, r.column): r.failures for r in
              jobs.quality_report_published(spark, data_dir("sf0.001"), store).collect()}
    assert report["fx_history", "accepted_values", "base_currency"] == 1
    assert report["fx_history", "not_null", "month"] == 3


def test_catching_up_twice_inserts_nothing_new(spark, store):
    source, last = data_dir("sf0.001"), D(2026, 6, 23)
    sizes = {n: store.read(n).count() for n in jobs.RAW}
    log = jobs.catch_up_loads(spark, source, D(2026, 6, 22), last, store).collect()
    assert len(log) == 10
    for row in log:
        sizes[row.tbl] += row.inserted
        assert row.n == sizes[row.tbl] and row.revised <= row.updated
    assert sum(r.inserted for r in log) > 0
    again = jobs.catch_up_loads(spark, source, D(2026, 6, 22), last, store).collect()
    assert sum(r.inserted for r in again) == 0 and {r.tbl: r.n for r in again} == sizes


def test_small_batches_do_not_shuffle_the_target(spark, scratch):
    rows = spark.range(200_000).select(
        "id", F.col("id").cast("string").alias("country"), F.lit(2024).alias("year"),
        F.rand(1).cast("decimal(18,14)").alias("inflation"), F.lit("x").alias("source"),
        F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz").alias("loaded_at"))
    rows.write.parquet(f"{scratch}/target")
    target = spark.read.parquet(f"{scratch}/target")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        merged = upsert(target, target.limit(5), INFLATION, F.col("loaded_at"))
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The target meets the batch twice: to update its rows, and to find the known keys.
    assert "BroadcastHashJoin" in plan and "LeftOuter, BuildRight" in plan and "LeftSemi, BuildRight" in plan
    assert merged.count() == 200_000


def test_daily_runs_build_on_one_another_and_count_checks_while_writing(spark, store):
    source = data_dir("sf0.001")
    sizes = []
    for day in (D(2026, 6, 23), D(2026, 6, 24)):
        report = jobs.run_daily_etl(spark, source, day, dt.datetime.combine(day, dt.time(6)), store).collect()
        sizes.append(store.read("exchange_rates").count())
    loaded = {r.loaded_at.date() for r in store.read("exchange_rates").select("loaded_at").distinct().collect()}
    assert sizes[1] > sizes[0] and {D(2026, 6, 23), D(2026, 6, 24)} <= loaded
    raw = {n: store.read(n) for n in jobs.RAW} | {"markets": read_table(spark, source, "markets")}
    again = quality.quality_report(quality.all_models(raw), raw["markets"]).collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, again))


def test_a_page_of_one_series_skips_row_groups(spark, store, monkeypatch):
    monkeypatch.setattr("macroseries.store.ROW_GROUP_BYTES", 16_384)
    mart = jobs.fx_volatility(spark, data_dir("sf0.001"), store)
    files = [pq.ParquetFile(f.removeprefix("file:")) for f in mart.inputFiles()]
    groups = [f.metadata.row_group(i) for f in files for i in range(f.metadata.num_row_groups)]
    ranges = [[g.column(i).statistics for i in range(2)] for g in groups]
    read = sum(base.min <= "USD" <= base.max and target.min <= "NGN" <= target.max for base, target in ranges)
    assert mart.columns[:2] == jobs.PAIR and 0 < read < len(groups) / 3


def test_corrections_name_changed_figures_once(spark, store):
    source, day = data_dir("sf0.001"), D(2026, 6, 30)
    found = jobs.published_corrections(spark, source, day, day, store)
    rows = found.collect()
    assert rows and {r.mart for r in rows} <= set(marts.MARTS)
    assert len({tuple(r)[:4] for r in rows}) == len(rows) and all(r.old_value != r.new_value for r in rows)
    assert all(len(store.versions(name)) == 1 for name in marts.MARTS)
    assert jobs.published_corrections(spark, source, day, day, store).count() == 0
