"""Keyed upserts, conforming and versioned writes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from macroseries.operators.merge import conform
from macroseries.plans import loads
from macroseries.schemas import EXCHANGE_RATES
from macroseries.store import TableStore

D = dt.date
L = dt.datetime(2026, 6, 30, 6, 0)
OLD = dt.datetime(2026, 1, 1)
FX_SCHEMA = ("response_id bigint, base string, quote string, req_date date, req_from date, "
             "req_to date, body string, fetched_at timestamp_ntz")


def _target(spark):
    data = [(1, "USD", "NGN", Decimal("1500"), D(2026, 6, 26), None, OLD),
            (7, "USD", "NGN", Decimal("1510"), D(2026, 6, 29), "frankfurter", OLD),
            (3, "EUR", "NGN", Decimal("1700"), D(2026, 6, 29), "frankfurter", OLD)]
    return spark.createDataFrame(data, EXCHANGE_RATES.schema)


def _replies(spark):
    t = dt.datetime(2026, 6, 30, 1)
    # Made-up daily replies: a retry with a revised value and an exact copy.
    data = [
        (10, "USD", "NGN", D(2026, 6, 29), None, None, '[{"rate":1520.5}]', t),
        (11, "USD", "NGN", D(2026, 6, 29), None, None, '[{"rate":1521.5}]', t),
        (9, "USD", "NGN", D(2026, 6, 29), None, None, '[{"rate":1519}]', t + dt.timedelta(hours=1)),
        (12, "GBP", "NGN", D(2026, 6, 29), None, None, '[{"rate":2000}]', t),
        (12, "GBP", "NGN", D(2026, 6, 29), None, None, '[{"rate":2000}]', t),
        (13, "USD", "NGN", D(2026, 6, 26), None, None, '[{"rate":1499}]', t),
        (14, "USD", "NGN", D(2026, 6, 28), None, None, '[{"rate":1501}]', t),
    ]
    return spark.createDataFrame(data, FX_SCHEMA)


def test_daily_load_merges_by_key_and_numbers_new_keys(spark):
    out = loads.load_daily_fx(_target(spark), _replies(spark), D(2026, 6, 30), 1, L)
    got = sorted((r.id, r.base_currency, r.rate_date, r.rate, r.source, r.loaded_at)
                 for r in out.collect())
    assert got == [
        (1, "USD", D(2026, 6, 26), Decimal("1500.000000"), None, OLD),   # not in batch
        (3, "EUR", D(2026, 6, 29), Decimal("1700.000000"), "frankfurter", OLD),
        (7, "USD", D(2026, 6, 29), Decimal("1519.000000"), "frankfurter", L),  # latest delivery
        (8, "GBP", D(2026, 6, 29), Decimal("2000.000000"), "frankfurter", L),  # new key
    ]


def test_upsert_is_idempotent(spark):
    once = loads.upsert_fx(_target(spark), _replies(spark), L)
    twice = loads.upsert_fx(once, _replies(spark), L)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_empty_batch_changes_nothing(spark):
    out = loads.load_daily_fx(_target(spark), _replies(spark), D(2020, 1, 1), 1, L)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, _target(spark).collect()))


@pytest.mark.parametrize("row, message", [
    (("USDX", "NGN", Decimal("1"), D(2026, 1, 1)), "longer than 3"),
    (("USD", None, Decimal("1"), D(2026, 1, 1)), "null target_currency"),
    (("USD", "NGN", Decimal("1000000000000"), D(2026, 1, 1)), "out of range"),
    (("USD", "NGN", Decimal("999999999999.9999995"), D(2026, 1, 1)), "out of range"),
])
def test_conform_fails_the_whole_batch(spark, row, message):
    df = spark.createDataFrame([("USD", "NGN", Decimal("2"), D(2026, 1, 2)), row],
                               "base_currency string, target_currency string, "
                               "rate decimal(38,18), rate_date date")
    with pytest.raises(Exception, match=message):
        conform(df, EXCHANGE_RATES, L).collect()


def test_conform_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("USD", "NGN", Decimal("-0.0000005"), D(2026, 1, 2)),
                                ("USD", "NGN", Decimal("0.0000015"), D(2026, 1, 3))],
                               "base_currency string, target_currency string, "
                               "rate decimal(38,18), rate_date date")
    got = [r.rate for r in conform(df, EXCHANGE_RATES, L).orderBy("rate_date").collect()]
    assert got == [Decimal("-0.000001"), Decimal("0.000002")]


def test_failed_write_leaves_the_table_unchanged(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    first = store.publish("exchange_rates", _target(spark))
    assert store.versions("exchange_rates") == [1]
    bad = first.withColumn("rate", F.when(F.col("id") == 3, F.raise_error(F.lit("boom")))
                           .otherwise(F.col("rate")).cast("decimal(18,6)"))
    with pytest.raises(Exception, match="boom"):
        store.publish("exchange_rates", bad)
    assert store.versions("exchange_rates") == [1]
    assert store.read("exchange_rates").count() == 3
    store.publish("exchange_rates", first)
    assert len(store.versions("exchange_rates")) == 2


def test_publish_all_commits_the_good_tables_and_raises_the_failure(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    good = _target(spark)
    bad = good.withColumn("rate", F.raise_error(F.lit("boom")).cast("decimal(18,6)"))
    with pytest.raises(Exception, match="boom"):
        store.publish_all({"exchange_rates": lambda: good, "other_rates": lambda: bad})
    assert store.versions("exchange_rates") == [1]
    assert store.versions("other_rates") == []
    written = store.publish_all({"exchange_rates": lambda: good, "other_rates": lambda: good})
    assert {n: df.count() for n, df in written.items()} == {"exchange_rates": 3, "other_rates": 3}


def test_gold_reply_beats_csv_and_replaces_source(spark):
    target = spark.createDataFrame(
        [(5, D(2025, 12, 1), Decimal("1400.00"), "manual", OLD)],
        "id bigint, price_date date, close_usd decimal(10,2), source string, "
        "loaded_at timestamp_ntz")
    lines = spark.createDataFrame(
        [("a.csv", 1, "Date,Close"), ("a.csv", 2, "2025-12-01,1401"),
         ("a.csv", 3, "2025-12-02,1402"), ("b.csv", 1, "Date,Close"), ("b.csv", 2, "2025-12-02,1403")],
        "file_name string, line_no int, line string")
    gold = spark.createDataFrame(
        [(1, D(2025, 12, 1), '{"price_close":1410.5}', dt.datetime(2025, 12, 2))],
        "response_id bigint, req_date date, body string, fetched_at timestamp_ntz")
    out = loads.upsert_gold(target, lines, gold, L).orderBy("price_date").collect()
    assert [(r.id, r.price_date, r.close_usd, r.source) for r in out] == [
        (5, D(2025, 12, 1), Decimal("1410.50"), "goldapi"),
        (6, D(2025, 12, 2), Decimal("1402.00"), "stooq"),   # larger line number wins
    ]
