"""Operators on small hand-built series, checked against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from macroseries.operators import aggregates, calendar, windows
from macroseries.operators.merge import sequential_ids

D = dt.date


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_asof_join_takes_latest_on_or_before_and_never_looks_ahead(spark):
    left = spark.createDataFrame(
        [("A", D(2024, 1, 1)), ("A", D(2024, 1, 3)), ("A", D(2024, 1, 5)), ("B", D(2024, 1, 4)),
         ("C", D(2024, 1, 9))],
        "k string, d date")
    right = spark.createDataFrame(
        [("A", D(2024, 1, 2), 10.0), ("A", D(2024, 1, 3), 11.0), ("A", D(2024, 1, 6), 12.0),
         ("B", D(2024, 1, 5), 20.0)],
        "k string, rd date, v double")
    out = calendar.asof_join(left, right, "d", "rd", by=["k"]).orderBy("k", "d")
    assert rows(out, "k", "d", "rd", "v") == [
        ("A", D(2024, 1, 1), None, None),          # nothing on or before
        ("A", D(2024, 1, 3), D(2024, 1, 3), 11.0),  # same-day match
        ("A", D(2024, 1, 5), D(2024, 1, 3), 11.0),  # 6 Jan is ahead, so not used
        ("B", D(2024, 1, 4), None, None),
        ("C", D(2024, 1, 9), None, None),           # key absent on the right
    ]


def test_asof_join_plan_has_no_nested_loop_or_cartesian_join(spark):
    left = spark.createDataFrame([("A", D(2024, 1, 1))], "k string, d date")
    right = spark.createDataFrame([("A", D(2024, 1, 1), 1.0)], "k string, rd date, v double")
    plan = calendar.asof_join(left, right, "d", "rd", by=["k"])._jdf.queryExecution() \
        .executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_fill_forward_carries_last_value_per_key(spark):
    df = spark.createDataFrame(
        [("A", 1, 1.0), ("A", 2, None), ("A", 3, 3.0), ("A", 4, None), ("B", 1, None)],
        "k string, t int, v double")
    out = calendar.fill_forward(df, ["k"], "t", ["v"]).orderBy("k", "t")
    assert [r.v for r in out.collect()] == [1.0, 1.0, 3.0, 3.0, None]


def test_daily_spine_includes_leap_day_and_skips_reversed_or_null_bounds(spark):
    bounds = spark.createDataFrame(
        [("X", D(2024, 2, 27), D(2024, 3, 1)), ("Y", D(2024, 3, 2), D(2024, 3, 1)),
         ("Z", None, None)],
        "country string, min_date date, max_date date")
    out = calendar.daily_spine(bounds).orderBy("cal_date")
    assert rows(out, "country", "cal_date") == [
        ("X", D(2024, 2, 27)), ("X", D(2024, 2, 28)), ("X", D(2024, 2, 29)), ("X", D(2024, 3, 1))]


def test_month_end_spine_runs_past_the_last_date(spark):
    bounds = spark.createDataFrame([("X", D(2024, 1, 15), D(2024, 3, 2))],
                                   "country string, min_date date, max_date date")
    out = calendar.month_end_spine(bounds).orderBy("month_end")
    assert [r.month_end for r in out.collect()] == [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)]


def _series(spark, values):
    return spark.createDataFrame(
        [("P", D(2024, 1, 1) + dt.timedelta(days=i), Decimal(str(v))) for i, v in enumerate(values)],
        "k string, d date, v decimal(18,6)")


def test_pct_change_is_null_first_and_rounds_half_away_from_zero(spark):
    df = _series(spark, [200, 200.01, 100])
    out = windows.pct_change(df, "d", "v", 1, ["k"]).orderBy("d")
    # 0.005 % is an exact tie and rounds away from zero.
    assert [r.pct_change for r in out.collect()] == [None, 0.01, -50.0]


def test_drawdown_is_never_positive_and_zero_on_new_peak(spark):
    df = _series(spark, [10, 12, 9, 12, 15])
    out = windows.drawdown(df, "d", "v", ["k"]).orderBy("d").collect()
    assert [float(r.running_max) for r in out] == [10, 12, 12, 12, 15]
    assert [r.drawdown_pct for r in out] == [0.0, 0.0, -25.0, 0.0, 0.0]


def test_compound_factor_uses_strictly_earlier_rows(spark):
    df = spark.createDataFrame([("NG", 2020, Decimal("10")), ("NG", 2021, Decimal("25")),
                                ("NG", 2022, Decimal("20"))],
                               "country string, year int, r decimal(18,14)")
    out = windows.compound_factor(df, "year", "r", ["country"]).orderBy("year").collect()
    assert [round(r.factor, 12) for r in out] == [1.0, 1.1, 1.375]


def test_compound_factor_fails_on_minus_hundred_percent(spark):
    df = spark.createDataFrame([("NG", 2020, Decimal("-100"))],
                               "country string, year int, r decimal(18,14)")
    with pytest.raises(Exception, match="-100"):
        windows.compound_factor(df, "year", "r", ["country"]).collect()


def test_rolling_volatility_drops_first_row_and_slides(spark):
    values = [100 * (1.01 if i % 2 else 0.99) ** i for i in range(40)]
    df = _series(spark, values)
    out = windows.rolling_volatility(df, "d", "v", 30, 252, ["k"], name="vol").orderBy("d")
    got = [r.vol for r in out.collect()]
    assert len(got) == 39
    assert got[0] is None  # one return
    import math
    import statistics
    rates = [float(Decimal(str(v)).quantize(Decimal("0.000001"))) for v in values]
    rets = [math.log(b / a) for a, b in zip(rates, rates[1:])]
    for i in (1, 10, 38):
        window = rets[max(0, i - 29): i + 1]
        assert got[i] == pytest.approx(round(statistics.stdev(window) * math.sqrt(252) * 100, 2),
                                       abs=0.011)


def test_constant_series_has_zero_volatility(spark):
    out = windows.rolling_volatility(_series(spark, [5] * 5), "d", "v", 30, 252, ["k"], name="vol")
    assert [r.vol for r in out.orderBy("d").collect()] == [None, 0.0, 0.0, 0.0]


def test_period_last_takes_the_last_observation_of_each_year(spark):
    df = spark.createDataFrame(
        [("X", D(2023, 12, 29), Decimal("5")), ("X", D(2023, 6, 1), Decimal("9")),
         ("X", D(2024, 1, 2), Decimal("7"))], "k string, d date, v decimal(14,2)")
    out = aggregates.period_last(df, "d", "v", "year", ["k"]).orderBy("year")
    assert rows(out, "year", "last_date", "last_value") == [
        (2023, D(2023, 12, 29), Decimal("5.00")), (2024, D(2024, 1, 2), Decimal("7.00"))]


def test_correlation_of_a_constant_column_is_null_not_an_error(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)], "a double, b double")
    assert df.agg(aggregates.correlation("a", "b").alias("c")).first().c is None
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0)], "a double, b double")
    assert df2.agg(aggregates.correlation("a", "b").alias("c")).first().c == pytest.approx(
        0.9933992677987828)


def test_sequential_ids_follow_key_order_across_groups(spark):
    keys = [("B", D(2024, 1, 2)), ("A", D(2024, 1, 3)), ("A", D(2024, 1, 1)), ("C", D(2023, 5, 5))]
    df = spark.createDataFrame(keys, "k string, d date")
    out = sequential_ids(df, ["k", "d"], F.lit(100)).orderBy("id")
    assert rows(out, "id", "k", "d") == [
        (100, "A", D(2024, 1, 1)), (101, "A", D(2024, 1, 3)), (102, "B", D(2024, 1, 2)),
        (103, "C", D(2023, 5, 5))]


def test_row_counts_reports_empty_tables(spark):
    empty = spark.createDataFrame([], "x int")
    full = spark.range(3)
    out = aggregates.row_counts({"a": full, "b": empty}).orderBy("tbl")
    assert rows(out, "tbl", "n") == [("a", 3), ("b", 0)]


def test_asof_join_matches_brute_force_with_repeated_and_null_left_rows(spark):
    left_rows = [("A", D(2024, 1, 3))] * 5 + [("A", D(2024, 1, 7)), ("A", None),
                                             (None, D(2024, 1, 4)), ("B", D(2024, 1, 1))] * 2
    right_rows = [("A", D(2024, 1, 2), 1.0), ("A", D(2024, 1, 6), 2.0), ("B", D(2024, 1, 2), 3.0),
                  (None, D(2024, 1, 1), 4.0)]
    left = spark.createDataFrame(left_rows, "k string, d date")
    right = spark.createDataFrame(right_rows, "k string, rd date, v double")

    def brute(k, d):
        if d is None:
            return None
        cands = [(rd, v) for rk, rd, v in right_rows if rk == k and rd <= d]
        return max(cands)[1] if cands else None

    got = sorted(rows(calendar.asof_join(left, right, "d", "rd", by=["k"]), "k", "d", "v"),
                 key=repr)
    assert got == sorted([(k, d, brute(k, d)) for k, d in left_rows], key=repr)
