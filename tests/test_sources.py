"""Reply parsers on small made-up replies, including broken ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from macroseries.plans import loads
from macroseries.schemas import GOLD_CSV_LINES, GOLD_RESPONSES, INDEX_RESPONSES, INDICATOR_RESPONSES
from macroseries.sources import replies

D = dt.date
T0 = dt.datetime(2026, 6, 1, 6, 0)

FX_SCHEMA = ("response_id bigint, base string, quote string, req_date date, req_from date, "
             "req_to date, body string, fetched_at timestamp_ntz")


def test_fx_daily_keeps_request_date_and_first_element(spark):
    # Made-up provider replies, some deliberately broken.
    data = [
        (1, "USD", "NGN", D(2026, 6, 27), None, None,
         '[{"date":"2026-06-26","rate":1528.41},{"date":"2026-06-27","rate":9}]', T0),
        (2, "USD", "NGN", D(2026, 6, 28), None, None, '[{"date":"2026-06-26","rate":1.5e3}]', T0),
        (3, "USD", "NGN", D(2026, 6, 29), None, None, '[{"date":"2026-06-2', T0),
        (4, "USD", "NGN", D(2026, 6, 29), None, None, '[{"date":"2026-06-29","rate":null}]', T0),
        (5, "USD", "NGN", D(2026, 6, 29), None, None, "[]", T0),
        (6, "USD", "NGN", D(2026, 6, 29), None, None, None, T0),
        (7, "USD", "NGN", D(2026, 6, 29), None, None, '{"rate": 5}', T0),
        (8, "EUR", "GBP", D(2026, 6, 29), None, None, '[{"rate":0.0123455}]', T0),
        (8, "EUR", "GBP", D(2026, 6, 29), None, None, '[{"rate":0.0123455}]', T0),
    ]
    df = spark.createDataFrame(data, FX_SCHEMA)
    out = replies.fx_daily_from_json(df).orderBy("response_id")
    got = [(r.response_id, r.rate_date, r.rate) for r in out.collect()]
    assert got == [
        (1, D(2026, 6, 27), Decimal("1528.410000")),   # weekend request keeps its own date
        (2, D(2026, 6, 28), Decimal("1500.000000")),   # exponent form
        (8, D(2026, 6, 29), Decimal("0.012346")),      # tie rounds away from zero; copy once
    ]


def test_fx_series_one_row_per_element_pair_from_request(spark):
    body = ('[{"date":"2026-06-25","base":"XXX","quote":"YYY","rate":1.25},'
            '{"date":"bad","rate":2},{"date":"2026-06-26","rate":null},'
            '{"date":"2026-06-29","rate":9.87293e-05}]')
    df = spark.createDataFrame([(1, "USD", "HIJ", None, D(2026, 6, 1), D(2026, 6, 26), body, T0)],
                               FX_SCHEMA)
    out = replies.fx_series_from_json(df).orderBy("rate_date").collect()
    assert [(r.base_currency, r.target_currency, r.rate_date, r.rate) for r in out] == [
        ("USD", "HIJ", D(2026, 6, 25), Decimal("1.250000")),
        ("USD", "HIJ", D(2026, 6, 29), Decimal("0.000099")),  # outside the range, still kept
    ]


@pytest.mark.parametrize("columns", [("response_id",), ("base", "quote")])
def test_range_replies_of_one_file_are_unpacked_by_many_tasks(spark, columns):
    # Made-up range replies of many pairs, all in one partition.
    body = '[{"date":"2026-06-25","rate":1.25},{"date":"2026-06-26","rate":1.5}]'
    data = [(i, "USD", f"Q{i}", None, D(2026, 6, 25), D(2026, 6, 26), body, T0) for i in range(50)]
    df = spark.createDataFrame(data, FX_SCHEMA).coalesce(1)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # small partitions would be merged
    spark.conf.set(merging, "false")
    try:
        rows = replies.fx_elements(df, columns).select(F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(merging)
    assert len(rows) == 100 and len(set(rows)) > 2


def test_a_task_unpacks_a_bounded_amount_of_text_however_well_it_compresses(spark):
    # Made-up range replies that are alike, so that they need next to no room in a shuffle.
    body = "[" + ",".join(['{"date":"2026-06-25","rate":1.25}'] * 2_000) + "]"
    data = [(i, "USD", "HIJ", None, D(2026, 6, 25), D(2026, 6, 26), body, T0) for i in range(400)]
    rows = replies.fx_elements(spark.createDataFrame(data, FX_SCHEMA))
    tasks = rows.groupBy(F.spark_partition_id()).agg(F.countDistinct("response_id").alias("n")).collect()
    assert sum(t["n"] for t in tasks) == 400
    assert max(t["n"] for t in tasks) * len(body) < 2 * replies.TASK_TEXT


def test_gold_reply_rules(spark):
    schema = "response_id bigint, req_date date, body string, fetched_at timestamp_ntz"
    # Made-up gold replies covering each rule.
    data = [
        (1, D(2026, 1, 5), '{"price_close":0,"close":1363.165,"price":1364.52}', T0),
        (2, D(2026, 1, 6), '{"price_close":null,"close":null,"price":1196.47}', T0),
        (3, D(2026, 1, 7), '{"error":null,"price":1260.60}', T0),
        (4, D(2026, 1, 8), '{"error":"No data available for the requested date."}', T0),
        (5, D(2026, 1, 9), '{"price_close":1300.28,"price":1301.58}', T0),
        (6, D(2026, 1, 10), '{"price_close":0,"close":0}', T0),
        (7, D(2026, 1, 11), None, T0),
        (8, D(2026, 1, 12), '[{"price":1}]', T0),
    ]
    out = replies.gold_from_json(spark.createDataFrame(data, schema)).orderBy("response_id")
    assert [(r.response_id, r.close_usd) for r in out.collect()] == [
        (1, Decimal("1363.17")), (2, Decimal("1196.47")), (5, Decimal("1300.28"))]


def test_gold_csv_columns_found_by_header_name(spark):
    lines = [("f.csv", 1, "Close, Volume ,Date"), ("f.csv", 2, "1552.765,313987,2020-01-02"),
             ("f.csv", 3, ",300,2020-01-03"), ("f.csv", 4, "1540.34,,2020-01-06"),
             ("f.csv", 5, "")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    out = replies.gold_from_csv(df).orderBy("line_no").collect()
    assert [(r.line_no, r.price_date, r.close_usd, r.source) for r in out] == [
        (2, D(2020, 1, 2), Decimal("1552.77"), "stooq"),
        (4, D(2020, 1, 6), Decimal("1540.34"), "stooq"),
    ]


def test_indicator_pages_skip_errors_and_null_values(spark):
    schema = ("response_id bigint, indicator string, country string, page int, body string, "
              "fetched_at timestamp_ntz")
    page = ('[{"page":1,"pages":2},[{"country":{"id":"NG"},"date":"2025","value":20.754044694959312},'
            '{"country":{"id":"NG"},"date":"2026","value":null},'
            '{"country":{"id":"NG"},"date":"2024","value":-1.5}]]')
    data = [(1, "inflation", "NG", 1, page, T0),
            (2, "inflation", "NG", 2, '[{"message":[{"id":"120","value":"Invalid"}]}]', T0),
            (3, "inflation", "NG", 1, None, T0),
            (4, "deposit_rate", "NG", 1, page, T0)]
    df = spark.createDataFrame(data, schema)
    infl = replies.inflation_from_json(df).orderBy("year").collect()
    assert [(r.response_id, r.year, r.inflation) for r in infl] == [
        (1, 2024, Decimal("-1.50000000000000")), (1, 2025, Decimal("20.75404469495931"))]
    dep = replies.deposit_rates_from_json(df).collect()
    assert {(r.response_id, r.rate_type) for r in dep} == {(4, "deposit")}


def test_index_replies_need_success_true(spark):
    schema = ("response_id bigint, index_code string, req_from date, req_to date, body string, "
              "fetched_at timestamp_ntz")
    data = [
        (1, "NG-ASI", D(2026, 3, 2), D(2026, 3, 2),
         '{"success":true,"history":[{"date":"2026-03-02","value":103418.225}]}', T0),
        (2, "NG-ASI", D(2026, 3, 3), D(2026, 3, 3), '{"success":true,"history":[]}', T0),
        (3, "NG-ASI", D(2026, 3, 4), D(2026, 3, 4),
         '{"success":false,"message":"rate limit exceeded"}', T0),
        (4, "NG-ASI", D(2026, 3, 5), D(2026, 3, 5),
         '{"history":[{"date":"2026-03-05","value":1}]}', T0),
        (5, "NG-ASI", D(2026, 3, 6), D(2026, 3, 6), None, T0),
    ]
    out = replies.index_from_json(spark.createDataFrame(data, schema)).collect()
    assert [(r.response_id, r.index_date, r.asi_value) for r in out] == [
        (1, D(2026, 3, 2), Decimal("103418.23"))]


def test_fx_bodies_must_be_one_whole_json_array(spark):
    # The bodies are made up and partly broken on purpose.
    day, span = D(2026, 6, 26), (D(2026, 6, 1), D(2026, 6, 26))
    good = '{"date":"2026-06-25","rate":1.25}'
    bodies = [f"[{good}] trailing", f'[{good}],"b":2', f"[{good}", good, '[{"date":"2026-06-25","rate":"1.41"}]',
              f"[{good},7]", f"[7,{good}]", "[]", None]
    daily = spark.createDataFrame([(i, "USD", "HIJ", day, None, None, b, T0) for i, b in enumerate(bodies)], FX_SCHEMA)
    assert [r.response_id for r in replies.fx_daily_from_json(daily).collect()] == [5]
    ranged = spark.createDataFrame([(i, "USD", "HIJ", None, *span, b, T0) for i, b in enumerate(bodies)], FX_SCHEMA)
    assert sorted(r.response_id for r in replies.fx_series_from_json(ranged).collect()) == [5, 6]


def test_a_rate_too_large_to_hold_fails_the_batch(spark):
    for rate in ("1e21", "1e13", "123456789012345678901234567890123456789"):
        body = f'[{{"date":"2026-06-25","rate":{rate}}}]'
        df = spark.createDataFrame([(1, "USD", "HIJ", D(2026, 6, 26), None, None, body, T0)], FX_SCHEMA)
        with pytest.raises(Exception):
            loads.conform_fx(df).collect()


def test_gold_csv_may_quote_headers_and_fields(spark):
    lines = [("a", 1, '"Date","Note, long","Close"'), ("a", 2, '"2025-12-01","a ""b"", c","1401.5"'),
             ("a", 3, '2025-12-02,,""')]
    schema = "file_name string, line_no int, line string"
    out = replies.gold_from_csv(spark.createDataFrame(lines, schema)).collect()
    assert [(r.line_no, str(r.close_usd)) for r in out] == [(2, "1401.50")]
    with pytest.raises(Exception, match="no Date or Close"):
        replies.gold_from_csv(spark.createDataFrame([("b", 1, "Day,Close"), ("b", 2, "x,1")], schema)).collect()


@pytest.mark.parametrize("body, price", [
    ('{"price_close":0,"close":1.005,"price":9}', "1.01"), ('{"price_close":null,"price":0}', "0.00"),
    ('{"price_close":1e21,"price":3}', None), ('{"price_close":2,"price":1e21}', "2.00")])
def test_a_gold_price_too_large_is_an_error_and_never_replaced(spark, body, price):
    rows = replies.gold_from_json(spark.createDataFrame([(1, dt.date(2026, 1, 2), body, T0)], GOLD_RESPONSES))
    if price is None:
        with pytest.raises(Exception, match="out of range"):
            rows.collect()
    else:
        assert [str(r.close_usd) for r in rows.collect()] == [price]


def test_odd_elements_of_index_and_annual_replies_cost_only_themselves(spark):
    day = dt.date(2026, 1, 2)
    history = '{"success":true,"history":[5,{"date":"2026-01-02","value":%s},null,{"date":"2026-01-03","value":7}]}'
    index = lambda value: replies.index_from_json(spark.createDataFrame([(1, "X", day, day, history % value, T0)], INDEX_RESPONSES))
    assert sorted(str(r.asi_value) for r in index("1.005").collect()) == ["1.01", "7.00"]
    with pytest.raises(Exception, match="out of range"):
        index("1e21").collect()
    page = '[{"page":1},["x",{"country":{"id":"NG"},"date":"2025","value":%s},{"country":{"id":"NG"},"date":"2024","value":1}]]'
    annual = lambda kind, value: spark.createDataFrame([(1, kind, "NG", 1, page % value, T0)], INDICATOR_RESPONSES)
    found = replies.inflation_from_json(annual("inflation", "13.123456789012345")).collect()
    assert {r.year: str(r.inflation) for r in found} == {2025: "13.12345678901235", 2024: "1.00000000000000"}
    with pytest.raises(Exception, match="out of range"):
        replies.deposit_rates_from_json(annual("deposit_rate", "1e21")).collect()


@pytest.mark.parametrize("close", ["abc", "1e24"])
def test_a_csv_close_that_cannot_be_stored_is_an_error(spark, close):
    # Made-up lines that no feed should send.
    lines = [("f", 1, "Date,Close"), ("f", 2, f"2026-01-02,{close}")]
    with pytest.raises(Exception, match="can't read"):
        replies.gold_from_csv(spark.createDataFrame(lines, GOLD_CSV_LINES)).collect()
