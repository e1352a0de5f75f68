"""Rate versions, setbacks, the balanced portfolio and faulty replies, against plain versions."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from macroseries.plans import jobs
from macroseries.schemas import FX_RESPONSES, GOLD_RESPONSES, INDEX_RESPONSES, INDICATOR_RESPONSES
from macroseries.sources.replies import faulty_replies
from support import data_dir

D, T0 = dt.date, dt.datetime(2026, 6, 1, 6, 0)


@pytest.fixture(scope="module")
def returns(spark):
    """The daily comparison of all countries, and its rows by country."""
    table = jobs.flagship(spark, data_dir("sf0.001"))
    days = defaultdict(list)
    for row in sorted(table.collect(), key=lambda r: r.price_date):
        days[row.country].append(row)
    return table, days


def test_faulty_replies_are_told_by_their_first_fault(spark):
    # Made-up replies of every kind, most of them deliberately broken.
    day = D(2026, 6, 1)
    daily = [None, "[", "{}", "[]", '[{"rate":"5"}]', '[{"rate":5},{"rate":1e30}]', '[{"rate":-1e12}]', '[{"rate":1e30}]',
             '[{"rate":999999999999.9999996}]', '[{"rate":999999999999.9999994}]']
    fx = [(i, "USD", "NGN", day, None, None, body, T0) for i, body in enumerate(daily)]
    fx += [fx[0], (20, "USD", "NGN", None, day, day, '[{"date":"2026-06-01","rate":1},{"date":"2026-06-02","rate":1e13}]', T0),
           (21, "USD", "NGN", None, day, day, '[{"date":"soon","rate":1}]', T0)]
    gold = [None, "[]", '{"error":null,"price":1e30}', '{"price_close":0,"close":2,"price":1e30}', '{"price":1e8}', "{}"]
    index = [None, "[]", "{} x", '{"success":false}', '{"success":true,"history":[]}',
             '{"success":true,"history":[{"date":"2026-06-01","value":1e12}]}', "{}"]
    page = '[{"page":1},[{"country":{"id":"NG"},"date":"2025","value":%s}]]'
    annual = [None, "{}", '[{"message":[]}]', page % "null", page % "-1e4", page % "9999.9"]
    out = faulty_replies(
        spark.createDataFrame(fx, FX_RESPONSES),
        spark.createDataFrame([(i, day, body, T0) for i, body in enumerate(gold)], GOLD_RESPONSES),
        spark.createDataFrame([(i, "X", day, day, body, T0) for i, body in enumerate(index)], INDEX_RESPONSES),
        spark.createDataFrame([(i, "inflation", "NG", 1, body, T0) for i, body in enumerate(annual)], INDICATOR_RESPONSES))
    got = defaultdict(dict)
    for row in out.collect():
        assert row.response_id not in got[row.feed]
        got[row.feed][row.response_id] = row.reason
    assert got == {
        "fx_responses": {0: "failed", 1: "malformed", 2: "malformed", 3: "no_rate", 4: "no_rate", 6: "too_large",
                         7: "too_large", 8: "too_large", 20: "too_large", 21: "no_rate"},
        "gold_responses": {0: "failed", 1: "malformed", 4: "too_large"},
        "index_responses": {0: "failed", 1: "malformed", 2: "malformed", 3: "failed", 5: "too_large", 6: "failed"},
        "indicator_responses": {0: "failed", 1: "malformed", 2: "failed", 4: "too_large"}}
