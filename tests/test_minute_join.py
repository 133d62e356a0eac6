"""The whole job's joins, against a brute-force nested loop per group."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import brute
from tickweave.operators import joins as JN
from tickweave.plans import minute_join as M

F2_PRICES = [
    ("2024-01-01 09:30:05", "AAA", 10.0),
    ("2024-01-01 09:30:10", "BBB", 20.0),
    ("2024-01-01 09:30:59", "AAA", 11.5),
    ("2024-01-01 09:31:00", "AAA", 12.0),
]
F2_TXS = [
    ("2024-01-01 09:30:20", "AAA", "t1"),
    ("2024-01-01 09:30:30", "CCC", "t3"),
    ("2024-01-01 09:30:40", "AAA", "t2"),
    ("2024-01-01 09:31:10", "BBB", "t4"),
]


def _typed(spark, prices, txs):
    p = spark.createDataFrame([(i, *r) for i, r in enumerate(prices)],
                              "seq long, event_time string, name string, price double") \
        .selectExpr("*", "to_timestamp(event_time) as event_ts")
    t = spark.createDataFrame([(100 + i, *r) for i, r in enumerate(txs)],
                              "seq long, event_time string, name string, tx_name string") \
        .selectExpr("*", "to_timestamp(event_time) as event_ts")
    return p, t


def _count(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("split_rows", [None, 1])
def test_worked_example(spark, split_rows):
    p, t = _typed(spark, F2_PRICES, F2_TXS)
    out = _count(JN.minute_join(p, t, split_rows=split_rows))
    assert sum(out.values()) == 10
    aaa = ("AAA", "2024-01-01 09:30:05", "t1", 10.0, "AAA", "2024-01-01 09:30:20", 20.0)
    assert out[aaa] == 1
    assert out[("BBB", "2024-01-01 09:30:10", "Not Found", 20.0, "Not Found", "Not Found",
                40.0)] == 1
    assert out[("AAA", "2024-01-01 09:31:00", "Not Found", 12.0, "Not Found", "Not Found",
                24.0)] == 1


def test_variations(spark):
    p, t = _typed(spark, F2_PRICES, [])
    assert JN.minute_join(p, t).count() == 6
    p, t = _typed(spark, [], F2_TXS)
    assert JN.minute_join(p, t).count() == 0
    p, t = _typed(spark, F2_PRICES + F2_PRICES[:1], F2_TXS)
    assert JN.minute_join(p, t).count() == 20
    # The same seq twice is one record.
    p, t = _typed(spark, F2_PRICES, F2_TXS)
    assert JN.minute_join(p.unionByName(p.limit(1)), t).count() == 10


def test_missing_right_side_default(spark):
    p, t = _typed(spark, F2_PRICES, F2_TXS)
    first = JN.minute_join(p, t, with_first=True)
    doubled = JN.with_window(p.filter("name != 'BBB'")).selectExpr(
        "name", "window_start", "price * 2 as double_price")
    j1 = JN.with_window(p).join(
        JN.with_window(t).selectExpr("name", "window_start",
                                     "event_time as check_event_time", "tx_name",
                                     "true as _tx"), ["name", "window_start"], "left")
    assert first.count() == 6
    out = _count(JN.double_price_join(
        JN.price_tx_join(JN.with_window(p).select("name", "window_start", "event_time", "price"),
                         JN.with_window(t).selectExpr(
                             "name", "window_start", "event_time as check_event_time",
                             "tx_name", "true as _tx")), doubled))
    assert sum(out.values()) == 10
    bbb = [r for r in out if r[0] == "BBB"]
    assert bbb and all(r[6] == 0.0 for r in bbb)
    assert j1.count() == 6


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("split_rows", [None, 50])
def test_feed_join_matches_brute_force(spark, request, folder, split_rows):
    path = request.getfixturevalue(folder)
    got = _count(M.minute_price_tx_join(spark, path, split_rows=split_rows))
    want = brute.minute_join(brute.decoded(path, "price"), brute.decoded(path, "tx"))
    assert got == want


def test_first_join_matches_brute_force(spark, odd):
    got = _count(M.price_tx_minute_match(spark, odd))
    want = brute.minute_join(brute.decoded(odd, "price"), brute.decoded(odd, "tx"), second=False)
    assert got == want


@pytest.mark.parametrize("split_rows", [None, 20])
def test_chained_event_time_keeps_price_window(spark, odd, split_rows):
    rows = M.chained_event_time(spark, odd, split_rows=split_rows).collect()
    first = Counter(tuple(r[:6]) for r in rows)
    assert first == brute.minute_join(brute.decoded(odd, "price"), brute.decoded(odd, "tx"),
                                      second=False)
    for r in rows:
        ts = r["event_ts"]
        assert r["window_start"] == ts.replace(second=0, microsecond=0)


def test_replay_range_is_the_slice_of_the_whole_job(spark, odd):
    from datetime import datetime
    start, end = datetime(2026, 6, 1), datetime(2026, 9, 1)
    got = _count(M.minute_join_replay_range(spark, odd, start=start, end=end, split_rows=5))
    prices = [p for p in brute.decoded(odd, "price")
              if start <= brute.minute(p["event_ts"]).replace(tzinfo=None) < end]
    txs = [t for t in brute.decoded(odd, "tx")
           if start <= brute.minute(t["event_ts"]).replace(tzinfo=None) < end]
    assert got == brute.minute_join(prices, txs)
    assert sum(got.values()) > 0


def test_a_group_hot_in_transactions_is_split(spark):
    # Made-up feeds: one price with many transactions, one without any, and records of no group.
    p = spark.sql("""SELECT * FROM VALUES (1L, 'AAA', 10.0D), (2L, 'BBB', 20.0D), (3L, NULL, 1.0D) v(seq, name, price)""") \
        .selectExpr("*", "'t' event_time", "timestamp'2026-06-01 09:30:05' event_ts")
    t = spark.range(5000).selectExpr("id seq", "if(id < 4000, 'AAA', NULL) name", "string(id) tx_name", "'t' event_time",
                                     "timestamp'2026-06-01 09:30:07' event_ts")
    hot = JN.hot_groups(JN.with_window(p), JN.with_window(t), 100).collect()
    assert [(r["name"], r["price_parts"], r["tx_parts"], r["has_txs"]) for r in hot] == [("AAA", 1, 40, True)]
    got = _count(JN.minute_join(p, t, split_rows=100))
    assert got == _count(JN.minute_join(p, t, split_rows=None))
    assert sum(got.values()) == 4001
