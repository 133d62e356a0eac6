"""Candles, bursts and price reactions against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from tests import brute
from tickweave.operators import history
from tickweave.plans import symbol_history as H


def by_name(records):
    found = defaultdict(list)
    for r in sorted(records, key=lambda r: (r["event_ts"], r["seq"])):
        found[r["name"]].append(r)
    return found


def stamp(value):
    """A timestamp as Spark returns it, compared by its place on the clock in UTC."""
    return int(value.timestamp())


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_candles(spark, folder):
    want = defaultdict(list)
    for name, ticks in by_name(brute.decoded(folder, "price")).items():
        for r in ticks:
            at = brute.minute(r["event_ts"])
            for period, start in (("minute", at), ("hour", at.replace(minute=0)), ("day", at.replace(minute=0, hour=0))):
                want[period, name, stamp(start)].append(r["price"])
    rows = H.price_candles(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        prices = want[r.period, r.name, stamp(r.period_start)]
        assert (r.open, r.high, r.low, r.close, r.n_prices) == (
            prices[0], max(prices), min(prices), prices[-1], len(prices))


def test_bursts(spark, folder):
    records = [dict(r, feed=feed) for feed in ("price", "tx") for r in brute.decoded(folder, feed)]
    want = set()
    for name, rows in by_name(records).items():
        runs = [[rows[0]]]
        for r in rows[1:]:
            if r["event_ts"] - runs[-1][-1]["event_ts"] > timedelta(seconds=60):
                runs.append([])
            runs[-1].append(r)
        for run in runs:
            prices = [r["price"] for r in run if r["feed"] == "price"] or [None]
            n_prices = sum(r["feed"] == "price" for r in run)
            want.add((name, stamp(run[0]["event_ts"]), stamp(run[-1]["event_ts"]), n_prices, len(run) - n_prices,
                      prices[0], prices[-1]))
    rows = H.activity_bursts(spark, folder).collect()
    assert len(rows) == len(want)
    assert {(r.name, stamp(r.burst_start), stamp(r.burst_end), *r[3:]) for r in rows} == want


def test_a_pause_of_the_gap_does_not_end_a_burst(spark):
    rows = spark.createDataFrame([(i, "A", float(i), at) for i, at in enumerate((0, 59, 119, 180, 240, -60, -121))],
                                 "seq long, name string, price double, at long").selectExpr("*", "timestamp_seconds(at) event_ts")
    none = rows.where("false").withColumnRenamed("price", "tx_name")
    found = {(stamp(r.burst_start), stamp(r.burst_end), r.n_prices) for r in history.bursts(rows, none, 60).collect()}
    assert found == {(-121, -121, 1), (-60, 119, 4), (180, 240, 2)}
    assert history.bursts(rows.where("false"), none).count() == history.candles(rows.where("false")).count() == 0


def test_price_reaction(spark, folder):
    prices, want = by_name(brute.decoded(folder, "price")), defaultdict(list)
    for tx in brute.decoded(folder, "tx"):
        for horizon in (60, 300, 900):
            apart = [((p["event_ts"] - tx["event_ts"]).total_seconds(), p["price"]) for p in prices.get(tx["name"], [])]
            before = [price for s, price in apart if -horizon <= s <= 0]
            after = [price for s, price in apart if 0 < s <= horizon]
            if before and after:
                want[tx["name"], horizon].append((before[-1], after[-1]))
    rows = H.tx_price_reaction(spark, folder).collect()
    assert {(r.name, r.horizon_s) for r in rows} == want.keys()
    for r in rows:
        pairs = want[r.name, r.horizon_s]
        assert (r.n_txs, r.n_up, r.n_down) == (len(pairs), sum(a > b for b, a in pairs), sum(a < b for b, a in pairs))
        assert r.avg_before == pytest.approx(sum(b for b, _ in pairs) / len(pairs))
        assert r.avg_after == pytest.approx(sum(a for _, a in pairs) / len(pairs))
