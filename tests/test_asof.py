"""The as-of join, and hot groups split over parts, against plain Python."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from tests import brute
from tickweave.operators import joins as JN
from tickweave.operators.asof import last_before
from tickweave.plans import minute_join as M


def expected(left, right):
    """The last right row for each left row, rows being (key, time, tie)."""
    by_key = defaultdict(list)
    for row in right:
        if None not in row[:2]:
            by_key[row[0]].append(row)
    found = Counter()
    for row in set(left):
        rows = sorted(by_key.get(row[0], []), key=lambda r: r[1:])
        at = bisect_right([r[1] for r in rows], row[1]) if rows and row[1] is not None else 0
        found[row, rows[at - 1] if at else None] += 1
    return found


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_matches_cross_the_borders_of_tasks(spark, partitions):
    rng = random.Random(partitions)
    # One key has most rows, and some stretches of it have none to match.
    keys = ["hot"] * 12 + ["", "a", "Hot", None]
    left = [(rng.choice(keys), rng.choice([*range(200), None]), i) for i in range(400)]
    right = [(rng.choice(keys), rng.choice([3, 90, 91, 160, None]), 1000 + i) for i in range(25)]
    left += left[:20]
    schema = "key string, time long, tie long"
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = last_before(spark.createDataFrame([r for r in left if None not in r] + [r for r in set(left) if None in r], schema),
                           spark.createDataFrame(right, schema), "key", "time", "tie").collect()
        none = last_before(spark.createDataFrame(left[:9], schema).dropna(), spark.createDataFrame([], schema),
                           "key", "time", "tie").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert Counter((tuple(r[:3]), r.match and tuple(r.match)) for r in rows) == expected(left, right)
    assert all(r.match is None for r in none)


def test_every_transaction_has_its_last_price(spark, odd):
    sides = [[(r["name"], r["event_ts"], r["seq"]) for r in brute.decoded(odd, feed)] for feed in ("tx", "price")]
    want = {left[2]: right and right[2] for left, right in expected(*sides)}
    price = {r["seq"]: r["price"] for r in brute.decoded(odd, "price")}
    rows = M.tx_last_price(spark, odd).collect()
    assert len(rows) == len(want)
    assert {r.seq: r.price_seq for r in rows} == want
    assert all(r.price == price.get(r.price_seq) for r in rows)
    assert all(r.price_ts is None or r.price_ts <= r.event_ts for r in rows)


def test_hot_groups_get_enough_parts(spark, small):
    rows = M.hot_group_split_report(spark, small).collect()
    assert rows
    for r in rows:
        assert r.out_rows == r.n_prices * max(r.n_txs, 1) * r.n_prices > r.threshold
        assert max(2, r.out_rows / r.threshold) <= r.parts <= r.out_rows


def test_any_side_of_a_hot_group_can_be_split(spark):
    # Made-up groups: many prices, many transactions, both, and prices only.
    sizes = {"P": (40, 1), "T": (2, 300), "B": (12, 12), "L": (30, 0), "S": (1, 1)}
    prices = [(i, f"{i}", name, float(i % 7), "2026-01-01 00:00:01") for name, (n, _) in sizes.items() for i in range(n)]
    txs = [(i, f"{i}", name, f"t{i}", "2026-01-01 00:00:02") for name, (_, n) in sizes.items() for i in range(n)]
    p = spark.createDataFrame(prices, "seq long, event_time string, name string, price double, at string") \
        .selectExpr("*", "timestamp(at) event_ts")
    t = spark.createDataFrame(txs, "seq long, event_time string, name string, tx_name string, at string") \
        .selectExpr("*", "timestamp(at) event_ts")
    whole = Counter(tuple(r) for r in JN.minute_join(p, t, split_rows=None).collect())
    assert Counter(tuple(r) for r in JN.minute_join(p, t, split_rows=20).collect()) == whole
    assert whole.total() == sum(n * max(m, 1) * n for n, m in sizes.values())
