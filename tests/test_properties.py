"""Properties of the joins on generated inputs, and the refusals of strict modes."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute
from tickweave.operators import cogroup as CG
from tickweave.operators import joins as JN
from tickweave.operators import json_jobs as JJ
from tickweave.operators import launch as L

BASE = datetime(2024, 1, 1, 9, 30)
names = st.sampled_from(["AAA", "aaa", "AAA ", "BBB"])
offsets = st.integers(min_value=0, max_value=150)
prices_st = st.lists(st.tuples(names, offsets, st.sampled_from([1.0, 2.5, 10.0])), max_size=12)
txs_st = st.lists(st.tuples(names, offsets), max_size=8)


def _frames(spark, prices, txs):
    p_rows = [(i, (BASE + timedelta(seconds=o)).strftime("%Y-%m-%d %H:%M:%S"), n, v)
              for i, (n, o, v) in enumerate(prices)]
    t_rows = [(1000 + i, (BASE + timedelta(seconds=o)).strftime("%Y-%m-%d %H:%M:%S"), n, f"t{i}")
              for i, (n, o) in enumerate(txs)]
    p = spark.createDataFrame(p_rows, "seq long, event_time string, name string, price double") \
        .selectExpr("*", "to_timestamp(event_time) as event_ts")
    t = spark.createDataFrame(t_rows, "seq long, event_time string, name string, tx_name string") \
        .selectExpr("*", "to_timestamp(event_time) as event_ts")
    return p, t, _as_dicts(p_rows, "price"), _as_dicts(t_rows, "tx_name")


def _as_dicts(rows, payload):
    return [dict(seq=r[0], event_time=r[1], name=r[2], event_ts=datetime.strptime(
        r[1], "%Y-%m-%d %H:%M:%S"), **{payload: r[3]}) for r in rows]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prices=prices_st, txs=txs_st, split=st.sampled_from([None, 2]))
def test_join_equals_nested_loops_and_cogroup(spark, prices, txs, split):
    p, t, bp, bt = _frames(spark, prices, txs)
    got = Counter(tuple(r) for r in JN.minute_join(p, t, split_rows=split).collect())
    assert got == brute.minute_join(bp, bt)
    sizes = Counter((r["name"], brute.minute(r["event_ts"])) for r in bp)
    tx_sizes = Counter((r["name"], brute.minute(r["event_ts"])) for r in bt)
    assert sum(got.values()) == sum(n * max(tx_sizes[g], 1) * n for g, n in sizes.items())
    first = Counter(tuple(r) for r in JN.minute_join(p, t, with_first=True).collect())
    via_bags = CG.cogroup_apply(CG.window_bags(p, t), CG.first_join_rows, CG.FIRST_JOIN_SCHEMA)
    assert Counter(tuple(r) for r in via_bags.collect()) == first


def test_strict_decode_names_the_first_bad_record(spark):
    # Made-up records: the second is truncated on purpose.
    rows = [(1, "s", None, '{"event_time":"2024-01-01 00:00:01","name":"A","price":1}'),
            (2, "s", None, '{"event_time":"2024-01-01 00:00:02","name":"A"'),
            (3, "s", None, '[1]')]
    raw = spark.createDataFrame(rows, "seq long, shard string, arrival_ts timestamp, value string")
    with pytest.raises(JJ.UndecodableRecord, match="seq 2 .*not_json"):
        JJ.decode_strict(raw, "price")
    assert JJ.decode_strict(raw.filter("seq = 1"), "price").count() == 1


def test_invalid_mode_refuses_to_start(spark, odd):
    modes = {r["launch_id"]: r for r in L.launch_mode(spark, odd).collect()}
    bad = [k for k, r in modes.items() if not r["valid"]]
    good = [k for k, r in modes.items() if r["valid"]]
    assert bad and good
    with pytest.raises(L.InvalidMode):
        L.mode_of(spark, odd, bad[0])
    assert L.mode_of(spark, odd, good[0]) in ("STREAM", "TABLE")
