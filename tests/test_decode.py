"""Decoding of raw feed records, compared with a row-at-a-time decoder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import brute
from tickweave.operators import decode as D
from tickweave.plans import minute_join as M
from tickweave.sources.tables import read_feed


def _records(spark, values, feed="price"):
    rows = [(i + 1, "shardId-0", None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, shard string, arrival_ts timestamp, value string")


def test_json_edge_cases(spark):
    values = [
        '{"event_time":"2024-01-01 00:00:05","name":"A","price":1.5}',
        '{"event_time":"2024-01-01 00:00:05","name":"A","price":"1.5"}',
        '{"event_time":"2024-01-01 00:00:05","name":7,"price":"abc"}',
        '{"event_time":"2024-01-01 00:00:05","name":null,"price":null}',
        '{"event_time":"2024-01-01 00:00:05","name":true,"price":true}',
        '{"event_time":"2024-01-01 00:00:05","name":{"a":1},"price":[1]}',
        '{"event_time":"2024-01-01 00:00:05","name":"A","name":"B","price":1}',
        '{"event_time":"2024-01-01 00:00:05","name":"A"}',
        "{'event_time':'2024-01-01 00:00:05','name':'A','price':1}",
        '{bad',
        '[1,2]',
        '',
        '﻿{"event_time":"2024-01-01 00:00:05","name":"A","price":1}',
        '{"event_time":"2024-01-01 00:00:05","name":"A","price":1} x',
        '{"event_time":"2024-01-01 00:00:05","name":"A","price":1}]',
        ' {"event_time":"2024-01-01 00:00:05","name":"A","price":1}\r\n',
        '{"event_time":"2024-01-01T00:00:05","name":"A","price":1}',
        '{"event_time":"2024-02-30 00:00:00","name":" a ","price":1e2}',
    ]
    got = {r["seq"]: r for r in D.annotate(_records(spark, values), "price").collect()}
    for i, v in enumerate(values, start=1):
        reason, fields = brute.decode_record(v, "price")
        assert got[i]["reason"] == reason, (v, got[i])
        if reason == "ok":
            for k in ("event_time", "name", "price"):
                assert got[i][k] == fields[k], (v, k, got[i][k], fields[k])
            assert got[i]["event_ts"].replace(tzinfo=None) == fields["event_ts"].replace(tzinfo=None)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("feed", ["price", "tx"])
def test_decode_matches_brute_force(spark, request, folder, feed):
    path = request.getfixturevalue(folder)
    df = M.prices(spark, path) if feed == "price" else M.txs(spark, path)
    payload = D.PAYLOAD[feed][0]
    got = {r["seq"]: r for r in df.collect()}
    want = {r["seq"]: r for r in brute.decoded(path, feed)}
    assert set(got) == set(want)
    for seq, w in want.items():
        g = got[seq]
        assert (g["event_time"], g["name"]) == (w["event_time"], w["name"])
        if feed == "price":
            assert brute.close(g["price"], w["price"])
        else:
            assert g[payload] == w[payload]


def test_quarantine_reasons_cover_the_rest(spark, odd):
    raw = read_feed(spark, odd, "price")
    good = D.decode(raw, "price").count()
    bad = D.quarantine(raw, "price")
    distinct = raw.select("seq").distinct().count()
    assert good + bad.count() == distinct
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= set(D.REASONS)
    assert bad.filter(F.col("reason") == "not_json").count() > 0


def test_times_in_years_of_five_digits(spark):
    from tickweave.functions.event_time import canonical_text, lenient_event_ts
    texts = ["12026-02-03 09:30:05", "2026-02-03 09:30:05", "2026-2-3 9:30:5"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(canonical_text(lenient_event_ts("t"))).collect()
    assert [r[0] for r in found] == [texts[0], texts[1], texts[1]]
