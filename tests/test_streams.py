"""Streaming runs against the batch definitions, with and without restarts."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timezone

import pytest
from tickweave.operators import decode as D
from tests import brute
from tickweave.plans import minute_join as M
from tickweave.sources.tables import read_feed
from tickweave.streaming import ingest, symbol_board


def _count(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("chunks", [1, 3])
def test_symbol_board(spark, odd, chunks):
    board = defaultdict(lambda: ([], []))
    for side, feed in enumerate(("price", "tx")):
        for r in brute.decoded(odd, feed):
            board[r["name"]][side].append((r["event_ts"], r["seq"], r["price" if feed == "price" else "tx_name"]))
    want = set()
    for name, (prices, txs) in board.items():
        price, tx = (max(side, default=(None, None, None)) for side in (prices, txs))
        want.add((name, price[2], price[0], max((p for *_, p in prices), default=None), len(prices), tx[2], tx[0], len(txs)))
    rows = symbol_board.run_stored(spark, odd, chunks).read().collect()
    utc = lambda ts: None if ts is None else ts.astimezone(timezone.utc)
    assert len(rows) == len(want)
    assert {(r[0], r[1], utc(r[2]), *r[3:6], utc(r[6]), r[7]) for r in rows} == want


def test_transactions_ingested(spark, small):
    assert _count(ingest.tx_ingest_stream(spark, small)) == _count(M.decode_tx_feed(spark, small))


def test_ingest_exactly_once(spark, odd):
    job = ingest.run_stored(spark, odd, "price", chunks=3)
    assert _count(job.typed()) == _count(M.decode_price_feed(spark, odd))
    want = _count(D.quarantine(read_feed(spark, odd, "price"), "price"))
    assert _count(job.quarantined()) == want


def test_native_query_on_ordered_input(spark, tmp_path):
    from tickweave.operators import joins as JN
    from tickweave.streaming import native
    # Made-up ticks in event-time order; the far-future END rows close the last window.
    prices = [("2024-01-01 09:30:05", "AAA", 10.0), ("2024-01-01 09:30:10", "BBB", 20.0),
              ("2024-01-01 09:30:59", "AAA", 11.5), ("2024-01-01 09:31:00", "AAA", 12.0),
              ("2024-01-01 10:00:00", "END", 0.0)]
    txs = [("2024-01-01 09:30:20", "AAA", "t1"), ("2024-01-01 09:30:30", "CCC", "t3"),
           ("2024-01-01 09:30:40", "AAA", "t2"), ("2024-01-01 09:31:10", "BBB", "t4"),
           ("2024-01-01 10:00:00", "END", "e")]
    schema_p = "event_time string, name string, price double"
    schema_t = "event_time string, name string, tx_name string"
    pdir, tdir = str(tmp_path / "p"), str(tmp_path / "t")
    spark.createDataFrame(prices, schema_p).selectExpr("*", "to_timestamp(event_time) event_ts") \
        .coalesce(1).write.parquet(pdir)
    spark.createDataFrame(txs, schema_t).selectExpr("*", "to_timestamp(event_time) event_ts") \
        .coalesce(1).write.parquet(tdir)
    ps = spark.readStream.schema(spark.read.parquet(pdir).schema).parquet(pdir)
    ts = spark.readStream.schema(spark.read.parquet(tdir).schema).parquet(tdir)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    native.write_rows(native.minute_join_rows(ps, ts), out, ck).awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    want = _count(JN.minute_join(spark.read.parquet(pdir).filter("name != 'END'"),
                                 spark.read.parquet(tdir).filter("name != 'END'"),
                                 dedup_key=None))
    assert got == want
    assert sum(got.values()) == 10
