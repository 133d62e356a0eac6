"""Launch parameters, checkpoint positions and quality reports, against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

from tests import brute
from tickweave.operators import checkpoints as C
from tickweave.operators import launch as L
from tickweave.operators import quality as Q


def test_effective_params(spark, odd):
    got = {(r["launch_id"], r["param"]): (r["value"], r["origin"])
           for r in L.launch_effective_params(spark, odd).collect()}
    assert got == brute.launch_effective(odd)


def test_published_params_hide_secrets(spark, odd):
    rows = L.published_job_params(spark, odd).collect()
    params = {r["param"] for r in rows}
    assert "sink.password" not in params and "db.passwd" not in params
    assert "Sink.Password" in params


def test_launch_mode(spark, odd):
    eff = brute.launch_effective(odd)
    for r in L.launch_mode(spark, odd).collect():
        env = eff.get((r["launch_id"], "env.type"))
        if env is None:
            assert (r["mode"], r["valid"]) == ("STREAM", True)
        else:
            up = None if env[0] is None else env[0].upper()
            want = up if up in ("STREAM", "TABLE") else None
            assert (r["mode"], r["valid"]) == (want, want is not None)


def _positions(folder):
    ck = {tuple(sorted(r.items())): r for r in brute.rows(folder, "feed_checkpoints")}.values()
    shards = {(r["feed"], r["shard"]) for r in ck}
    out = {}
    for fs in shards:
        done = [r for r in ck if (r["feed"], r["shard"]) == fs and r["status"] == "COMPLETED"]
        last = max(done, key=lambda r: r["checkpoint_id"]) if done else None
        out[fs] = (last and last["checkpoint_id"], last and last["last_seq"])
    return ck, out


def _records(folder):
    recs = defaultdict(set)
    for feed, table in (("price", "price_feed"), ("tx", "tx_feed")):
        for r in brute.rows(folder, table):
            recs[(feed, r["shard"])].add(r["seq"])
    return recs


def test_restart_positions(spark, odd):
    _, pos = _positions(odd)
    recs = _records(odd)
    got = {(r["feed"], r["shard"]): (r["checkpoint_id"], r["resume_after_seq"], r["pending"])
           for r in C.restart_positions(spark, odd).collect()}
    want = {}
    for fs, (cid, resume) in pos.items():
        pending = sum(1 for s in recs[fs] if resume is None or s > resume)
        want[fs] = (cid, resume, pending)
    assert got == want


def test_checkpoint_progress(spark, odd):
    ck, _ = _positions(odd)
    recs = _records(odd)
    done = sorted((r for r in ck if r["status"] == "COMPLETED"), key=lambda r: r["checkpoint_id"])
    prev = {}
    want = Counter()
    taken = {}
    for r in done:
        fs = (r["feed"], r["shard"])
        lo, hi = prev.get(fs), r["last_seq"]
        n = 0 if hi is None else sum(1 for s in recs[fs] if (lo is None or s > lo) and s <= hi)
        want[(r["checkpoint_id"], r["feed"])] += n
        taken[(r["checkpoint_id"], r["feed"])] = r["taken_at"]
        prev[fs] = hi
    got = {(r["checkpoint_id"], r["feed"]): r["records"]
           for r in C.checkpoint_progress(spark, odd).collect()}
    assert got == {k: want[k] for k in taken}


def test_redelivered_and_retries(spark, odd):
    got = {(r["feed"], r["seq"]): r["copies"] for r in Q.redelivered_records(spark, odd).collect()}
    want = {}
    for feed, table in (("price", "price_feed"), ("tx", "tx_feed")):
        c = Counter(r["seq"] for r in brute.rows(odd, table))
        want.update({(feed, s): n for s, n in c.items() if n > 1})
    assert got == want
    retries = Q.producer_retry_duplicates(spark, odd).collect()
    by_value = defaultdict(set)
    for r in brute.once(brute.rows(odd, "price_feed")):
        by_value[r["value"]].add(r["seq"])
    want_p = {v: min(s) for v, s in by_value.items() if len(s) > 1}
    assert {r["value"]: r["first_seq"] for r in retries if r["feed"] == "price"} == want_p


def test_validation_report_totals(spark, odd):
    rows = Q.feed_validation_report(spark, odd).collect()
    for feed, table in (("price", "price_feed"), ("tx", "tx_feed")):
        raw = brute.rows(odd, table)
        mine = [r for r in rows if r["feed"] == feed]
        assert sum(r["records"] for r in mine) == len({r["seq"] for r in raw})
        assert sum(r["records"] + r["copies"] for r in mine) == len(raw)
        ok = sum(r["records"] for r in mine if r["reason"] == "ok")
        assert ok == len(brute.decoded(odd, feed))


def test_name_variants(spark, odd):
    rows = Q.symbol_name_variants(spark, odd).collect()
    assert rows
    by_canonical = defaultdict(set)
    for r in rows:
        assert r["canonical"] == Q.canonical_name(r["name"])
        by_canonical[r["canonical"]].add(r["name"])
    assert all(len(v) > 1 for v in by_canonical.values())


def test_symbol_shares_add_up(spark, odd):
    records = Counter((r["feed"], r["name"]) for r in Q.decoded_both(spark, odd).collect())
    totals = Counter()
    for (feed, _), n in records.items():
        totals[feed] += n
    got = {(r["feed"], r["name"]): (r["records"], r["share"]) for r in Q.symbol_skew_report(spark, odd).collect()}
    assert got == {key: (n, n / totals[key[0]]) for key, n in records.items()}
