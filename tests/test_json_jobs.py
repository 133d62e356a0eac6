"""JSON table jobs, against Python's own JSON parser."""

from __future__ import annotations

import json
import re

from tests import brute
from tickweave.operators import json_jobs as JJ
from tickweave.plans import feed_checks as FC


def _pairs(value):
    ok, doc = brute.parse(value)
    if ok and isinstance(doc, tuple) and doc[0] == "obj":
        return doc[1]
    return None


def _compact(text: str) -> str:
    return re.sub(r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+', lambda m: m.group(1) or "", text)


def _raw_members(value):
    """Top-level members with their raw value text, by a separate scanner."""
    text = _compact(value.strip(" \t\n\r"))
    dec = json.JSONDecoder()
    out, pos = [], 1
    if text[pos] == "}":
        return out
    while True:
        key, pos = dec.raw_decode(text, pos)
        value_start = pos + 1
        _, end = dec.raw_decode(text, value_start)
        out.append((key, text[value_start:end]))
        if text[end] == "}":
            return out
        pos = end + 1


def test_compact_records(spark, odd):
    got = {(r["feed"], r["seq"]): (r["valid"], r["compact"])
           for r in JJ.json_compact_records(spark, odd).collect()}
    for feed, table in (("price", "price_feed"), ("tx", "tx_feed")):
        for r in brute.once(brute.rows(odd, table)):
            ok, _ = brute.parse(r["value"])
            want = (ok, _compact(r["value"]) if ok else None)
            assert got[(feed, r["seq"])] == want, r["value"]


def test_map_entries_and_repeated_keys(spark, odd):
    entries = {(r["feed"], r["seq"], r["key"]): r["value_json"]
               for r in JJ.json_to_map_entries(spark, odd).collect()}
    repeated = {(r["feed"], r["seq"], r["key"]): (r["occurrences"], r["first_json"], r["last_json"])
                for r in JJ.repeated_key_records(spark, odd).collect()}
    want_entries, want_repeated = {}, {}
    for feed, table in (("price", "price_feed"), ("tx", "tx_feed")):
        for r in brute.once(brute.rows(odd, table)):
            if _pairs(r["value"]) is None:
                continue
            members = _raw_members(r["value"])
            for key, raw in members:
                want_entries[(feed, r["seq"], key)] = raw
            keys = [k for k, _ in members]
            for key in set(keys):
                if keys.count(key) > 1:
                    vals = [v for k, v in members if k == key]
                    want_repeated[(feed, r["seq"], key)] = (len(vals), vals[0], vals[-1])
    assert entries == want_entries
    assert repeated == want_repeated
    assert want_repeated


def test_tolerant_and_extract(spark, odd):
    tolerant = {(r["feed"], r["seq"]): r for r in JJ.json_decode_tolerant(spark, odd).collect()}
    extracted = {r["seq"]: r for r in JJ.json_extract_price(spark, odd).collect()}
    for r in brute.once(brute.rows(odd, "price_feed")):
        pairs = _pairs(r["value"])
        fields = dict(pairs) if pairs is not None else {}
        fits = pairs is not None and isinstance(fields.get("event_time"), str) and \
            isinstance(fields.get("name"), str) and \
            isinstance(fields.get("price"), (int, float)) and \
            not isinstance(fields.get("price"), bool)
        g = tolerant[("price", r["seq"])]
        assert g["ok"] == fits, r["value"]
        if fits:
            assert (g["event_time"], g["name"]) == (fields["event_time"], fields["name"])
            assert brute.close(g["price"], float(fields["price"]))
        else:
            assert g["name"] is None and g["price"] is None
        e = extracted[r["seq"]]
        assert e["well_formed"] == brute.parse(r["value"])[0]
        p = fields.get("price")
        if isinstance(p, bool) or p is None or isinstance(p, (list, tuple)):
            want = None
        elif isinstance(p, (int, float)):
            want = float(p)
        elif isinstance(p, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", p):
            want = float(p)
        else:
            want = None
        assert (e["price"] is None and want is None) or brute.close(e["price"], want), r["value"]


def test_lenient_parse_and_records(spark, odd):
    got = {(r["feed"], r["seq"]): r["event_ts"]
           for r in FC.parse_event_time_lenient(spark, odd).collect()}
    want = {}
    for feed, table in (("price", "price_feed"), ("tx", "tx_feed")):
        for r in brute.once(brute.rows(odd, table)):
            pairs = _pairs(r["value"])
            if pairs is None or "event_time" not in dict(pairs):
                continue
            ts = brute.lenient(brute.as_text(dict(pairs)["event_time"]))
            want[(feed, r["seq"])] = ts and ts.replace(tzinfo=None)
    assert {k: v and v.replace(tzinfo=None) for k, v in got.items()} == want
    odd_times = FC.lenient_time_records(spark, odd).collect()
    assert odd_times and all(r["event_time"] != r["canonical"] for r in odd_times)


def test_delay_quantiles_are_within_rank_error(spark, small):
    rows = FC.arrival_delay_quantiles(spark, small).collect()
    delays = {}
    for feed in ("price", "tx"):
        for r in brute.decoded(small, feed):
            d = (r["arrival_ts"] - r["event_ts"]).total_seconds() * 1000
            delays.setdefault((feed, r["shard"]), []).append(int(d // 1))
    for r in rows:
        values = sorted(delays[(r["feed"], r["shard"])])
        assert r["records"] == len(values)
        rank = sum(1 for v in values if v <= r["delay_ms"])
        assert abs(rank - r["q"] * len(values)) <= max(1, 0.005 * len(values)) + 1
