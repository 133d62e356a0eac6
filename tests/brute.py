"""Brute-force, row-at-a-time versions of the jobs, for comparison in tests.

They read the same Parquet tables with pyarrow and follow the job's rules with
Python's own JSON parser, so they share no code with the Spark jobs.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
TIME = re.compile(r"([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)")
PAYLOAD = {"price": "price", "tx": "tx_name"}


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


class _Bad(Exception):
    pass


def _reject_constant(name):
    raise _Bad(name)


def parse(value: str):
    """(ok, object pairs or value); ok False when not exactly one JSON text."""
    if value is None:
        return False, None
    try:
        return True, json.loads(value, object_pairs_hook=lambda pairs: ("obj", pairs),
                                parse_constant=_reject_constant)
    except (ValueError, _Bad):
        return False, None


def as_text(v):
    if isinstance(v, tuple):
        return ""
    if isinstance(v, list):
        return ""
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, str):
        return v
    return str(v)


def as_number(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return 0.0
    return 0.0


def lenient_seconds(text):
    """Epoch seconds, also beyond the years that datetime knows."""
    m = TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    year, month = divmod(y * 12 + mo - 1, 12)
    if year < 1:
        return None
    cycles, year = divmod(year, 400)  # the calendar repeats every 146,097 days
    first = datetime(year + 400, month + 1, 1, tzinfo=timezone.utc)
    days = (first - datetime(1970, 1, 1, tzinfo=timezone.utc)).days + (cycles - 1) * 146_097 + d - 1
    seconds = days * 86_400 + h * 3600 + mi * 60 + s
    return seconds if seconds <= 9_223_372_036_794 else None


def lenient(text):
    if not isinstance(text, str):
        return None
    m = TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    months = y * 12 + mo - 1
    year, month = divmod(months, 12)
    if not 1 <= year <= 9999:
        return None
    try:
        base = datetime(year, month + 1, 1, tzinfo=timezone.utc)
        return base + timedelta(days=d - 1, hours=h, minutes=mi, seconds=s)
    except OverflowError:
        return None


def decode_record(value: str, feed: str):
    """(reason, fields) for one record."""
    ok, doc = parse(value)
    if not ok:
        return "not_json", None
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return "not_object", None
    fields = dict(doc[1])
    payload = PAYLOAD[feed]
    if any(k not in fields for k in ("event_time", "name", payload)):
        return "missing_field", None
    out = {"event_time": as_text(fields["event_time"]), "name": as_text(fields["name"])}
    out[payload] = as_number(fields[payload]) if feed == "price" else as_text(fields[payload])
    ts = lenient(out["event_time"])
    if ts is None:
        return "bad_event_time", None
    out["event_ts"] = ts
    return "ok", out


def once(records: list[dict]) -> list[dict]:
    seen = {}
    for r in records:
        seen.setdefault(r["seq"], r)
    return list(seen.values())


def decoded(folder: str, feed: str) -> list[dict]:
    table = "price_feed" if feed == "price" else "tx_feed"
    out = []
    for r in once(rows(folder, table)):
        reason, fields = decode_record(r["value"], feed)
        if reason == "ok":
            out.append({"seq": r["seq"], **fields, "shard": r["shard"],
                        "arrival_ts": r["arrival_ts"]})
    return out


def minute(ts: datetime) -> datetime:
    return ts.replace(second=0, microsecond=0)


def minute_join(prices: list[dict], txs: list[dict], second: bool = True) -> Counter:
    groups_t = defaultdict(list)
    groups_p = defaultdict(list)
    for t in txs:
        groups_t[(t["name"], minute(t["event_ts"]))].append(t)
    for p in prices:
        groups_p[(p["name"], minute(p["event_ts"]))].append(p)
    out = Counter()
    for key, ps in groups_p.items():
        ts = groups_t.get(key, [])
        for p in ps:
            firsts = [(t["tx_name"], t["name"], t["event_time"]) for t in ts] or \
                [("Not Found", "Not Found", "Not Found")]
            for tx_name, check_name, check_time in firsts:
                row = (p["name"], p["event_time"], tx_name, p["price"], check_name, check_time)
                if not second:
                    out[row] += 1
                    continue
                for d in ps:
                    out[row + (d["price"] * 2,)] += 1
    return out


def close(a: float, b: float) -> bool:
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12))


def arrival_scan(folder: str):
    """Records in arrival order with marks and watermark before each, sequentially."""
    recs = []
    for feed, table in (("price", "price_feed"), ("tx", "tx_feed")):
        for r in once(rows(folder, table)):
            reason, fields = decode_record(r["value"], feed)
            recs.append({"feed": feed, "seq": r["seq"], "arrival_ts": r["arrival_ts"],
                         "ok": reason == "ok", **(fields or {})})
    recs.sort(key=lambda r: (r["arrival_ts"], r["seq"]))
    marks = {"price": None, "tx": None}
    out = []
    for r in recs:
        before = dict(marks)
        wm = None if None in before.values() else min(before.values())
        r = dict(r, price_before=before["price"], tx_before=before["tx"], watermark=wm)
        if r["ok"]:
            end = minute(r["event_ts"]) + timedelta(minutes=1)
            r["window_end"] = end
            r["late"] = wm is not None and end <= wm
            if marks[r["feed"]] is None or r["event_ts"] > marks[r["feed"]]:
                marks[r["feed"]] = r["event_ts"]
        else:
            r["late"] = False
        r["price_after"], r["tx_after"] = marks["price"], marks["tx"]
        out.append(r)
    return out


def launch_effective(folder: str) -> dict:
    by_launch = defaultdict(list)
    for r in {tuple(sorted(x.items())): x for x in rows(folder, "launch_params")}.values():
        by_launch[r["launch_id"]].append(r)
    out = {}
    for lid, rs in by_launch.items():
        args = sorted((r for r in rs if r["origin"] == "arg"), key=lambda r: r["pos"])
        reads = any(r["param"] == "config" and r["value"] is not None for r in args)
        eff = {}
        if reads:
            for r in rs:
                if r["origin"] == "file":
                    eff[r["param"]] = (r["value"], "file")
        for r in args:
            eff[r["param"]] = (r["value"], "arg")
        for k, v in eff.items():
            out[(lid, k)] = v
    return out
