"""Text-level rules on many generated inputs, each in one Spark job."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests import brute
from tickweave.functions import jsontext as J
from tickweave.functions.json_members import split_members
from tickweave.functions.event_time import lenient_epoch_seconds


def test_lenient_time_on_random_fields(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(400):
        fields = [rng.choice([rng.randint(0, 99), rng.randint(0, 9999), rng.randint(0, 10 ** 6)])
                  for _ in range(6)]
        fields[0] = rng.choice([2024, 2026, 1, 9999, rng.randint(0, 12000)])
        sep = rng.choice(["-", "-", "-", "/"])
        tail = rng.choice(["", "", ".123", "Z", " x", "T"])
        zero = rng.choice([True, False])
        f = [str(v).zfill(2) if zero else str(v) for v in fields]
        texts.append(f"{f[0]}{sep}{f[1]}-{f[2]} {f[3]}:{f[4]}:{f[5]}{tail}")
    texts += ["2024-01-01T00:00:05", "2024-01-01", "", "12345", "2024-02-30 00:00:00",
              "12026-02-03 09:30:05", "2026-02-03 09:30:5000000000", "2026-1-1 0:0:99999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", lenient_epoch_seconds(F.col("t")).alias("ts"))
           .collect()}
    for t in texts:
        assert got[t] == brute.lenient_seconds(t), t


def test_number_texts(spark):
    texts = {"1.5": 1.5, " 2 ": 2.0, "-1e2": -100.0, "NaN": 0.0, "inf": 0.0, "0x1p3": 0.0, "12d": 0.0, "": 0.0}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    value = F.parse_json(F.to_json(F.struct("t")))
    got = df.select("t", J.as_number(J.member(value, "t")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in got} == texts


def test_half_a_surrogate_pair_as_key():
    assert [m["key"] for m in split_members('{"a\\ud800":1,"b":2}')] == ["a\ufffd", "b"]


def test_single_json_check_on_mutated_records(spark):
    rng = random.Random(11)
    base = ['{"event_time":"2024-01-01 00:00:05","name":"A","price":1.5}',
            '{"a":[1,{"b":"x]"}],"c":"}"}', '[1,2]', '"text"', '12', 'null', '{}']
    mutations = [lambda s: s, lambda s: s[:-1], lambda s: s + " x", lambda s: s + "]",
                 lambda s: s + "}", lambda s: "﻿" + s, lambda s: s.replace('"', "'"),
                 lambda s: " \n" + s + "\r\n", lambda s: s + "," + s, lambda s: s + s,
                 lambda s: s[: rng.randint(0, len(s))], lambda s: s + "\t"]
    texts = sorted({m(b) for b in base for m in mutations} | {"", " "})
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", J.is_single_json(F.col("t")).alias("ok"))
           .collect()}
    for t in texts:
        assert got[t] == brute.parse(t)[0], repr(t)
