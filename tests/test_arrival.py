"""Marks, watermarks and lateness, against a sequential scan in arrival order."""

from __future__ import annotations

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F
from tickweave.operators import checkpoints as CK


def _naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def test_positions_below_a_record(spark):
    bounds = [3, 7, 8, 20, 21, 40, 41]
    for count in range(1, len(bounds) + 1):
        cuts = F.array(*(F.lit(b).cast("long") for b in bounds[:count]))
        plan = spark.range(45).select("id", CK._count_below(cuts, F.col("id")).alias("below"))
        assert {r["id"]: r["below"] for r in plan.collect()} == {i: bisect_left(bounds[:count], i) for i in range(45)}
