"""Physical plans of the main jobs: shuffles, reuse, and where Python runs."""

from __future__ import annotations

import re

import pytest

from tickweave.plans import minute_join as M

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture()
def no_broadcast(spark):
    """The static plan at scale: no broadcast joins and no runtime re-planning
    (adaptive execution reuses identical exchanges through its stage cache, so
    the reuse only shows in the static plan)."""
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_join_plan(no_broadcast, small):
    plan = _plan(M.minute_price_tx_join(no_broadcast, small, split_rows=None))
    assert not any(n in plan for n in PYTHON_NODES + PRODUCT_NODES)
    # One hash exchange per feed on the group key; the doubled prices reuse one.
    lines = plan.splitlines()
    hashed = [ln for ln in lines if re.search(r"Exchange hashpartitioning\(name#\d+, window_start", ln)
              and "ReusedExchange" not in ln]
    assert len(hashed) == 2
    assert "ReusedExchange" in plan
    # Each feed's JSON is parsed once.
    assert plan.count("parseJson") == 2


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(M.minute_max_price(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("shard" not in s and "arrival_ts" not in s for s in schemas)
