"""Text rendering, hourly folders, delivery and the windowed cogroup."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tickweave.operators import cogroup as CG
from tickweave.operators import joins as JN
from tickweave.plans import minute_join as M
from tickweave.plans import outputs as O


def test_delivery_to_a_store_that_is_not_mounted(spark, small, tmp_path, monkeypatch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.store.link./out", f"file://{tmp_path}")
    monkeypatch.setattr(O, "work_dir", lambda spark, job: f"viewfs://store/out/{job}")
    assert O.minute_join_delivery(spark, small).count() == M.minute_price_tx_join(spark, small).count()


def test_cogroup_bags_and_apply(spark, odd):
    bags = O.window_cogroup_bags(spark, odd)
    sizes = {(r["name"], r["window_start"]): (len(r["prices"]), len(r["txs"]))
             for r in bags.collect()}
    fan = {(r["name"], r["window_start"]): (r["n_prices"], r["n_txs"])
           for r in M.minute_group_fanout(spark, odd).collect()}
    assert sizes == fan
    applied = Counter(tuple(r) for r in O.window_cogroup_apply(spark, odd).collect())
    assert applied == Counter(tuple(r) for r in M.price_tx_minute_match(spark, odd).collect())
    empty = CG.cogroup_apply(bags.limit(0), CG.first_join_rows, CG.FIRST_JOIN_SCHEMA)
    assert empty.count() == 0 and empty.filter(F.lit(True)).columns == empty.columns


def test_cogroup_of_far_event_times(spark):
    # A made-up record whose minute lies beyond the timestamps of pandas.
    prices = spark.sql("SELECT '2300-01-01 00:00:05' event_time, 'AAA' name, 1.5D price, "
                       "timestamp'2300-01-01 00:00:05' event_ts")
    txs = prices.select("event_time", "name", F.lit("t").alias("tx_name"), "event_ts").limit(0)
    found = CG.cogroup_apply(CG.window_bags(prices, txs), CG.first_join_rows, CG.FIRST_JOIN_SCHEMA).collect()
    assert [tuple(r) for r in found] == [("AAA", "2300-01-01 00:00:05", *["Not Found", 1.5], *["Not Found"] * 2)]


ROW_SCHEMA = ", ".join(f"{c} {'double' if c in ('price', 'double_price') else 'string'}" for c in JN.OUTPUT_COLUMNS)


def test_stored_lines_give_the_joined_rows(spark, small):
    want = Counter(tuple(r) for r in M.minute_price_tx_join(spark, small).collect()
                   if not any("," in v or "\n" in v for v in r if isinstance(v, str)))
    assert Counter(tuple(r) for r in O.stored_lines_to_table(spark, small).collect()) == want
