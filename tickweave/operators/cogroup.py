"""Windowed cogroup: both feeds gathered per symbol and minute, for user functions.

``window_bags`` is one aggregate keyed by (name, window_start); each side is
collected into an array, empty when the group has none. ``cogroup_apply``
hands each group's two bags to a user function in vectorised batches and
lets it emit any number of rows.

A bag holds a whole group, so a group must fit in one task's memory; the
join operators in ``operators.joins`` have no such limit and are the way to
run the job itself on skewed data.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.operators import joins as JN

# Ship this module's code with the task so workers need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRICE_BAG = "array<struct<event_time:string,price:double>>"
# Default of the transaction fields of an unmatched price.
NOT_FOUND = "Not Found"
TX_BAG = "array<struct<event_time:string,tx_name:string>>"


def window_bags(prices: DataFrame, txs: DataFrame, window_seconds: int = 60) -> DataFrame:
    """One row per (name, window) with a price bag and a transaction bag."""
    p = JN.with_window(prices, window_seconds).select(
        *JN.KEY, F.struct("event_time", "price").alias("_p"),
        F.lit(None).cast(TX_BAG.removeprefix("array<").removesuffix(">")).alias("_t"))
    t = JN.with_window(txs, window_seconds).select(
        *JN.KEY, F.lit(None).cast(PRICE_BAG.removeprefix("array<").removesuffix(">")).alias("_p"),
        F.struct("event_time", "tx_name").alias("_t"))
    both = p.unionByName(t)
    g = both.groupBy(*JN.KEY).agg(F.collect_list("_p").alias("prices"),
                                  F.collect_list("_t").alias("txs"))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_seconds * 1_000_000))
    return g.select("name", "window_start", end.alias("window_end"), "prices", "txs")


GroupFunction = Callable[[str, int, list[dict], list[dict]], list[tuple]]


def cogroup_apply(bags: DataFrame, fn: GroupFunction, schema: str) -> DataFrame:
    """Run ``fn(name, window_start, prices, txs)`` on every group; it returns rows.

    Runs in Arrow batches on the executors (``mapInPandas``); each bag is a
    list of dicts, and ``window_start`` counts microseconds from 1970, since
    timestamps of pandas and of Python end too early for some records. The rows
    returned must match ``schema``.
    """
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches):
        for pdf in batches:
            out = []
            for name, start, ps, ts in zip(pdf["name"], pdf["window_start"], pdf["prices"],
                                           pdf["txs"]):
                out.extend(fn(name, start, [dict(x) for x in ps], [dict(x) for x in ts]))
            yield pd.DataFrame.from_records(out, columns=columns)

    return bags.select("name", F.unix_micros("window_start").alias("window_start"), "prices", "txs") \
        .mapInPandas(run, schema)


def first_join_rows(name, _start, prices, txs) -> list[tuple]:
    """The first join as a group function: each price with every transaction, or defaults."""
    nf = NOT_FOUND
    out = []
    for p in prices:
        if not txs:
            out.append((name, p["event_time"], nf, p["price"], nf, nf))
        for t in txs:
            out.append((name, p["event_time"], t["tx_name"], p["price"], name, t["event_time"]))
    return out


FIRST_JOIN_SCHEMA = ("name string, event_time string, tx_name string, price double, "
                     "check_name string, check_event_time string")
