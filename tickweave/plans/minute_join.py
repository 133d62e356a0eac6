"""The job's queries over a folder of stored feeds.

Each function takes a session and the folder holding ``price_feed`` and
``tx_feed`` and returns a lazy DataFrame; nothing runs until it is written or
collected (except the small size probe of the hot-group split).
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.event_time import window_end, window_start
from tickweave.operators import asof
from tickweave.operators import decode as D
from tickweave.operators import joins as JN
from tickweave.sources.tables import read_feed

SPLIT_THRESHOLDS = (1_000, 10_000, 100_000, 1_000_000)


def utc_literal(moment: datetime) -> F.Column:
    """A timestamp literal for a naive (UTC) or aware datetime, independent of time zones."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def prices(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    """Decoded prices, one per seq; with ``distinct`` False every record with
    its ``reason``, for operators that de-duplicate inside their own exchange."""
    raw = read_feed(spark, folder, "price")
    if distinct:
        return D.decode(raw, "price")
    return D.annotate(raw, "price").select(*D.decoded_columns("price"), "reason")


def txs(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    """Decoded transactions; see ``prices``."""
    raw = read_feed(spark, folder, "tx")
    if distinct:
        return D.decode(raw, "tx")
    return D.annotate(raw, "tx").select(*D.decoded_columns("tx"), "reason")


def decode_price_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed price ticks, one per seq, undecodable records left out."""
    return prices(spark, folder)


def decode_tx_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions, one per seq, undecodable records left out."""
    return txs(spark, folder)


def double_price_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded prices with each price doubled: the second join's right side."""
    return D.double_prices(prices(spark, folder))


def minute_price_tx_join(spark: SparkSession, folder: str,
                         split_rows: int | None = JN.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The whole job on stored feeds: decode, then both minute joins.

    Copies are dropped inside the join's own exchange, so each feed is
    shuffled once and the doubled prices reuse the prices' exchange.
    """
    p = prices(spark, folder, distinct=False)
    t = txs(spark, folder, distinct=False)
    return JN.minute_join(p, t, dedup_key="seq", split_rows=split_rows)


def price_tx_minute_match(spark: SparkSession, folder: str,
                          split_rows: int | None = JN.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The first join alone: each price with every transaction of its minute."""
    p = prices(spark, folder, distinct=False)
    t = txs(spark, folder, distinct=False)
    return JN.minute_join(p, t, dedup_key="seq", split_rows=split_rows, with_first=True)


def minute_window_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded price and transaction with its one-minute window."""
    def assign(df: DataFrame, feed: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "seq", "name", "event_ts",
                         window_start(F.col("event_ts")).alias("window_start"),
                         window_end(F.col("event_ts")).alias("window_end"))
    return assign(prices(spark, folder), "price").unionByName(assign(txs(spark, folder), "tx"))


def unmatched_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prices with no transaction in their group, with the first join's defaults."""
    p = JN.with_window(prices(spark, folder))
    t = JN.with_window(txs(spark, folder)).select(*JN.KEY).distinct()
    lonely = p.join(t, on=JN.KEY, how="left_anti")
    nf = F.lit(JN.NOT_FOUND)
    return lonely.select("seq", "name", "event_time", "price", nf.alias("tx_name"),
                         nf.alias("check_name"), nf.alias("check_event_time"))


def unmatched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions the first join drops: no price of their symbol in their minute."""
    t = JN.with_window(txs(spark, folder))
    p = JN.with_window(prices(spark, folder)).select(*JN.KEY).distinct()
    lonely = t.join(p, on=JN.KEY, how="left_anti")
    return lonely.select("seq", "name", "event_time", "tx_name",
                         F.col("window_start").alias("minute_start"))


def tx_last_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with its symbol's last price at that time, however old."""
    ticks, deals = (side(spark, folder, distinct=False).filter(F.col("reason") == "ok").drop("reason")
                    for side in (prices, txs))
    found = asof.last_before(deals, ticks.select("name", "event_ts", "seq", "price"), "name", "event_ts", "seq")
    return found.select("seq", "name", "event_time", "tx_name", "event_ts", F.col("match.price").alias("price"),
                        F.col("match.seq").alias("price_seq"), F.col("match.event_ts").alias("price_ts"))


def chained_event_time(spark: SparkSession, folder: str,
                       split_rows: int | None = JN.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """First-join rows carrying the price's event time and window.

    The window travels with the row, so the second join groups by it again
    without a second watermark or re-windowing on the transaction's time.
    """
    p = prices(spark, folder, distinct=False)
    t = txs(spark, folder, distinct=False)
    return JN.minute_join(p, t, dedup_key="seq", split_rows=split_rows, with_first=True,
                          keep_window=True, carry=("event_ts",))


def minute_group_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per group, the counts that decide the job's output size."""
    p = JN.with_window(prices(spark, folder))
    t = JN.with_window(txs(spark, folder))
    return JN.group_sizes(p, t)


def auction_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Decoded prices and transactions of the auction feeds, one per seq."""
    return (D.decode(read_feed(spark, folder, "auction_price"), "price"),
            D.decode(read_feed(spark, folder, "auction_tx"), "tx"))


def auction_minute_join(spark: SparkSession, folder: str, split_rows: int = 10_000) -> DataFrame:
    """The whole job on the auction feeds, whose records crowd into single minutes, with hot auctions split."""
    p, t = auction_sides(spark, folder)
    return JN.minute_join(p, t, dedup_key=None, split_rows=split_rows)


def hot_group_split_report(spark: SparkSession, folder: str,
                           thresholds: tuple[int, ...] = SPLIT_THRESHOLDS) -> DataFrame:
    """The auctions that the join would split at several thresholds, and into how many parts."""
    p, t = (JN.with_window(side) for side in auction_sides(spark, folder))
    sizes = JN.group_sizes(p, t).checkpoint()
    plans = [JN.split_plan(sizes, threshold).select(
        F.lit(threshold).cast("long").alias("threshold"), *JN.KEY, "n_prices", "n_txs", "out_rows",
        (F.col("price_parts") * F.col("tx_parts") * F.col("double_parts")).alias("parts"))
        for threshold in thresholds]
    return reduce(DataFrame.unionByName, plans)


def minute_max_price(spark: SparkSession, folder: str) -> DataFrame:
    """Highest price per symbol and minute, with the count and the latest tick's text."""
    p = JN.with_window(prices(spark, folder))
    latest = F.max_by(F.col("event_time"), F.struct("event_ts", "seq"))
    return p.groupBy(*JN.KEY).agg(F.max("price").alias("max_price"),
                                  F.count(F.lit(1)).alias("n_prices"),
                                  latest.alias("last_event_time"))


def minute_join_replay_range(spark: SparkSession, folder: str,
                             start: datetime = datetime(2026, 6, 1),
                             end: datetime = datetime(2026, 6, 8),
                             split_rows: int | None = JN.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The whole job's output for groups whose minute lies in ``[start, end)`` (UTC).

    Every record counts, however late it arrived. Whole groups lie inside or
    outside the range, so filtering the decoded inputs on their minute gives
    exactly the range's output. The range is tested on decoded fields, after
    de-duplication, so it cannot reach the Parquet scan: the stored feeds are
    ordered by arrival, not by event time.
    """
    lo = utc_literal(start)
    hi = utc_literal(end)

    w = F.col("window_start")
    p = prices(spark, folder, distinct=False)
    t = txs(spark, folder, distinct=False)
    return JN.minute_join(p, t, dedup_key="seq", split_rows=split_rows,
                          keep_groups=(w >= lo) & (w < hi))
