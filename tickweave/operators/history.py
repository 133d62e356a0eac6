"""What each symbol did over time: candles, bursts of activity, and prices around transactions.

All take typed rows as decoded from the feeds, each record once. Records are first
reduced within short stretches of time, so a symbol with very many of them is spread
over many tasks until only a row for each stretch is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.operators import asof

PERIODS = ("minute", "hour", "day")
HORIZONS = (60, 300, 900)
SECOND = 1_000_000
_TICK = ("event_ts", "seq", "price")  # prices in order of time, ties by seq
_LAST_MOMENT = (1 << 63) - 1


def candles(prices: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Open, high, low and close of every symbol for each period that holds a price.

    ``periods`` are units that ``date_trunc`` knows, a minute or longer. Longer
    periods are built from the minutes, so the feed is read and reduced once.
    """
    tick = F.struct(*_TICK)
    minutes = prices.groupBy("name", F.date_trunc("minute", "event_ts").alias("minute")).agg(
        F.min(tick).alias("opening"), F.max(tick).alias("closing"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.count(F.lit(1)).alias("n_prices"))
    starts = F.array(*(F.struct(F.lit(period).alias("period"), F.date_trunc(period, "minute").alias("period_start"))
                       for period in periods))
    return minutes.select("*", F.inline(starts)).groupBy("period", "name", "period_start").agg(
        F.min("opening")["price"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("closing")["price"].alias("close"), F.sum("n_prices").alias("n_prices"))


def bursts(prices: DataFrame, txs: DataFrame, gap: int = 60) -> DataFrame:
    """Runs of a symbol's records in which none is more than ``gap`` seconds after the one before.

    Records of one stretch of ``gap`` seconds always belong together. Only these
    stretches are put in order, and their number follows the time that the feeds
    span, however many records a symbol has.
    """
    is_price = F.col("price").isNotNull()
    tick = F.when(is_price, F.struct(*_TICK))
    at = F.unix_micros("event_ts")
    records = prices.select("name", *_TICK).unionByName(txs.select("name", "event_ts", "seq"), allowMissingColumns=True)
    stretches = records.groupBy("name", (at - F.pmod(at, F.lit(gap * SECOND))).alias("stretch")).agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"), F.count_if(is_price).alias("n_prices"),
        F.count_if(~is_price).alias("n_txs"), F.min(tick).alias("first"), F.max(tick).alias("last"))
    order = Window.partitionBy("name").orderBy("stretch")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(order))
    return stretches.withColumn("starts", F.coalesce(pause > gap * SECOND, F.lit(True)).cast("long")) \
        .withColumn("burst", F.sum("starts").over(order)).groupBy("name", "burst").agg(
            F.min("first_ts").alias("burst_start"), F.max("last_ts").alias("burst_end"),
            F.sum("n_prices").alias("n_prices"), F.sum("n_txs").alias("n_txs"),
            F.min("first")["price"].alias("first_price"), F.max("last")["price"].alias("last_price")).drop("burst")


def price_reaction(prices: DataFrame, txs: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Each symbol's mean price before and after its transactions, for several horizons in seconds.

    The last price within a horizon after a transaction is the last one known at
    the end of that horizon, if it is younger than the transaction. So one as-of
    join answers all horizons, and each transaction is looked up at its own time
    and at the end of each horizon.
    """
    at = F.unix_micros("event_ts")
    later = F.explode(F.array(*(F.lit(h) for h in (0, *horizons))))
    looks = txs.select("name", "seq", at.alias("at"), later.alias("later")).withColumn(
        "time", F.coalesce(F.try_add("at", F.col("later").cast("long") * SECOND), F.lit(_LAST_MOMENT)))
    found = asof.last_before(looks, prices.select("name", at.alias("time"), "seq", "price"), "name", "time", "seq") \
        .where("match IS NOT NULL")
    seen = found.groupBy("name", "seq", "at").agg(
        *(F.max(F.when(F.col("later") == h, F.col("match"))).alias(f"after_{h}") for h in (0, *horizons)))
    pairs = F.inline(F.array(*(F.struct(F.lit(h).alias("horizon_s"), F.col("after_0").alias("before"),
                                        F.col(f"after_{h}").alias("after")) for h in horizons)))
    before, after = F.col("before.price"), F.col("after.price")
    return seen.select("name", "at", pairs) \
        .where((F.col("at") - F.col("before.time") <= F.col("horizon_s").cast("long") * SECOND)
               & (F.col("after.time") > F.col("at"))) \
        .groupBy("name", "horizon_s").agg(
            F.count(F.lit(1)).alias("n_txs"), F.count_if(after > before).alias("n_up"),
            F.count_if(after < before).alias("n_down"), F.avg(before).alias("avg_before"), F.avg(after).alias("avg_after"))
