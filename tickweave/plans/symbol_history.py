"""Each symbol's history from the stored feeds: candles, bursts, and prices around transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators import history
from tickweave.plans.minute_join import prices, txs


def price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low and close of every symbol per minute, hour and day."""
    return history.candles(prices(spark, folder))


def activity_bursts(spark: SparkSession, folder: str, gap: int = 60) -> DataFrame:
    """Every symbol's bursts of prices and transactions, pauses being longer than ``gap`` seconds."""
    return history.bursts(prices(spark, folder), txs(spark, folder), gap)


def tx_price_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """Whether prices moved after transactions, per symbol and horizon."""
    return history.price_reaction(prices(spark, folder), txs(spark, folder))
