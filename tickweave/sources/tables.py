"""Read the stored tables of one data set folder.

Every table is one Parquet data set ``<folder>/<name>.parquet``. Reads are
lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.session import prepare

FEED_TABLES = {"price": "price_feed", "tx": "tx_feed",
               "auction_price": "auction_price_feed", "auction_tx": "auction_tx_feed"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder``."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    Decoding JSON is CPU-heavy. A feed stored in a few large row groups scans
    as a few tasks, so its rows are first dealt round-robin over the cores.
    Large inputs scan as many splits and are left as they are, so no raw
    record is shuffled at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The raw records of one feed: ``seq, shard, arrival_ts, value``."""
    return spread(read_table(spark, folder, FEED_TABLES[feed]).select(
        "seq", "shard", "arrival_ts", "value"))
