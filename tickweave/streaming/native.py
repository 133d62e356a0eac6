"""The whole job as a plain Structured Streaming query.

Both decoded streams get an event-time watermark with no allowance for
disorder; Spark combines them by their minimum. One windowed aggregate
gathers each symbol-minute's prices and transactions into two bags, which
are emitted in append mode once the watermark passes the window, and three
explodes turn the bags into the job's rows. State is kept only for open
windows and evicted by the watermark.

Spark judges lateness per micro-batch (a record is dropped when its window
ended before the watermark of the previous batch), so this query keeps a
few more records than the per-record rule of ``minute_join_stream``; on
input that arrives in event-time order both give the same rows. A group's
bags are held in one state row, so a group must fit in a task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweave.operators.joins import NOT_FOUND, OUTPUT_COLUMNS

WINDOW = "1 minute"


def minute_join_rows(prices: DataFrame, txs: DataFrame, delay: str = "0 seconds",
                     window: str = WINDOW) -> DataFrame:
    """Streaming rows of the whole job from typed price and transaction streams.

    ``prices``: ``event_time, name, price, event_ts``; ``txs``: ``event_time,
    name, tx_name, event_ts``.
    """
    p = prices.withWatermark("event_ts", delay).select(
        "name", "event_ts", F.struct("event_time", "price").alias("p"),
        F.lit(None).cast("struct<event_time:string,tx_name:string>").alias("t"))
    t = txs.withWatermark("event_ts", delay).select(
        "name", "event_ts", F.lit(None).cast("struct<event_time:string,price:double>").alias("p"),
        F.struct("event_time", "tx_name").alias("t"))
    bags = (p.unionByName(t)
            .groupBy("name", F.window("event_ts", window).alias("w"))
            .agg(F.collect_list("p").alias("prices"), F.collect_list("t").alias("txs")))
    first = bags.select("name", "prices", F.explode("prices").alias("pr"),
                        F.explode_outer("txs").alias("tx"))
    rows = first.select("name", "pr", "tx", F.explode("prices").alias("d"))
    matched = F.col("tx").isNotNull()
    return rows.select(
        "name", F.col("pr.event_time").alias("event_time"),
        F.when(matched, F.col("tx.tx_name")).otherwise(F.lit(NOT_FOUND)).alias("tx_name"),
        F.col("pr.price").alias("price"),
        F.when(matched, F.col("name")).otherwise(F.lit(NOT_FOUND)).alias("check_name"),
        F.when(matched, F.col("tx.event_time")).otherwise(F.lit(NOT_FOUND))
        .alias("check_event_time"),
        F.coalesce(F.col("d.price") * 2, F.lit(0.0)).alias("double_price"),
    ).select(*OUTPUT_COLUMNS)


def write_rows(rows: DataFrame, path: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Append the emitted rows to a Parquet table, exactly once across restarts."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path)
