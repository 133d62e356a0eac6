"""A table of every symbol's latest and highest price and latest transaction, kept while both feeds run.

Each micro-batch is reduced to one row for each symbol and merged into the board,
which is written anew for the step. Latest means by event time, so late records
change nothing but counts and the highest price, and the content is the same for
any batches, arrival order or restarts. Readers see the last completed step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweave.session import work_dir
from tickweave.sources import landing
from tickweave.streaming.minute_join_stream import decoded_stream
from tickweave.streaming.state import SeenRecords, StepTables, step_of

STATE = ("name string, price struct<event_ts:timestamp,seq:bigint,price:double>, max_price double, n_prices bigint, "
         "tx struct<event_ts:timestamp,seq:bigint,tx_name:string>, n_txs bigint")


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("name").agg(
        F.max("price").alias("price"), F.max("max_price").alias("max_price"), F.sum("n_prices").alias("n_prices"),
        F.max("tx").alias("tx"), F.sum("n_txs").alias("n_txs"))


class SymbolBoard:
    """The board below ``folder``, and the function that adds a micro-batch of decoded records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = StepTables(spark, folder)
        self.seen = SeenRecords(self.tables)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        step = step_of(batch_id)
        before = self.tables.last_complete(before=step)
        is_price = F.col("feed") == "price"
        rows = self.seen.fresh(batch, step).select(
            "name", F.when(is_price, F.struct("event_ts", "seq", "price")).alias("price"),
            F.when(is_price, F.col("price")).alias("max_price"), is_price.cast("long").alias("n_prices"),
            F.when(~is_price, F.struct("event_ts", "seq", "tx_name")).alias("tx"), (~is_price).cast("long").alias("n_txs"))
        if before is not None:
            rows = rows.unionByName(self.tables.read("board", before))
        self.tables.write(_merged(rows), "board", step)
        self.seen.save(batch, step)
        self.tables.complete(step, ("board", SeenRecords.TABLE))

    def start(self, prices: DataFrame, txs: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = prices.unionByName(txs).writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def read(self) -> DataFrame:
        """The board as of the last completed step; it may be read while the job runs."""
        step = StepTables(self.spark, self.tables.folder).last_complete()
        rows = self.spark.createDataFrame([], STATE) if step is None else self.tables.read("board", step)
        return rows.select(
            "name", F.col("price.price").alias("last_price"), F.col("price.event_ts").alias("last_price_ts"), "max_price",
            "n_prices", F.col("tx.tx_name").alias("last_tx_name"), F.col("tx.event_ts").alias("last_tx_ts"), "n_txs")


def run_stored(spark: SparkSession, folder: str, chunks: int = 2) -> SymbolBoard:
    """Replay the stored feeds, stopping after each chunk and resuming with the next."""
    run = work_dir(spark, "symbol_board")
    feeds = landing.FeedLanding(spark, folder, f"{run}/landing", chunks)
    for chunk in range(chunks):
        feeds.land(chunk)
        board = SymbolBoard(spark, f"{run}/board")
        board.start(*(decoded_stream(feeds.stream(f), f) for f in ("price", "tx")), f"{run}/checkpoint") \
            .awaitTermination()
    return board


def symbol_board_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The board after both stored feeds have streamed in, with a restart."""
    return run_stored(spark, folder).read()
