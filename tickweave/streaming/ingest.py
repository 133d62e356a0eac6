"""Continuous ingestion of one feed into a typed table and a quarantine table.

The feed is read as a stream; each micro-batch (``foreachBatch``) is decoded
once and split into good rows and quarantined records, each written to the
batch's part of its table, replacing any earlier attempt of that batch. With
the checkpointed source offsets this is exactly once across stops and restarts.
Copies of a record are told by the highest ``seq`` read of each shard; nothing
is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweave.operators import decode as D
from tickweave.session import work_dir
from tickweave.sources import landing
from tickweave.streaming.state import SeenRecords, StepTables, step_of


class FeedIngest:
    """Typed and quarantine tables of one feed below ``folder``."""

    def __init__(self, spark: SparkSession, feed: str, folder: str):
        self.spark = spark
        self.feed = feed
        self.folder = folder.rstrip("/")
        self.tables = StepTables(spark, self.folder)
        self.seen = SeenRecords(self.tables)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        step = step_of(batch_id)
        batch = batch.withColumn("feed", F.lit(self.feed))
        ann = D.annotate(self.seen.fresh(batch, step), self.feed).persist()
        try:
            good = ann.filter(F.col("reason") == "ok").select(*D.decoded_columns(self.feed))
            bad = ann.filter(F.col("reason") != "ok").select(
                "feed", "seq", "shard", "arrival_ts", "value", "reason")
            self.tables.write(good, "typed", step)
            self.tables.write(bad, "quarantine", step)
        finally:
            ann.unpersist()
        self.seen.save(batch, step)
        self.tables.complete(step, (SeenRecords.TABLE,))

    def start(self, raw_stream: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        writer = raw_stream.writeStream.foreachBatch(self.process) \
            .option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def typed(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/typed").select(
            *D.decoded_columns(self.feed))

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/quarantine").select(
            "feed", "seq", "shard", "arrival_ts", "value", "reason")


def run_stored(spark: SparkSession, folder: str, feed: str, chunks: int = 2) -> FeedIngest:
    """Ingest a stored feed replayed as a stream, stopping after each chunk and resuming with the next."""
    run = work_dir(spark, f"{feed}_ingest")
    feeds = landing.FeedLanding(spark, folder, f"{run}/landing", chunks)
    for chunk in range(chunks):
        feeds.land(chunk)
        job = FeedIngest(spark, feed, f"{run}/tables")
        job.start(feeds.stream(feed), f"{run}/checkpoint").awaitTermination()
    return job


def price_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The typed price table after the whole price feed has streamed in, with a restart."""
    return run_stored(spark, folder, "price").typed()


def tx_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The typed transaction table after the whole feed has streamed in, with a restart."""
    return run_stored(spark, folder, "tx").typed()
