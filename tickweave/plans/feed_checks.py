"""Checks of the stored feeds: quarantined records, event-time readings and
arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.event_time import canonical_text
from tickweave.operators import decode as D
from tickweave.operators.quality import decoded_both
from tickweave.session import work_dir
from tickweave.sources.tables import read_feed

FEEDS = ("price", "tx")
QUANTILES = (0.5, 0.9, 0.99, 0.999)
# percentile_approx accuracy: a rank error of at most 1/ACCURACY of the count.
ACCURACY = 10_000


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of both feeds that cannot be decoded, once per seq, with its reason."""
    parts = [D.quarantine(read_feed(spark, folder, f), f) for f in FEEDS]
    return parts[0].unionByName(parts[1])


def write_quarantine(df: DataFrame, path: str) -> None:
    """Store quarantined records as their own table, one folder per feed."""
    df.write.mode("overwrite").partitionBy("feed").parquet(path)


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records written to their own table and read back."""
    target = work_dir(spark, "quarantine")
    write_quarantine(quarantine(spark, folder), target)
    return spark.read.parquet(target).select("feed", "seq", "shard", "arrival_ts", "value",
                                             "reason")


def parse_event_time_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Each object record's event_time text and its lenient reading (NULL if unreadable)."""
    parts = []
    for f in FEEDS:
        ann = D.annotated_once(read_feed(spark, folder, f), f)
        has_time = ~F.col("reason").isin("not_json", "not_object") & F.col("event_time").isNotNull()
        parts.append(ann.filter(has_time).select(F.lit(f).alias("feed"), "seq", "event_time",
                                                 "event_ts"))
    return parts[0].unionByName(parts[1])


def lenient_time_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records whose event time text is not the canonical text of its reading."""
    d = decoded_both(spark, folder).withColumn("canonical", canonical_text(F.col("event_ts")))
    return d.filter(F.col("event_time") != F.col("canonical")).select(
        "feed", "seq", "event_time", "event_ts", "canonical")


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay quantiles per feed and shard, with the exact record count.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    summaries map-side, so a hot shard costs no more memory than a quiet one.
    """
    d = decoded_both(spark, folder, keep=("shard", "arrival_ts"))
    delay = F.floor((F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / 1000)
    g = d.groupBy("feed", "shard").agg(
        F.percentile_approx(delay, list(QUANTILES), ACCURACY).alias("_d"),
        F.count(F.lit(1)).alias("records"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    z = g.select("feed", "shard", "records",
                 F.explode(F.arrays_zip(qs.alias("q"), F.col("_d").alias("delay_ms"))).alias("z"))
    return z.select("feed", "shard", F.col("z.q").alias("q"),
                    F.col("z.delay_ms").cast("bigint").alias("delay_ms"), "records")
