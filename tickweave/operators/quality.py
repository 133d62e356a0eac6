"""Input quality reports over the stored feeds: repeats, bad records, hot keys
and symbol spellings."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.operators import decode as D
from tickweave.sources.tables import read_feed

# Ship this module's helpers with the function instead of by name, so Python
# workers can run them without this package being installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEEDS = ("price", "tx")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _raw_both(spark: SparkSession, folder: str) -> DataFrame:
    return _union([read_feed(spark, folder, f).withColumn("feed", F.lit(f)) for f in FEEDS])


def decoded_both(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded records of both feeds, one per seq: ``feed, seq, name, event_ts, ...``."""
    return _union([
        D.decode(read_feed(spark, folder, f), f, keep=keep)
        .select(F.lit(f).alias("feed"), "seq", "name", "event_time", "event_ts", *keep)
        for f in FEEDS])


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence numbers delivered more than once, with their number of copies."""
    raw = _raw_both(spark, folder).select("feed", "seq")
    counts = raw.groupBy("feed", "seq").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


def producer_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent again under a new sequence number.

    Two phases keep the payload text off the big shuffle: first the records
    are grouped by a 64-bit hash of their payload (sequence numbers and
    arrival times only), then only records whose hash repeats are grouped by
    the exact text, which also separates hash collisions.
    """
    raw = _raw_both(spark, folder).withColumn("_h", F.xxhash64("value"))
    repeated = (raw.select("feed", "_h", "seq").distinct()
                .groupBy("feed", "_h").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select("feed", "_h"))
    candidates = raw.join(repeated, on=["feed", "_h"], how="left_semi")
    once = candidates.select("feed", "value", "seq", "arrival_ts").distinct()
    g = once.groupBy("feed", "value").agg(
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("seqs"),
        (F.unix_micros(F.max("arrival_ts")) - F.unix_micros(F.min("arrival_ts")))
        .alias("span_us"))
    return g.filter(F.col("seqs") > 1)


def feed_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Good and bad records, and extra copies, per feed, shard and reason."""
    parts = []
    for f in FEEDS:
        ann = D.annotate(read_feed(spark, folder, f), f)
        per_seq = ann.groupBy("seq", "shard", "reason").agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(per_seq.groupBy("shard", "reason").agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.col("_rows") - 1).alias("copies")).withColumn("feed", F.lit(f)))
    return _union(parts).select("feed", "shard", "reason", "records", "copies")


def symbol_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records per feed and exact symbol, and their share of the feed."""
    counts = decoded_both(spark, folder).groupBy("feed", "name").agg(
        F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("feed").agg(F.sum("records").alias("_total"))  # one row for each feed
    return counts.join(F.broadcast(totals), "feed") \
        .select("feed", "name", "records", (F.col("records") / F.col("_total")).alias("share"))


def canonical_name(name: str | None) -> str | None:
    """A symbol's canonical spelling: NFKC form, outer white space removed, upper case."""
    if name is None:
        return None
    return unicodedata.normalize("NFKC", name).strip().upper()


def _canonical_batch(names: pd.Series) -> pd.Series:
    return names.map(canonical_name)


def symbol_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Exact symbol names that share a canonical spelling with another name.

    Records are counted per exact name first (partial aggregation), so the
    Unicode helper only sees each distinct name once.
    """
    counts = decoded_both(spark, folder).groupBy("name").agg(F.count(F.lit(1)).alias("records"))
    canonical = F.pandas_udf(_canonical_batch, "string")
    named = counts.withColumn("canonical", canonical(F.col("name")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (named.withColumn("_spellings", spellings)
            .filter(F.col("_spellings") > 1)
            .select("name", "canonical", "records"))


# The jobs' results stated as SQL (DuckDB, tables registered as views under their names),
# used to test them.
REDELIVERED_RECORDS_SQL = """
SELECT 'price' AS feed, seq, count(*) AS copies FROM price_feed GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'tx', seq, count(*) FROM tx_feed GROUP BY seq HAVING count(*) > 1
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH once AS (
  SELECT DISTINCT 'price' AS feed, seq, value, arrival_ts FROM price_feed
  UNION ALL
  SELECT DISTINCT 'tx', seq, value, arrival_ts FROM tx_feed)
SELECT feed, value, min(seq) AS first_seq, count(*) AS seqs,
       epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts)) AS span_us
FROM once GROUP BY feed, value HAVING count(*) > 1
"""
