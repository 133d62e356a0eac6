"""Source positions saved at checkpoints: where a restart resumes, what it
reads again, and how much each checkpoint interval consumed.

Positions are small tables (one row per checkpoint, feed and shard). Records
are counted against them without pairing every record with every checkpoint:
each record is placed into the interval between consecutive saved positions
of its shard by a sorted lookup, and only per-interval counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.operators.small import join_lookup
from tickweave.sources.tables import read_feed, read_table

FEEDS = ("price", "tx")
COMPLETED = "COMPLETED"


def checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Saved positions, each row once (copies share all columns)."""
    return read_table(spark, folder, "feed_checkpoints").distinct()


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """``feed, shard, seq`` of every record of both feeds, each seq once."""
    parts = [read_feed(spark, folder, f).select(F.lit(f).alias("feed"), "shard", "seq")
             for f in FEEDS]
    return parts[0].unionByName(parts[1]).distinct()


def positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and shard of the checkpoints: the last COMPLETED checkpoint and its position."""
    ck = checkpoints(spark, folder)
    shards = ck.select("feed", "shard").distinct()
    done = ck.filter(F.col("status") == COMPLETED)
    last = done.groupBy("feed", "shard").agg(
        F.max("checkpoint_id").alias("checkpoint_id"),
        F.max_by("last_seq", "checkpoint_id").alias("resume_after_seq"))
    return shards.join(last, on=["feed", "shard"], how="left")


def _after(seq: F.Column, resume: F.Column) -> F.Column:
    return resume.isNull() | (seq > resume)


def restart_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Resume position of each shard and the records still to read from there."""
    pos = positions(spark, folder)
    recs = join_lookup(feed_records(spark, folder),
                       pos.select("feed", "shard", "resume_after_seq"),
                       on=["feed", "shard"], how="inner")
    pending = recs.filter(_after(F.col("seq"), F.col("resume_after_seq"))) \
        .groupBy("feed", "shard").agg(F.count(F.lit(1)).alias("pending"))
    out = pos.join(pending, on=["feed", "shard"], how="left")
    return out.select("feed", "shard", "checkpoint_id", "resume_after_seq",
                      F.coalesce(F.col("pending"), F.lit(0)).alias("pending"))


def replay_after_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The records each feed reads again after restarting from its last completed checkpoint."""
    pos = positions(spark, folder).select("feed", "shard", "resume_after_seq")
    parts = [read_feed(spark, folder, f).withColumn("feed", F.lit(f)) for f in FEEDS]
    raw = parts[0].unionByName(parts[1])
    j = join_lookup(raw, pos, on=["feed", "shard"], how="left")
    return j.filter(_after(F.col("seq"), F.col("resume_after_seq"))).select(
        "feed", "seq", "shard", "arrival_ts", "value").distinct()


def _count_below(bounds: F.Column, seq: F.Column) -> F.Column:
    """How many of some sorted positions, at least one, lie below ``seq``, by binary search."""
    steps = F.sequence(F.floor(F.log2(F.size(bounds))).cast("int"), F.lit(0), F.lit(-1))

    def narrow(at: F.Column, power: F.Column) -> F.Column:
        further = at + F.call_function("shiftleft", F.lit(1), power)
        return F.when(F.get(bounds, further - 1) < seq, further).otherwise(at)

    return F.aggregate(steps, F.lit(0), narrow)


def checkpoint_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Records consumed between consecutive COMPLETED checkpoints, per feed.

    A shard's interval at a checkpoint is (previous position, position]; the
    previous position is that of the largest smaller COMPLETED checkpoint with
    a row for the shard (none: from the start). The count is C(position) -
    C(previous), where C(x) counts the shard's records up to x; C is read off
    per-bucket counts between the shard's sorted saved positions.
    """
    done = checkpoints(spark, folder).filter(F.col("status") == COMPLETED).select(
        "checkpoint_id", "feed", "shard", "taken_at", F.col("last_seq").alias("pos"))
    by_shard = Window.partitionBy("feed", "shard").orderBy("checkpoint_id")
    done = done.withColumn("prev", F.lag("pos").over(by_shard))

    bounds = (done.filter(F.col("pos").isNotNull()).groupBy("feed", "shard")
              .agg(F.array_sort(F.collect_set("pos")).alias("_bounds")))
    recs = join_lookup(feed_records(spark, folder), bounds, on=["feed", "shard"], how="inner",
                       weight=F.size("_bounds"))
    # Bucket i holds records with bounds[i-1] < seq <= bounds[i] (i counted from 0).
    bucket = _count_below(F.col("_bounds"), F.col("seq"))
    per_bucket = recs.groupBy("feed", "shard", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"))
    # C at each saved position: records up to and including its bucket.
    upto = Window.partitionBy("feed", "shard").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cumulative = per_bucket.withColumn("c", F.sum("n").over(upto))
    at_bound = (bounds.select("feed", "shard",
                              F.posexplode("_bounds").alias("bucket", "bound"))
                .join(cumulative.select("feed", "shard", "bucket", "c"),
                      on=["feed", "shard", "bucket"], how="left"))
    # A bound with no records in its own bucket takes the count of the last bucket below.
    carry = Window.partitionBy("feed", "shard").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_bound = at_bound.withColumn("c", F.coalesce(F.max("c").over(carry), F.lit(0))) \
        .select("feed", "shard", "bound", "c")
    cur = at_bound.select("feed", "shard", F.col("bound").alias("pos"),
                          F.col("c").alias("c_pos"))
    prev = at_bound.select("feed", "shard", F.col("bound").alias("prev"),
                           F.col("c").alias("c_prev"))
    j = (done.join(cur, on=["feed", "shard", "pos"], how="left")
         .join(prev, on=["feed", "shard", "prev"], how="left"))
    records = F.when(F.col("pos").isNull(), F.lit(0)).otherwise(
        F.greatest(F.coalesce(F.col("c_pos"), F.lit(0)) - F.coalesce(F.col("c_prev"), F.lit(0)),
                   F.lit(0)))
    return j.groupBy("checkpoint_id", "feed").agg(
        F.max("taken_at").alias("taken_at"), F.sum(records).cast("bigint").alias("records"))


# The jobs' results stated as SQL (DuckDB, tables registered as views under their names),
# used to test them.
_POSITIONS_SQL = """
ck AS (SELECT DISTINCT * FROM feed_checkpoints),
shards AS (SELECT DISTINCT feed, shard FROM ck),
last AS (
  SELECT feed, shard, checkpoint_id, last_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, shard ORDER BY checkpoint_id DESC) AS rn
    FROM ck WHERE status = 'COMPLETED') WHERE rn = 1),
recs AS (
  SELECT DISTINCT 'price' AS feed, shard, seq FROM price_feed
  UNION ALL
  SELECT DISTINCT 'tx', shard, seq FROM tx_feed)"""

RESTART_POSITIONS_SQL = f"""
WITH {_POSITIONS_SQL}
SELECT s.feed, s.shard, l.checkpoint_id, l.last_seq AS resume_after_seq,
       (SELECT count(*) FROM recs r WHERE r.feed = s.feed AND r.shard = s.shard
          AND (l.last_seq IS NULL OR r.seq > l.last_seq)) AS pending
FROM shards s LEFT JOIN last l ON l.feed = s.feed AND l.shard = s.shard
"""

REPLAY_AFTER_RESTART_SQL = f"""
WITH {_POSITIONS_SQL},
raw AS (
  SELECT DISTINCT 'price' AS feed, seq, shard, arrival_ts, value FROM price_feed
  UNION ALL
  SELECT DISTINCT 'tx', seq, shard, arrival_ts, value FROM tx_feed)
SELECT r.feed, r.seq, r.shard, r.arrival_ts, r.value
FROM raw r LEFT JOIN last l ON l.feed = r.feed AND l.shard = r.shard
WHERE l.last_seq IS NULL OR r.seq > l.last_seq
"""

CHECKPOINT_PROGRESS_SQL = f"""
WITH {_POSITIONS_SQL},
intervals AS (
  SELECT checkpoint_id, feed, shard, taken_at, last_seq AS pos,
         lag(last_seq) OVER (PARTITION BY feed, shard ORDER BY checkpoint_id) AS prev
  FROM ck WHERE status = 'COMPLETED')
SELECT i.checkpoint_id, i.feed, max(i.taken_at) AS taken_at,
       sum((SELECT count(*) FROM recs r WHERE r.feed = i.feed AND r.shard = i.shard
              AND (i.prev IS NULL OR r.seq > i.prev) AND r.seq <= i.pos)) AS records
FROM intervals i GROUP BY i.checkpoint_id, i.feed
"""
