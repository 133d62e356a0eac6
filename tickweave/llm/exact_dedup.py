"""Exact duplicates by content sort.

Texts are range-partitioned on their normalised bytes at sampled splitters and
sorted within each range, so that equal texts lie side by side; neighbours are
compared in full and one row of each run of equals is kept. The splitters are
taken from a short prefix and a hash of the text, which order the texts just as
well for this purpose and keep the sample small however long the texts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.texts import ascii_lower, shuffle_partitions, whole

PREFIX_CHARS = 16


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    equals an empty one. Of equal texts the row with the smallest (or, with
    ``keep="largest"``, the largest) identifier stays. Rows without an
    identifier stay only where their whole group has none; rows that share both
    text and identifier share their fate. Other columns are ignored, and an
    empty table gives an empty result.

    A text held by more rows than an average partition is spread over several
    ranges, each of which finds its own winner; the winners then meet by digest.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(doc_id).alias("doc_id"), ascii_lower(whole(text)).alias("body")) \
        .withColumn("digest", F.xxhash64("body"))
    partitions = shuffle_partitions(docs.sparkSession)
    share = max(1, docs.count() // partitions)
    # At most `partitions` texts can fill more than an average partition each.
    hot = rows.groupBy("digest").count().where(F.col("count") > share).select(
        "digest", F.ceil(F.col("count") / share).alias("parts"))
    spread = rows.join(F.broadcast(hot), "digest", "left") \
        .withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")) \
        .withColumn("prefix", F.substring("body", 1, PREFIX_CHARS)) \
        .repartitionByRange("prefix", "digest", "part")
    equals = Window.partitionBy("prefix", "digest", "part", "body")
    found = spread.select(
        "doc_id", "parts", F.sha2("body", 256).alias("text_sha256"),
        best("doc_id").over(equals).alias("keep_id"),
        F.count(F.lit(1)).over(equals).alias("group_size")).checkpoint()

    met = found.where("parts > 1").groupBy("text_sha256").agg(
        best("doc_id").alias("all_id"), F.count(F.lit(1)).alias("all_size"))
    return found.join(F.broadcast(met), "text_sha256", "left").select(
        "doc_id", F.coalesce("all_id", "keep_id").alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"), "text_sha256") \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                keep: str = "smallest") -> DataFrame:
    """``docs`` with the kept row of each group of equal texts only."""
    stay = mark_copies(docs, doc_id, text, keep).where("kept").select(F.col("doc_id").alias(doc_id))
    return docs.join(stay.distinct(), doc_id, "left_semi")
