"""Even shards of whole groups: the minimax contiguous partition.

Texts hash into a fixed number of ordered groups, so equal texts always share
one. The smallest capacity at which the groups, taken in order, still fit into
the wanted number of shards is found by binary search with a greedy check, and
the order is cut there. Only the group sizes, a fixed number of them, reach the
driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.texts import whole

GROUP_BITS = 12
PARTS = 64


def smallest_capacity(ends: list[int], shards: int) -> int:
    """The least capacity at which groups ending at ``ends`` fit into ``shards``, in order."""
    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            reached = bisect_right(ends, (ends[at - 1] if at else 0) + capacity)
            at = max(at, reached)
        return at == len(ends)

    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """The first group of each shard after the first.

    No shard exceeds the smallest feasible capacity; within it, each cut is
    the one nearest to an even share of what is left.
    """
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(ends[1:], shards)
    earliest = [len(sizes)]
    for _ in range(shards - 1):  # from the back: the rest must fit into the shards left
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts = [0]
    for left, least in zip(range(shards, 1, -1), reversed(earliest[1:]), strict=True):
        start = ends[cuts[-1]]
        aim = start + (ends[-1] - start) / left
        cut = bisect_left(ends, aim)
        if cut and aim - ends[cut - 1] < ends[cut] - aim:
            cut -= 1
        most = bisect_right(ends, start + capacity) - 1
        cuts.append(min(max(cut, least, cuts[-1]), most))
    return cuts[1:]


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                  size: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` defaults to the bytes of the text plus one, so that empty and null
    texts count too. Equal texts share a shard, a null text going with the empty
    one; sizes are as even as whole groups allow. ``slot`` numbers the rows of a
    shard from 0 without gaps. Repeated rows and rows without an identifier get
    slots of their own; an empty table gives an empty result.
    """
    body = whole(text)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + F.lit(1).cast("long") if size is None else size).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(body), 64 - GROUP_BITS).cast("int").alias("group"),
        # Ids only: spreads the numbering of a group with very many rows.
        F.pmod(F.xxhash64(doc_id), F.lit(PARTS)).cast("int").alias("part")).checkpoint()
    cells = rows.groupBy("group", "part").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    sizes = [0] * (1 << GROUP_BITS)
    for group, total in cells.groupBy("group").agg(F.sum("bytes")).collect():
        sizes[group] = total
    cuts = minimax_cuts(sizes, shards) if any(sizes) else []
    shard = sum((F.when(F.col("group") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    before = Window.partitionBy("shard").orderBy("group", "part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    firsts = cells.withColumn("shard", shard).select(
        "group", "part", "shard",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("group", "part").orderBy("doc_id"))
    return rows.withColumn("place", place).join(firsts, ["group", "part"]).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("first") + F.col("place") - 1).alias("slot"))
