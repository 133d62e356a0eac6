"""Near duplicates by SimHash.

A fingerprint has a bit set where over half of the hashes of a text's word
shingles have it. Fingerprints are cut into blocks; where at most ``distance``
bits differ, all but ``distance`` blocks are equal at least, so similar
fingerprints meet under some choice of equal blocks and are then compared in
full. Fingerprints that meet are joined by as many links as connect them, not by
all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.components import components
from tickweave.llm.texts import whole

BITS = 64
BLOCKS = 6
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint, as a signed number, of a text with A-Z in lower case.

    Words end at white space of a single byte. A shorter text is one shingle,
    and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(
        starts, ends[shingle_words - 1:] or ends[-1:], strict=False)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, print`` for every row of ``docs``; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())],
                                             ["doc_id", "print"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), whole(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long")


def connect(prints: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links, one fewer than members, that connect each set of fingerprints reachable from another."""
    ones: list[int] = []
    others: list[int] = []
    while len(prints):
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            one = reached.pop()
            near = np.bitwise_count((prints ^ one).view(np.uint64)) <= distance
            found, prints = prints[near].tolist(), prints[~near]
            ones += [int(one)] * len(found)
            others += found
            reached += found
    return ones, others


def block_masks(distance: int, blocks: int = BLOCKS) -> list[int]:
    """The bits of every choice of ``blocks - distance`` blocks, as signed numbers."""
    borders = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(borders, borders[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def similar_prints(prints: DataFrame, distance: int, blocks: int = BLOCKS) -> DataFrame:
    """Links ``one, other`` that connect distinct fingerprints with few differing bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((3, 0), np.int64)
        for batch in (*batches, None):
            rows = kept if batch is None else np.hstack(
                [kept, np.stack([column.to_numpy() for column in batch.columns])])
            new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            # The last set may go on in the next batch.
            borders = [0, *new.tolist(), *([rows.shape[1]] if batch is None else [])]
            ones, others = [], []
            sizes = np.diff(borders)
            for i in np.flatnonzero(sizes > 1).tolist():
                found = connect(rows[2, borders[i]:borders[i + 1]], distance)
                ones += found[0]
                others += found[1]
            kept = rows[:, borders[-1]:]
            yield pa.RecordBatch.from_arrays([pa.array(ones, pa.int64()), pa.array(others, pa.int64())],
                                             ["one", "other"])

    masks = F.array(*(F.lit(mask).cast("long") for mask in block_masks(distance, blocks)))
    return prints.select(F.explode(masks).alias("mask"), "print").select(
        "mask", F.col("mask").bitwiseAND(F.col("print")).alias("part"), "print") \
        .repartition("mask", "part").sortWithinPartitions("mask", "part") \
        .mapInArrow(run, "one long, other long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, print, component_id``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest identifier reachable over such links. Texts
    without words, null ones too, share one fingerprint and so one component.
    Rows without an identifier take part, but name a component only if it has
    no other. Repeated rows are kept; other columns are ignored.
    """
    found = fingerprints(docs, shingle_words, doc_id, text).checkpoint()
    firsts = found.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(similar_prints(firsts.select("print"), distance), "one", "other")
    joined = firsts.join(roots.withColumnRenamed("node", "print"), "print", "left") \
        .withColumn("root", F.coalesce("root", "print"))
    lowest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    return found.join(joined.join(lowest, "root").select("print", "component_id"), "print") \
        .select("doc_id", "print", "component_id")
