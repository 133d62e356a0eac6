"""Hard negatives: rows of another label that score almost as high as those of the same label.

Anchors and candidates are dealt into small tiles, each pair of tiles is
multiplied in whole numbers by Strassen's method, and only the best rows of each
product are kept. What is kept of the products is merged to the best of all rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 32  # sides up to which matrices are multiplied directly
TILE_VALUES = 1 << 16
_LAST = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two matrices of 64-bit numbers by seven products of their quarters.

    Odd sides are padded with zeros. Sums may overflow on the way: numbers wrap,
    so the result is exact wherever it fits.
    """
    sides = len(a), len(b), b.shape[1]
    if min(sides) <= leaf:
        return a @ b
    rows, inner, columns = ((side + 1) // 2 for side in sides)
    a = np.pad(a, ((0, 2 * rows - sides[0]), (0, 2 * inner - sides[1])))
    b = np.pad(b, ((0, 2 * inner - sides[1]), (0, 2 * columns - sides[2])))
    a11, a12, a21, a22 = a[:rows, :inner], a[:rows, inner:], a[rows:, :inner], a[rows:, inner:]
    b11, b12, b21, b22 = b[:inner, :columns], b[:inner, columns:], b[inner:, :columns], b[inner:, columns:]
    m1 = multiply(a11 + a22, b11 + b22, leaf)
    m2 = multiply(a21 + a22, b11, leaf)
    m3 = multiply(a11, b12 - b22, leaf)
    m4 = multiply(a22, b21 - b11, leaf)
    m5 = multiply(a11 + a12, b22, leaf)
    m6 = multiply(a21 - a11, b11 + b12, leaf)
    m7 = multiply(a12 - a22, b21 + b22, leaf)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:sides[0], :sides[2]]


class Tile:
    """Rows of a table, in the order of their identifiers."""

    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by([("vec_id", "ascending"), ("row", "ascending")]).combine_chunks()
        self.row, self.vec_id, self.label = (table[c].to_numpy() for c in ("row", "vec_id", "label"))
        vectors = pa.concat_arrays(table["vector"].chunks)
        sizes = vectors.value_lengths().to_numpy()
        self.vectors = np.zeros((len(sizes), width), np.int64)
        self.vectors[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
        self.table = table


def _best(scores: np.ndarray) -> np.ndarray:
    """The columns of each row from the highest score to the lowest, equal ones in their order."""
    return np.argsort(~scores, axis=1, kind="stable")


def _products(rows: DataFrame, anchors: DataFrame, keep: Callable[[Tile, Tile, np.ndarray], list[np.ndarray]],
              names: list[str]) -> DataFrame:
    """What ``keep`` finds in the product of each tile of anchors with each tile of rows."""
    width, count, queries = rows.agg(F.max(F.size("vector")), F.count(F.lit(1)), F.count_if("anchor")).head()
    width = width or 1
    tile_rows = max(1, TILE_VALUES // width)
    tiles, blocks = (max(1, -(-n // tile_rows)) for n in (count, queries))

    def dealt(df: DataFrame, own: str, owns: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(owns))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def run(one: pa.Table, other: pa.Table) -> pa.Table:
        if not len(one) or not len(other):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        queries, found = Tile(one, width), Tile(other, width)
        return pa.table(dict(zip(names, keep(queries, found, multiply(queries.vectors, found.vectors.T)), strict=True)))

    anchors = anchors.toDF(*anchors.columns)  # columns of its own, since both sides come from one table
    return dealt(anchors, "block", blocks, "tile", tiles).groupBy("block", "tile").cogroup(
        dealt(rows, "tile", tiles, "block", blocks).groupBy("block", "tile")) \
        .applyInArrow(run, ", ".join(f"{name} long" for name in names))


def _first(found: DataFrame, count: int, group: list[str], score: str, ids: list[str]) -> DataFrame:
    """The best ``count`` rows of each group, with their ``rank``; tasks leave out others before any shuffle."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), *ids)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(items: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         vec_id: str = "vec_id", vector: str = "vector", label: str = "label") -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``items`` has vectors of whole numbers. Scores are inner products, and higher
    ones come first, then smaller identifiers. The positives of an anchor are the
    first ``positives`` other rows of its label; the negatives of both are the
    first ``negatives`` rows of other labels that score from ``low`` to ``high``
    percent of the positive. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; an anchor without positives or negatives has
    no rows.

    Rows without identifier, vector or label, and with a null in the vector, take
    no part. Shorter vectors are padded with zeros. Repeated rows each count, as
    anchors too. Scores must fit in 64 bits. Other columns are ignored.
    """
    rows = items.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"),
                        F.col(label).cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor")) \
        .dropna().where(~F.exists("vector", F.isnull)).checkpoint() \
        .withColumn("row", F.monotonically_increasing_id())
    anchors = rows.where("anchor").drop("anchor")

    def same_label(one: Tile, other: Tile, scores: np.ndarray) -> list[np.ndarray]:
        fits = (one.label[:, None] == other.label) & (one.row[:, None] != other.row)
        best = _best(np.where(fits, scores, _LAST))[:, :positives]
        at = np.arange(len(best))[:, None]
        query, place = np.nonzero(fits[at, best])
        chosen = best[query, place]
        return [one.row[query], other.row[chosen], other.vec_id[chosen], scores[query, chosen]]

    near = _first(_products(rows, anchors, same_label, ["row", "positive", "positive_id", "score"]),
                  positives, ["row"], "score", ["positive_id", "positive"])
    wanted = anchors.join(near.groupBy("row").agg(F.collect_list(F.struct("positive", "positive_id", "score"))
                                                  .alias("positives")), "row")

    def other_label(one: Tile, other: Tile, scores: np.ndarray) -> list[np.ndarray]:
        fits = one.label[:, None] != other.label
        best = _best(np.where(fits, scores, _LAST))
        falling = np.take_along_axis(scores, best, axis=1)
        found = []
        for i, (count, near) in enumerate(zip(fits.sum(axis=1).tolist(), one.table["positives"].to_pylist(),
                                              strict=True)):
            rising = falling[i, :count][::-1]
            for positive in near:
                # Among rising scores the window ends at the highest that is low enough.
                end = np.searchsorted(rising, high * positive["score"] // 100, side="right")
                start = max(np.searchsorted(rising, -(-low * positive["score"] // 100)), end - negatives)
                chosen = best[i, count - end:max(count - end, count - start)]
                found.append(np.stack([np.broadcast_to(v, len(chosen)) for v in (
                    one.row[i], one.vec_id[i], positive["positive"], positive["positive_id"], positive["score"],
                    other.vec_id[chosen], other.row[chosen], scores[i, chosen])]))
        return list(np.hstack(found))

    names = ["row", "anchor_id", "positive", "positive_id", "positive_score", "negative_id", "negative",
             "negative_score"]
    return _first(_products(rows, wanted.drop("anchor"), other_label, names), negatives, ["row", "positive"],
                  "negative_score", ["negative_id", "negative"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
