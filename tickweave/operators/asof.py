"""As-of join: each row with the last row of its key at or before its time.

Both sides are merged and range-partitioned on key and time, so a key with very
many rows spreads over several tasks. Each task scans its sorted rows once and
carries the last match along. Rows at the front of a task that find none, though
their key may have begun in an earlier task, are completed from the last match
of each task, a list as long as the partitions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Ship this module's code with the task so workers need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _batches(rows: pa.Table) -> list[pa.RecordBatch]:
    """Batches of one schema, whichever columns were replaced."""
    return pa.table(dict(zip(rows.column_names, rows.columns, strict=True))).to_batches()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The left rows of a sorted partition with their matches, then a row with the partition's last match."""
    task = TaskContext.get().partitionId()
    last, first_key = None, None  # the row before this batch, with the last match in place of its own
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if last is None:
            first_key = rows["key"][0].as_py()
        else:
            rows = pa.concat_tables([last, rows])
        rows = rows.combine_chunks()
        keys = rows["key"]
        new = np.ones(len(rows), bool)
        new[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy()
        there = rows["match"].is_valid().to_numpy()
        at = np.arange(len(rows))
        match = np.maximum.accumulate(np.where(there, at, -1))
        known = match >= np.maximum.accumulate(np.where(new, at, 0))
        found = rows["match"].take(pa.array(np.where(known, match, 0), mask=~known)).combine_chunks()
        # Copies are equal in all that rows are sorted by, so they follow each other.
        copy = np.zeros(len(rows), bool)
        copy[1:] = ~new[1:] & pc.and_(*(pc.equal(rows[c][1:], rows[c][:-1]) for c in ("time", "tie"))).to_numpy() & \
            pc.equal(rows["is_left"][1:], rows["is_left"][:-1]).to_numpy()
        kept = rows["is_left"].to_numpy() & ~copy
        if last is not None:
            kept[0] = False
        waiting = ~known & pc.equal(keys, first_key).to_numpy()
        out = rows.set_column(rows.column_names.index("match"), "match", found) \
            .append_column("waiting", pa.array(waiting)).append_column("task", pa.array(np.full(len(rows), task)))
        yield from _batches(out.filter(pa.array(kept)))
        last = out.slice(len(out) - 1).drop_columns(["waiting", "task"])
    if last is not None:
        yield from _batches(last.set_column(last.column_names.index("is_left"), "is_left", pa.array([False]))
                            .append_column("waiting", pa.array([False])).append_column("task", pa.array([task])))


def _carried(ends: list) -> list[tuple]:
    """For each task the match that its first rows continue, from the last row of each task before it."""
    found, key, match = [], None, None
    for end in sorted(ends, key=lambda r: r["task"]):
        found.append((end["task"], key, match))
        # A task that holds a single key without a match hands on what it was given.
        if end["match"] is not None or end["key"] != key:
            key, match = end["key"], end["match"]
    return [row for row in found if row[2] is not None]


def last_before(left: DataFrame, right: DataFrame, key: str, time: str, tie: str) -> DataFrame:
    """``left`` with ``match``, the row of ``right`` that was last at its time, or NULL.

    That row has an equal ``key`` and the largest ``time`` at or before that of the
    left row, and of such the largest ``tie``. Left rows equal in all three are
    copies, and one of them stays. Rows without key or time match nothing, and
    those of the left side stay too.
    """
    def side(df: DataFrame, is_left: bool) -> DataFrame:
        row = F.struct(*df.columns)
        other = F.lit(None).cast((right if is_left else left).select(F.struct("*")).schema[0].dataType)
        return df.select(F.col(key).alias("key"), F.col(time).alias("time"), F.lit(is_left).alias("is_left"),
                         F.col(tie).alias("tie"), (row if is_left else other).alias("row"),
                         (other if is_left else row).alias("match"))

    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    order = ["key", "time", "is_left", "tie"]  # at the same time, the right side comes first
    rows = side(left.where(usable), True).unionByName(side(right.where(usable), False)) \
        .repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType([*rows.schema.fields]).add("waiting", "boolean").add("task", "long")
    found = rows.mapInArrow(_scan, schema).checkpoint()
    carried = _carried(found.where(~F.col("is_left")).select("task", "key", "match").collect())
    given = left.sparkSession.createDataFrame(
        carried, schema=rows.select(F.lit(0).cast("long").alias("task"), F.col("key").alias("given_key"),
                                    F.col("match").alias("given")).schema)
    matched = found.where("is_left").join(F.broadcast(given), "task", "left").select("row.*", F.when(
        F.col("waiting") & (F.col("key") == F.col("given_key")), F.col("given")).otherwise(F.col("match")).alias("match"))
    lone = left.where(~usable).withColumn("match", F.lit(None).cast(matched.schema["match"].dataType))
    return matched.unionByName(lone)
