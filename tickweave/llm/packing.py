"""Harmonic packing of documents into sequences of fixed capacity.

A piece of length ``n`` belongs to the class ``k = capacity // n`` and takes a
``k``-th of a sequence, so a sequence of that class holds exactly ``k`` pieces.
Every worker fills its own sequences, without any shuffle. Full-length pieces
are cut off first; what is left of a document is cut further where it would
waste much of its share.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.bpe import encode_texts
from tickweave.llm.texts import whole

WASTE = 1 / 32
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


@lru_cache(maxsize=100_000)
def piece_lengths(length: int, capacity: int) -> tuple[int, ...]:
    """Cut a length below the capacity so that no piece wastes over ``WASTE`` of its share."""
    found = []
    while length:
        count = capacity // length
        fits = capacity - count * length <= WASTE * capacity
        found.append(length if fits else capacity // (count + 1))
        length -= found[-1]
    return tuple(found)


class Packer:
    """The open sequences of one worker."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.sequence, offset))
            offset += piece[2]
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        tokens, start = len(ids), 0
        full = tokens // self.capacity
        for length in (*[self.capacity] * full, *piece_lengths(tokens % self.capacity, self.capacity)):
            count = self.capacity // length
            self.open[count].append((doc_id, start, length, ids[start:start + length].tobytes(), tokens))
            start += length
            if len(self.open[count]) == count:
                self.close(self.open.pop(count))

    def finish(self) -> None:
        """Pour the unfinished sequences together, cutting pieces where one is full."""
        pieces, room = [], self.capacity
        for doc_id, start, length, ids, tokens in (p for k in sorted(self.open) for p in self.open[k]):
            while length:
                part = min(length, room)
                pieces.append((doc_id, start, part, ids[:4 * part], tokens))
                start, length, ids, room = start + part, length - part, ids[4 * part:], room - part
                if not room:
                    self.close(pieces)
                    pieces, room = [], self.capacity
        if pieces:
            self.close(pieces)
        self.open.clear()

    def take(self) -> pa.RecordBatch:
        names = [c.split()[0] for c in PIECES.split(", ")]
        types = [pa.binary() if c.endswith("binary") else pa.int64() for c in PIECES.split(", ")]
        columns = zip(*self.done, strict=True) if self.done else [()] * len(names)
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        self.done = []
        return batch


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with its ids (little-endian, 4 bytes each) and place.

    A document's ids are those of its text and ``end_id``; a null text counts as
    empty, so every row has at least one id. Each id lies in one piece, and the
    pieces of a sequence follow each other from offset 0. Only the last sequence
    of a worker and small remainders in others need padding. Repeated rows and
    rows without an identifier are packed like any other; other columns are
    ignored, and an empty table gives no sequences.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            ids, ends = encode_texts(batch["text"], tokenizer)
            ids = np.insert(ids, ends, end_id)
            start = 0
            for doc, end in zip(batch["doc_id"].to_pylist(), (ends + np.arange(1, len(ends) + 1)).tolist(),
                                strict=True):
                packer.add(doc, ids[start:end])
                start = end
            yield packer.take()
        packer.finish()
        yield packer.take()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole(text).alias("text"))
    return rows.mapInArrow(run, PIECES)
