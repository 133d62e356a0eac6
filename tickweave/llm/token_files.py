"""Token ids in directly addressable files.

Each id is replaced by its rank by frequency in the file and split into chunks
of eight bits. The first level holds the low chunk of every id, and a bitmap
tells which ids go on in the next level. Counts of the bitmap's ones, kept for
every 512 bits, lead from a position in one level to that in the next, so any
id can be read without decoding others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.bpe import encode_texts
from tickweave.llm.texts import whole

MAGIC = b"DACIDS01"
BLOCK = 64  # bytes of bitmap for each count


def to_bytes(doc_ids: pa.Array, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: the documents' identifiers, the number of ids up to each one's end, and the ids."""
    counts = np.bincount(ids, minlength=1)
    symbols = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[symbols] = np.arange(len(symbols))
    parts = [np.array([len(ends), len(symbols)], "<i8"), doc_ids.fill_null(0).to_numpy().astype("<i8"),
             doc_ids.is_null().to_numpy(zero_copy_only=False), ends.astype("<i8"), symbols.astype("<u4")]
    codes = rank[ids]
    while len(codes):
        more = codes > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bits), range(0, len(bits), BLOCK), dtype="<i8")
        parts += [np.array([len(codes)], "<i8"), codes.astype("u1"), bits, np.cumsum(ones) - ones]
        codes = codes[more] >> 8
    return MAGIC + b"".join(part.tobytes() for part in parts)


class TokenFile:
    """Read access to one file's content."""

    def __init__(self, content: bytes):
        if content[:len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        at = len(MAGIC)

        def read(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, count, at)
            at += found.nbytes
            return found

        docs, symbols = read("<i8", 2).tolist()
        self.doc_ids = pa.array(read("<i8", docs), mask=read("?", docs))
        self.ends, self.symbols = read("<i8", docs), read("<u4", symbols)
        self.levels = []
        while at < len(content):
            count = int(read("<i8", 1)[0])
            size = -(-count // 8)
            self.levels.append((read("u1", count), read("u1", size), read("<i8", -(-size // BLOCK))))

    def token(self, at: int) -> int:
        """The id at one position, read directly."""
        code = 0
        for level, (chunks, bits, ones) in enumerate(self.levels):
            code |= int(chunks[at]) << 8 * level
            if not bits[at // 8] >> at % 8 & 1:
                break
            block = at // 8 // BLOCK
            before = int.from_bytes(bits[block * BLOCK:at // 8 + 1].tobytes(), "little")
            at = int(ones[block]) + (before & ((1 << at - block * BLOCK * 8) - 1)).bit_count()
        return int(self.symbols[code])

    def ids(self) -> np.ndarray:
        """All ids."""
        codes = np.zeros(len(self.levels[0][0]) if self.levels else 0, np.uint32)
        at = np.arange(len(codes))
        for level, (chunks, bits, _) in enumerate(self.levels):
            codes[at] |= chunks.astype(np.uint32) << 8 * level
            at = at[np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)]
        return self.symbols[codes]


def write(docs: DataFrame, tokenizer: str, folder: str, end_id: int, doc_id: str = "doc_id",
          text: str = "text") -> list[tuple[str, int]]:
    """Write the ids of all texts in the order of their identifiers; returns files and first positions.

    ``folder`` is a path or address that all executors share. Each document's
    ids end with ``end_id``; a null text counts as empty. Rows without an
    identifier come first, and rows with the same one in the order of their
    texts. A task that runs twice writes files of other names, and only those of
    the attempt that counted are returned; an empty table gives no file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        for number, batch in enumerate(batches):
            ids, ends = encode_texts(batch["text"], tokenizer)
            ids = np.insert(ids, ends, end_id)
            name = f"{uuid.uuid4().hex}.dac"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(to_bytes(batch["doc_id"], ends + np.arange(1, len(ends) + 1), ids))
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "number": number, "file": name, "ids": len(ids)}])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole(text).alias("text"))
    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(run, "part long, number long, file string, ids long").collect()
    found, start = [], 0
    for row in sorted(files):
        found.append((row["file"], start))
        start += row["ids"]
    return found


def read(spark: SparkSession, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """One row per document of the files: ``doc_id, start, ids`` (little-endian, 4 bytes each)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_stream(f"{root}/{name}") as source:
                    found = TokenFile(source.read())
                starts = np.concatenate([[0], found.ends])
                ids = pa.BinaryArray.from_buffers(pa.binary(), len(found.ends), [
                    None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(found.ids())])
                yield pa.RecordBatch.from_arrays(
                    [found.doc_ids, pa.array(starts[:-1] + first), ids], ["doc_id", "start", "ids"])

    listed = spark.createDataFrame(files, "file string, first long")
    return listed.repartition(max(1, len(files))).mapInArrow(run, "doc_id long, start long, ids binary")
