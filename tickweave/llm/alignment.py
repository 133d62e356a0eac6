"""Alignment of the tokens that two tokenizers make of the same text.

Where a token of both ends, the text can be cut for both. The tokens between two
such cuts form a group, and every token of a group is linked with all that the
other tokenizer has there. Cuts are found by halving: a shared end is searched
from the middle of a stretch, and both halves are searched in turn, until a
stretch has none and is a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickweave.llm.bpe import MARKS, encode_words, ragged, split_words, token_bytes
from tickweave.llm.texts import whole
from tickweave.session import work_dir

SPACE = "▁"  # how pieces write a space
WORDS_AT_ONCE = 10_000
TEXT_BYTES = 1 << 21  # aligned at once; more reuses more words, and needs more memory
CHUNK_BYTES = 1 << 23  # of text whose pairs are looked up together
WIDE = 1 << 16  # links of a group from which equal tokens are counted, not listed

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, chunk long, "
           "pairs array<long>, times array<long>")
SUMMED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


@lru_cache(maxsize=4)
def _byte_level(path: str) -> Tokenizer:
    """The tokenizer of a file, for which strings of special tokens are plain text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=4)
def _pieces(path: str) -> tuple[SentencePieceProcessor, pa.LargeBinaryArray, bool]:
    """A piece model, the bytes of its pieces, and whether all spaces stand at the front of pieces."""
    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    content = [bytes([int(name[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
               else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    return model, pa.array(content, pa.large_binary()), all(SPACE not in n.lstrip(SPACE) for n in names)


@lru_cache(maxsize=2)
def _numerals(count: int) -> pa.LargeBinaryArray:
    """The first numbers, each followed by a comma, a bar, a semicolon or nothing."""
    return pa.array([b"%d%s" % (i, mark) for i in range(count) for mark in (b",", b"|", b";", b"")], pa.large_binary())


def _encode_pieces(model: SentencePieceProcessor, words: list[str]) -> list[list[int]]:
    """The ids of words that start with a space, which the model adds itself, but not to an empty text."""
    found = model.encode([word[1:] for word in words], num_threads=1)
    return [ids or [model.piece_to_id(SPACE)] for ids in found]


def _split_before_spaces(texts: pa.LargeStringArray, inside: bool) -> tuple[pa.Array, np.ndarray]:
    """Words that each start with the spaces before them, like ``bpe.split_words``; whole texts unless ``inside``."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    cut = np.zeros(len(data) + 1, bool)
    if inside:
        cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    cut[offsets] = True
    at = np.flatnonzero(cut[:offsets[-1] + 1])
    at = at[at >= offsets[0]]
    words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), texts.buffers()[2] or pa.py_buffer(b""))
    return words.dictionary_encode(), np.searchsorted(at, offsets[1:])


def _encoded(words: pa.Array, ends: np.ndarray, encode: Callable[[list[str]], list[list[int]]]
             ) -> tuple[np.ndarray, np.ndarray]:
    """All ids of all texts and the number of ids up to each text's end; each distinct word is encoded once."""
    known = []
    for start in range(0, len(words.dictionary), WORDS_AT_ONCE):
        ids = encode(words.dictionary[start:start + WORDS_AT_ONCE].to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        known.append(ragged(np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()), sizes))
    found = pa.concat_arrays(known).take(words.indices)
    offsets = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1]
    return np.frombuffer(found.buffers()[2] or b"", np.uint32, offsets[-1] // 4).astype(np.int64), offsets[ends] // 4


def _texts_of(ids: np.ndarray, ends: np.ndarray, content: pa.LargeBinaryArray) -> tuple[np.ndarray, list[bytes]]:
    """Where each token ends among the bytes of all, and the bytes of each text's tokens."""
    found = content.take(pa.array(ids))
    at = np.frombuffer(found.buffers()[1], np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
    joined = memoryview(found.buffers()[2] or b"")
    borders = at[np.concatenate([[0], ends])].tolist()
    return np.diff(at), [bytes(joined[a:b]) for a, b in zip(borders, borders[1:], strict=False)]


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions, in both rising lists of ends, of the ends that both have; their last ends are equal.

    All stretches are halved at the same time.
    """
    if not len(a):
        return np.zeros((2, 0), np.int64)
    found = [np.array([[len(a) - 1], [len(b) - 1]])]
    low, high = np.array([-1]), np.array([len(a) - 1])  # the shared ends around each stretch
    while True:
        inside = high - low > 1
        low, high = low[inside], high[inside]
        if not len(low):
            break
        middle = (low + high) // 2
        at, to = middle.copy(), np.full(len(low), -1)
        for step in (1, -1):  # from the middle to the right, and where nothing is shared there, to the left
            open_ = np.flatnonzero(to < 0)
            at[open_] = middle[open_]
            while len(open_):
                ends = a[at[open_]]
                other = np.searchsorted(b, ends)
                same = b[other] == ends
                to[open_[same]] = other[same]
                open_, other = open_[~same], other[~same]
                if step > 0:  # the first end of ``a`` not before the next one of ``b``
                    at[open_] = np.searchsorted(a, b[other])
                    open_ = open_[at[open_] < high[open_]]
                else:  # the last end of ``a`` not behind the one of ``b`` before it
                    open_, other = open_[other > 0], other[other > 0]
                    at[open_] = np.searchsorted(a, b[other - 1], side="right") - 1
                    open_ = open_[at[open_] > low[open_]]
        cut = to >= 0
        found.append(np.stack([at[cut], to[cut]]))
        low, high = (np.stack(ends, axis=1).ravel() for ends in ((low[cut], at[cut]), (at[cut], high[cut])))
    one, other = np.hstack(found)
    order = np.argsort(one)
    return one[order], other[order]


class Groups:
    """The groups of some texts' tokens, whose ids and end positions are given for both tokenizers."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray):
        self.a, self.b = a, b
        last_a, last_b = shared_ends(a_ends, b_ends)
        self.first_a, self.first_b = (np.concatenate([[0], last[:-1] + 1]) if len(last) else last
                                      for last in (last_a, last_b))
        self.size_a, self.size_b = last_a + 1 - self.first_a, last_b + 1 - self.first_b
        self.text = np.searchsorted(text_ends, a_ends[last_a])

    def written(self, texts: int) -> list[bytes]:
        """The groups of each text, ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = (np.repeat(np.arange(len(size)), size) for size in (self.size_a, self.size_b))
        ids = np.empty(len(self.a) + len(self.b), np.int64)
        mark = np.zeros(len(ids), np.int64)
        at_a = np.arange(len(self.a)) + self.first_b[group_a]
        at_b = np.arange(len(self.b)) + (self.first_a + self.size_a)[group_b]
        ids[at_a], ids[at_b] = self.a, self.b
        starts = self.first_a + self.first_b
        mark[starts + self.size_a - 1] = 1
        last = starts + self.size_a + self.size_b - 1
        mark[last] = 2
        mark[last[np.flatnonzero(np.diff(self.text, append=-1))]] = 3
        tokens = _numerals(1 << int(ids.max(initial=0)).bit_length()).take(pa.array(4 * ids + mark))
        offsets = np.frombuffer(tokens.buffers()[1], np.int64)[:len(tokens) + 1] if len(tokens) else np.zeros(1, int)
        sizes = np.bincount(self.text, self.size_a + self.size_b, texts).astype(np.int64)
        borders = offsets[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        data = memoryview(tokens.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(borders, borders[1:], strict=False)]

    def links(self, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``text, pair, times`` for the distinct pairs of ids linked in each text; a pair is ``a * base + b``."""
        few = self.size_a * self.size_b < WIDE
        per_a = np.repeat(np.where(few, self.size_b, 0), self.size_a)
        one = np.repeat(np.arange(len(self.a)), per_a)
        other = np.repeat(np.repeat(self.first_b, self.size_a), per_a) + np.arange(len(one)) - np.repeat(
            np.cumsum(per_a) - per_a, per_a)
        # One number for text and pair, which sorts faster than two.
        span = base * (int(self.a.max(initial=0)) + 1)
        keys, times = np.unique(np.repeat(np.repeat(self.text, self.size_a), per_a) * span + self.a[one] * base
                                + self.b[other], return_counts=True)
        wide = np.flatnonzero(~few).tolist()
        for i in wide:
            (a, times_a), (b, times_b) = (np.unique(ids[first:first + size], return_counts=True) for ids, first, size in (
                (self.a, self.first_a[i], self.size_a[i]), (self.b, self.first_b[i], self.size_b[i])))
            keys = np.concatenate([keys, (self.text[i] * span + np.add.outer(a * base, b)).ravel()])
            times = np.concatenate([times, np.multiply.outer(times_a, times_b).ravel()])
        if wide:
            keys, turn = np.unique(keys, return_inverse=True)
            times = np.bincount(turn, times).astype(np.int64)
        return keys // span, keys % span, times


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def align_texts(texts: list[str], byte_level: str, pieces: str) -> tuple[list, np.ndarray, np.ndarray]:
    """Counts, groups and distinct pairs of each text, as columns from ``n_a`` on in ``ALIGNED`` without the chunk."""
    model, piece_bytes, inside = _pieces(pieces)
    full = pa.array([" " + text if text else "" for text in texts], pa.large_string())
    a, ends_a = _encoded(*split_words(full, np.isin(np.arange(256), list(MARKS))),
                         lambda words: encode_words(_byte_level(byte_level), words))
    b, ends_b = _encoded(*_split_before_spaces(full, inside),
                         lambda words: _encode_pieces(model, words))
    sizes_a, bytes_a = _texts_of(a, ends_a, token_bytes(byte_level))
    sizes_b, bytes_b = _texts_of(b, ends_b, piece_bytes)
    same = np.array([text.encode() == one == other for text, one, other in zip(
        full.to_pylist(), bytes_a, bytes_b, strict=True)], bool)
    counts_a, counts_b = (np.diff(ends, prepend=0) for ends in (ends_a, ends_b))
    of_a, of_b = np.repeat(same, counts_a), np.repeat(same, counts_b)
    lengths = np.where(same, [len(text) for text in bytes_a], 0)
    groups = Groups(a[of_a], b[of_b], np.cumsum(sizes_a[of_a]), np.cumsum(sizes_b[of_b]), np.cumsum(lengths))
    text, pair, times = groups.links(len(piece_bytes))
    links = np.zeros(len(texts), np.int64)
    np.add.at(links, groups.text, groups.size_a * groups.size_b)
    written = [groups_.decode() for groups_ in groups.written(len(texts))]
    per_text = np.bincount(text, minlength=len(texts))
    return [pa.array(np.where(same, counts_a, 0)), pa.array(np.where(same, counts_b, 0)),
            pa.array(np.bincount(groups.text, minlength=len(texts))), pa.array(links), written], \
        _lists(pair, per_text), _lists(times, per_text)


def aligned(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text",
            digest: bool = False) -> DataFrame:
    """Each text's groups and its distinct linked pairs, by chunks of texts; see ``align``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = TaskContext.get().partitionId() << 32, 0

        def batch(ids: list, texts: list[str]) -> pa.RecordBatch:
            (*counts, written), pairs, times = align_texts(texts, byte_level, pieces)
            if digest:
                written = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in written]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *counts, pa.array(written, pa.string()),
                 pa.array(np.full(len(ids), chunk)), pairs, times], [c.split()[0] for c in ALIGNED.split(", ")])

        for rows in batches:
            ids, texts, size = [], [], 0
            for doc, body in zip(rows["doc_id"], rows["text"], strict=True):
                ids.append(doc.as_py())
                texts.append(body.as_py())
                size += len(texts[-1])
                if size >= TEXT_BYTES:
                    yield batch(ids, texts)
                    held += size
                    ids, texts, size = [], [], 0
                    if held >= CHUNK_BYTES:
                        chunk, held = chunk + 1, 0
            if ids:
                yield batch(ids, texts)
                held += size

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole(text).alias("text")).mapInArrow(run, ALIGNED)


def pair_counts(found: DataFrame, base: int) -> DataFrame:
    """``pair, count, best``: in how many texts a pair is linked, and whether no other pair of its first id is in more."""
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count")) \
        .withColumn("a", F.expr(f"pair div {base}"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def _summed(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The texts of one chunk with the counts of their pairs added up."""
    order = np.argsort(counts["pair"].to_numpy())
    known, count, best = (counts[c].to_numpy()[order] for c in ("pair", "count", "best"))
    texts = texts.combine_chunks()
    pairs, times = (pa.concat_arrays(texts[c].chunks) if texts[c].num_chunks else pa.array([], pa.list_(pa.int64()))
                    for c in ("pairs", "times"))
    times = times.flatten().to_numpy()
    at = np.searchsorted(known, pairs.flatten().to_numpy())
    ends = np.cumsum(pairs.value_lengths().to_numpy())
    sums = [np.diff(np.concatenate([[0], np.cumsum(times * values[at])])[ends], prepend=0) if len(at)
            else np.zeros(len(ends), np.int64) for values in (best.astype(np.int64), count)]
    kept = {c: texts[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")}
    kept |= {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
    return pa.table({c.split()[0]: kept[c.split()[0]] for c in SUMMED.split(", ")})


def align(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text",
          digest: bool = False) -> DataFrame:
    """One row per row of ``docs``, with the columns of ``SUMMED``.

    ``byte_level`` is the file of a byte-level tokenizer, which gets a space and
    the text, ``pieces`` that of a piece model, which adds the space itself.
    ``groups`` lists the ids of each group, or is the SHA-256 of that list if
    ``digest`` is set. The count of a pair of ids is the number of texts that
    hold it linked; ``count_sum`` adds it up over a text's links, and ``n_best``
    counts the links than which their first id has none more frequent.

    Null and empty texts, and texts that one of the tokenizers does not keep to
    the byte, have no tokens: all numbers are 0 and ``groups`` is empty. Repeated
    rows each count; rows without an identifier are kept, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "alignment")
    aligned(docs, byte_level, pieces, doc_id, text, digest).write.parquet(path)
    found = spark.read.schema(ALIGNED).parquet(path)
    # Each pair of a chunk is looked up once, and chunks are small enough for one task.
    wanted = found.select("chunk", F.explode("pairs").alias("pair")).distinct()
    counts = wanted.join(pair_counts(found, len(_pieces(pieces)[1])), "pair")
    counts = counts.toDF(*counts.columns)  # columns of its own, since both sides come from one table
    return found.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(_summed, SUMMED)
