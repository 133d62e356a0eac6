"""Repeated and nearly repeated lines, by an exact set-similarity join.

A line is the set of its words, ordered from rare to frequent. Two sets of
Jaccard similarity ``t`` must share a word among the first few of each, so
lines meet on those prefixes only. Sizes, the positions of the shared word and
a parity signature rule out most pairs; the rest are compared word by word.
Long lines may differ in more words than a short signature has bits, so theirs
is four times as wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.texts import shuffle_partitions, whole, written
from tickweave.operators.small import join_lookup

SIMILARITY = 0.8
RARITY_BITS = 18
FILTER_BITS = 24
CHUNK_BYTES = 1 << 17  # so that a chunk's arrays stay in the processor's cache
PENDING_PAIRS = 1 << 20
LONG = 96  # words of a line beyond which it has the wide signature
WIDE = ["wide_0", "wide_1", "wide_2"]
NEAREST = 8  # pairs of a line that are compared first; lines similar to none of them meet all others
_FACTOR = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_VALUES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]


@lru_cache(maxsize=2)
def _known_powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base, np.uint64)
    found[0] = 1
    return np.cumprod(found)


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number modulo 2^64, kept in lengths that double."""
    return _known_powers(base, max(2 * CHUNK_BYTES, 1 << count.bit_length()))[:count]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Lines:
    """The lines with words of some texts, and each line's word hashes in the order of the text."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join((b"", *texts, b"")), np.uint8)
        space = _SPACE[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        values = _VALUES[data]
        values *= _powers(_FACTOR, len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        inverse = _powers(pow(_FACTOR, -1, 1 << 64), len(data))
        self.words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
        breaks = np.flatnonzero(data == 10)
        line = np.repeat(np.arange(len(breaks) + 1), np.diff(np.searchsorted(starts, breaks), prepend=0, append=len(starts)))
        self.first = np.flatnonzero(np.diff(line, prepend=-1))
        self.line = line[self.first]
        self.of_word = np.repeat(np.arange(len(self.first)), np.diff([*self.first, len(line)]))
        # The first break of each text, to count its lines from 0.
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
        text_first = np.searchsorted(breaks, begins, side="right")
        self.text = np.searchsorted(text_first, self.line, side="right") - 1
        self.number = self.line - text_first[self.text]

    @cached_property
    def key(self) -> np.ndarray:
        """A hash of each line's words in their order."""
        turn = np.arange(len(self.words)) - self.first[self.of_word]
        powers = _powers(_FACTOR, len(turn) + 1)
        return _mixed(_sums(np.add, self.words * powers[turn + 1], self.first)).view(np.int64)

    def sets(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct words of all lines from rare to frequent, and where each line's begin."""
        order = _sorted_words(self.of_word, ranks[self.words & np.uint64(len(ranks) - 1)], self.words, len(ranks))
        words, line = self.words[order], self.of_word[order]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
        return words[new], np.flatnonzero(np.diff(line[new], prepend=-1))


def _sorted_words(line: np.ndarray, rank: np.ndarray, words: np.ndarray, ranks: int) -> np.ndarray:
    """The order of words by line, rank and hash.

    One number for each word, with as much of its hash as fits in, is sorted much
    faster than three; where different words have the same number, all three are used.
    """
    above = (ranks - 1).bit_length()
    free = 64 - above - (int(line[-1]) if len(line) else 0).bit_length()
    if free > 0:
        key = (line << above | rank).astype(np.uint64) << np.uint64(free) | words >> np.uint64(64 - free) if free < 64 else words
        order = np.argsort(key)
        key, found = key[order], words[order]
        if not ((key[1:] == key[:-1]) & (found[1:] != found[:-1])).any():
            return order
    return np.lexsort((words, rank, line))


def _sums(operation: np.ufunc, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return operation.reduceat(values, first) if len(first) else values[:0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Lines]]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            ids.append(doc.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size > CHUNK_BYTES:
                yield ids, Lines(texts)
                ids, texts, size = [], [], 0
        if texts:
            yield ids, Lines(texts)


def _bodies(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole(text).cast("binary").alias("text"))


def ranked(counts: np.ndarray) -> np.ndarray:
    """The place of each count among all, from low to high."""
    ranks = np.empty(len(counts), np.int32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    return ranks


def word_rarity(bodies: DataFrame) -> np.ndarray:
    """The place of words in the order from rare to frequent, by a few bits of their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for _, lines in _chunks(batches):
            np.add.at(total, (lines.words & np.uint64(len(total) - 1)).astype(np.int64), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "words"])

    found = bodies.mapInArrow(run, "bucket long, words long").groupBy("bucket").agg(F.sum("words")).toArrow()
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    counts[found[0].to_numpy()] = found[1].to_numpy()
    return ranked(counts)


def _signature(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each line's words the parity in 64 slots, and for long lines the first three quarters of that in 256.

    The quarters add up to the short signature, which gives the last one.
    """
    slot = np.uint64(1) << (words >> np.uint64(56) & np.uint64(63))
    parity = _sums(np.bitwise_xor, slot, first).view(np.int64)
    wide = np.zeros((len(WIDE), len(first)), np.int64)
    if (sizes > LONG).any():
        for part, quarter in enumerate(wide):
            own = np.where(words >> np.uint64(62) == part, slot, np.uint64(0))
            quarter[:] = np.where(sizes > LONG, _sums(np.bitwise_xor, own, first).view(np.int64), 0)
    return parity, wide


def _bits(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64)).astype(np.int64)


def _distinct_lines(bodies: DataFrame, ranks: np.ndarray, similarity: float) -> DataFrame:
    """One row for each wording: its first place, size, signature and prefix, and how often it occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lines in _chunks(batches):
            words, first = lines.sets(ranks)
            sizes = np.diff([*first, len(words)])
            prefix = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
            turn = np.arange(len(words)) - np.repeat(first, sizes)
            parity, wide = _signature(words, first, sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array(lines.key), pa.array([ids[i] for i in lines.text.tolist()], pa.int64()),
                pa.array(lines.number), pa.array(sizes), pa.array(parity), *map(pa.array, wide),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(prefix)]), pa.int32()), pa.array(
                    words[turn < np.repeat(prefix, sizes)].astype(np.uint32).view(np.int32)))],
                ["key", "doc_id", "line", "size", "parity", *WIDE, "prefix"])

    lines = bodies.mapInArrow(run, "key long, doc_id long, line long, size long, parity long, "
                              + "".join(f"{part} long, " for part in WIDE) + "prefix array<int>")
    return lines.groupBy("key").agg(
        F.min(F.struct("doc_id", "line", "size", "parity", *WIDE, "prefix")).alias("first"),
        F.count(F.lit(1)).alias("copies")).select("key", "first.*", "copies")


def nearest(pairs: np.ndarray, count: int = NEAREST) -> np.ndarray:
    """Of the pairs ``one, other, apart`` of each one, those that seem to differ least."""
    pairs = pairs[:, np.lexsort((pairs[2], pairs[0]))]
    first = np.flatnonzero(np.diff(pairs[0], prepend=-1))
    turn = np.arange(pairs.shape[1]) - np.repeat(first, np.diff([*first, pairs.shape[1]]))
    return pairs[:, turn < count]


def _pairs(rows: np.ndarray, similarity: float, every: bool) -> Iterator[pa.RecordBatch]:
    """Each line of some words' groups with earlier ones that may be similar.

    A line that has a very close one before it is paired with the closest only,
    others with the ``NEAREST``, and marked if there are ``more``, unless
    ``every`` pair is asked for.
    """
    word, size, turn, parity, key, doc, number, wanted = rows[:8]
    wide = rows[8:]
    closest, partner, fitting = np.full(len(word), np.iinfo(np.int64).max), *np.zeros((2, len(word)), np.int64)
    found, held = [np.zeros((3, 0), np.int64)], 0
    # A quarter of the differing words that similar lines of this size may have.
    close = size * (1 - similarity) / (1 + similarity) / 2

    def open_pairs() -> np.ndarray:
        pairs = np.hstack(found)
        return nearest(pairs[:, closest[pairs[0]] > close[pairs[0]]])

    def batch(pairs: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
        later, earlier, apart = pairs
        return pa.RecordBatch.from_arrays([pa.array(key[later]), pa.array(key[earlier]), pa.array(apart), pa.array(
            more)], ["later", "earlier", "apart", "more"])

    # The first word shared with a longer line lies even nearer the front.
    at, shift = np.flatnonzero(turn <= size - np.ceil(2 * similarity / (1 + similarity) * size - 1e-9)), 0
    while len(at):  # compare each row with the next, the one after it, and so on
        shift += 1
        at = at[at + shift < len(word)]
        to = at + shift
        # Rows are sorted by size: once another is too long, so are all behind it.
        near = (word[at] == word[to]) & (size[at] >= similarity * size[to] - 1e-9)
        at, to = at[near], to[near]
        both = size[at] + size[to]
        shared = np.ceil(similarity / (1 + similarity) * both - 1e-9)
        differ = _bits(parity[at] ^ parity[to])
        fits = (np.minimum(size[at] - turn[at], size[to] - turn[to]) >= shared) & (differ <= both - 2 * shared) & (
            key[at] != key[to])
        one, other, differ, most = at[fits], to[fits], differ[fits], (both - 2 * shared)[fits]
        long = np.flatnonzero((size[one] > LONG) & (size[other] > LONG))
        if len(long):
            quarters = wide[:, one[long]] ^ wide[:, other[long]]
            last = parity[one[long]] ^ parity[other[long]] ^ np.bitwise_xor.reduce(quarters)
            differ[long] = _bits(quarters).sum(axis=0) + _bits(last)
            fits = differ <= most
            one, other, differ = one[fits], other[fits], differ[fits]
        swap = doc[one] < doc[other]
        for column, before in ((number, doc[one] == doc[other]), (key, (doc[one] == doc[other]) & (
                number[one] == number[other]))):
            swap = np.where(before, column[one] < column[other], swap)
        for chosen, later, earlier in ((swap, other, one), (~swap, one, other)):
            chosen = chosen & (wanted[later] == 1)
            later, earlier, apart = later[chosen], earlier[chosen], differ[chosen]
            better = apart < closest[later]
            closest[later[better]], partner[later[better]] = apart[better], earlier[better]
            fitting[later] += 1
            found.append(np.stack([later, earlier, apart]))
            held += len(later)
        if held > PENDING_PAIRS and every:
            pairs = np.hstack(found)
            yield batch(pairs, np.zeros(pairs.shape[1], bool))
            found, held = [pairs[:, :0]], 0
        elif held > PENDING_PAIRS:
            found = [open_pairs()]
            held = found[0].shape[1] // 2
    if every:
        pairs = np.hstack(found)
        yield batch(pairs, np.zeros(pairs.shape[1], bool))
        return
    sure = np.flatnonzero(closest <= close)
    pairs = np.hstack([open_pairs(), np.stack([sure, partner[sure], closest[sure]])])
    yield batch(pairs, fitting[pairs[0]] > np.where(closest[pairs[0]] <= close[pairs[0]], 1, NEAREST))


def _candidates(lines: DataFrame, similarity: float, every: bool = False) -> DataFrame:
    """``later, earlier, apart, more`` for ``wanted`` lines that share a prefix word with an earlier one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((len(columns), 0), np.int64)
        for batch in batches:
            found = [column.to_numpy() for column in batch.columns]
            rows = np.hstack([kept, np.stack([found[0] >> 32, found[0] & 0xFFFFFFFF, *found[1:]])])
            # The last word may go on in the next batch.
            end = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            kept = rows[:, end:]
            yield from _pairs(rows[:, :end], similarity, every)
        yield from _pairs(kept, similarity, every)

    columns = ["word", "size", "turn", "parity", "key", "doc_id", "line", "wanted", *WIDE]
    rows = lines.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1 << 63))) \
        .select("*", F.posexplode("prefix").alias("turn", "word")).select(columns)
    if every:
        rows = join_lookup(rows, rows.where("wanted = 1").select("word").distinct(), ["word"], "left_semi")
    # Word and size make one number, since Spark sorts by a single one much faster.
    place = F.shiftleft(F.col("word").cast("long"), 32).bitwiseOR(F.col("size"))
    return rows.repartition("word").select(place.alias("place"), *columns[2:]).sortWithinPartitions("place") \
        .select("place", *(F.col(column).cast("long") for column in columns[2:])) \
        .mapInArrow(run, "later long, earlier long, apart long, more boolean") \
        .groupBy("later", "earlier").agg(F.min("apart").alias("apart"), F.max("more").alias("more"))


def _word_sets(bodies: DataFrame, pairs: DataFrame) -> DataFrame:
    """``key, words`` for the lines in ``pairs``, and for few others that share bits with them."""
    keys = pairs.select(F.explode(F.array("later", "earlier")).alias("key"))
    bits = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    wanted = np.zeros(1 << (FILTER_BITS - 6), np.int64)  # one row at most for each element
    for slot, found in keys.groupBy(F.shiftright(bits, 6)).agg(F.bit_or(F.call_function(
            "shiftleft", F.lit(1).cast("long"), bits.bitwiseAND(63).cast("int")))).collect():
        wanted[slot] = found
    none = np.zeros(1, np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lines in _chunks(batches):
            low = lines.key & ((1 << FILTER_BITS) - 1)
            chosen = (wanted[low >> 6] >> (low & 63) & 1).astype(bool)
            lines.words, lines.of_word = (v[chosen[lines.of_word]] for v in (lines.words, lines.of_word))
            words, first = lines.sets(none)
            yield pa.RecordBatch.from_arrays([pa.array(lines.key[chosen]), pa.ListArray.from_arrays(
                pa.array([*first, len(words)], pa.int32()), pa.array(words.view(np.int64)))], ["key", "words"])

    return bodies.mapInArrow(run, "key long, words array<long>").dropDuplicates(["key"])


def _holding(bodies: DataFrame, lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts in which the lines of ``pairs`` have their first place."""
    place = F.coalesce("doc_id", F.lit(-1 << 63)).alias("place")
    keys = pairs.select(F.explode(F.array("later", "earlier")).alias("key")).distinct()
    places = join_lookup(lines, keys, ["key"], "left_semi").select(place).distinct()
    return join_lookup(bodies.select("*", place), places, ["place"], "left_semi").drop("place")


def _similar(sets: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The ``key`` of each later line in ``pairs`` that is similar to its earlier one, word by word."""
    shared = F.size(F.array_intersect("words", "other_words"))
    return pairs.select("later", "earlier").join(sets.toDF("later", "words"), "later") \
        .join(sets.toDF("earlier", "other_words"), "earlier") \
        .where(shared >= similarity * (F.size("words") + F.size("other_words") - shared) - 1e-9) \
        .select(F.col("later").alias("key")).distinct()


def _with_first_places(bodies: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """``doc_id, line`` of every line with the row of ``firsts`` for its ``key``.

    A line that occurs more often than a task has rows on average is dealt over
    several tasks, each with its own copy of the row in ``firsts``. There are fewer
    such lines than tasks, so the list of them is short.
    """
    every = lines.agg(F.sum("copies")).head()[0] or 1
    share = F.ceil(F.col("copies") * shuffle_partitions(bodies.sparkSession) / F.lit(every))
    frequent = lines.where(share > 1).select("key", share.alias("share")).toArrow().sort_by("key")
    keys, shares = (np.append(column.to_numpy(), 1) for column in frequent.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deal = np.random.default_rng(TaskContext.get().partitionId())
        for ids, found in _chunks(batches):
            at = np.searchsorted(keys[:-1], found.key)
            parts = np.where(keys[at] == found.key, shares[at], 1)
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[i] for i in found.text.tolist()], pa.int64()), pa.array(found.number),
                pa.array(found.key), pa.array(deal.integers(parts))], ["doc_id", "line", "key", "part"])

    return bodies.mapInArrow(run, "doc_id long, line long, key long, part long").join(
        firsts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), share - 1))), ["key", "part"])


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id, line`` for every line that repeats an earlier one of the corpus.

    A line is repeated when its set of words, A-Z in lower case, has a Jaccard
    similarity of at least ``similarity`` with that of an earlier line. Lines are
    ordered by document identifier and number, which counts from 0. Lines without
    words never repeat, so null and empty texts have no rows. Rows without an
    identifier come first, and of rows with the same identifier the same lines
    are named. Other columns are ignored.
    """
    bodies = _bodies(docs, doc_id, text)
    lines = written(_distinct_lines(bodies, word_rarity(bodies), similarity))
    pairs = written(_candidates(lines.withColumn("wanted", F.lit(1)), similarity))
    # Most lines with a similar one before them resemble the closest, and need no other comparison.
    closest = pairs.groupBy("later").agg(F.min_by("earlier", F.struct("apart", "earlier")).alias("earlier"))
    sets = written(_word_sets(bodies, pairs))
    similar = written(_similar(sets, closest, similarity))
    unsure = pairs.join(similar.toDF("later"), "later", "left_anti")
    others = written(_similar(sets, unsure.join(closest, ["later", "earlier"], "left_anti"), similarity))
    later = similar.union(others)
    # Lines similar to none of their nearest ones are compared with every other.
    again = written(unsure.where("more").select(F.col("later").alias("key"), F.lit(1).alias("wanted")).distinct()
                    .join(others, "key", "left_anti"))
    if not again.isEmpty():
        marked = join_lookup(lines, again, ["key"]).fillna(0, ["wanted"])
        every = written(_candidates(marked, similarity, every=True))
        later = later.union(_similar(_word_sets(_holding(bodies, lines, every), every), every, similarity))
    later = later.distinct()
    firsts = lines.select("key", "copies", F.struct("doc_id", "line").alias("place")) \
        .join(later.withColumn("similar", F.lit(True)), "key", "left")
    return _with_first_places(bodies, lines, firsts) \
        .where(F.col("similar") | ~F.col("place").eqNullSafe(F.struct("doc_id", "line"))) \
        .select("doc_id", F.col("line").cast("int").alias("line"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat earlier ones.

    A row of which no line with a word is left goes altogether; rows that had
    none, null texts too, stay as they are. ``doc_id`` must differ in all rows,
    since lines are removed by it and their number.
    """
    gone = repeated_lines(docs, similarity, doc_id, text).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    # Lines that go are found as the difference of two lists of numbers, which takes no longer for each if they are many.
    lines = F.split("body", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("key"), F.col(text).alias("body"))
    return rows.join(gone, F.col("key").eqNullSafe(F.col("doc_id")), "left").withColumn("lines", lines) \
        .withColumn("body", F.when(F.col("gone").isNull(), F.col("body")).otherwise(kept)) \
        .where(F.col("gone").isNull() | F.col("body").rlike(r"[^ \t\n\x0B\f\r]")) \
        .select(*(F.col("body").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
