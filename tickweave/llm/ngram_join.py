"""Texts that share most of their word n-grams, by an exact Jaccard join.

The n-grams of the corpus are put in one order, from rare to frequent, and this
order is cut into fragments. Two similar sets share an n-gram among the first few
of each, so these name the candidates. The shared n-grams of a candidate pair are
counted in each fragment on its own, and the counts are summed for each pair.

Only groups are asked for, so not all pairs of a large group are counted. Each
set is first compared with a few of those it meets, then with the few that seem
most alike, which joins most of a group. Then every pair that is still in two
groups and may be similar by its signatures is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.components import components
from tickweave.llm.line_dedup import Lines, nearest, ranked
from tickweave.llm.texts import BATCH_BYTES, setting, whole, written
from tickweave.operators.small import join_lookup
from tickweave.session import work_dir

RARITY_BITS = 18
FRAGMENTS = 8
NEIGHBOURS = 8
CLOSEST = 2  # sets of other groups that a set is compared with before all others, for each n-gram
BLOCK_ROWS = 1024
PENDING_PAIRS = 1 << 20
CHUNK_BYTES = 1 << 18
SENT_BYTES = 1 << 21  # of rows sent to Python at once, which the executor and its worker both hold
_FACTORS = np.random.default_rng(2).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SETS = "doc_id long, row long, size long, one long, two long, prefix array<long>"
SIGNATURE = ["sign_0", "sign_1", "sign_2", "sign_3"]
PARTS = f"one long, two long, mark binary, {''.join(f'{part} long, ' for part in SIGNATURE)}parts array<array<long>>"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(27))


def needed(both: np.ndarray | int, similarity: int) -> np.ndarray | int:
    """The n-grams that two sets of ``both`` n-grams together must share."""
    return -(-similarity * both // (100 + similarity))


def ngrams(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all word n-grams, and the text of each; a shorter text is one n-gram."""
    lines = Lines(texts)
    text = lines.text[lines.of_word]
    total = np.zeros(len(text), np.uint64)
    for i in range(min(words, len(text))):
        inside = text[i:] == text[:len(text) - i]
        total[:len(text) - i] += np.where(inside, lines.words[i:] * _FACTORS[i], np.uint64(0))
    whole_ = np.zeros(len(text), bool)
    whole_[:max(0, len(text) - words + 1)] = text[words - 1:] == text[:max(0, len(text) - words + 1)]
    first = np.diff(text, prepend=-1) != 0
    kept = whole_ | first
    return _mixed(total[kept]), text[kept]


class Sets:
    """The distinct n-grams of some texts, in the order of the corpus."""

    def __init__(self, texts: list[bytes], words: int, ranks: np.ndarray):
        hashes, text = ngrams(texts, words)
        rank = ranks[hashes & np.uint64(len(ranks) - 1)]
        order = np.lexsort((hashes, text << 32 | rank))
        hashes, text, rank = hashes[order], text[order], rank[order]
        new = np.ones(len(text), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        self.hashes, self.text, self.rank = hashes[new], text[new], rank[new]
        self.sizes = np.bincount(self.text, minlength=len(texts))
        self.first = np.cumsum(self.sizes) - self.sizes

    def digests(self) -> list[np.ndarray]:
        """Two numbers for each text that are equal where its set is."""
        found = []
        for operation, values in ((np.add, self.hashes), (np.bitwise_xor, _mixed(self.hashes * _FACTORS[0]))):
            total = np.zeros(len(self.sizes), np.uint64)
            some = self.sizes > 0
            if some.any():
                total[some] = operation.reduceat(values, self.first[some])
            found.append(total.view(np.int64))
        return found


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            ids.append(doc.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size > CHUNK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
        if texts:
            yield ids, texts


def ngram_ranks(bodies: DataFrame, words: int) -> np.ndarray:
    """The place of n-grams in the order of the corpus, by a few bits of their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for _, texts in _chunks(batches):
            np.add.at(total, (ngrams(texts, words)[0] & np.uint64(len(total) - 1)).astype(np.int64), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["slot", "ngrams"])

    found = bodies.mapInArrow(run, "slot long, ngrams long").groupBy("slot").agg(F.sum("ngrams")).toArrow()
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    counts[found[0].to_numpy()] = found[1].to_numpy()
    return ranked(counts)


def _sets(bodies: DataFrame, words: int, ranks: np.ndarray, similarity: int) -> DataFrame:
    """The size, digests and first n-grams of each text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for ids, texts in _chunks(batches):
            sets = Sets(texts, words, ranks)
            prefix = np.where(sets.sizes > 0, sets.sizes + similarity * -sets.sizes // 100 + 1, 0)
            turn = np.arange(len(sets.text)) - sets.first[sets.text]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(np.arange(row, row + len(ids))), pa.array(sets.sizes),
                *map(pa.array, sets.digests()),
                _lists(sets.hashes[turn < prefix[sets.text]].view(np.int64), prefix)],
                [c.split()[0] for c in SETS.split(", ")])
            row += len(ids)

    return bodies.mapInArrow(run, SETS)


def _parts(bodies: DataFrame, words: int, ranks: np.ndarray) -> DataFrame:
    """Each text's set, cut at the borders of the fragments, and its mark.

    The mark has a bit for each of at least as many values as the set has n-grams,
    which tells whether an odd number of n-grams has that value. The signature
    tells the same for 256 values, whatever the size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _chunks(batches):
            sets = Sets(texts, words, ranks)
            value = sets.text * 256 + (sets.hashes >> np.uint64(20) & np.uint64(255)).astype(np.int64)
            signature = np.packbits(np.bincount(value, minlength=256 * len(texts)).astype(np.uint8) & 1, bitorder="little") \
                .view(np.int64).reshape(-1, len(SIGNATURE))
            marks = []
            for first, size in zip(sets.first.tolist(), sets.sizes.tolist(), strict=True):
                bits = max(64, 1 << (2 * size).bit_length())
                slots = (sets.hashes[first:first + size] >> np.uint64(20) & np.uint64(bits - 1)).astype(np.int64)
                marks.append(np.packbits(np.bincount(slots, minlength=bits).astype(np.uint8) & 1,
                                         bitorder="little").tobytes())
            fragment = sets.text * FRAGMENTS + (sets.rank.astype(np.int64) * FRAGMENTS >> RARITY_BITS)
            per_part = np.bincount(fragment, minlength=len(texts) * FRAGMENTS)
            parts = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * FRAGMENTS, pa.int32()),
                                             _lists(sets.hashes.view(np.int64), per_part))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, sets.digests()), pa.array(marks, pa.binary()), *(pa.array(part) for part in signature.T.copy()),
                 parts], [c.split()[0] for c in PARTS.split(", ")])

    return bodies.mapInArrow(run, PARTS)


def _whole_groups(batches: Iterator[pa.RecordBatch], columns: int, keys: int) -> Iterator[np.ndarray]:
    """The columns of sorted rows as numbers, cut only where one of the first ``keys`` columns changes."""
    kept = np.empty((columns, 0), np.int64)
    for batch in batches:
        rows = np.hstack([kept, np.stack([column.to_numpy() for column in batch.columns])])
        new = np.flatnonzero((rows[:keys, 1:] != rows[:keys, :-1]).any(axis=0))
        end = new[-1] + 1 if len(new) else 0
        kept = rows[:, end:]
        if end:
            yield rows[:, :end]
    if kept.shape[1]:
        yield kept


def _fits(size: np.ndarray, turn: np.ndarray, at: np.ndarray, to: np.ndarray, similarity: int) -> np.ndarray:
    """Whether sets may share enough, given the place of one shared n-gram in both."""
    return np.minimum(size[at] - turn[at], size[to] - turn[to]) >= needed(size[at] + size[to], similarity)


def _meetings(sets: DataFrame, similarity: int) -> DataFrame:
    """``ngram, node, size, turn, near`` for first n-grams that another set of fitting size has too.

    Rows are sorted by size, so where the next set and the one before are too
    large or small, all are; the first and last row of a task are always kept.
    ``near`` are the next few sets with the n-gram that may be similar. Rows are
    dealt by size as well, so those of a frequent n-gram lie in several tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((4, 0), np.int64)
        start = True
        for batch in chain(batches, [None]):
            rows = kept if batch is None else np.hstack(
                [kept, np.stack([column.to_numpy() for column in batch.columns])])
            # The last rows wait for those behind them; the first of them was sent with the rows before.
            end = rows.shape[1] if batch is None else max(0, rows.shape[1] - NEIGHBOURS)
            ngram, size, node, turn = rows
            first = 0 if start else min(1, end)
            one, other = [], []
            for shift in range(1, NEIGHBOURS + 1):
                at = np.arange(first, min(end, rows.shape[1] - shift))
                to = at + shift
                near = (ngram[at] == ngram[to]) & (100 * size[at] >= similarity * size[to])
                at, to = at[near], to[near]
                fits = _fits(size, turn, at, to, similarity)
                one.append(at[fits])
                other.append(to[fits])
            one, other = np.concatenate(one), np.concatenate(other)
            order = np.argsort(one, kind="stable")
            same = (ngram[1:] == ngram[:-1]) & (100 * size[:-1] >= similarity * size[1:])
            shared = np.concatenate([[start], same]) | np.concatenate([same, [batch is None]])
            chosen = np.zeros(rows.shape[1], bool)
            chosen[first:end] = shared[first:end]
            counts = np.bincount(one, minlength=rows.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column[chosen]) for column in (ngram, node, size, turn)),
                 _lists(node[other[order]], counts[chosen])], ["ngram", "node", "size", "turn", "near"])
            if end > 0:
                kept, start = rows[:, end - 1:], False
            else:
                kept = rows

    order = ["ngram", "size", "node"]
    return sets.select("node", "size", F.posexplode("prefix").alias("turn", "ngram")) \
        .select("ngram", "size", "node", F.col("turn").cast("long")) \
        .repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(run, "ngram long, node long, size long, turn long, near array<long>")


def _apart(meetings: DataFrame, sets: DataFrame, roots: DataFrame, similarity: int,
           closest: int | None = None) -> DataFrame:
    """``one, other`` for all sets that meet, may be similar and are not in the same group yet.

    For each n-gram only sets outside its largest group are compared with the
    others, which are split into blocks where they are many. Sets differ in at least
    as many n-grams as their signatures in bits. With ``closest``, only so many of
    the sets behind each one are named, those that seem to differ least.
    """
    def batch(pairs: np.ndarray) -> pa.RecordBatch:
        pairs = np.unique(np.sort(pairs, axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["one", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, 7 + len(SIGNATURE), 2):
            ngram, block, size, node, turn, root, away = rows[:7]
            signature = rows[7:]
            found, held = [np.zeros((3, 0), np.int64)], 0
            at, shift = np.arange(len(node)), 0
            while len(at):  # each row with the next, the one after it, and so on
                shift += 1
                at = at[at + shift < len(node)]
                to = at + shift
                near = (ngram[at] == ngram[to]) & (block[at] == block[to]) & (100 * size[at] >= similarity * size[to])
                at, to = at[near], to[near]
                # Sets that are both in every block are compared in the first.
                both = away[at] + away[to]
                wanted = (root[at] != root[to]) & ((both == 1) | (both == 2) & (block[at] == 0)) & _fits(
                    size, turn, at, to, similarity)
                one, other = at[wanted], to[wanted]
                differ = np.bitwise_count((signature[:, one] ^ signature[:, other]).view(np.uint64)).sum(axis=0, dtype=np.int64)
                both = size[one] + size[other]
                likely = differ <= both - 2 * needed(both, similarity)
                found.append(np.stack([one, other, differ])[:, likely])
                held += found[-1].shape[1]
                if held > PENDING_PAIRS and closest:
                    found = [nearest(np.hstack(found), closest)]
                    held = found[0].shape[1] // 2
                elif held > PENDING_PAIRS:
                    yield batch(node[np.hstack(found)[:2]])
                    found, held = found[:1], 0
            pairs = np.hstack(found)
            yield batch(node[(nearest(pairs, closest) if closest else pairs)[:2]])

    known = sets.select("node", *SIGNATURE).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rows = meetings.drop("near").join(known, "node")
    counts = rows.groupBy("ngram", "root").agg(F.count(F.lit(1)).alias("sets")).groupBy("ngram").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("sets").alias("sets"), F.max_by("root", F.struct("sets", "root"))
        .alias("largest")).where("groups > 1")
    blocks = F.ceil(F.col("sets") / BLOCK_ROWS)
    away = F.col("root") != F.col("largest")
    own = F.pmod(F.xxhash64("node"), blocks)
    return join_lookup(rows, counts, ["ngram"], "inner").withColumn("block", F.explode(
        F.when(away, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(own)))) \
        .select("ngram", "block", "size", "node", "turn", "root", away.cast("long").alias("away"), *SIGNATURE) \
        .repartition("ngram", "block").sortWithinPartitions("ngram", "block", "size", "node") \
        .mapInArrow(run, "one long, other long").distinct()


def _folded(mark: int, bits: int, wanted: int) -> int:
    while bits > wanted:
        bits //= 2
        mark = mark >> bits ^ mark & (1 << bits) - 1
    return mark


def similar(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``one, other`` whose sets are similar, exactly.

    Marks differ in no more bits than the sets have n-grams of their own, which
    rules out most other pairs before any n-gram is moved.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for size, one, other in zip(*(batch[c].to_pylist() for c in ("both", "mark", "other_mark")), strict=True):
                bits = 8 * min(len(one), len(other))
                differing = (_folded(int.from_bytes(one, "little"), 8 * len(one), bits)
                             ^ _folded(int.from_bytes(other, "little"), 8 * len(other), bits)).bit_count()
                kept.append(differing <= size - 2 * needed(size, similarity))
            yield batch.select(["one", "other", "both"]).filter(pa.array(kept, pa.bool_()))

    marks = sets.select("node", "size", "mark")
    likely = pairs.join(marks.toDF("one", "size", "mark"), "one") \
        .join(marks.toDF("other", "other_size", "other_mark"), "other") \
        .select("one", "other", (F.col("size") + F.col("other_size")).alias("both"), "mark", "other_mark") \
        .mapInArrow(run, "one long, other long, both long")
    likely = written(likely)
    parts = sets.select("node", F.posexplode("parts").alias("fragment", "ngrams")).where(F.size("ngrams") > 0)
    ones = join_lookup(parts.toDF("one", "fragment", "ngrams"), likely, ["one"], "inner")
    others = join_lookup(parts.toDF("other", "fragment", "other_ngrams"), likely.select("other").distinct(), ["other"],
                         "left_semi")
    return ones.join(others, ["other", "fragment"]) \
        .groupBy("one", "other", "both").agg(F.sum(F.size(F.array_intersect("ngrams", "other_ngrams"))).alias("shared")) \
        .where((100 + similarity) * F.col("shared") >= similarity * F.col("both")).select("one", "other")


def near_duplicates(docs: DataFrame, words: int = 4, similarity: int = 85, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    A text's set holds its distinct runs of ``words`` words, A-Z in lower case; a
    text with fewer words is one run. Texts are linked if their sets have a
    Jaccard similarity of at least ``similarity`` percent, and ``component_id`` is
    the smallest identifier reachable over links. Null texts and those without
    words have no runs and no links. Rows without an identifier take part, but
    name a component only if it has no other. Repeated rows are kept; other
    columns are ignored.
    """
    bodies = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole(text).cast("binary").alias("text"))
    with setting(docs.sparkSession, BATCH_BYTES, str(SENT_BYTES)):
        return _grouped(bodies, words, similarity)


def _grouped(bodies: DataFrame, words: int, similarity: int) -> DataFrame:
    spark = bodies.sparkSession
    folder = work_dir(spark, "ngram-join")
    ranks = ngram_ranks(bodies, words)
    _sets(bodies, words, ranks, similarity).write.parquet(f"{folder}/sets")
    rows = spark.read.schema(SETS).parquet(f"{folder}/sets")
    # Texts with equal sets are one node from here on, named by the first of their rows.
    classes = written(rows.where("size > 0").groupBy("one", "two").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("lowest")))
    nodes = join_lookup(rows.withColumnRenamed("row", "node"), classes.select("node"), ["node"], "left_semi")
    meetings = written(_meetings(nodes, similarity))
    wanted = written(join_lookup(nodes.drop("prefix"), meetings.select("node").distinct(), ["node"], "left_semi"))
    place = F.coalesce("doc_id", F.lit(-1 << 63)).alias("place")
    texts = join_lookup(bodies.select("*", place), wanted.select(place).distinct(), ["place"], "left_semi")
    join_lookup(_parts(texts.drop("place"), words, ranks), wanted.drop("doc_id"), ["one", "two"], "inner") \
        .select("node", "size", "mark", *SIGNATURE, "parts", F.monotonically_increasing_id().alias("copy")) \
        .write.parquet(f"{folder}/parts")
    sets = spark.read.parquet(f"{folder}/parts")
    # Rows with the same identifier and text have written their set more than once.
    copies = sets.groupBy("node").agg(F.min("copy").alias("kept"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    extra = written(sets.select("node", "copy").join(copies, "node").where("copy > kept").select("node", "copy"))
    sets = join_lookup(sets, extra, ["node", "copy"], "left_anti")

    near = F.explode("near").alias("near")
    first = written(meetings.select("node", near).select(
        F.least("node", "near").alias("one"), F.greatest("node", "near").alias("other")).distinct())
    links, compared = written(similar(first, sets, similarity)), first
    for closest in (CLOSEST, None):
        others = written(_apart(meetings, sets, components(links, "one", "other"), similarity, closest)
                         .join(compared, ["one", "other"], "left_anti"))
        links, compared = links.union(written(similar(others, sets, similarity))), compared.union(others)

    roots = classes.select("one", "two", "node", "lowest") \
        .join(components(links, "one", "other"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = roots.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return rows.select("doc_id", "size", "one", "two") \
        .join(roots.join(lowest, "root").select("one", "two", "component_id"), ["one", "two"], "left") \
        .select("doc_id", F.col("size").alias("n_shingles"),
                F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
