"""Document fingerprints: a Merkle tree over paragraphs and sections.

Paragraphs end at line breaks and consist of leaves, which end at sentence ends.
A section ends after a paragraph whose hash ends in 0, one in sixteen, so an
insertion does not move the borders of the sections behind it. The root tells
whether two texts are equal. Where it differs, sections that both texts have are
skipped, then paragraphs that both differing sections have, and only leaves of
what remains are compared.

A fingerprint is written ``<root>:<section>/<section>/...``, a section as
``<paragraph>-<paragraph>-...``, and a paragraph as the first eight hex digits
of its leaves' hashes, so equal branches are equal strings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.texts import range_number, range_splitters, shuffle_partitions, whole

# Every character lies in exactly one paragraph, and there in exactly one leaf:
# at most 120 characters up to and with the next sentence end or line break.
PARAGRAPH = r"[^\n]+\n*|\n+"
LEAF = r"[^.\n]{1,120}[.\n]*|[.\n]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _paragraph(text: Column) -> Column:
    """The leaf codes of a paragraph, and the hash over its leaves."""
    leaves = F.transform(F.regexp_extract_all(text, F.lit(LEAF), F.lit(0)), lambda leaf: F.sha2(leaf, 256))
    return _once(F.array_join(leaves, ""), lambda hashes: F.concat(
        F.regexp_replace(hashes, "([0-9a-f]{8})[0-9a-f]{56}", "$1"), F.lit("="), F.sha2(hashes, 256)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text has that of an empty one."""
    paragraphs = F.transform(F.regexp_extract_all(whole(text), F.lit(PARAGRAPH), F.lit(0)), _paragraph)
    return _once(F.split(F.array_join(paragraphs, "-"), "(?<=0)-"), lambda tree: F.concat(
        F.sha2(F.array_join(F.transform(tree, lambda part: F.sha2(part, 256)), " "), 256),
        F.lit(":"),
        F.regexp_replace(F.array_join(tree, "/"), "=[0-9a-f]{64}", "")))


def root(mark: Column) -> Column:
    """The root of a fingerprint, equal for equal texts only."""
    return F.substring_index(mark, ":", 1)


def sections(mark: Column) -> Column:
    """The sections of a fingerprint."""
    return F.split(F.substring_index(mark, ":", -1), "/")


def leaf_codes(branches: Column) -> Column:
    """The distinct leaf codes of one or more branches, written in one text."""
    return F.array_distinct(F.regexp_extract_all(branches, F.lit("[0-9a-f]{8}"), F.lit(0)))


def _apart(pair: Column) -> Column:
    """What each of two lists has that the other lacks."""
    return F.array(F.array_except(pair[0], pair[1]), F.array_except(pair[1], pair[0]))


def differing_leaves(one: Column, other: Column) -> Column:
    """For each of two fingerprints the leaf codes that the other lacks in the branches that differ."""
    paragraphs = _once(F.array(sections(one), sections(other)), lambda pair: F.transform(
        _apart(pair), lambda found: F.split(F.array_join(found, "-"), "-")))
    leaves = _once(paragraphs, lambda pair: F.transform(
        _apart(pair), lambda found: leaf_codes(F.array_join(found, "-"))))
    return _once(leaves, _apart)


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1: the part of both texts' leaves that does not differ; 1 for equal texts."""
    every = sum(F.size(leaf_codes(F.substring_index(mark, ":", -1))) for mark in (one, other))
    return F.when(root(one) == root(other), 1.0).otherwise(1 - _once(
        differing_leaves(one, other), lambda pair: F.size(pair[0]) + F.size(pair[1])) / F.greatest(every, F.lit(1)))


def changed_sections(one: Column, other: Column) -> Column:
    """Numbers, from 0, of the sections of ``one`` that ``other`` does not have."""
    found = sections(other)
    return F.filter(F.transform(sections(one), lambda part, i: F.when(
        ~F.array_contains(found, part), i)), lambda i: i.isNotNull())


def with_next(docs: DataFrame, derive: dict[str, Column], doc_id: str = "doc_id",
              text: str = "text") -> DataFrame:
    """``doc_id, text`` and ``derive``, and the same of the next row by falling identifier.

    The row after the last is the first. The next row's columns are named
    ``next_...``. Identifiers are cut into even ranges that are ordered each on
    its own; the first row of a range is also sent to the range above it, whose
    last row it follows. Null texts count as empty, rows without an identifier
    come last, and equal identifiers are ordered by text.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"))
    splitters = range_splitters(ids, "doc_id", 4 * shuffle_partitions(docs.sparkSession))
    # One row for each range: its first identifier, and the range above it.
    tops = sorted((r["range"], r["top"]) for r in ids.select(
        range_number(F.col("doc_id"), splitters).alias("range"), "doc_id")
        .groupBy("range").agg(F.max("doc_id").alias("top")).collect() if r["top"] is not None)
    ranges = [r for r, _ in tops]
    guests = docs.sparkSession.createDataFrame(
        [(top, above) for (_, top), above in zip(tops, ranges[1:] + ranges[:1], strict=True)],
        "doc_id long, above int")
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole(text).alias("text")) \
        .withColumn("range", range_number(F.col("doc_id"), splitters)) \
        .join(F.broadcast(guests), "doc_id", "left") \
        .withColumn("place", F.explode(F.array_compact(F.array(
            F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")),
            F.when(F.col("above").isNotNull(),
                   F.struct(F.col("above").alias("range"), F.lit(True).alias("guest"))))))) \
        .select("doc_id", "text", "place.*") \
        .repartition("range").withColumns(derive)
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    return rows.withColumns({f"next_{c}": F.lead(c).over(order)
                             for c in ("doc_id", "text", *derive)}) \
        .where(~F.col("guest")).drop("range", "guest")
