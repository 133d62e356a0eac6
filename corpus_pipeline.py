"""Prepare the stored documents for training: language, repeated lines, near copies, packing.

Each stage works on what the one before it kept, and its result is written
before the next one starts, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os
from itertools import accumulate, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import language, line_dedup, packing, simhash
from tickweave.session import prepare, work_dir
from tickweave.sources.tables import read_table


def _row_id(docs: DataFrame) -> str:
    """The column by which the stages tell rows apart: the last of those named ``row_id`` and underscores."""
    return [c for c in docs.columns if c.lower().rstrip("_") == "row_id"][-1]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents in no language: those without text or without a letter.

    Adds ``row_id``, by which later stages tell rows apart whose ``doc_id`` is null
    or repeated. It rises with ``doc_id``; rows without one come last. Where the
    input has a column of that name, the new one gets underscores.
    """
    prepare(spark)
    network = language.train(docs)
    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order).select(F.struct("*").alias("row"), "text")
    if network is None:  # nothing to learn from
        rows = rows.where(F.col("text").rlike(r"\p{L}"))
    else:
        rows = language.identify(rows, network, doc_id="row").where(F.col("lang_pred") != language.UNKNOWN) \
            .withColumnRenamed("doc_id", "row")
    taken = {c.lower() for c in docs.columns}
    name = next(name for name in accumulate(repeat("_"), initial="row_id") if name not in taken)
    return rows.select("row.*", F.monotonically_increasing_id().alias(name))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out lines that repeat earlier ones, and documents of which none is left."""
    prepare(spark)
    return line_dedup.drop_repeated_lines(docs, doc_id=_row_id(docs)) \
        .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group with nearly the same wording."""
    prepare(spark)
    copies = simhash.near_duplicates(docs, shingle_words=3, distance=3, doc_id=_row_id(docs)) \
        .where("doc_id != component_id").select(F.col("doc_id").alias(_row_id(docs)))
    return docs.join(copies, _row_id(docs), "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048."""
    prepare(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048, end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    written = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{written}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
