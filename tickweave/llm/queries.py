"""The corpus operators over the stored ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import (
    alignment,
    bpe,
    exact_dedup,
    fingerprints,
    hard_negatives,
    language,
    licenses,
    line_dedup,
    ngram_join,
    packing,
    sharding,
    simhash,
    token_files,
)
from tickweave.llm.texts import whole
from tickweave.session import work_dir
from tickweave.sources.tables import read_table

SHARDS = 16


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(_documents(spark, folder), _vocabulary("byte_bpe_50k.json"), 2048, end_id=1) \
        .withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    return exact_dedup.mark_copies(_documents(spark, folder), keep="largest")


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal size, equal texts together."""
    return sharding.assign_shards(_documents(spark, folder), SHARDS).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's fingerprint follows an edit of its second half.

    The edit puts the beginning of the next document in place of the second half.
    """
    rows = fingerprints.with_next(_documents(spark, folder),
                                  {"fingerprint": fingerprints.fingerprint(F.col("text"))})
    n_chars = F.length("text").cast("long")
    half = F.floor(F.length("text") / 2).cast("int")
    return rows.select(
        "doc_id", n_chars.alias("n_chars"), "fingerprint", "next_fingerprint",
        F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                 F.substring(whole("next_text"), F.lit(1), half)).alias("edited")) \
        .withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited"))) \
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                "edited_fingerprint",
                fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint"))
                .alias("near_edited"),
                fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint"))
                .alias("near_next"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to directly addressable files and list each document's from them."""
    files = work_dir(spark, "token-files")
    written = token_files.write(_documents(spark, folder), _vocabulary("word_bpe_49k.json"),
                                files, end_id=2)
    return token_files.read(spark, files, written).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return bpe.encode_and_decode(_documents(spark, folder), _vocabulary("byte_bpe_50k.json")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = language.train(docs.where(~held_out))
    return language.identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same wording."""
    return simhash.near_duplicates(_documents(spark, folder), shingle_words=3, distance=3).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in the documents."""
    return licenses.scan(_documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat, exactly or nearly, an earlier line of the corpus."""
    return line_dedup.repeated_lines(_documents(spark, folder))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies go together in each document."""
    return alignment.align(_documents(spark, folder), _vocabulary("byte_bpe_50k.json"),
                           _vocabulary("piece_bpe_32k.model"), digest=True) \
        .withColumnRenamed("groups", "groups_sha256")


def shingle_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their runs of four words."""
    return ngram_join.near_duplicates(_documents(spark, folder), words=4, similarity=85)


def hard_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with one label in seven made noisy."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    items = read_table(spark, folder, "embeddings").where(finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(256 * v.cast("double"))).alias("vector"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"))
    return hard_negatives.mine(items, F.col("vec_id") % 100 == 0)
