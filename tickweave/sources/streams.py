"""Feed sources as Structured Streaming readers.

A feed is any stream whose records can be mapped to ``seq, shard,
arrival_ts, value``. The format and its options are parameters (a message
queue connector, or files for replay); ``columns`` maps the source's own
columns onto the feed's, for example a queue's offset to ``seq`` and its
partition to ``shard``, and the payload is cast to text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.session import prepare

FEED_COLUMNS = ("seq", "shard", "arrival_ts", "value")
FEED_SCHEMA = "seq bigint, shard string, arrival_ts timestamp, value string"


def read_feed_stream(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
                     path: str | None = None, columns: dict[str, str] | None = None,
                     schema: str | None = None) -> DataFrame:
    """A raw feed stream: ``seq, shard, arrival_ts, value``.

    ``columns`` maps feed column names to source expressions (SQL); columns
    not mapped are taken by name. ``schema`` is needed by file formats.
    """
    prepare(spark)
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema:
        reader = reader.schema(schema)
    raw = reader.load(path) if path else reader.load()
    mapping = columns or {}
    exprs = [F.expr(mapping.get(c, c)) for c in FEED_COLUMNS]
    return raw.select(exprs[0].cast("bigint").alias("seq"), exprs[1].cast("string").alias("shard"),
                      exprs[2].cast("timestamp").alias("arrival_ts"),
                      exprs[3].cast("string").alias("value"))


def read_feed_files(spark: SparkSession, path: str, fmt: str = "parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Feed records arriving as files in a folder, optionally a few files per batch."""
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return read_feed_stream(spark, fmt, options, path=path, schema=FEED_SCHEMA)
