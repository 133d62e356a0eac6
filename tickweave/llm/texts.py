"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def whole(text: str | Column) -> Column:
    """The text itself, a null text as an empty one."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.

    ``lower`` does just that where every character is a single byte, and is
    much faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_splitters(df: DataFrame, column: str, ranges: int) -> list[int]:
    """At most ``ranges - 1`` rising values that cut a number column into even ranges."""
    shares = [i / ranges for i in range(1, ranges)]
    found = df.select(F.percentile_approx(column, shares, 100 * ranges)).head()[0] if shares else []
    return sorted(set(found or []))


def range_number(value: Column, splitters: list[int]) -> Column:
    """How many splitters lie below ``value``, by binary search; null values come first."""
    if not splitters:
        return F.lit(0)
    cuts = F.array(*map(F.lit, splitters)).cast("array<bigint>")
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    return F.coalesce(F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(F.get(cuts, at + step - 1) < value, at + step).otherwise(at)),
        F.lit(0))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Another value of a session setting, for the jobs that run inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def written(rows: DataFrame) -> DataFrame:
    """``rows`` as a table in the shared folder, which ends their lineage and frees the shuffles behind them."""
    spark = rows.sparkSession
    path = work_dir(spark, "corpus-steps")
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
