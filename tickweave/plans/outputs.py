"""The job's outputs over stored feeds: text files, hourly folders, delivery, and
the windowed cogroup with user functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators import cogroup as CG
from tickweave.operators import joins as JN
from tickweave.plans import minute_join as M
from tickweave.session import work_dir
from tickweave.sinks import text as T


def _written(rows: DataFrame, job: str, replace: bool = False) -> tuple[DataFrame, str]:
    """Joined rows with their ``bucket`` as lines, and the folder of text files that holds them.

    The rows are stored as a table first, from which the lines are printed: text
    with a line feed cannot be told from two lines once it is in a text file.
    """
    target = work_dir(rows.sparkSession, job)
    rows.select("bucket", *JN.OUTPUT_COLUMNS).write.parquet(f"{target}/rows")
    stored = rows.sparkSession.read.parquet(f"{target}/rows")
    lines = stored.select("bucket", T.render(stored).alias("value"))
    T.write_lines(lines, f"{target}/text", replace)
    return lines, f"{target}/text"


def minute_join_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The joined rows as text lines, written to folders by hour of writing."""
    rows = T.with_writing_hour_bucket(M.minute_price_tx_join(spark, folder))
    return _written(rows, "minute_join_text_files")[0]


def stored_lines_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The written text files loaded into a typed table; lines that cannot be read go to another."""
    rows = T.with_writing_hour_bucket(M.minute_price_tx_join(spark, folder))
    _, files = _written(rows, "stored_lines_to_table")
    readable, unreadable = T.read_rows(T.read_lines(spark, files))
    tables = work_dir(spark, "loaded_lines")
    readable.write.parquet(f"{tables}/rows")
    unreadable.write.parquet(f"{tables}/quarantine")
    return spark.read.parquet(f"{tables}/rows")


def minute_join_hourly_folders(spark: SparkSession, folder: str) -> DataFrame:
    """The joined rows as text lines, written to folders by the UTC hour of the price.

    Reruns into the same folder leave one copy.
    """
    p = M.prices(spark, folder, distinct=False)
    t = M.txs(spark, folder, distinct=False)
    rows = JN.minute_join(p, t, dedup_key="seq", keep_window=True)
    return _written(T.with_event_hour_bucket(rows), "minute_join_hourly_folders", replace=True)[0]


def minute_join_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The joined rows delivered as text lines to a shared folder in any store, read back."""
    rows = M.minute_price_tx_join(spark, folder)
    target = work_dir(spark, "minute_join_delivery")
    rows.select(T.render(rows).alias("value")).write.option("compression", T.COMPRESSION).text(target)
    return spark.read.text(target)


def window_cogroup_bags(spark: SparkSession, folder: str) -> DataFrame:
    """Both decoded feeds gathered per symbol and minute into two bags."""
    return CG.window_bags(M.prices(spark, folder), M.txs(spark, folder))


def window_cogroup_apply(spark: SparkSession, folder: str) -> DataFrame:
    """A user function run on each window's bags; here the first join written as one."""
    bags = window_cogroup_bags(spark, folder)
    return CG.cogroup_apply(bags, CG.first_join_rows, CG.FIRST_JOIN_SCHEMA)
