"""Job launch parameters: what a launch publishes, what applies, and its mode.

A launch has command-line arguments (``arg`` rows, ordered by ``pos``) and a
deployed configuration file (``file`` rows). The file is read only when a
``config`` argument with a value names it, and an argument always wins over
the file. Keys compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.sources.tables import read_table

# Keys whose values are never published: those containing these texts (case-sensitive).
SECRET_MARKERS = ("password", "passwd")
MODES = ("STREAM", "TABLE")
DEFAULT_MODE = "STREAM"
MODE_KEY = "env.type"


def params(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "launch_params").distinct()


def last_args(df: DataFrame) -> DataFrame:
    """Per launch and key, the argument at the highest position."""
    args = df.filter(F.col("origin") == "arg")
    return args.groupBy("launch_id", "param").agg(
        F.max_by("value", "pos").alias("arg_value"))


def file_values(df: DataFrame) -> DataFrame:
    files = df.filter(F.col("origin") == "file")
    return files.groupBy("launch_id", "param").agg(F.max("value").alias("file_value"))


def reads_file(df: DataFrame) -> DataFrame:
    """Launches whose arguments name a configuration file."""
    named = df.filter((F.col("origin") == "arg") & (F.col("param") == "config")
                      & F.col("value").isNotNull())
    return named.select("launch_id").distinct().withColumn("applies", F.lit(True))


def published_job_params(spark: SparkSession, folder: str) -> DataFrame:
    """Command-line arguments a launch publishes to its tasks, secrets left out."""
    secret = F.lit(False)
    for marker in SECRET_MARKERS:
        secret = secret | F.col("param").contains(marker)
    return last_args(params(spark, folder)).filter(~secret).select(
        "launch_id", "param", F.col("arg_value").alias("value"))


def launch_effective_params(spark: SparkSession, folder: str) -> DataFrame:
    """Each launch's parameters with arguments overriding the configuration file."""
    df = params(spark, folder)
    files = file_values(df).join(reads_file(df), on="launch_id", how="inner")
    args = last_args(df).withColumn("_arg", F.lit(True))
    j = args.join(files, on=["launch_id", "param"], how="full")
    from_arg = F.col("_arg").isNotNull()
    return j.select("launch_id", "param",
                    F.when(from_arg, F.col("arg_value")).otherwise(F.col("file_value"))
                    .alias("value"),
                    F.when(from_arg, F.lit("arg")).otherwise(F.lit("file")).alias("origin"))


def launch_param_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys given in both places with different values; the argument wins silently."""
    df = params(spark, folder)
    both = last_args(df).join(file_values(df), on=["launch_id", "param"], how="inner")
    differs = ~F.col("arg_value").eqNullSafe(F.col("file_value"))
    j = both.filter(differs).join(reads_file(df), on="launch_id", how="left")
    return j.select("launch_id", "param", "file_value", "arg_value",
                    F.coalesce(F.col("applies"), F.lit(False)).alias("applies"))


def launch_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Each launch's execution mode from ``env.type``; NULL and invalid when unknown."""
    launches = params(spark, folder).select("launch_id").distinct()
    env = launch_effective_params(spark, folder).filter(F.col("param") == MODE_KEY) \
        .select("launch_id", F.col("value").alias("_env"), F.lit(True).alias("_given"))
    j = launches.join(env, on="launch_id", how="left")
    upper = F.upper(F.col("_env"))
    mode = (F.when(F.col("_given").isNull(), F.lit(DEFAULT_MODE))
            .when(upper.isin(*MODES), upper))
    return j.select("launch_id", mode.alias("mode"), mode.isNotNull().alias("valid"))


class InvalidMode(ValueError):
    """Raised for a launch whose execution mode cannot be resolved."""


def mode_of(spark: SparkSession, folder: str, launch_id: int) -> str:
    """The mode one launch starts in; refuses to start when it is invalid."""
    row = launch_mode(spark, folder).filter(F.col("launch_id") == launch_id).first()
    if row is None or not row["valid"]:
        raise InvalidMode(f"launch {launch_id} has no valid {MODE_KEY}")
    return row["mode"]


# The jobs' results stated as SQL (DuckDB, tables registered as views under
# their names), used to test them.
_LAST_ARGS_SQL = """
p AS (SELECT DISTINCT * FROM launch_params),
args AS (
  SELECT launch_id, param, value FROM (
    SELECT *, row_number() OVER (PARTITION BY launch_id, param ORDER BY pos DESC) AS rn
    FROM p WHERE origin = 'arg') WHERE rn = 1),
reads AS (SELECT DISTINCT launch_id FROM p
          WHERE origin = 'arg' AND param = 'config' AND value IS NOT NULL),
files AS (SELECT launch_id, param, max(value) AS value FROM p WHERE origin = 'file'
          GROUP BY launch_id, param)"""

PUBLISHED_JOB_PARAMS_SQL = f"""
WITH {_LAST_ARGS_SQL}
SELECT launch_id, param, value FROM args
WHERE param NOT LIKE '%password%' AND param NOT LIKE '%passwd%'
"""

EFFECTIVE_PARAMS_SQL = f"""
WITH {_LAST_ARGS_SQL},
effective AS (
  SELECT launch_id, param, value, 'arg' AS origin FROM args
  UNION ALL
  SELECT f.launch_id, f.param, f.value, 'file' FROM files f
  WHERE f.launch_id IN (SELECT launch_id FROM reads)
    AND NOT EXISTS (SELECT 1 FROM args a WHERE a.launch_id = f.launch_id AND a.param = f.param))
SELECT * FROM effective
"""

PARAM_CONFLICTS_SQL = f"""
WITH {_LAST_ARGS_SQL}
SELECT a.launch_id, a.param, f.value AS file_value, a.value AS arg_value,
       a.launch_id IN (SELECT launch_id FROM reads) AS applies
FROM args a JOIN files f ON f.launch_id = a.launch_id AND f.param = a.param
WHERE f.value IS DISTINCT FROM a.value
"""

LAUNCH_MODE_SQL = f"""
WITH {_LAST_ARGS_SQL},
effective AS (
  SELECT launch_id, param, value FROM args
  UNION ALL
  SELECT f.launch_id, f.param, f.value FROM files f
  WHERE f.launch_id IN (SELECT launch_id FROM reads)
    AND NOT EXISTS (SELECT 1 FROM args a WHERE a.launch_id = f.launch_id AND a.param = f.param)),
env AS (SELECT launch_id, value, true AS given FROM effective WHERE param = 'env.type'),
modes AS (
  SELECT l.launch_id,
         CASE WHEN e.given IS NULL THEN 'STREAM'
              WHEN upper(e.value) IN ('STREAM', 'TABLE') THEN upper(e.value) END AS mode
  FROM (SELECT DISTINCT launch_id FROM launch_params) l LEFT JOIN env e ON e.launch_id = l.launch_id)
SELECT launch_id, mode, mode IS NOT NULL AS valid FROM modes
"""
