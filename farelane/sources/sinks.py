"""Writers for result tables.

Jobs write under a per-run folder named with the Spark application id, so two
runs never mix files, and choose between failing when the folder exists and
replacing it. Small sorted results can be written as one part file; large
tables are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAVE_MODES = ("errorifexists", "overwrite", "append", "ignore")


def per_run_folder(spark: SparkSession, base: str, name: str) -> str:
    """``<base>/<name>_<application id>``: a fresh folder for each run."""
    return f"{base.rstrip('/')}/{name}_{spark.sparkContext.applicationId}"


def _check_mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, not {mode!r}")
    return mode


def exact_text_times(df: DataFrame) -> DataFrame:
    """``df`` with wall-clock times as text, ``yyyy-MM-dd HH:mm:ss`` and a fraction if there is one."""
    return df.select(*[F.col(c).cast("string").alias(c) if kind == "timestamp_ntz" else F.col(c) for c, kind in df.dtypes])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write header CSV in parallel; part files follow the DataFrame's order.

    Values come back as they were: outer spaces of text stay, and times keep
    their fractions of a second, which are left out where they are zero.
    """
    (
        exact_text_times(df)
        .write.mode(_check_mode(mode))
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_single_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a small, already sorted result as exactly one header CSV part file.

    ``coalesce(1)`` concatenates the sorted partitions in order without a
    shuffle. Only for results whose row count is bounded by their group keys
    (a few hundred rows), never for row-level tables.
    """
    return write_csv(df.coalesce(1), path, mode)


def write_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None
) -> str:
    """Write Parquet; with ``partition_by`` one folder per key value."""
    writer = df.write.mode(_check_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_text_lines(
    lines: DataFrame, path: str, column: str = "line", mode: str = "errorifexists", single_file: bool = True
) -> str:
    """Write one text line per row, no header; NULL lines are dropped first."""
    out = lines.where(F.col(column).isNotNull()).select(F.col(column).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(_check_mode(mode)).text(path)
    return path
