"""Readers for trip tables in header CSV, Parquet and raw text.

Paths are any Hadoop-compatible URI. Readers return lazy DataFrames; apart from
schema inference, which Spark runs eagerly when asked for, nothing is read
until an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.sources.schemas import (
    GEO_TRIP_COLUMNS,
    TRIP_LINES_SCHEMA,
    ZONED_TRIPS_SCHEMA,
    ZONES_SCHEMA,
    conform,
)

# Text form of timestamps in trip CSV files.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(*paths)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV with every column as text (no inference pass)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV and let Spark infer column types (costs an extra pass)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("preferDate", False)
        .csv(path)
    )


def read_csv_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read header CSV with a declared schema and no inference.

    CSV binds a declared schema by position, so the header is checked against
    the schema's names first; a value that does not fit its type becomes NULL
    (PERMISSIVE mode) rather than failing the job.
    """
    header = spark.read.option("header", True).csv(path).columns
    names = [f.name for f in schema.fields]
    if header != names:
        raise ValueError(f"CSV header {header} does not match declared columns {names}")
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("enforceSchema", False)
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text lines as ``(line_no, value)``, numbered 1.. in file order.

    Files are ordered by path and lines by their position in the file. The
    numbering is computed without moving lines through one task: each input
    split counts its lines (a small aggregate, one row per split), a running
    sum over the ordered splits gives each split's first number, and every
    line adds its index inside the split. The split table has one row per
    split of the input, so it is broadcast behind a size check.
    """
    from pyspark.sql import Window

    from farelane.operators.lookup import checked_broadcast

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    splits = raw.groupBy("_file", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(checked_broadcast(offsets, max_rows=2_000_000), ["_file", "_block"])
    return numbered.select(
        (F.col("_offset") + (F.col("_row") - F.col("_first")) + 1).alias("line_no"), "value"
    )


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_trips(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Zone-id trips as Parquet, inferred CSV or declared CSV, conformed to the schema."""
    if fmt == "parquet":
        df = read_parquet(spark, path)
    elif fmt == "csv":
        df = read_csv_inferred(spark, path)
    elif fmt == "csv_declared":
        return read_csv_declared(spark, path, ZONED_TRIPS_SCHEMA)
    else:
        raise ValueError(f"unknown trip format {fmt!r}")
    return conform(df, ZONED_TRIPS_SCHEMA)


def read_zones(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Zone lookup as Parquet or inferred CSV, conformed to its schema."""
    if fmt == "parquet":
        df = read_parquet(spark, path)
    elif fmt == "csv":
        df = read_csv_inferred(spark, path)
    else:
        raise ValueError(f"unknown zones format {fmt!r}")
    if "service_zone" not in df.columns:
        df = df.withColumn("service_zone", F.lit(None).cast("string"))
    return conform(df, ZONES_SCHEMA)


def read_geo_trips(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Coordinate trips as all-text columns, from header CSV or a text Parquet copy."""
    if fmt == "csv":
        df = read_csv_text(spark, path)
    elif fmt == "parquet":
        df = read_parquet(spark, path)
    else:
        raise ValueError(f"unknown geo trip format {fmt!r}")
    missing = [c for c in GEO_TRIP_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"coordinate trips lack columns {missing}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in GEO_TRIP_COLUMNS])


def read_trip_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Raw coordinate-file lines as (line_no, value), from text files or Parquet."""
    if fmt == "text":
        return read_lines(spark, path)
    if fmt == "parquet":
        return conform(read_parquet(spark, path), TRIP_LINES_SCHEMA)
    raise ValueError(f"unknown line format {fmt!r}")
