"""File-to-file jobs: read input paths, answer a question, write the result.

Each job takes its input paths (any Hadoop-compatible URI) and an output base
folder as arguments, writes under a per-run folder named with the Spark
application id (``<base>/<name>_<application id>``), and returns the folder
it wrote. Small grouped results are written sorted into one part file; row-
level tables are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.plans import geo as geo_plans
from farelane.plans import operations
from farelane.plans import lines as line_plans
from farelane.plans import sql as sql_plans
from farelane.plans import zoned as zoned_plans
from farelane.sources.readers import (
    read_csv_declared,
    read_geo_trips,
    read_trip_lines,
    read_trips,
    read_zones,
)
from farelane.sources.schemas import ZONED_TRIPS_SCHEMA
from farelane.sources.sinks import (
    per_run_folder,
    write_csv,
    write_parquet,
    write_single_csv,
    write_text_lines,
)


def _write(df: DataFrame, path: str, fmt: str, mode: str, single_file: bool = False) -> str:
    if fmt == "csv":
        return write_single_csv(df, path, mode) if single_file else write_csv(df, path, mode)
    if fmt == "parquet":
        return write_parquet(df.coalesce(1) if single_file else df, path, mode)
    raise ValueError(f"unknown output format {fmt!r}")


def hourly_pickup_centroid_job(
    spark: SparkSession, geo_csv: str, out_base: str, keep_unknown_hour: bool = False
) -> str:
    """Hourly pickup centroid from an all-text header CSV; fails if the run folder exists."""
    geo = read_geo_trips(spark, geo_csv, "csv")
    result = geo_plans.hourly_pickup_centroid(geo, keep_unknown_hour=keep_unknown_hour)
    name = "hourly_pickup_centroid_keep_unknown" if keep_unknown_hour else "hourly_pickup_centroid"
    return write_single_csv(result, per_run_folder(spark, out_base, name), mode="errorifexists")


def longest_trip_per_vendor_job(spark: SparkSession, geo_csv: str, out_base: str) -> str:
    """Each vendor's longest trip from an all-text header CSV, as header CSV."""
    result = geo_plans.longest_trip_per_vendor(read_geo_trips(spark, geo_csv, "csv"))
    return write_single_csv(result, per_run_folder(spark, out_base, "longest_trip_per_vendor"), mode="errorifexists")


def longest_trip_rounded_job(spark: SparkSession, geo_path: str, out_base: str, fmt: str = "csv") -> str:
    """Rounded longest trip per vendor through SQL over a view; replaces the run folder."""
    result = sql_plans.longest_trip_rounded_sql(spark, read_geo_trips(spark, geo_path, fmt))
    return write_single_csv(result, per_run_folder(spark, out_base, "longest_trip_rounded"), mode="overwrite")


def same_borough_trips_job(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    out_base: str,
    in_fmt: str = "parquet",
    out_fmt: str = "csv",
) -> str:
    """Same-borough trips from CSV (inferred types) or Parquet, written as CSV or Parquet."""
    trips = read_trips(spark, trips_path, in_fmt)
    zones = read_zones(spark, zones_path, in_fmt)
    result = zoned_plans.same_borough_trips(trips, zones)
    return _write(result, per_run_folder(spark, out_base, "same_borough_trips"), out_fmt, "errorifexists", True)


def night_trips_per_vendor_job(
    spark: SparkSession, trips_path: str, out_base: str, in_fmt: str = "parquet", out_fmt: str = "csv"
) -> str:
    """Night trips per vendor through SQL over a registered view, written as CSV or Parquet."""
    result = sql_plans.night_trips_per_vendor_sql(spark, read_trips(spark, trips_path, in_fmt))
    return _write(result, per_run_folder(spark, out_base, "night_trips_per_vendor"), out_fmt, "errorifexists", True)


def zone_pair_flows_job(
    spark: SparkSession, trips_path: str, zones_csv: str, out_base: str, trips_fmt: str = "parquet"
) -> str:
    """All directed zone-label pairs from Parquet or CSV trips and CSV zones, as header CSV."""
    trips = read_trips(spark, trips_path, trips_fmt)
    zones = read_zones(spark, zones_csv, "csv")
    result = zoned_plans.zone_pair_flows(trips, zones)
    return write_csv(result, per_run_folder(spark, out_base, "zone_pair_flows"), mode="errorifexists")


def zone_pair_flows_top5_job(
    spark: SparkSession, trips_path: str, zones_path: str, out_base: str, fmt: str = "parquet", k: int = 5
) -> str:
    """The ``k`` busiest directed zone-label pairs, written as one header CSV file."""
    result = zoned_plans.zone_pair_flows_top(read_trips(spark, trips_path, fmt), read_zones(spark, zones_path, fmt), k)
    return write_single_csv(result, per_run_folder(spark, out_base, f"zone_pair_flows_top{k}"), mode="errorifexists")


def revenue_by_borough_job(spark: SparkSession, trips_csv: str, zones_csv: str, out_base: str) -> str:
    """Revenue per pickup borough from inferred CSVs, as one sorted CSV file; replaces the folder."""
    trips = read_trips(spark, trips_csv, "csv")
    zones = read_zones(spark, zones_csv, "csv")
    result = zoned_plans.revenue_by_borough(trips, zones)
    return write_single_csv(result, per_run_folder(spark, out_base, "revenue_by_borough"), mode="overwrite")


def hourly_pickup_centroid_text_job(spark: SparkSession, lines_path: str, out_base: str) -> tuple[str, DataFrame]:
    """Hourly pickup centroid from raw text lines, as one text file of ``hour,lon,lat`` lines.

    Returns the file's folder and the unrounded result, which is kept so that
    the lines are read once for both.
    """
    result = line_plans.hourly_pickup_centroid_text(read_trip_lines(spark, lines_path, "text")).persist()
    return write_text_lines(result, per_run_folder(spark, out_base, "hourly_pickup_centroid_text")), result


def longest_trip_head_sample_job(spark: SparkSession, lines_path: str, out_base: str, fmt: str = "text") -> tuple[str, DataFrame]:
    """Longest trip per vendor over the file's first 500 lines, one text line per vendor.

    Returns the written folder and the unrounded result.
    """
    result = line_plans.longest_trip_head_sample(read_trip_lines(spark, lines_path, fmt)).persist()
    lines = result.select(line_plans.format_trip_line(result).alias("line"))
    return write_text_lines(lines, per_run_folder(spark, out_base, "longest_trip_head_sample")), result


def conform_geo_trips_job(spark: SparkSession, geo_csv: str, out_path: str, mode: str = "overwrite") -> str:
    """Typed coordinate trips from an all-text header CSV, written as Parquet."""
    return write_parquet(geo_plans.conform_geo_trips(read_geo_trips(spark, geo_csv, "csv")), out_path, mode)


def quarantine_geo_rows_job(
    spark: SparkSession, geo_path: str, clean_path: str, quarantine_path: str, fmt: str = "csv"
) -> tuple[str, str]:
    """Write passing rows to ``clean_path`` and failing rows with a reason to ``quarantine_path``.

    The reason is a deterministic expression of the row, so the two filtered
    writes partition the input: each row lands in exactly one output. Each
    write scans the input once; nothing is cached.
    """
    tagged = geo_plans.tag_geo_quarantine(read_geo_trips(spark, geo_path, fmt))
    write_parquet(tagged.where(F.col("reason").isNull()).drop("reason"), clean_path, "overwrite")
    write_parquet(tagged.where(F.col("reason").isNotNull()), quarantine_path, "overwrite")
    return clean_path, quarantine_path


def convert_trip_csv_to_parquet(spark: SparkSession, csv_path: str, out_path: str) -> str:
    """Header CSV with the declared trip schema (no inference) to typed Parquet; replaces the output."""
    return write_parquet(read_csv_declared(spark, csv_path, ZONED_TRIPS_SCHEMA), out_path, "overwrite")


def partition_trips_by_month(trips: DataFrame, out_path: str) -> str:
    """Write trips as Parquet with one folder per ``pickup_month`` (yyyy-MM).

    Dynamic partition overwrite replaces only the months present in
    ``trips``; other months already in the table stay. Rows are not
    shuffled by month first: a month holding most rows would then be written
    by one task. Each task writes its own file per month instead.
    """
    t = trips.withColumn("pickup_month", F.date_format("tpep_pickup_datetime", "yyyy-MM"))
    (
        t.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_month")
        .parquet(out_path)
    )
    return out_path


def latest_trip_versions_job(spark: SparkSession, trips_path: str, out_path: str) -> str:
    """The latest version of each trip, written to ``out_path``; a rerun replaces it."""
    from farelane.operators.versions import latest_versions

    return write_parquet(latest_versions(read_trips(spark, trips_path, "parquet")), out_path, "overwrite")


def publish_clean_trips_job(spark: SparkSession, trips: DataFrame, zones: DataFrame, published: str, rejected: str) -> str:
    """Write publishable trips to ``published`` and the others with their reason to ``rejected``; a rerun replaces both.

    All trips are judged once and written by outcome first, so both tables
    come from the same judgement. Raises ``RuntimeError`` if a trip is missing.
    """
    judged = operations.judged_trips(trips, zones).checkpoint()
    write_parquet(judged.where(F.col("reason").isNull()).drop("reason"), published, "overwrite")
    write_parquet(judged.where(F.col("reason").isNotNull()), rejected, "overwrite")
    written = spark.read.parquet(published).count() + spark.read.parquet(rejected).count()
    expected = trips.select("trip_id").distinct().count()
    if written != expected:
        raise RuntimeError(f"{written} trips written, {expected} delivered")
    return published
