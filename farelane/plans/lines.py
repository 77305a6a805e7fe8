"""Questions over raw lines of a coordinate trip file (``line_no``, ``value``).

Lines are split on every comma with quoting ignored, as the file's own
producers did, so a quoted comma shifts the fields after it; validation then
rejects most such lines. The header is the line with the lowest ``line_no``,
and every line equal to it is dropped: concatenated files repeat it.

Finding the header is a pair of scalar subqueries (the lowest ``line_no``,
then the text of that line), so no line passes through the driver and the
drop is a plain filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.geo import haversine_km, in_coord_range
from farelane.functions.parsing import field, parse_int, parse_number, parse_timestamp_strict, split_fields
from farelane.functions.timeparts import duration_minutes, hour_of_day
from farelane.operators.ranking import best_row_per_group

# Fewest comma-separated fields a trip line must have (through drop-off latitude).
MIN_FIELDS = 11

# Positions of the fields the questions use.
VENDOR, PICKUP_TIME, DROPOFF_TIME = 0, 1, 2
PICKUP_LON, PICKUP_LAT, DROPOFF_LON, DROPOFF_LAT = 5, 6, 9, 10

# Lines taken from the head of the file by the head-sample question.
HEAD_LINES = 500


def header_line(lines: DataFrame) -> Column:
    """The text of the lowest-numbered line, as a scalar subquery Column.

    The lowest number is found from the ``line_no`` column alone; the text is
    then read through a filter on that number, which Parquet row-group
    statistics turn into a read of the head of the file only.
    """
    first = lines.select(F.min("line_no")).scalar()
    return lines.where(F.col("line_no") == first).select(F.first("value")).scalar()


def drop_header_lines(lines: DataFrame, header: Column | str | None = None) -> DataFrame:
    """Lines other than the header; every repeat of the header is dropped too."""
    h = header_line(lines) if header is None else (F.lit(header) if isinstance(header, str) else header)
    return lines.where(F.col("value") != h)


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", split_fields("value"))


def parse_trip_lines(lines: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Typed fields of every non-header line with at least ``min_fields`` fields."""
    f = _fields(drop_header_lines(lines)).where(F.size("_f") >= min_fields)
    return f.select(
        "line_no",
        F.size("_f").cast("int").alias("field_count"),
        parse_int(field("_f", VENDOR)).alias("vendor_id"),
        parse_timestamp_strict(field("_f", PICKUP_TIME)).alias("pickup_time"),
        parse_timestamp_strict(field("_f", DROPOFF_TIME)).alias("dropoff_time"),
        parse_number(field("_f", PICKUP_LON)).alias("pickup_longitude"),
        parse_number(field("_f", PICKUP_LAT)).alias("pickup_latitude"),
        parse_number(field("_f", DROPOFF_LON)).alias("dropoff_longitude"),
        parse_number(field("_f", DROPOFF_LAT)).alias("dropoff_latitude"),
    )


def centroid_rows(lines: DataFrame) -> DataFrame:
    """(pickup_time, lon, lat) of lines whose field 1 is a strict time and fields 5, 6 non-zero numbers."""
    f = _fields(lines).select(
        parse_timestamp_strict(field("_f", PICKUP_TIME)).alias("pickup_time"),
        parse_number(field("_f", PICKUP_LON)).alias("lon"),
        parse_number(field("_f", PICKUP_LAT)).alias("lat"),
    )
    keep = (
        F.col("pickup_time").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
        & (F.col("lon") != 0.0)
        & (F.col("lat") != 0.0)
    )
    return f.where(keep)


def format_centroid_line(hour: Column | str, lon: Column | str, lat: Column | str, places: int = 6) -> Column:
    """``hour,lon,lat`` with both means rounded half-up to ``places`` and printed with that many decimals."""
    pattern = f"%d,%.{places}f,%.{places}f"
    return F.format_string(pattern, F.col(hour) if isinstance(hour, str) else hour,
                           F.round(lon, places), F.round(lat, places))


def hourly_pickup_centroid_text(lines: DataFrame) -> DataFrame:
    """Hourly mean pickup position from raw lines, with its formatted text line, hour ascending."""
    rows = centroid_rows(drop_header_lines(lines))
    out = rows.groupBy(hour_of_day("pickup_time").alias("hour")).agg(
        F.avg("lon").alias("avg_lon"), F.avg("lat").alias("avg_lat")
    )
    return out.withColumn("line", format_centroid_line("hour", "avg_lon", "avg_lat")).orderBy("hour")


def head_lines(lines: DataFrame, n: int = HEAD_LINES) -> DataFrame:
    """The ``n`` lowest-numbered lines, taken before any validation (a top-n, not a sample).

    The cut-off number comes from a top-n over ``line_no`` alone (each task
    keeps n numbers); the lines are then selected by ``line_no <= cut-off``,
    a filter the Parquet scan pushes down, so the text of the rest of the
    file is never read. Line numbers are unique, so exactly n lines remain.
    """
    cutoff = lines.select("line_no").orderBy("line_no").limit(n).select(F.max("line_no")).scalar()
    return lines.where(F.col("line_no") <= cutoff)


def strict_trip_metrics(lines: DataFrame, min_fields: int = MIN_FIELDS, header: Column | None = None) -> DataFrame:
    """Per line that passes the strict checks: vendor, times, km and minutes."""
    f = _fields(drop_header_lines(lines, header)).where(F.size("_f") >= min_fields)
    p = f.select(
        parse_int(field("_f", VENDOR)).alias("vendor_id"),
        parse_timestamp_strict(field("_f", PICKUP_TIME)).alias("pickup_time"),
        parse_timestamp_strict(field("_f", DROPOFF_TIME)).alias("dropoff_time"),
        parse_number(field("_f", PICKUP_LON)).alias("pu_lon"),
        parse_number(field("_f", PICKUP_LAT)).alias("pu_lat"),
        parse_number(field("_f", DROPOFF_LON)).alias("do_lon"),
        parse_number(field("_f", DROPOFF_LAT)).alias("do_lat"),
    )
    valid = (
        F.col("pickup_time").isNotNull()
        & F.col("dropoff_time").isNotNull()
        & in_coord_range("pu_lon", "pu_lat")
        & in_coord_range("do_lon", "do_lat")
    )
    return p.where(valid).select(
        "vendor_id",
        "pickup_time",
        "dropoff_time",
        haversine_km("pu_lon", "pu_lat", "do_lon", "do_lat").alias("distance_km"),
        duration_minutes("pickup_time", "dropoff_time").alias("duration_minutes"),
    )


def longest_trip_head_sample(lines: DataFrame, n: int = HEAD_LINES) -> DataFrame:
    """Longest trip per vendor over the first ``n`` lines of the file, parsed strictly."""
    metrics = strict_trip_metrics(head_lines(lines, n), header=header_line(lines))
    order = [-F.col("distance_km"), F.col("pickup_time"), F.col("dropoff_time")]
    return best_row_per_group(
        metrics, ["vendor_id"], order, ["distance_km", "duration_minutes", "pickup_time", "dropoff_time"]
    )


def format_trip_line(df: DataFrame) -> Column:
    """``vendor,km,minutes,pickup,dropoff`` text for one longest-trip row (6 decimals)."""
    return F.format_string(
        "%s,%.6f,%.6f,%s,%s",
        F.coalesce(F.col("vendor_id").cast("string"), F.lit("")),
        F.round("distance_km", 6),
        F.round("duration_minutes", 6),
        F.date_format("pickup_time", "yyyy-MM-dd HH:mm:ss"),
        F.date_format("dropoff_time", "yyyy-MM-dd HH:mm:ss"),
    )
