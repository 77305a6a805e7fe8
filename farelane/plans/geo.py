"""Questions over the coordinate trips (``geo_trips``: every column text).

Every function takes the all-text trips DataFrame and returns a lazy
DataFrame. Parsing is strict and never fails a task (see
``farelane.functions.parsing``); geometry and durations are JVM expressions,
so each question is one scan, one pipelined stage of generated code, and (for
grouped questions) one small shuffle of partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.geo import grid_cell, haversine_km, in_coord_range
from farelane.functions.parsing import (
    parse_exact_decimal,
    parse_int,
    parse_number,
    parse_timestamp,
)
from farelane.functions.timeparts import duration_minutes, hour_of_day
from farelane.operators.quarantine import first_failure
from farelane.operators.ranking import best_row_per_group, top_n_per_group

# Default speed, in km/h, above which a straight-line trip is implausible.
SPEED_LIMIT_KMH = 120.0

# Distances of this many kilometres or more share the last histogram band.
HISTOGRAM_LAST_BAND = 50

# The time and coordinate columns checked by the field-quality report, in order.
QUALITY_TIME_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
QUALITY_COORD_COLUMNS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

# Quarantine checks of coordinate trips, in the order they are applied.
GEO_QUARANTINE_REASONS = ["bad_pickup_time", "bad_dropoff_time", "bad_pickup_coord", "bad_dropoff_coord"]


def conform_geo_trips(geo: DataFrame) -> DataFrame:
    """Typed coordinate trips, one row per input row; unparseable values are NULL."""
    flag = F.trim(F.col("store_and_fwd_flag"))
    return geo.select(
        parse_int("VendorID").alias("vendor_id"),
        parse_timestamp("tpep_pickup_datetime").alias("pickup_time"),
        parse_timestamp("tpep_dropoff_datetime").alias("dropoff_time"),
        parse_int("passenger_count").alias("passenger_count"),
        parse_number("trip_distance").alias("trip_distance"),
        parse_number("pickup_longitude").alias("pickup_longitude"),
        parse_number("pickup_latitude").alias("pickup_latitude"),
        parse_int("RateCodeID").alias("rate_code_id"),
        F.when(flag != "", flag).alias("store_and_fwd_flag"),
        parse_number("dropoff_longitude").alias("dropoff_longitude"),
        parse_number("dropoff_latitude").alias("dropoff_latitude"),
        parse_int("payment_type").alias("payment_type"),
        parse_number("fare_amount").alias("fare_amount"),
        parse_number("tip_amount").alias("tip_amount"),
        parse_number("total_amount").alias("total_amount"),
    )


def _parsed_core(geo: DataFrame) -> DataFrame:
    """Vendor, both times and the four coordinates, parsed."""
    return geo.select(
        parse_int("VendorID").alias("vendor_id"),
        parse_timestamp("tpep_pickup_datetime").alias("pickup_time"),
        parse_timestamp("tpep_dropoff_datetime").alias("dropoff_time"),
        parse_number("pickup_longitude").alias("pu_lon"),
        parse_number("pickup_latitude").alias("pu_lat"),
        parse_number("dropoff_longitude").alias("do_lon"),
        parse_number("dropoff_latitude").alias("do_lat"),
    )


def _nonzero(lon: str, lat: str) -> Column:
    return F.col(lon).isNotNull() & F.col(lat).isNotNull() & (F.col(lon) != 0.0) & (F.col(lat) != 0.0)


def trip_metrics(geo: DataFrame, require_forward: bool = False) -> DataFrame:
    """Per valid trip: vendor, times, great-circle km and metered minutes.

    Valid: both times parse and all four coordinates parse within
    [-180, 180] x [-90, 90] (zero passes). With ``require_forward`` the
    drop-off must also be after the pickup. Repeated rows are kept.
    """
    p = _parsed_core(geo)
    valid = (
        F.col("pickup_time").isNotNull()
        & F.col("dropoff_time").isNotNull()
        & in_coord_range("pu_lon", "pu_lat")
        & in_coord_range("do_lon", "do_lat")
    )
    if require_forward:
        valid = valid & (F.col("dropoff_time") > F.col("pickup_time"))
    return p.where(valid).select(
        "vendor_id",
        "pickup_time",
        "dropoff_time",
        haversine_km("pu_lon", "pu_lat", "do_lon", "do_lat").alias("distance_km"),
        duration_minutes("pickup_time", "dropoff_time").alias("duration_minutes"),
    )


def _longest_order() -> list[Column]:
    """Greatest distance first, then earliest pickup, then earliest drop-off."""
    return [-F.col("distance_km"), F.col("pickup_time"), F.col("dropoff_time")]


TRIP_COLUMNS = ["distance_km", "duration_minutes", "pickup_time", "dropoff_time"]


def longest_trip_per_vendor(geo: DataFrame) -> DataFrame:
    """Each vendor's one trip of greatest distance, unrounded; NULL vendor is a group."""
    return best_row_per_group(trip_metrics(geo), ["vendor_id"], _longest_order(), TRIP_COLUMNS)


def longest_trip_rounded(geo: DataFrame, places: int = 2) -> DataFrame:
    """``longest_trip_per_vendor`` with km and minutes rounded half-up after choosing."""
    return longest_trip_per_vendor(geo).select(
        "vendor_id",
        F.round("distance_km", places).alias("distance_km"),
        F.round("duration_minutes", places).alias("duration_minutes"),
        "pickup_time",
        "dropoff_time",
    )


def longest_trips_top_n_per_vendor(geo: DataFrame, n: int = 3) -> DataFrame:
    """The n longest trips of each vendor, numbered 1..n by distance, pickup, drop-off."""
    ranked = top_n_per_group(trip_metrics(geo), ["vendor_id"], _longest_order(), n)
    return ranked.select("vendor_id", "rank", *TRIP_COLUMNS)


def longest_trip_per_vendor_day(geo: DataFrame) -> DataFrame:
    """Each vendor's longest trip on each calendar date of pickup."""
    m = trip_metrics(geo).withColumn("pickup_date", F.to_date("pickup_time"))
    best = best_row_per_group(m, ["vendor_id", "pickup_date"], _longest_order(), TRIP_COLUMNS)
    return best.select("vendor_id", "pickup_date", *TRIP_COLUMNS)


def hourly_pickup_centroid(geo: DataFrame, keep_unknown_hour: bool = False) -> DataFrame:
    """Mean pickup longitude and latitude per pickup hour of day, hour ascending.

    Rows need both pickup coordinates parsed and non-zero (no range check).
    A pickup time that does not parse drops the row, or with
    ``keep_unknown_hour`` forms one NULL-hour group, sorted first.
    """
    p = _parsed_core(geo).where(_nonzero("pu_lon", "pu_lat"))
    if not keep_unknown_hour:
        p = p.where(F.col("pickup_time").isNotNull())
    out = p.groupBy(hour_of_day("pickup_time").alias("hour")).agg(
        F.avg("pu_lon").alias("avg_lon"), F.avg("pu_lat").alias("avg_lat")
    )
    return out.orderBy(F.col("hour").asc_nulls_first())


def hourly_pickup_centroid_udf(geo: DataFrame) -> DataFrame:
    """``hourly_pickup_centroid`` written with the Python row checks (pandas UDFs).

    Same result; slower, because rows cross to Python workers and the filter
    cannot reach the scan. Kept for parity with UDF-based code.
    """
    from farelane.functions.udfs import extract_hour, is_valid_coord

    kept = geo.where(is_valid_coord("pickup_longitude", "pickup_latitude"))
    hours = kept.select(
        extract_hour("tpep_pickup_datetime").alias("hour"),
        parse_number("pickup_longitude").alias("lon"),
        parse_number("pickup_latitude").alias("lat"),
    ).where(F.col("hour").isNotNull())
    out = hours.groupBy("hour").agg(F.avg("lon").alias("avg_lon"), F.avg("lat").alias("avg_lat"))
    return out.orderBy("hour")


def pickup_centroid_by_vendor_hour(geo: DataFrame) -> DataFrame:
    """Trips and mean pickup position per vendor and pickup hour of day."""
    p = _parsed_core(geo).where(_nonzero("pu_lon", "pu_lat") & F.col("pickup_time").isNotNull())
    return p.groupBy("vendor_id", hour_of_day("pickup_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("pu_lon").alias("avg_lon"), F.avg("pu_lat").alias("avg_lat")
    )


def dropoff_centroid_by_hour(geo: DataFrame) -> DataFrame:
    """Trips and mean drop-off position per drop-off hour of day, hour ascending."""
    p = _parsed_core(geo).where(_nonzero("do_lon", "do_lat") & F.col("dropoff_time").isNotNull())
    out = p.groupBy(hour_of_day("dropoff_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("do_lon").alias("avg_lon"), F.avg("do_lat").alias("avg_lat")
    )
    return out.orderBy("hour")


def avg_speed_by_hour(geo: DataFrame) -> DataFrame:
    """Total km over total metered hours per pickup hour, forward trips only."""
    m = trip_metrics(geo, require_forward=True)
    out = m.groupBy(hour_of_day("pickup_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance_km").alias("total_km"),
        F.sum(F.col("duration_minutes") / 60.0).alias("total_hours"),
    )
    return out.withColumn("speed_kmh", F.col("total_km") / F.col("total_hours")).orderBy("hour")


def implausible_speed_trips(geo: DataFrame, limit_kmh: float = SPEED_LIMIT_KMH) -> DataFrame:
    """Forward valid trips whose straight-line speed exceeds ``limit_kmh``."""
    m = trip_metrics(geo, require_forward=True)
    m = m.withColumn("speed_kmh", F.col("distance_km") / (F.col("duration_minutes") / 60.0))
    return m.where(F.col("speed_kmh") > limit_kmh).select(
        "vendor_id", "pickup_time", "dropoff_time", "distance_km", "duration_minutes", "speed_kmh"
    )


def distance_histogram(geo: DataFrame, last_band: int = HISTOGRAM_LAST_BAND) -> DataFrame:
    """Valid trips per whole-kilometre band, ``last_band`` and beyond in one band.

    The share's denominator is the sum over the aggregated bands (at most
    ``last_band + 1`` rows), so the trips are scanned once.
    """
    m = trip_metrics(geo)
    banded = m.select(F.least(F.floor("distance_km"), F.lit(last_band)).cast("int").alias("band"))
    out = banded.groupBy("band").agg(F.count(F.lit(1)).alias("trips"))
    return out.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy())).orderBy("band")


def pickup_grid_density(geo: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Pickups per grid cell of 1/cells_per_degree degrees, floored on the exact text value."""
    lon = parse_exact_decimal("pickup_longitude")
    lat = parse_exact_decimal("pickup_latitude")
    p = geo.select(lon.alias("lon"), lat.alias("lat"))
    keep = (
        F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
        & (F.col("lon") != 0)
        & (F.col("lat") != 0)
        & F.col("lon").between(-180, 180)
        & F.col("lat").between(-90, 90)
    )
    cells = p.where(keep).select(
        grid_cell("lon", cells_per_degree).alias("cell_x"), grid_cell("lat", cells_per_degree).alias("cell_y")
    )
    return cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("trips"))


def approx_distinct_pickup_cells_by_hour(
    geo: DataFrame, cells_per_degree: int = 1000, relative_sd: float = 0.01
) -> DataFrame:
    """Exact trips and HyperLogLog++ distinct pickup cells per pickup hour of day.

    The sketch is a fixed-size partial aggregate, so the distinct count needs
    no shuffle of the cells themselves.
    """
    lon = parse_exact_decimal("pickup_longitude")
    lat = parse_exact_decimal("pickup_latitude")
    p = geo.select(parse_timestamp("tpep_pickup_datetime").alias("t"), lon.alias("lon"), lat.alias("lat"))
    keep = (
        F.col("t").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
        & (F.col("lon") != 0)
        & (F.col("lat") != 0)
        & F.col("lon").between(-180, 180)
        & F.col("lat").between(-90, 90)
    )
    cell = F.struct(grid_cell("lon", cells_per_degree), grid_cell("lat", cells_per_degree))
    out = p.where(keep).groupBy(hour_of_day("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(cell, relative_sd).alias("distinct_cells")
    )
    return out.orderBy("hour")


def zero_fix_rate_by_vendor(geo: DataFrame) -> DataFrame:
    """Per vendor: rows, rows whose pickup longitude or latitude parses to 0, share."""
    p = geo.select(
        parse_int("VendorID").alias("vendor_id"),
        parse_number("pickup_longitude").alias("lon"),
        parse_number("pickup_latitude").alias("lat"),
    )
    zero = F.coalesce(F.col("lon") == 0.0, F.lit(False)) | F.coalesce(F.col("lat") == 0.0, F.lit(False))
    out = p.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(zero).alias("zero_fix"))
    return out.withColumn("share", F.col("zero_fix") / F.col("rows"))


def geo_field_quality(geo: DataFrame) -> DataFrame:
    """Missing, unparseable, zero and out-of-range counts per time and coordinate column.

    One global aggregate computes every counter in a single pass (partial
    counts per task, one row shuffled per task); the one-row result is then
    unpivoted to a row per column.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    for name in QUALITY_TIME_COLUMNS + QUALITY_COORD_COLUMNS:
        t = F.trim(F.col(name))
        missing = F.col(name).isNull() | (t == "")
        parsed = parse_timestamp(name) if name in QUALITY_TIME_COLUMNS else parse_number(name)
        aggs.append(F.count_if(missing).alias(f"{name}__missing"))
        aggs.append(F.count_if(~missing & parsed.isNull()).alias(f"{name}__unparseable"))
        if name in QUALITY_COORD_COLUMNS:
            limit = 180.0 if name.endswith("longitude") else 90.0
            aggs.append(F.count_if(parsed == 0.0).alias(f"{name}__zero"))
            aggs.append(F.count_if((parsed < -limit) | (parsed > limit)).alias(f"{name}__out_of_range"))
    wide = geo.agg(*aggs)
    rows = []
    for name in QUALITY_TIME_COLUMNS + QUALITY_COORD_COLUMNS:
        is_coord = name in QUALITY_COORD_COLUMNS
        rows.append(
            F.struct(
                F.lit(name).alias("column"),
                F.col("total").alias("total"),
                F.col(f"{name}__missing").alias("missing"),
                F.col(f"{name}__unparseable").alias("unparseable"),
                (F.col(f"{name}__zero") if is_coord else F.lit(None).cast("bigint")).alias("zero"),
                (F.col(f"{name}__out_of_range") if is_coord else F.lit(None).cast("bigint")).alias("out_of_range"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def tag_geo_quarantine(geo: DataFrame) -> DataFrame:
    """The 15 text columns plus ``reason``: the first failing check, NULL when clean."""
    pu_lon, pu_lat = parse_number("pickup_longitude"), parse_number("pickup_latitude")
    do_lon, do_lat = parse_number("dropoff_longitude"), parse_number("dropoff_latitude")
    checks = [
        ("bad_pickup_time", parse_timestamp("tpep_pickup_datetime").isNull()),
        ("bad_dropoff_time", parse_timestamp("tpep_dropoff_datetime").isNull()),
        ("bad_pickup_coord", ~in_coord_range(pu_lon, pu_lat)),
        ("bad_dropoff_coord", ~in_coord_range(do_lon, do_lat)),
    ]
    return geo.withColumn("reason", first_failure(checks))


def quarantine_geo_rows(geo: DataFrame) -> DataFrame:
    """Rows failing a check, with their original text and the first failing check."""
    return tag_geo_quarantine(geo).where(F.col("reason").isNotNull())


def valid_pickups(geo: DataFrame) -> DataFrame:
    """Pickup positions that parse, are non-zero and lie in range, as ``lon, lat`` doubles."""
    p = _parsed_core(geo).where(_nonzero("pu_lon", "pu_lat") & in_coord_range("pu_lon", "pu_lat"))
    return p.select(F.col("pu_lon").alias("lon"), F.col("pu_lat").alias("lat"))


def limit_rows(trips: DataFrame, k: int = 5) -> DataFrame:
    """Any ``k`` rows of ``trips`` as they are, or all if there are fewer.

    The rows are taken from the first partition that has them, and further
    ones are opened only while rows are missing; a plain ``limit`` would start
    a task for every partition once its result is written or counted. They
    pass through the driver, so ``k`` is meant for previews.
    """
    return trips.sparkSession.createDataFrame(trips.take(k), trips.schema)
