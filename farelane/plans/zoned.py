"""Questions over the zone-id trips (``zoned_trips``) and the zone lookup (``zones``).

Every function takes DataFrames and returns a lazy DataFrame. Zone lookups
broadcast the size-checked zone table (``farelane.operators.lookup``), so trip
rows are never shuffled for a join. Grouped questions aggregate partially in
each task before their one shuffle, which moves one row per group per task;
a pickup zone or vendor holding a large share of the rows therefore causes no
skew. Every trip row counts, repeated deliveries included, unless a question
says otherwise. Money is summed exactly in cents (``farelane.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.money import cents, exact_sum
from farelane.functions.timeparts import duration_minutes, hour_band, hour_of_day, hours_between
from farelane.operators.lookup import known_zone_ids, with_both_zones, with_zone

# The night band: pickup hour 23 or below 7 (23:00:00 to 06:59:59).
NIGHT_START, NIGHT_END = 23, 7

# The default rush-hour band: 16:00:00 to 19:59:59.
RUSH_START, RUSH_END = 16, 20

# Card payments in payment_type.
CARD_PAYMENT = 1

# Output name and trip column of each summed fare component, in output order.
REVENUE_COMPONENTS = [
    ("fare", "fare_amount"),
    ("tips", "tip_amount"),
    ("tolls", "tolls_amount"),
    ("extras", "extra"),
    ("mta_tax", "mta_tax"),
    ("congestion", "congestion_surcharge"),
    ("airport_fee", "airport_fee"),
    ("total_revenue", "total_amount"),
]

# The components that make up total_amount.
TOTAL_PARTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]

# First and last-plus-one pickup instant of the data's quarter.
SPAN_START, SPAN_END = "2024-01-01 00:00:00", "2024-04-01 00:00:00"

# Lateness, in hours after the trip's end, that makes a row late.
LATE_AFTER_HOURS = 24.0


def _count() -> Column:
    return F.count(F.lit(1))


def _by_measure_then_key(measure: str, *keys: str) -> list[Column]:
    return [F.col(measure).desc(), *[F.col(k).asc_nulls_last() for k in keys]]


def with_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with ``borough`` of their pickup zone; NULL/unmatched pickups drop."""
    return with_zone(trips, zones, "PULocationID", "pu", ["Borough"]).withColumnRenamed("pu_borough", "borough")


# ---- the six questions --------------------------------------------------------------


def same_borough_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose two ends lie in the same borough label, per borough; count descending."""
    t = with_both_zones(trips.select("PULocationID", "DOLocationID"), zones, ["Borough"])
    kept = t.where(F.col("pu_borough") == F.col("do_borough"))
    out = kept.groupBy(F.col("pu_borough").alias("borough")).agg(_count().alias("total_trips"))
    return out.orderBy(*_by_measure_then_key("total_trips", "borough"))


def night_trips_per_vendor(trips: DataFrame) -> DataFrame:
    """Pickups from 23:00:00 to 06:59:59 per vendor; NULL vendor is a group."""
    night = trips.where(hour_band("tpep_pickup_datetime", NIGHT_START, NIGHT_END))
    out = night.groupBy(F.col("VendorID").alias("vendor_id")).agg(_count().alias("night_trips"))
    return out.orderBy(*_by_measure_then_key("night_trips", "vendor_id"))


def zone_pair_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per directed pair of different zone labels; count descending, all pairs."""
    t = with_both_zones(trips.select("PULocationID", "DOLocationID"), zones, ["Zone"])
    kept = t.where(F.col("pu_zone") != F.col("do_zone"))
    out = kept.groupBy(F.col("pu_zone").alias("pickup_zone"), F.col("do_zone").alias("dropoff_zone")).agg(
        _count().alias("total_trips")
    )
    return out.orderBy(*_by_measure_then_key("total_trips", "pickup_zone", "dropoff_zone"))


def zone_pair_flows_top(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest directed zone-label pairs (a top-k: each task keeps k rows)."""
    return zone_pair_flows(trips, zones).limit(k)


def revenue_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Eight exact fare-component sums per pickup borough; total descending.

    ``total_revenue`` is the sum of ``total_amount``, not of the other seven.
    NULL borough labels form a group.
    """
    t = with_pickup_borough(trips.select("PULocationID", *[c for _, c in REVENUE_COMPONENTS]), zones)
    out = t.groupBy("borough").agg(*[exact_sum(c).alias(name) for name, c in REVENUE_COMPONENTS])
    out = out.orderBy(*_by_measure_then_key("total_revenue", "borough"))
    return out


# ---- borough and zone breakdowns ------------------------------------------------


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (pickup borough, drop-off borough), same-borough pairs and NULL labels included."""
    t = with_both_zones(trips.select("PULocationID", "DOLocationID"), zones, ["Borough"])
    return t.groupBy(
        F.col("pu_borough").alias("pickup_borough"), F.col("do_borough").alias("dropoff_borough")
    ).agg(_count().alias("trips"))


def hourly_trips_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact fare totals per pickup borough and pickup hour of day."""
    t = with_pickup_borough(trips.select("PULocationID", "tpep_pickup_datetime", "fare_amount"), zones)
    return t.groupBy("borough", hour_of_day("tpep_pickup_datetime").alias("hour")).agg(
        _count().alias("trips"), exact_sum("fare_amount").alias("fare")
    )


def band_trips_by_borough(trips: DataFrame, zones: DataFrame, start: int, end: int) -> DataFrame:
    """Per pickup borough: rows, and rows whose pickup hour lies in [start, end) (wrapping if start > end)."""
    t = with_pickup_borough(trips.select("PULocationID", "tpep_pickup_datetime"), zones)
    return t.groupBy("borough").agg(
        _count().alias("rows"), F.count_if(hour_band("tpep_pickup_datetime", start, end)).alias("in_band")
    )


def night_trips_per_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Night pickups per borough and their share of the borough's rows; count descending."""
    b = band_trips_by_borough(trips, zones, NIGHT_START, NIGHT_END).where(F.col("in_band") > 0)
    out = b.select("borough", F.col("in_band").alias("night_trips"), (F.col("in_band") / F.col("rows")).alias("share"))
    return out.orderBy(*_by_measure_then_key("night_trips", "borough"))


def rush_hour_trips_by_borough(
    trips: DataFrame, zones: DataFrame, start: int = RUSH_START, end: int = RUSH_END
) -> DataFrame:
    """Pickups per borough in the hour band [start, end), by default 16:00:00 to 19:59:59."""
    t = with_pickup_borough(trips.select("PULocationID", "tpep_pickup_datetime"), zones)
    band = t.where(hour_band("tpep_pickup_datetime", start, end))
    return band.groupBy("borough").agg(_count().alias("trips"))


def revenue_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, exact fare and total revenue per matched pickup zone id, with its labels."""
    z = with_zone(trips.select("PULocationID", "fare_amount", "total_amount"), zones, "PULocationID", "pu", ["Zone", "Borough"])
    out = z.groupBy(F.col("PULocationID").alias("location_id"), F.col("pu_zone").alias("zone"), F.col("pu_borough").alias("borough"))
    return out.agg(_count().alias("trips"), exact_sum("fare_amount").alias("fare"), exact_sum("total_amount").alias("total_revenue"))


def tip_rate_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Card-paid trips with a positive fare: tips over fares per pickup borough."""
    card = trips.where((F.col("payment_type") == CARD_PAYMENT) & (F.col("fare_amount") > 0))
    t = with_pickup_borough(card.select("PULocationID", "tip_amount", "fare_amount"), zones)
    out = t.groupBy("borough").agg(
        _count().alias("card_trips"), exact_sum("tip_amount").alias("tips"), exact_sum("fare_amount").alias("fares")
    )
    return out.withColumn("tip_rate", F.col("tips") / F.col("fares"))


def busiest_pickup_zone_per_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup hour, the matched pickup zone id with most trips; ties to the smaller id."""
    t = with_zone(trips.select("PULocationID", "tpep_pickup_datetime"), zones, "PULocationID", "pu", ["Zone"])
    counts = t.groupBy(hour_of_day("tpep_pickup_datetime").alias("hour"), "PULocationID", "pu_zone").agg(
        _count().alias("trips")
    )
    best = F.max_by(
        F.struct(F.col("PULocationID").alias("location_id"), F.col("pu_zone").alias("zone"), "trips"),
        F.struct(F.col("trips"), -F.col("PULocationID")),
    )
    return counts.groupBy("hour").agg(best.alias("_b")).select("hour", "_b.*").orderBy("hour")


def same_zone_share_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per matched pickup id: trips, trips ending in the same id, and their share."""
    ids = known_zone_ids(zones)
    t = trips.select("PULocationID", "DOLocationID").join(ids, F.col("PULocationID") == ids["_zone_id"], "left_semi")
    out = t.groupBy(F.col("PULocationID").alias("location_id")).agg(
        _count().alias("trips"), F.count_if(F.col("DOLocationID") == F.col("PULocationID")).alias("same_zone_trips")
    )
    return out.withColumn("share", F.col("same_zone_trips") / F.col("trips"))


def _share_within(counts: DataFrame, group: list[str], measure: str = "trips") -> Column:
    """``measure`` over its sum within ``group``; applied to an already aggregated (small) table."""
    return F.col(measure) / F.sum(measure).over(Window.partitionBy(*group))


def payment_mix_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and within-borough shares per (pickup borough, payment type)."""
    t = with_pickup_borough(trips.select("PULocationID", "payment_type"), zones)
    counts = t.groupBy("borough", "payment_type").agg(_count().alias("trips"))
    return counts.withColumn("share", _share_within(counts, ["borough"]))


def revenue_rollup_borough_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact revenue per (borough, pickup id), per borough, and overall.

    Trips are summed per zone id first, so ``ROLLUP`` expands a few hundred
    rows to its three levels and not every trip. The level
    comes from ``grouping_id``, which tells a NULL borough label apart from a
    rolled-up one.
    """
    per_zone = trips.groupBy("PULocationID").agg(_count().alias("n"), F.sum(cents("total_amount")).alias("revenue"))
    r = with_pickup_borough(per_zone, zones).rollup("borough", F.col("PULocationID").alias("location_id")).agg(
        F.grouping_id().alias("_g"), F.coalesce(F.sum("n"), F.lit(0)).alias("trips"), F.sum("revenue").cast("double").alias("total_revenue")
    )
    level = F.when(F.col("_g") == 0, "zone").when(F.col("_g") == 1, "borough").otherwise("all")
    return r.select(level.alias("level"), "borough", "location_id", "trips", "total_revenue")


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Ids (NULL included) used as pickup or drop-off that have no zone row, with counts at each end.

    Trips are first counted per (pickup id, drop-off id), a table bounded by
    the id domain squared, and only that table is unpivoted and anti-joined.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(_count().alias("n"))
    ends = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("PULocationID").alias("location_id"), F.col("n").alias("pickups"), F.lit(0).cast("bigint").alias("dropoffs")),
                F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).cast("bigint").alias("pickups"), F.col("n").alias("dropoffs")),
            )
        )
    )
    ids = known_zone_ids(zones)
    unmatched = ends.join(ids, ends["location_id"] == ids["_zone_id"], "left_anti")
    return unmatched.groupBy("location_id").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))


def zone_label_collisions(zones: DataFrame) -> DataFrame:
    """Zone labels naming several ids once case and surrounding white space are ignored."""
    norm = F.lower(F.regexp_replace(F.col("Zone"), r"^\s+|\s+$", ""))
    z = zones.where(F.col("Zone").isNotNull()).withColumn("norm_label", norm)
    out = z.groupBy("norm_label").agg(
        F.array_sort(F.collect_set("LocationID")).alias("location_ids"),
        F.array_sort(F.collect_set("Zone")).alias("labels"),
    )
    return out.where(F.size("location_ids") >= 2)


# ---- vendor and calendar breakdowns -----------------------------------------------


def daily_revenue_by_vendor(trips: DataFrame) -> DataFrame:
    """Trips, exact revenue and tips per (pickup date, vendor)."""
    return trips.groupBy(
        F.to_date("tpep_pickup_datetime").alias("pickup_date"), F.col("VendorID").alias("vendor_id")
    ).agg(_count().alias("trips"), exact_sum("total_amount").alias("total_revenue"), exact_sum("tip_amount").alias("tips"))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips, passengers, miles and exact revenue per pickup date, date ascending."""
    out = trips.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        _count().alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_distance").alias("miles"),
        exact_sum("total_amount").alias("total_revenue"),
    )
    return out.orderBy("pickup_date")


def vendor_share_by_month(trips: DataFrame) -> DataFrame:
    """Trips per (pickup month yyyy-MM, vendor) and each vendor's share of the month."""
    counts = trips.groupBy(
        F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("month"), F.col("VendorID").alias("vendor_id")
    ).agg(_count().alias("trips"))
    return counts.withColumn("share", _share_within(counts, ["month"]))


def refund_trips_by_vendor(trips: DataFrame) -> DataFrame:
    """Per vendor with refunds (negative totals): their count, exact sum, and share of rows."""
    neg = F.col("total_amount") < 0
    out = trips.groupBy(F.col("VendorID").alias("vendor_id")).agg(
        F.count_if(neg).alias("refunds"),
        F.sum(F.when(neg, cents("total_amount"))).cast("double").alias("refunded"),
        _count().alias("_rows"),
    )
    return out.where(F.col("refunds") > 0).select(
        "vendor_id", "refunds", "refunded", (F.col("refunds") / F.col("_rows")).alias("share")
    )


def trip_duration_stats_by_vendor(trips: DataFrame) -> DataFrame:
    """Trips, negative durations and min/max/mean metered minutes per vendor."""
    d = trips.select(
        F.col("VendorID").alias("vendor_id"),
        duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("m"),
    )
    return d.groupBy("vendor_id").agg(
        _count().alias("trips"),
        F.count_if(F.col("m") < 0).alias("negative"),
        F.min("m").alias("min_minutes"),
        F.max("m").alias("max_minutes"),
        F.avg("m").alias("avg_minutes"),
    )


def airport_pickups_by_hour(trips: DataFrame) -> DataFrame:
    """Trips charged an airport fee and the exact fees per pickup hour."""
    t = trips.where(F.col("airport_fee") > 0)
    out = t.groupBy(hour_of_day("tpep_pickup_datetime").alias("hour")).agg(
        _count().alias("trips"), exact_sum("airport_fee").alias("fees")
    )
    return out.orderBy("hour")


def fare_total_mismatch(trips: DataFrame) -> DataFrame:
    """Rows whose total, in cents, differs from the sum of its eight parts (NULL parts as 0)."""
    parts = None
    for c in TOTAL_PARTS:
        v = F.coalesce(cents(c), F.lit(0).cast("decimal(18,2)"))
        parts = v if parts is None else parts + v
    t = trips.select("trip_id", "received_at", "total_amount", parts.alias("_sum"))
    t = t.withColumn("_diff", cents("total_amount") - F.col("_sum"))
    return t.where(F.col("_diff") != 0).select(
        "trip_id",
        "received_at",
        "total_amount",
        F.col("_sum").cast("double").alias("component_sum"),
        F.col("_diff").cast("double").alias("difference"),
    )


def out_of_span_trips(trips: DataFrame, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Rows whose pickup lies before ``start`` or at/after ``end``; pushed into the Parquet scan."""
    t = F.col("tpep_pickup_datetime")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return trips.where((t < lo) | (t >= hi)).select(
        "trip_id", F.col("VendorID").alias("vendor_id"), t.alias("pickup_time"), "received_at"
    )


def trip_end_time() -> Column:
    """The later of pickup and drop-off time."""
    return F.greatest(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))


def late_arrival_by_day(trips: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per pickup date: rows, rows received more than a day after the trip ended, greatest lag."""
    lag = hours_between(trip_end_time(), F.col("received_at"))
    t = trips.select(F.to_date("tpep_pickup_datetime").alias("pickup_date"), lag.alias("lag"))
    out = t.groupBy("pickup_date").agg(
        _count().alias("rows"), F.count_if(F.col("lag") > late_after_hours).alias("late"), F.max("lag").alias("max_lag_hours")
    )
    return out.orderBy("pickup_date")


def late_rows(trips: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Rows received more than ``late_after_hours`` after their trip ended, with the lag."""
    t = trips.select("trip_id", "received_at", trip_end_time().alias("end_time"))
    t = t.withColumn("lag_hours", hours_between("end_time", "received_at"))
    return t.where(F.col("lag_hours") > late_after_hours)


def duplicate_delivery_report(trips: DataFrame) -> DataFrame:
    """Trip ids delivered more than once: deliveries, distinct versions, first and last arrival.

    Rows are hash-partitioned on ``trip_id`` once; grouping first by the full
    row (NULLs equal) and then by ``trip_id`` both reuse that partitioning, so
    the two aggregates cost one shuffle.
    """
    cols = trips.columns
    by_row = trips.repartition("trip_id").groupBy(*cols).agg(_count().alias("_copies"))
    out = by_row.groupBy("trip_id").agg(
        F.sum("_copies").alias("deliveries"),
        _count().alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return out.where(F.col("deliveries") > 1)


# ---- approximate summaries ----------------------------------------------------------


def approx_duration_quantiles_by_borough(
    trips: DataFrame, zones: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Exact trips and approximate p50, p90, p99 of metered minutes per pickup borough.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it
    aggregates partially before the shuffle; its rank error is at most
    1/accuracy of the group's rows.
    """
    t = with_pickup_borough(trips.select("PULocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime"), zones)
    t = t.withColumn("m", duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    out = t.groupBy("borough").agg(_count().alias("trips"), q.alias("_q"))
    return out.select("borough", "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_fare_quantiles_by_vendor(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Rows with a fare and approximate fare quartiles per vendor."""
    t = trips.where(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], accuracy)
    out = t.groupBy(F.col("VendorID").alias("vendor_id")).agg(_count().alias("trips"), q.alias("_q"))
    return out.select("vendor_id", "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def heavy_hitter_zone_pairs(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Directed (pickup id, drop-off id) pairs carrying at least ``min_share`` of all rows.

    Pair counts are exact: the pair domain is bounded by the id domain
    squared, and partial aggregation shrinks each task to that many rows
    before the shuffle. The total is a scalar subquery.
    """
    total = trips.select(_count()).scalar()
    counts = trips.groupBy(F.col("PULocationID").alias("pickup_id"), F.col("DOLocationID").alias("dropoff_id")).agg(
        _count().alias("trips")
    )
    return counts.where(F.col("trips") >= total * F.lit(min_share)).orderBy(F.col("trips").desc())


def borough_duration_matrix(trips: DataFrame, zones: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Trips and approximate median metered minutes for every (pickup borough, drop-off borough).

    NULL labels are values of their own; unmatched ids drop the trip. The
    median is a mergeable quantile summary per pair, aggregated partially in
    each task.
    """
    t = with_both_zones(
        trips.select("PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
        zones,
        ["Borough"],
    )
    m = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return t.groupBy(F.col("pu_borough").alias("pickup_borough"), F.col("do_borough").alias("dropoff_borough")).agg(
        _count().alias("trips"), F.percentile_approx(m, 0.5, accuracy).alias("median_minutes")
    )


def sampled_revenue_by_borough(
    trips: DataFrame, zones: DataFrame, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Revenue per pickup borough estimated from a Bernoulli row sample, scaled by 1/fraction.

    For quick previews: the sample is drawn inside each task, so the job
    reads every row but aggregates only ``fraction`` of them. Estimates of
    trips and revenue are the sample sums divided by ``fraction``.
    """
    s = trips.select("PULocationID", "total_amount", "fare_amount").sample(False, fraction, seed)
    t = with_pickup_borough(s, zones)
    out = t.groupBy("borough").agg(
        _count().alias("sampled_rows"), exact_sum("total_amount").alias("_rev"), exact_sum("fare_amount").alias("_fare")
    )
    return out.select(
        "borough",
        "sampled_rows",
        F.round(F.col("sampled_rows") / fraction).cast("bigint").alias("est_trips"),
        F.round(F.col("_fare") / fraction, 2).alias("est_fare"),
        F.round(F.col("_rev") / fraction, 2).alias("est_total_revenue"),
    ).orderBy(F.col("est_total_revenue").desc_nulls_last(), F.col("borough").asc_nulls_last())
