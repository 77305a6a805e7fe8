"""Approximate summaries against exact answers: quantile rank error, distinct counts, heavy hitters."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelane import catalog
from farelane.functions.timeparts import duration_minutes
from farelane.plans import geo as geo_plans
from farelane.plans import zoned as zoned_plans


def test_fare_quartiles_within_rank_error(spark, sf001):
    trips = catalog.zoned_trips(spark, sf001)
    est = {r.vendor_id: r for r in zoned_plans.approx_fare_quantiles_by_vendor(trips).collect()}
    rows = trips.where(F.col("fare_amount").isNotNull()).select(F.col("VendorID").alias("v"), "fare_amount")
    for v, r in est.items():
        vals = sorted(x[0] for x in rows.where(F.col("v").eqNullSafe(F.lit(v))).select("fare_amount").collect())
        n = len(vals)
        assert r.trips == n
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_duration_quantiles_are_durations_of_the_borough(spark, sf0001):
    trips, zones = catalog.zoned_trips(spark, sf0001), catalog.zones(spark, sf0001)
    est = zoned_plans.approx_duration_quantiles_by_borough(trips, zones)
    exact = zoned_plans.with_pickup_borough(trips, zones).groupBy("borough").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("lo"),
        F.max(duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("hi"),
    )
    joined = est.join(exact, est["borough"].eqNullSafe(exact["borough"]))
    for r in joined.collect():
        assert r.trips == r.n and r.lo <= r.p50 <= r.p90 <= r.p99 <= r.hi


def test_distinct_cells_within_five_percent(spark, sf001):
    geo = catalog.geo_trips(spark, sf001)
    est = {r.hour: r.distinct_cells for r in geo_plans.approx_distinct_pickup_cells_by_hour(geo).collect()}
    from farelane.functions.geo import grid_cell
    from farelane.functions.parsing import parse_exact_decimal, parse_timestamp

    p = geo.select(
        F.hour(parse_timestamp("tpep_pickup_datetime")).alias("h"),
        parse_exact_decimal("pickup_longitude").alias("x"),
        parse_exact_decimal("pickup_latitude").alias("y"),
    ).where("h is not null and x is not null and y is not null and x <> 0 and y <> 0 "
            "and x between -180 and 180 and y between -90 and 90")
    exact = p.select("h", grid_cell("x", 1000).alias("cx"), grid_cell("y", 1000).alias("cy")).distinct()
    for r in exact.groupBy("h").count().collect():
        assert abs(est[r.h] - r["count"]) <= 0.05 * r["count"]


def test_heavy_hitters_are_complete(spark, sf001):
    trips = catalog.zoned_trips(spark, sf001)
    n = trips.count()
    got = {(r.pickup_id, r.dropoff_id): r.trips for r in zoned_plans.heavy_hitter_zone_pairs(trips, 0.001).collect()}
    exact = trips.groupBy("PULocationID", "DOLocationID").count()
    for r in exact.where(F.col("count") >= 0.001 * n).collect():
        assert got[(r.PULocationID, r.DOLocationID)] == r["count"]
    assert all(c >= 0.0005 * n for c in got.values())


def test_borough_duration_matrix_counts_are_exact(spark, sf0001):
    trips, zones = catalog.zoned_trips(spark, sf0001), catalog.zones(spark, sf0001)
    got = {(r.pickup_borough, r.dropoff_borough): r.trips for r in zoned_plans.borough_duration_matrix(trips, zones).collect()}
    want = {(r.pickup_borough, r.dropoff_borough): r.trips for r in zoned_plans.borough_flow_matrix(trips, zones).collect()}
    assert got == want
