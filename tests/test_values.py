"""Questions without an exact SQL form: values against exact answers, brute force or a held-out week."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from farelane import catalog
from farelane.functions.timeparts import duration_minutes
from farelane.plans import geo as geo_plans
from farelane.plans import models
from farelane.plans import zoned as zoned_plans
from farelane.plans.duckdb_sql import STATEMENTS
from farelane.sources.schemas import GEO_TRIP_COLUMNS
from tests.compare import duckdb_rows, same_rows


def test_longest_trip_is_rounded_after_choosing(spark, sf001):
    def rounded(x):
        return float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))

    names, rows = duckdb_rows(sf001, STATEMENTS["longest_trip_per_vendor"])
    at = {name: k for k, name in enumerate(names)}
    want = [tuple(rounded(r[at[c]]) if c in ("distance_km", "duration_minutes") else r[at[c]] for c in names) for r in rows]
    got = [tuple(r) for r in catalog.longest_trip_rounded(spark, sf001).select(*names).collect()]
    assert want and same_rows(got, want) is None


def test_field_quality_counts_each_fault(spark):
    lon = [None, " ", "abc", "NaN", "0", "0.0", "-740.0", "-73.9"]
    time = ["2015-01-01 10:00:00", "junk", "", None, "2015-13-45 25:61:00", "2015-01-02 10:00:00", "2015-01-02 10:00:00", "NULL"]
    rows = spark.createDataFrame(list(zip(lon, time)), "pickup_longitude string, tpep_pickup_datetime string")
    geo = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in GEO_TRIP_COLUMNS])
    got = {r[0]: tuple(r)[1:] for r in geo_plans.geo_field_quality(geo).collect()}
    assert got["pickup_longitude"] == (8, 2, 2, 2, 1)
    assert got["tpep_pickup_datetime"] == (8, 2, 3, None, None)
    assert got["dropoff_latitude"] == (8, 8, 0, 0, 0)


def test_sampled_revenue_estimates_the_exact_one(spark, sf001):
    trips, zones = catalog.zoned_trips(spark, sf001), catalog.zones(spark, sf001)
    exact = {r.borough: (r.n, r.revenue) for r in zoned_plans.with_pickup_borough(trips, zones).groupBy("borough").agg(
        F.count("*").alias("n"), F.sum("total_amount").alias("revenue")).collect()}
    whole = {r.borough: (r.est_trips, r.est_total_revenue) for r in zoned_plans.sampled_revenue_by_borough(trips, zones, fraction=1.0).collect()}
    assert whole.keys() == exact.keys()
    assert all(whole[b][0] == n and math.isclose(whole[b][1], revenue, abs_tol=0.01) for b, (n, revenue) in exact.items())
    for r in zoned_plans.sampled_revenue_by_borough(trips, zones, fraction=0.1).collect():
        # Five standard deviations of a binomial count.
        assert abs(r.est_trips - exact[r.borough][0]) <= 5 * math.sqrt(9 * exact[r.borough][0])


def test_duration_quantiles_within_rank_error(spark, sf001):
    trips, zones = catalog.zoned_trips(spark, sf001), catalog.zones(spark, sf001)
    minutes = duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    held = {}
    for borough, m in zoned_plans.with_pickup_borough(trips, zones).select("borough", minutes).where(minutes.isNotNull()).collect():
        held.setdefault(borough, []).append(m)
    for r in zoned_plans.approx_duration_quantiles_by_borough(trips, zones).collect():
        values = sorted(held[r.borough])
        slack = 0.01 * len(values) + 1
        for q, found in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert bisect_left(values, found) - slack <= q * len(values) <= bisect_right(values, found) + slack


def test_forecast_is_the_mean_of_the_same_hours(spark):
    last = dt.datetime(2024, 3, 29, 17, 20)
    week = dt.timedelta(days=7)
    # Zone 1: 3, 0, 1 and 2 pickups at one hour of the last four weeks, and one too old to count.
    times = [last] * 3 + [last - 2 * week] + [last - 3 * week] * 2 + [last - 4 * week]
    trips = spark.createDataFrame([(t, 1) for t in times], "tpep_pickup_datetime timestamp_ntz, PULocationID int")
    zones = spark.createDataFrame([(1,), (2,)], "LocationID int")
    forecast = models.zone_hour_demand_forecast(trips, zones).where("predicted_trips > 0").collect()
    assert [tuple(r) for r in forecast] == [(1, last.replace(minute=0) + week, 1.5)]


def test_forecast_beats_a_flat_one_on_a_held_out_week(spark, sf001):
    trips, zones = catalog.zoned_trips(spark, sf001), catalog.zones(spark, sf001)
    cut = F.lit("2024-03-18").cast("timestamp_ntz")
    past = trips.where(F.col("tpep_pickup_datetime") < cut)
    hourly = models.zone_hour_demand_forecast(past, zones).groupBy("forecast_hour").agg(F.sum("predicted_trips")).collect()
    known = trips.join(zones, trips["PULocationID"] == zones["LocationID"], "left_semi")
    real = {}
    for (t,) in known.where(F.col("tpep_pickup_datetime") >= cut).select("tpep_pickup_datetime").collect():
        hour = t.replace(minute=0, second=0)
        real[hour] = real.get(hour, 0) + 1
    flat = sum(r[1] for r in hourly) / len(hourly)
    error = sum((r[1] - real.get(r[0], 0)) ** 2 for r in hourly)
    assert len(hourly) == 168 and error < 0.8 * sum((flat - real.get(r[0], 0)) ** 2 for r in hourly)
