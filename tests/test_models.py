"""Fitted models: exact least squares, held-out accuracy, forecast shape, hotspot sizes."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from farelane import catalog
from farelane.plans import geo as geo_plans
from farelane.plans import models


def test_fare_fit_matches_numpy(spark):
    rows = [(1, 1.0, 7.0, 1), (1, 2.0, 9.5, 1), (1, 3.0, 12.0, 1), (1, 4.0, 13.0, 1), (2, 1.0, 5.0, 1),
            (2, 1.0, 6.0, 1), (3, 2.0, 8.0, 1), (3, 5.0, 8.0, 1), (None, 1.0, 3.0, 1), (None, 3.0, 7.0, 1),
            (1, 9.0, 99.0, 5)]
    df = spark.createDataFrame(rows, "VendorID int, trip_distance double, fare_amount double, RatecodeID bigint")
    got = {r.vendor_id: r for r in models.fare_per_mile_fit_by_vendor(df).collect()}
    assert set(got) == {1, 3, None}
    x, y = np.array([1.0, 2, 3, 4]), np.array([7.0, 9.5, 12, 13])
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - ((y - (intercept + slope * x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert got[1].n == 4
    assert math.isclose(got[1].slope, slope, rel_tol=1e-9) and math.isclose(got[1].intercept, intercept, rel_tol=1e-9)
    assert math.isclose(got[1].r2, r2, rel_tol=1e-9)
    assert got[3].r2 is None and got[3].slope == 0.0
    assert math.isclose(got[None].slope, 2.0, rel_tol=1e-12)


def test_duration_model_beats_the_mean_on_held_out_trips(spark, sf001):
    trips = catalog.zoned_trips(spark, sf001)
    scored = models.trip_duration_model(trips)
    train = models.duration_training_rows(trips).where(~models.held_out())
    mean = train.select(F.avg("duration_minutes")).first()[0]
    m = scored.select(
        F.avg(F.abs(F.col("predicted_minutes") - F.col("duration_minutes"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("duration_minutes"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert m.n > 0 and m.model < 0.8 * m.baseline


def test_tip_classifier_is_calibrated_on_held_out_trips(spark, sf001):
    """Almost every card trip in these tables is tipped, so the check is calibration and accuracy
    against always answering the majority class, not ranking power."""
    scored = models.tip_given_classifier(catalog.zoned_trips(spark, sf001), catalog.zones(spark, sf001))
    m = scored.select(
        F.avg("tipped").alias("rate"),
        F.avg("tip_probability").alias("mean_p"),
        F.avg((F.col("predicted_tipped") == F.col("tipped")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    majority = max(m.rate, 1 - m.rate)
    assert m.n > 0
    assert m.accuracy >= majority - 0.002
    assert abs(m.mean_p - m.rate) < 0.01


def test_forecast_covers_every_zone_for_a_week(spark, sf0001):
    trips, zones = catalog.zoned_trips(spark, sf0001), catalog.zones(spark, sf0001)
    f = models.zone_hour_demand_forecast(trips, zones)
    assert f.count() == zones.count() * 168
    assert f.select("location_id", "forecast_hour").distinct().count() == f.count()
    assert f.where(F.col("predicted_trips") < 0).count() == 0


def test_hotspots_cover_all_valid_pickups(spark, sf0001):
    pickups = geo_plans.valid_pickups(catalog.geo_trips(spark, sf0001))
    clusters = models.pickup_hotspot_clusters(pickups, k=4)
    assert clusters.count() == 4
    assert clusters.select(F.sum("pickups")).first()[0] == pickups.count()
