"""The pandas-UDF forms of the row checks agree with the native expressions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from farelane import catalog
from farelane.functions import hour_of_day, parse_number, parse_timestamp
from farelane.functions.udfs import extract_hour, is_valid_coord
from farelane.plans import geo as geo_plans
from tests.compare import same_rows


def test_udf_and_native_checks_agree_row_by_row(spark):
    geo = catalog.geo_trips(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    lon, lat = parse_number("pickup_longitude"), parse_number("pickup_latitude")
    native_ok = F.coalesce(lon.isNotNull() & lat.isNotNull() & (lon != 0) & (lat != 0), F.lit(False))
    df = geo.select(
        extract_hour("tpep_pickup_datetime").alias("u_hour"),
        hour_of_day(parse_timestamp("tpep_pickup_datetime")).alias("n_hour"),
        is_valid_coord("pickup_longitude", "pickup_latitude").alias("u_ok"),
        native_ok.alias("n_ok"),
    )
    assert df.where(~F.col("u_hour").eqNullSafe(F.col("n_hour"))).count() == 0
    assert df.where(F.col("u_ok") != F.col("n_ok")).count() == 0


def test_udf_centroid_matches_native(spark, sf001):
    geo = catalog.geo_trips(spark, sf001)
    a = [tuple(r) for r in geo_plans.hourly_pickup_centroid_udf(geo).collect()]
    b = [tuple(r) for r in geo_plans.hourly_pickup_centroid(geo).collect()]
    assert same_rows(a, b) is None
