"""The six questions on small hand-written CSV files that pin their edge cases.

The rows are made up for the test: a distance tie, a drop-off at (0, 0), a
zero coordinate, coordinates below 1 across a clock change, a bad timestamp,
a negative duration, out-of-range and non-numeric coordinates, a repeated
header and a short row; zone labels shared by two ids, placeholder and NULL
labels, unmatched ids at either end, a NULL vendor and a negative fare.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farelane.plans import geo as geo_plans
from farelane.plans import jobs
from farelane.plans import zoned as zoned_plans
from farelane.sources.readers import read_geo_trips, read_trips, read_zones

GEO_EDGE = """VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,pickup_latitude,RateCodeID,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,tip_amount,total_amount
1,2015-01-15 14:00:00,2015-01-15 14:30:00,,,-74.0,40.0,,,-74.0,41.0,,,,
1,2015-01-15 14:10:00,2015-01-15 14:20:00,,,-73.0,40.0,,,-73.0,41.0,,,,
2,2015-01-15 23:50:00,2015-01-16 00:10:00,,,-74.0,40.75,,,0,0,,,,
2,2015-01-15 09:00:00,2015-01-15 09:05:00,,,0,40.75,,,0,40.8,,,,
3,2015-03-08 01:50:00,2015-03-08 03:10:00,,,0.5,0.5,,,0.5,1.5,,,,
4,junk,2015-01-15 10:00:00,,,-74.0,40.0,,,-74.0,42.0,,,,
4,2015-01-15 10:30:00,2015-01-15 10:00:00,,,-74.0,40.0,,,-74.0,40.0,,,,
5,2015-01-15 05:00:00,2015-01-15 05:10:00,,,180.9,40.0,,,-74.0,40.0,,,,
5,2015-01-15 06:00:00,2015-01-15 06:10:00,,,abc,40.0,,,-74.0,40.0,,,,
VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,pickup_longitude,pickup_latitude,RateCodeID,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,fare_amount,tip_amount,total_amount
6,2015-01-15 07:00:00
"""

ZONES_EDGE = """LocationID,Borough,Zone
1,North,Harbor
2,North,Market
3,South,Field
4,South,Field
5,N/A,N/A
6,,
"""

ZONED_EDGE = """VendorID,tpep_pickup_datetime,PULocationID,DOLocationID,fare_amount,tip_amount,tolls_amount,extra,mta_tax,congestion_surcharge,airport_fee,total_amount
1,2024-01-01 22:59:59,1,2,10.00,2.00,0,1.00,0.50,2.50,,17.00
1,2024-01-01 23:00:00,1,2,20.00,0,0,0,0.50,2.50,,24.00
1,2024-01-02 00:00:00,2,1,-5.00,0,0,0,-0.50,,,-6.50
2,2024-01-02 06:59:59,3,4,8.00,1.00,0,0,0.50,0,1.75,12.25
2,2024-01-02 07:00:00,3,1,30.00,5.00,6.94,0,0.50,2.50,1.75,47.69
,2024-01-02 03:00:00,5,5,3.00,0,0,0,0,0,0,4.00
2,2024-01-02 12:00:00,6,6,2.00,0,0,0,0,0,0,3.00
2,2024-01-02 12:00:00,1,99,7.00,0,0,0,0.50,0,,8.50
2,,99,1,9.00,0,0,0,0.50,0,0,10.50
"""

# Columns the zone-id edge file lacks, added as NULL before conforming.
MISSING_TRIP_COLUMNS = {
    "trip_id": "bigint",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "payment_type": "bigint",
    "improvement_surcharge": "double",
    "received_at": "timestamp_ntz",
}


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def edge(spark, workdir):
    geo = _write(workdir, "geo_edge.csv", GEO_EDGE)
    zones = _write(workdir, "zones_edge.csv", ZONES_EDGE)
    zoned = _write(workdir, "zoned_edge.csv", ZONED_EDGE)
    raw = spark.read.option("header", True).option("inferSchema", True).csv(zoned)
    for c, t in MISSING_TRIP_COLUMNS.items():
        raw = raw.withColumn(c, F.lit(None).cast(t))
    trips_csv = os.path.join(workdir, "zoned_full")
    raw.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(trips_csv)
    return {"geo": geo, "zones": zones, "trips": trips_csv, "dir": workdir}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_hourly_pickup_centroid(spark, edge):
    out = geo_plans.hourly_pickup_centroid(read_geo_trips(spark, edge["geo"], "csv"))
    assert [tuple(r) for r in out.collect()] == [
        (1, 0.5, 0.5),
        (5, 180.9, 40.0),
        (10, -74.0, 40.0),
        (14, -73.5, 40.0),
        (23, -74.0, 40.75),
    ]


def test_longest_trip_per_vendor(spark, edge):
    out = geo_plans.longest_trip_per_vendor(read_geo_trips(spark, edge["geo"], "csv"))
    got = [(r.vendor_id, round(r.distance_km, 6), round(r.duration_minutes, 6)) for r in out.orderBy("vendor_id").collect()]
    assert got == [(1, 111.194927, 30.0), (2, 8667.331814, 20.0), (3, 111.194927, 80.0), (4, 0.0, -30.0)]
    tie = out.where("vendor_id = 1").first()
    assert str(tie.pickup_time) == "2015-01-15 14:00:00"


def test_same_borough_trips(spark, edge):
    trips = read_trips(spark, edge["trips"], "csv")
    zones = read_zones(spark, edge["zones"], "csv")
    out = zoned_plans.same_borough_trips(trips, zones)
    assert [tuple(r) for r in out.collect()] == [("North", 3), ("N/A", 1), ("South", 1)]


def test_night_trips_per_vendor(spark, edge):
    out = zoned_plans.night_trips_per_vendor(read_trips(spark, edge["trips"], "csv"))
    assert [tuple(r) for r in out.collect()] == [(1, 2), (2, 1), (None, 1)]


def test_zone_pair_flows(spark, edge):
    out = zoned_plans.zone_pair_flows(read_trips(spark, edge["trips"], "csv"), read_zones(spark, edge["zones"], "csv"))
    assert [tuple(r) for r in out.collect()] == [("Harbor", "Market", 2), ("Field", "Harbor", 1), ("Market", "Harbor", 1)]


def test_revenue_by_borough(spark, edge):
    out = zoned_plans.revenue_by_borough(read_trips(spark, edge["trips"], "csv"), read_zones(spark, edge["zones"], "csv"))
    assert [tuple(r) for r in out.collect()] == [
        ("South", 38.0, 6.0, 6.94, 0.0, 1.0, 2.5, 3.5, 59.94),
        ("North", 32.0, 2.0, 0.0, 1.0, 1.0, 5.0, None, 43.0),
        ("N/A", 3.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 4.0),
        (None, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 3.0),
    ]


def test_revenue_job_writes_one_sorted_file(spark, edge):
    folder = jobs.revenue_by_borough_job(spark, edge["trips"], edge["zones"], os.path.join(edge["dir"], "out"))
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0].startswith("borough,fare,tips")
    assert [line.split(",")[0] for line in lines[1:]] == ["South", "North", "N/A", ""]
    # The job replaces its folder on a rerun.
    assert jobs.revenue_by_borough_job(spark, edge["trips"], edge["zones"], os.path.join(edge["dir"], "out")) == folder


def test_centroid_job_fails_if_folder_exists(spark, edge):
    base = os.path.join(edge["dir"], "centroid")
    folder = jobs.hourly_pickup_centroid_job(spark, edge["geo"], base)
    assert spark.sparkContext.applicationId in folder
    with pytest.raises(Exception):
        jobs.hourly_pickup_centroid_job(spark, edge["geo"], base)


def test_csv_and_parquet_inputs_agree(spark, edge):
    trips = read_trips(spark, edge["trips"], "csv")
    zones = read_zones(spark, edge["zones"], "csv")
    tp, zp = os.path.join(edge["dir"], "t.parquet"), os.path.join(edge["dir"], "z.parquet")
    trips.write.parquet(tp)
    zones.write.parquet(zp)
    a = zoned_plans.same_borough_trips(trips, zones)
    b = zoned_plans.same_borough_trips(read_trips(spark, tp, "parquet"), read_zones(spark, zp, "parquet"))
    assert _rows(a) == _rows(b)


def test_month_partitions_hold_their_rows_and_rewrite_alone(spark, sf0001, workdir):
    from farelane import catalog

    trips = catalog.zoned_trips(spark, sf0001)
    out = os.path.join(workdir, "by_month")
    jobs.partition_trips_by_month(trips, out)
    months = sorted(d for d in os.listdir(out) if d.startswith("pickup_month="))
    back = spark.read.parquet(out)
    assert back.count() == trips.count()
    for d in months:
        m = d.split("=", 1)[1]
        part = spark.read.parquet(os.path.join(out, d))
        assert part.where(F.date_format("tpep_pickup_datetime", "yyyy-MM") != m).count() == 0
    first = months[0].split("=", 1)[1]
    one = trips.where(F.date_format("tpep_pickup_datetime", "yyyy-MM") == first).limit(1)
    jobs.partition_trips_by_month(one, out)
    again = spark.read.parquet(out)
    assert again.where(F.col("pickup_month") == first).count() == 1
    assert again.where(F.col("pickup_month") != first).count() == trips.where(
        F.date_format("tpep_pickup_datetime", "yyyy-MM") != first
    ).count()
