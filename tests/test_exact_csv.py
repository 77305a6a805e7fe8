"""Results written as CSV come back exactly, and durations don't depend on the session's time zone."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farelane.functions.timeparts import duration_minutes, wall_clock_instant
from farelane.sources.readers import CSV_TIMESTAMP_FORMAT
from farelane.sources.sinks import write_csv


def test_outer_spaces_and_fractions_survive(spark, workdir):
    rows = [(" Mill Park ", datetime(2015, 1, 2, 10, 0, 0, 750000)), ("Mill Park", datetime(2015, 1, 2, 10)), (None, None)]
    df = spark.createDataFrame(rows, "zone string, at timestamp_ntz")
    path = write_csv(df.repartition(3), os.path.join(workdir, "out"))
    back = spark.read.schema(df.schema).option("header", True).option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).csv(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_durations_across_a_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2015-03-08 01:50:00", "2015-03-08 02:30:00.5")], "a string, b string")
        a, b = F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")
        got = df.select(duration_minutes(a, b), F.unix_micros(wall_clock_instant(b)) - F.unix_micros(wall_clock_instant(a))).first()
        assert tuple(got) == (40 + 0.5 / 60, 2_400_500_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
