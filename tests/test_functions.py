"""Column builders: strict parsing, great-circle distance, hour bands, exact money."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from farelane.functions import (
    exact_sum,
    haversine_km,
    hour_band,
    parse_int,
    parse_number,
    parse_timestamp,
    parse_timestamp_strict,
)


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()[0]


def test_parse_number_accepts_decimals_only(spark):
    good = {" -73.99 ": -73.99, "1e3": 1000.0, "+.5": 0.5, "0": 0.0, "4.": 4.0, "-1.5E-2": -0.015}
    for text, want in good.items():
        assert _one(spark, parse_number, text) == want, text
    for text in ["NaN", "Infinity", "abc", "", "1d", "0x10", "1.2.3", None, "- 1"]:
        assert _one(spark, parse_number, text) is None, text


def test_parse_int(spark):
    assert _one(spark, parse_int, " 2 ") == 2
    for text in ["CMT", "2.0", "", None, "99999999999"]:
        assert _one(spark, parse_int, text) is None, text


def test_parse_timestamp_lenient_and_strict(spark):
    ok = ["2015-01-05 10:00:00", "2015-01-05T10:00:00", "2015-01-05 10:00:00.000", " 2015-01-05 10:00:00 "]
    for text in ok:
        assert str(_one(spark, parse_timestamp, text)) == "2015-01-05 10:00:00", text
    assert str(_one(spark, parse_timestamp, "2015-01-05")) == "2015-01-05 00:00:00"
    for text in ["junk", "NULL", "", "2015-13-45 25:61:00", "2015-02-30 10:00:00", "2015-1-5 10:00:00"]:
        assert _one(spark, parse_timestamp, text) is None, text
    assert str(_one(spark, parse_timestamp_strict, "2015-01-05 10:00:00")) == "2015-01-05 10:00:00"
    for text in ["2015-01-05T10:00:00", "2015-01-05", " 2015-01-05 10:00:00", "2015-01-05 10:00:00.5"]:
        assert _one(spark, parse_timestamp_strict, text) is None, text


def test_haversine_properties(spark):
    pts = [(-74.0, 40.0, -73.0, 41.0), (0.0, 0.0, 180.0, 0.0), (10.0, 10.0, 10.0, 10.0), (0.5, 0.5, 0.5, 1.5)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    rows = df.select(
        haversine_km("a", "b", "c", "d").alias("ab"), haversine_km("c", "d", "a", "b").alias("ba")
    ).collect()
    for r in rows:
        assert math.isclose(r.ab, r.ba, rel_tol=1e-12)
        assert 0.0 <= r.ab <= math.pi * 6371.0 + 1e-9
    assert rows[2].ab == 0.0
    assert math.isclose(rows[3].ab, 111.194927, rel_tol=1e-8)
    assert math.isclose(rows[1].ab, math.pi * 6371.0, rel_tol=1e-12)


def test_hour_band_and_complement_split_rows(spark):
    df = spark.range(0, 48 * 3600, 997).select(
        F.timestamp_add("SECOND", F.col("id"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).alias("t")
    )
    night = df.where(hour_band("t", 23, 7)).count()
    day = df.where(hour_band("t", 7, 23)).count()
    assert night + day == df.count()
    assert df.where(hour_band("t", 23, 7) & (F.hour("t") == 22)).count() == 0


def test_exact_sum_is_exact_and_keeps_null(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", -0.3), ("b", None)], "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert got == {"a": 0.0, "b": None}
