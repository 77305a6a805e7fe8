"""Readers and writers: raw-line numbering, declared CSV schemas, per-run folders, text lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farelane.plans import jobs
from farelane.plans import lines as line_plans
from farelane.sources.readers import read_csv_declared, read_lines
from farelane.sources.schemas import ZONED_TRIPS_SCHEMA
from farelane.sources.sinks import per_run_folder, write_single_csv, write_text_lines


def test_read_lines_numbers_lines_in_file_order(spark, workdir):
    for i in range(3):
        with open(os.path.join(workdir, f"part-{i:05d}.txt"), "w", encoding="utf-8") as f:
            f.write("".join(f"{i}-{j}\n" for j in range(1000)))
    got = read_lines(spark, workdir).orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(1, 3001))
    assert [r.value for r in got[:2]] == ["0-0", "0-1"]
    assert got[1000].value == "1-0" and got[-1].value == "2-999"


def test_drop_header_lines_removes_every_repeat(spark):
    lines = spark.createDataFrame([(1, "h"), (2, "a"), (3, "h"), (4, ""), (5, "b")], "line_no bigint, value string")
    assert [r.value for r in line_plans.drop_header_lines(lines).orderBy("line_no").collect()] == ["a", "", "b"]


def test_declared_csv_checks_header_and_nulls_bad_fields(spark, workdir):
    names = [f.name for f in ZONED_TRIPS_SCHEMA.fields]
    row = ["7", "2", "2024-01-01 10:00:00", "2024-01-01 10:10:00", "1", "1.5", "1", "N", "4", "5", "1",
           "9.5", "0", "0.5", "2", "0", "1", "13", "2.5", "", "2024-01-01 10:11:00"]
    bad = list(row)
    bad[1] = "two"
    path = os.path.join(workdir, "trips.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(names) + "\n" + ",".join(row) + "\n" + ",".join(bad) + "\n")
    df = read_csv_declared(spark, path, ZONED_TRIPS_SCHEMA)
    got = df.orderBy(F.col("VendorID").asc_nulls_last()).collect()
    assert got[0].VendorID == 2 and str(got[0].tpep_pickup_datetime) == "2024-01-01 10:00:00"
    assert got[0].airport_fee is None
    assert got[1].VendorID is None and got[1].trip_id == 7
    with open(os.path.join(workdir, "wrong.csv"), "w", encoding="utf-8") as f:
        f.write("a,b\n1,2\n")
    with pytest.raises(ValueError):
        read_csv_declared(spark, os.path.join(workdir, "wrong.csv"), ZONED_TRIPS_SCHEMA)


def test_per_run_folder_and_single_sorted_file(spark, workdir):
    folder = per_run_folder(spark, workdir, "report")
    assert folder.endswith(spark.sparkContext.applicationId)
    df = spark.range(100).select((F.col("id") % 7).alias("k")).distinct().orderBy(F.col("k").desc())
    write_single_csv(df, folder)
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as f:
        assert f.read().split() == ["k", "6", "5", "4", "3", "2", "1", "0"]


def test_text_lines_drop_nulls(spark, workdir):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "line string")
    out = write_text_lines(df, os.path.join(workdir, "t"))
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["a", "b"]


def test_line_jobs_write_what_they_return(spark, workdir):
    trip = "1,2015-01-05 10:0{0}:00,2015-01-05 10:30:00,1,2.5,-73.{0},40.7,1,N,-73.8,40.{0},1,9.0,1.0,10.0"
    with open(f"{workdir}/trips.csv", "w") as f:
        f.write("\n".join(["header,of,the,file", *[trip.format(k) for k in range(1, 4)], "header,of,the,file", "short,line"]))
    folder, rows = jobs.hourly_pickup_centroid_text_job(spark, f"{workdir}/trips.csv", workdir)
    assert [r.value for r in spark.read.text(folder).collect()] == [r.line for r in rows.collect()] == ["10,-73.200000,40.700000"]
    folder, rows = jobs.longest_trip_head_sample_job(spark, f"{workdir}/trips.csv", workdir)
    (line,), (row,) = [r.value for r in spark.read.text(folder).collect()], rows.collect()
    assert line == f"1,{row.distance_km:.6f},{row.duration_minutes:.6f},{row.pickup_time},{row.dropoff_time}"
    assert row.distance_km > 0 and row.duration_minutes in (27, 28, 29)
