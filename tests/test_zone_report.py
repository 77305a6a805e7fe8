"""The daily zone report: stops, later rows of an applied day and repeated batches give the same report."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelane import catalog
from farelane.plans import zone_report
from tests.compare import same_rows


def _rows(spark, target):
    return [tuple(r) for r in zone_report.read_report(spark, target).collect()]


def test_rows_added_to_an_applied_day(spark, sf0001, workdir):
    trips = catalog.zoned_trips(spark, sf0001)
    whole, split = f"{workdir}/whole", f"{workdir}/split"
    days = zone_report.refresh(spark, trips, whole)
    assert zone_report.refresh(spark, trips, whole) == []
    noon = trips.where((F.col("received_at") < "2024-02-10 12:00:00") | (F.col("received_at") >= "2024-02-11"))
    zone_report.refresh(spark, noon, split, stop_after=60)
    zone_report.refresh(spark, noon, split)
    assert same_rows(_rows(spark, split), _rows(spark, whole)) is not None
    again = zone_report.refresh(spark, trips, split, stop_after=1)
    assert again == [d for d in days if d >= "2024-02-10"]
    assert same_rows(_rows(spark, split), _rows(spark, whole)) is None


def test_a_correction_changes_both_rows(spark, workdir):
    columns = "trip_id bigint, received_at timestamp_ntz, tpep_pickup_datetime timestamp_ntz, PULocationID int, total_amount double"
    rows = [
        (1, "2024-01-01 10:00:00", "2024-01-01 09:00:00", 5, 10.0),
        (2, "2024-01-01 11:00:00", "2024-01-01 09:00:00", 5, None),
        (1, "2024-01-03 10:00:00", "2024-01-01 09:00:00", None, 12.5),
        (2, "2024-01-04 10:00:00", "2024-01-01 09:00:00", 5, 0.0),
        (3, "2024-01-02 10:00:00", "2024-01-01 09:00:00", 7, 1.0),
        (3, "2024-01-04 10:00:00", "2024-01-02 09:00:00", 7, 1.0),
    ]
    text = spark.createDataFrame(rows, columns.replace("timestamp_ntz", "string"))
    trips = text.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in columns.split(", ")])
    zone_report.refresh(spark, trips, workdir + "/report")
    got = {(str(r[0]), r[1]): (r[2], r[3], str(r[4])) for r in _rows(spark, workdir + "/report")}
    assert got == {("2024-01-01", 5): (1, 0.0, "2024-01-03"), ("2024-01-01", None): (1, 12.5, "2024-01-03"), ("2024-01-02", 7): (1, 1.0, "2024-01-04")}
