"""Monthly vendor statements: stops, repeated runs and trips that change their vendor."""

from __future__ import annotations

from pyspark.sql import functions as F

from farelane import catalog
from farelane.plans.vendor_statements import close_months, read_statements


def _rows(spark, target):
    return sorted((tuple(map(str, r)) for r in read_statements(spark, target).collect()))


def test_a_stopped_run_resumes_and_closed_months_stay(spark, sf0001, workdir):
    trips = catalog.zoned_trips(spark, sf0001)
    months = close_months(spark, trips, f"{workdir}/whole")
    assert len(months) >= 3 and close_months(spark, trips, f"{workdir}/whole") == []
    assert close_months(spark, trips, f"{workdir}/steps", stop_after=1) == months[:1]
    first = _rows(spark, f"{workdir}/steps")
    # A closed month isn't looked at again, even if its rows are gone.
    later = trips.where(F.col("received_at") >= F.lit(months[1]).cast("timestamp_ntz"))
    assert close_months(spark, later, f"{workdir}/steps") == months[1:]
    assert _rows(spark, f"{workdir}/steps") == _rows(spark, f"{workdir}/whole")
    assert set(first) <= set(_rows(spark, f"{workdir}/whole"))


def test_corrections_are_booked_when_they_arrive(spark, workdir):
    rows = [(1, 1, 10.0, "2024-01-05"), (2, 1, 5.0, "2024-01-06"), (1, 2, 12.0, "2024-02-01"), (3, None, None, "2024-02-02"), (2, 1, 4.5, "2024-04-01")]
    trips = spark.createDataFrame(rows, "trip_id long, VendorID int, total_amount double, received_at string")
    trips = trips.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    close_months(spark, trips, f"{workdir}/small")
    got = {(str(r[0])[:7], r[1]): tuple(r)[2:] for r in read_statements(spark, f"{workdir}/small").collect()}
    assert got == {
        ("2024-01", 1): (2, 15.0, 0.0, 15.0),
        ("2024-02", 1): (0, 0.0, -10.0, 5.0), ("2024-02", 2): (0, 0.0, 12.0, 12.0), ("2024-02", None): (1, 0.0, 0.0, 0.0),
        ("2024-04", 1): (0, 0.0, -0.5, 4.5), ("2024-04", 2): (0, 0.0, 0.0, 12.0), ("2024-04", None): (0, 0.0, 0.0, 0.0),
    }
