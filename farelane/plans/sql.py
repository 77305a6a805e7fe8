"""SQL forms of the questions, run over registered temporary views.

Teams that keep their reports as SQL can run these texts directly. Parsing and
geometry stay in the DataFrame functions that prepare the views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.geo import trip_metrics
from farelane.plans.zoned import NIGHT_END, NIGHT_START


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


# Trips picked up from 23:00:00 to 06:59:59, per vendor, over the view ``zoned_trips``.
NIGHT_TRIPS_PER_VENDOR_SQL = f"""
SELECT VendorID AS vendor_id, count(*) AS night_trips
FROM zoned_trips
WHERE hour(tpep_pickup_datetime) >= {NIGHT_START} OR hour(tpep_pickup_datetime) < {NIGHT_END}
GROUP BY VendorID
ORDER BY night_trips DESC, vendor_id NULLS LAST
"""

# Each vendor's share of a pickup month's trips, over ``zoned_trips``; the months' totals come from the same counts.
VENDOR_SHARE_BY_MONTH_SQL = """
WITH counts AS (
    SELECT date_format(tpep_pickup_datetime, 'yyyy-MM') AS month, VendorID AS vendor_id, count(*) AS trips
    FROM zoned_trips
    GROUP BY ALL
)
SELECT counts.month, vendor_id, trips, trips / total AS share
FROM counts
JOIN (SELECT month, sum(trips) AS total FROM counts GROUP BY month) AS months ON counts.month = months.month
"""

# Over the view ``measured_trips`` of valid trips with their distance and
# duration: the aggregate picks a vendor's whole trip, rounding comes last.
LONGEST_TRIP_ROUNDED_SQL = """
SELECT vendor_id,
       round(trip.distance_km, 2) AS distance_km,
       round(trip.duration_minutes, 2) AS duration_minutes,
       trip.pickup_time,
       trip.dropoff_time
FROM (
    SELECT vendor_id,
           min_by(struct(distance_km, duration_minutes, pickup_time, dropoff_time),
                  struct(-distance_km, pickup_time, dropoff_time)) AS trip
    FROM measured_trips
    GROUP BY vendor_id
)
"""


def night_trips_per_vendor_sql(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Night trips per vendor through Spark SQL."""
    register_views(spark, {"zoned_trips": trips})
    return spark.sql(NIGHT_TRIPS_PER_VENDOR_SQL)


def vendor_share_by_month_sql(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Each vendor's share of every pickup month's trips through Spark SQL."""
    register_views(spark, {"zoned_trips": trips})
    return spark.sql(VENDOR_SHARE_BY_MONTH_SQL)


def longest_trip_rounded_sql(spark: SparkSession, geo: DataFrame) -> DataFrame:
    """Rounded longest trip per vendor through Spark SQL."""
    register_views(spark, {"measured_trips": trip_metrics(geo)})
    return spark.sql(LONGEST_TRIP_ROUNDED_SQL)
