"""Monthly statements of what each meter vendor's trips earned.

Deliveries of trips go on after a month has ended: new trips, and corrections
of old ones that change their amount or vendor. A closed statement never
changes; what a correction changes is booked in the month in which it arrives.

``<target>/trips/month=<first day>`` holds the latest row of every trip that
was delivered in a month, from which later months know what they correct, and
``<target>/statements/month=<first day>`` the month's statement. A month is
logged as closed after both are written. A stopped run resumes with the first
month that isn't, and replaces what was left of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.money import MONEY_TYPE, cents
from farelane.streaming.feeds import read_if_present

TRIPS = f"trip_id bigint, trip struct<vendor_id:int,amount:{MONEY_TYPE}>, month string"
_SUM = "decimal(38,2)"
#: Files at most that the trips of a month are written to.
FILES = 256
STATEMENTS = f"vendor_id int, new_trips bigint, billed {_SUM}, adjustments {_SUM}, balance {_SUM}, month string"


def _month() -> Column:
    """First day of the month of arrival, as text."""
    return F.date_format("received_at", "yyyy-MM-01")


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def close_months(spark: SparkSession, deliveries: DataFrame, target: str, stop_after: int | None = None) -> list[str]:
    """Close every month of ``received_at`` after the last closed one, in order; returns their first days.

    ``stop_after`` closes that many months at most; a later call resumes. A
    month has to be complete when it is closed: rows of a closed month that
    turn up later are not looked at. Rows without an id or a time of arrival
    are left out.
    """
    rows = deliveries.where("trip_id is not null").select("trip_id", "VendorID", "total_amount", "received_at")
    closed = [r[0] for r in read_if_present(spark, f"{target}/closed", "month string").distinct().collect()]
    last = max(closed, default=None)
    # A range that the scan can use to skip months that are closed.
    fresh = rows.where(F.col("received_at") >= F.timestamp_add("MONTH", F.lit(1), F.lit(last).cast("timestamp_ntz"))) if last else rows
    months = fresh.select(_month().alias("month")).where("month is not null").distinct()
    pending = sorted(r[0] for r in months.collect())[:stop_after]
    if pending:
        _close(spark, rows, target, pending, last)
        spark.createDataFrame([(month,) for month in pending], "month string").coalesce(1).write.mode("append").parquet(f"{target}/closed")
    return pending


def _close(spark: SparkSession, rows: DataFrame, target: str, months: list[str], last: str | None) -> None:
    """Write the trips and statements of ``months``, all in one pass; ``last`` is the month closed before them."""
    start, end = F.lit(months[0]).cast("timestamp_ntz"), F.timestamp_add("MONTH", F.lit(1), F.lit(months[-1]).cast("timestamp_ntz"))
    rows = rows.where((F.col("received_at") >= start) & (F.col("received_at") < end)).withColumn("month", _month())
    trip = F.struct(F.col("VendorID").alias("vendor_id"), F.coalesce(cents("total_amount"), F.lit(0).cast(MONEY_TYPE)).alias("amount"))
    # The row received last counts, then the greater amount and the smaller vendor, missing values last.
    version = F.struct("received_at", "total_amount", -F.col("VendorID"))
    latest = rows.groupBy("trip_id", "month").agg(F.max_by(trip, version).alias("trip"))
    _replace(latest.repartition("month", F.pmod(F.xxhash64("trip_id"), F.lit(FILES))), f"{target}/trips")

    trips = read_if_present(spark, f"{target}/trips", TRIPS)
    new = trips.where(F.col("month").between(months[0], months[-1]))
    held = trips.where(F.col("month") < months[0]).join(new.select("trip_id"), "trip_id", "left_semi")
    held = held.groupBy("trip_id").agg(F.max_by("trip", "month").alias("trip")).withColumn("month", F.lit(""))
    before = F.lag("trip").over(Window.partitionBy("trip_id").orderBy("month"))
    steps = new.unionByName(held).withColumn("before", before).where("month != ''")

    # A new trip is billed; a later version takes the place of the one before, maybe at another vendor.
    none, first = F.lit(0).cast(MONEY_TYPE), F.col("before").isNull()
    gained = _entry(F.col("trip.vendor_id"), F.col("trip.amount"), first.cast("long"), F.when(first, F.col("trip.amount")).otherwise(none))
    lost = _entry(F.col("before.vendor_id"), (-F.col("before.amount")).cast(MONEY_TYPE))
    booked = steps.select("month", F.explode(F.when(first, F.array(gained)).otherwise(F.array(gained, lost))).alias("e"))
    booked = booked.select("month", "e.*").groupBy("month", "vendor_id").agg(*[F.sum(c).alias(c) for c in ("change", "new_trips", "billed")])

    balances = read_if_present(spark, f"{target}/statements", STATEMENTS).where(F.col("month") == F.lit(last)).select(F.lit("").alias("month"), "vendor_id", "balance")
    # From the month in which a vendor is first seen on, each month has a statement of it, if only of its balance.
    seen = rows.select("month", F.col("VendorID").alias("vendor_id")).distinct().unionByName(balances.select("month", "vendor_id"))
    seen = seen.groupBy("vendor_id").agg(F.min("month").alias("since"))
    every = seen.select("vendor_id", "since", F.explode(F.array(*map(F.lit, months))).alias("month")).where("month >= since").drop("since")
    parts = booked.unionByName(every, allowMissingColumns=True).unionByName(balances.withColumnRenamed("balance", "change"), allowMissingColumns=True)
    sums = parts.groupBy("month", "vendor_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(_SUM).alias(c) for c in ("change", "new_trips", "billed")])
    balance = F.sum("change").over(Window.partitionBy("vendor_id").orderBy("month")).cast(_SUM)
    statements = sums.withColumn("balance", balance).where("month != ''").select(
        "vendor_id", F.col("new_trips").cast("long"), "billed", (F.col("change") - F.col("billed")).cast(_SUM).alias("adjustments"), "balance", "month"
    )
    # Written from a checkpoint: the last balances are read from the folder that the statements are written to.
    _replace(statements.coalesce(1).checkpoint(), f"{target}/statements")


def _entry(vendor: Column, change: Column, new_trips: Column | None = None, billed: Column | None = None) -> Column:
    """What a trip adds to a vendor's statement."""
    new_trips = F.lit(0).cast("long") if new_trips is None else new_trips
    billed = F.lit(0).cast(MONEY_TYPE) if billed is None else billed
    return F.struct(vendor.alias("vendor_id"), change.alias("change"), new_trips.alias("new_trips"), billed.alias("billed"))


def read_statements(spark: SparkSession, target: str) -> DataFrame:
    """All closed statements: ``statement_month, vendor_id, new_trips, billed, adjustments, balance``."""
    closed = read_if_present(spark, f"{target}/closed", "month string").distinct()
    rows = read_if_present(spark, f"{target}/statements", STATEMENTS).join(closed, "month", "left_semi")
    money = [F.col(c).cast("double").alias(c) for c in ("billed", "adjustments", "balance")]
    return rows.select(F.to_date("month").alias("statement_month"), "vendor_id", "new_trips", *money)
