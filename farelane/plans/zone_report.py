"""A report of trips and revenue per pickup date and zone that follows daily deliveries.

Every batch of deliveries (one arrival day) adds trips, and corrects earlier
ones. The report is kept as the changes each batch made to it
(``<target>/changes/batch=<day>``: trips and cents gained or lost per pickup
date and zone), so applying a batch writes only what it changed and the report
is the sum of all changes. Beside it, ``<target>/versions/batch=<day>`` holds
the latest row of every trip that the batch delivered, from which later batches
know what they replace.

A batch replaces its own folders, so applying it again changes nothing, and it
is logged only after both are written, so a stopped run resumes with it. If
rows are added to a day that was applied already, the changes of that day and
those after it are worked out again from the stored versions; only the added
rows have to be passed in (``farelane.sources.arrivals`` finds them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.money import MONEY_TYPE, cents
from farelane.functions.timeparts import micros_between
from farelane.operators.merge import BATCH_COLUMN, arrival_date_batches, arrival_date_range, batch_states, merged_batches
from farelane.streaming.feeds import read_if_present

VERSIONS = f"trip_id bigint, version struct<received_at:timestamp_ntz,total:double,before:bigint,zone:int,day:date,revenue:{MONEY_TYPE}>, batch string"
CHANGES = "pickup_date date, zone_id int, trips bigint, revenue decimal(38,2), batch string"


def _version() -> Column:
    """What the report needs of a row, comparing as rows of one trip do: the greatest counts.

    Later arrival wins, then the greater total, the earlier pickup and the
    smaller zone id, missing values last.
    """
    pickup = F.col("tpep_pickup_datetime")
    return F.struct(
        F.col("received_at"),
        F.col("total_amount").alias("total"),
        micros_between(pickup, F.lit("1970-01-01").cast("timestamp_ntz")).alias("before"),
        (-F.col("PULocationID")).alias("zone"),
        F.to_date(pickup).alias("day"),
        F.coalesce(cents("total_amount"), F.lit(0).cast(MONEY_TYPE)).alias("revenue"),
    )


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(path)


def refresh(spark: SparkSession, trips: DataFrame, target: str, stop_after: int | None = None) -> list[str]:
    """Apply the batches of ``trips`` that the report at ``target`` lacks, in date order; returns their days.

    So are later days that were applied before, as their changes may differ now.
    All of them are applied in one job: each trip's versions are put in the
    order of their batches, and every one takes the place of the one before.
    ``stop_after`` applies that many batches at most; a later call resumes.
    Rows without a trip id are left out.
    """
    keyed = trips.where(F.col("trip_id").isNotNull()).withColumn("_batch_key", arrival_date_batches(trips))
    states, done = batch_states(keyed), merged_batches(spark, f"{target}/log")
    fresh = [day for day, state in sorted(states.items()) if state not in done.get(day, ())][:stop_after]
    if not fresh:
        return []
    pending = sorted({*fresh, *(day for day in done if day > fresh[0])})
    rows = keyed.where(arrival_date_range(fresh) & F.col("_batch_key").isin(fresh))
    rows = rows.select("trip_id", _version().alias("version"), F.col("_batch_key").alias(BATCH_COLUMN))
    held = read_if_present(spark, f"{target}/versions", VERSIONS).where(F.col(BATCH_COLUMN).isin(fresh))
    latest = rows.unionByName(held).groupBy("trip_id", BATCH_COLUMN).agg(F.max("version").alias("version"))
    _replace(latest.checkpoint(), f"{target}/versions")
    versions = read_if_present(spark, f"{target}/versions", VERSIONS)
    new = versions.where(F.col(BATCH_COLUMN).isin(pending))
    held = versions.where(F.col(BATCH_COLUMN) < pending[0]).join(new.select("trip_id").distinct(), "trip_id", "left_semi")
    held = held.groupBy("trip_id").agg(F.max("version").alias("version")).withColumn(BATCH_COLUMN, F.lit(""))
    order = Window.partitionBy("trip_id").orderBy(BATCH_COLUMN)
    steps = held.unionByName(new).select(
        BATCH_COLUMN,
        F.max("version").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
        F.max("version").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("new"),
    )
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")))
    moved = steps.where(F.col(BATCH_COLUMN) != "").select(BATCH_COLUMN, F.explode(sides).alias("s")).where("s.v is not null")
    changes = moved.groupBy(F.col("s.v.day").alias("pickup_date"), (-F.col("s.v.zone")).alias("zone_id"), BATCH_COLUMN).agg(
        F.sum("s.sign").alias("trips"), F.sum(F.col("s.v.revenue") * F.col("s.sign")).cast("decimal(38,2)").alias("revenue")
    )
    # An empty change for every batch, so that its folder is replaced even if it changed nothing.
    nothing = spark.createDataFrame([(None, None, 0, None, day) for day in pending], CHANGES)
    _replace(changes.where("trips != 0 or revenue != 0").unionByName(nothing), f"{target}/changes")
    log = [(day, states[day]) for day in fresh]
    spark.createDataFrame(log, f"{BATCH_COLUMN} string, state bigint").write.mode("append").parquet(f"{target}/log")
    return pending


def read_report(spark: SparkSession, target: str) -> DataFrame:
    """``pickup_date, zone_id, trips, revenue, last_changed``, one row per date and zone that has trips.

    ``last_changed`` is the day of the latest batch that changed the row.
    """
    changed = F.when((F.col("trips") != 0) | (F.col("revenue") != 0), F.col(BATCH_COLUMN))
    report = read_if_present(spark, f"{target}/changes", CHANGES).groupBy("pickup_date", "zone_id").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").cast("double").alias("revenue"), F.max(changed.try_cast("date")).alias("last_changed")
    )
    return report.where("trips > 0")
