"""Pickups per zone and hour, issued once and for all when the hour is closed.

The watermark is the latest pickup that has arrived less a delay; an hour is
closed once it ends at or before the watermark. Spark's own watermarks drop late
rows without a trace, so this job keeps the watermark and the counts of open
hours itself, in small tables that every micro-batch writes anew from those of
the one before. A replayed batch therefore gives the same rows again.

Under the output folder, ``closed`` holds the final counts, ``late`` the rows
that came after their hour was closed, ``open`` the counts still growing and
``newest`` the latest pickup, each in folders per micro-batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from farelane.sources.schemas import ZONED_TRIP_COLUMNS, ZONED_TRIPS_SCHEMA
from farelane.streaming.feeds import BATCH_COLUMN, batch_writer, read_if_present, start_aggregate, triggered

HOURLY = "zone_id int, hour_start timestamp_ntz, pickups bigint"


def hour_start(ts: str) -> Column:
    """The full hour of a wall-clock time, whatever the session's time zone."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def start_hourly_zone_pickups(
    feed: DataFrame, out: str, checkpoint: str, delay: timedelta = timedelta(days=1), every: str | None = None
) -> StreamingQuery:
    """Append the pickups of every (pickup zone, hour) once the hour is closed.

    Every row with a pickup time is counted or, if its hour was closed before
    its micro-batch began, written to the late table. Repeated deliveries count
    each time; a missing zone id is a zone of its own.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, last = batch.sparkSession, f"{BATCH_COLUMN}={batch_id - 1}"
        before = read_if_present(spark, f"{out}/newest/{last}", "pickup timestamp_ntz").agg(F.max("pickup")).first()[0]
        rows = batch.where(F.col("tpep_pickup_datetime").isNotNull()).withColumn("hour_start", hour_start("tpep_pickup_datetime")).persist()
        arrived = rows.agg(F.max("tpep_pickup_datetime")).first()[0]
        newest = max((t for t in (before, arrived) if t is not None), default=None)

        def closed_at(latest) -> Column:
            if latest is None:
                return F.lit(False)
            return F.col("hour_start") <= F.lit(str(latest - delay - timedelta(hours=1))).cast("timestamp_ntz")

        counted = rows.where(~closed_at(before)).groupBy(F.col("PULocationID").alias("zone_id"), "hour_start").agg(F.count("*").alias("pickups"))
        counts = read_if_present(spark, f"{out}/open/{last}", HOURLY).unionByName(counted)
        counts = counts.groupBy("zone_id", "hour_start").agg(F.sum("pickups").alias("pickups")).persist()
        batch_writer(f"{out}/late")(rows.where(closed_at(before)).select(*ZONED_TRIP_COLUMNS), batch_id)
        batch_writer(f"{out}/closed")(counts.where(closed_at(newest)), batch_id)
        batch_writer(f"{out}/open")(counts.where(~closed_at(newest)), batch_id)
        batch_writer(f"{out}/newest")(spark.createDataFrame([(newest,)], "pickup timestamp_ntz"), batch_id)
        counts.unpersist()
        rows.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return start_aggregate(triggered(writer, every), feed.sparkSession)


def read_hourly_zone_pickups(spark: SparkSession, out: str) -> DataFrame:
    """``zone_id, hour_start, pickups`` of all hours closed so far."""
    return read_if_present(spark, f"{out}/closed", f"{HOURLY}, {BATCH_COLUMN} bigint").drop(BATCH_COLUMN)


def read_late_pickups(spark: SparkSession, out: str) -> DataFrame:
    """The rows that came too late to count."""
    schema = StructType([*ZONED_TRIPS_SCHEMA.fields, StructField(BATCH_COLUMN, LongType())])
    return read_if_present(spark, f"{out}/late", schema).drop(BATCH_COLUMN)
