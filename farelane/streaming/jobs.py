"""Structured Streaming jobs over the arriving trip feed and raw-line feed.

Each ``start_*`` function takes a streaming DataFrame (see
``farelane.streaming.feeds``), the static zone lookup where needed, an output
folder and a checkpoint folder, starts the query and returns it. Each
``read_*`` function reads the job's current result as a batch DataFrame.

Running aggregates keep one state row per group in the state store and emit
only the groups a batch changed (update mode); the sink keeps the newest row
per group. Static zone lookups are broadcast into every micro-batch. No row is
dropped for lateness unless the job says so.

A job takes what has landed and stops; given ``every`` (such as "1 minute") it
keeps running and looks for new files that often.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farelane.functions.money import cents
from farelane.functions.timeparts import hour_band, hour_of_day, hours_between, instant_wall_clock, wall_clock_instant
from farelane.operators.lookup import known_zone_ids, with_both_zones, with_zone
from farelane.operators.merge import arrival_date_batches
from farelane.operators.versions import latest_versions, version_order
from farelane.plans import lines as line_plans
from farelane.plans.zoned import (
    LATE_AFTER_HOURS,
    NIGHT_END,
    NIGHT_START,
    REVENUE_COMPONENTS,
    SPAN_END,
    SPAN_START,
    late_rows,
    trip_end_time,
)
from farelane.sources.schemas import ZONED_TRIP_COLUMNS, ZONED_TRIPS_SCHEMA
from farelane.streaming.feeds import (
    BATCH_COLUMN,
    FOLD_EVERY,
    batch_writer,
    fold,
    read_appended,
    read_if_present,
    read_latest,
    start_append,
    start_batches,
    triggered,
)

# Width of the pickup-time windows.
WINDOW = "15 minutes"

# How far pickup times may trail the newest pickup seen before a window is final.
WATERMARK_DELAY = "2 hours"

# How far arrival times may trail the newest arrival before an arrival day is final.
ARRIVAL_WATERMARK_DELAY = "6 hours"

# Rows of an arrival day in a micro-batch that go to one file, and the files of a day that has more.
ROWS_PER_FILE = 250_000
FILES_OF_BUSY_DAY = 8

# Delivered rows as they are kept to find repeats.
_DELIVERIES = StructType([*ZONED_TRIPS_SCHEMA.fields, StructField("arrival_day", StringType()), StructField(BATCH_COLUMN, LongType())])

# Quarantine checks of arriving trips, in the order they are applied.
FEED_QUARANTINE_REASONS = ["bad_pickup_zone", "bad_dropoff_zone", "bad_times", "out_of_span"]


# ---- running aggregates -------------------------------------------------------------


def start_night_trips_per_vendor(feed: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Running count of night pickups (23:00:00 to 06:59:59) per vendor."""
    night = feed.where(hour_band("tpep_pickup_datetime", NIGHT_START, NIGHT_END))
    counts = night.groupBy(F.col("VendorID").alias("vendor_id")).agg(F.count(F.lit(1)).alias("night_trips"))
    return start_batches(counts, out, checkpoint, ["vendor_id"], every)


def read_night_trips_per_vendor(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["vendor_id"])


def start_revenue_by_borough(feed: DataFrame, zones: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Running exact sums of the eight fare components per pickup borough.

    Sums are kept in cents as decimals in the state; NULL amounts are skipped
    and an all-NULL component stays NULL.
    """
    t = with_zone(feed, zones, "PULocationID", "pu", ["Borough"]).withColumnRenamed("pu_borough", "borough")
    sums = t.groupBy("borough").agg(*[F.sum(cents(c)).alias(name) for name, c in REVENUE_COMPONENTS])
    return start_batches(sums, out, checkpoint, ["borough"], every)


def read_revenue_by_borough(spark: SparkSession, out: str) -> DataFrame:
    latest = read_latest(spark, out, ["borough"])
    return latest.select("borough", *[F.col(name).cast("double").alias(name) for name, _ in REVENUE_COMPONENTS])


def start_pickups_per_15min_by_borough(feed: DataFrame, zones: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Running trip counts per 15-minute pickup window and pickup borough, late rows included."""
    t = with_zone(feed, zones, "PULocationID", "pu", ["Borough"]).withColumnRenamed("pu_borough", "borough")
    w = F.window("tpep_pickup_datetime", WINDOW)
    counts = t.groupBy(w.alias("w"), "borough").agg(F.count(F.lit(1)).alias("trips"))
    counts = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "borough", "trips"
    )
    return start_batches(counts, out, checkpoint, ["window_start", "borough"], every)


def read_pickups_per_15min_by_borough(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["window_start", "borough"]).select("window_start", "window_end", "borough", "trips")


def start_zone_pair_flows(feed: DataFrame, zones: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Running counts per directed pair of different zone labels."""
    t = with_both_zones(feed.select("PULocationID", "DOLocationID"), zones, ["Zone"])
    kept = t.where(F.col("pu_zone") != F.col("do_zone"))
    counts = kept.groupBy(F.col("pu_zone").alias("pickup_zone"), F.col("do_zone").alias("dropoff_zone")).agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    return start_batches(counts, out, checkpoint, ["pickup_zone", "dropoff_zone"], every)


def read_zone_pair_flows(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["pickup_zone", "dropoff_zone"])


def start_hourly_centroid_from_lines(feed: DataFrame, header: str | None, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Running trips and mean pickup position per pickup hour over arriving raw lines.

    ``header`` is the file's first line (see ``first_line``); lines equal to
    it are dropped. Means are kept as sums and counts in the state.
    """
    lines = feed if header is None else feed.where(F.col("value") != F.lit(header))
    rows = line_plans.centroid_rows(lines)
    agg = rows.groupBy(hour_of_day("pickup_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("lon").alias("avg_lon"), F.avg("lat").alias("avg_lat")
    )
    return start_batches(agg, out, checkpoint, ["hour"], every)


def read_hourly_centroid_from_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["hour"]).orderBy("hour")


def first_line(lines: DataFrame) -> str | None:
    """The text of the lowest-numbered line of a (batch) line table: one small aggregate."""
    row = lines.select(F.min_by("value", "line_no")).first()
    return row[0] if row else None


# ---- upserts and appends ----------------------------------------------------------------


def start_latest_trip_versions(feed: DataFrame, out: str, checkpoint: str, every: str | None = None, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Merge each micro-batch into a table holding the latest version of each trip.

    Each batch writes its own latest version per trip; the table's row for a
    trip is the greatest version over all batches (``read_latest_trip_versions``),
    so a row replaces the stored one only if it is later by received_at, then
    total_amount, then tip_amount. Replaying a batch rewrites the same rows.
    """
    fold_versions = lambda spark, upto: fold(spark, out, ["trip_id"], upto, version_order())
    return start_batches_stateless(feed, out, checkpoint, latest_versions, every, fold_versions, fold_every)


def start_batches_stateless(
    feed: DataFrame, out: str, checkpoint: str, per_batch: Callable[[DataFrame], DataFrame], every: str | None,
    fold_batches: Callable[[SparkSession, int], None], fold_every: int,
) -> StreamingQuery:
    """Start ``feed`` writing ``per_batch(batch)`` of every micro-batch to ``<out>/batch_id=<n>``.

    Every ``fold_every`` batches, ``fold_batches`` is called with the number of the last one.
    """
    write = batch_writer(out)

    def run(batch: DataFrame, batch_id: int) -> None:
        write(per_batch(batch), batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold_batches(batch.sparkSession, batch_id)

    return triggered(feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run), every).start()


def read_latest_trip_versions(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["trip_id"], order=version_order()).select(*ZONED_TRIP_COLUMNS)


def tag_feed_quarantine(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Arriving rows with ``reason``: the first failing check, NULL when clean.

    Zone membership comes from two left joins against the zone ids, broadcast
    behind their size check.
    """
    ids = known_zone_ids(zones)
    pu = ids.select(F.col("_zone_id").alias("_pu_known"))
    do = ids.select(F.col("_zone_id").alias("_do_known"))
    t = feed.join(pu, feed["PULocationID"] == pu["_pu_known"], "left")
    t = t.join(do, t["DOLocationID"] == do["_do_known"], "left")
    pickup = F.col("tpep_pickup_datetime")
    span = (pickup < F.lit(SPAN_START).cast("timestamp_ntz")) | (pickup >= F.lit(SPAN_END).cast("timestamp_ntz"))
    reason = (
        F.when(F.col("_pu_known").isNull(), "bad_pickup_zone")
        .when(F.col("_do_known").isNull(), "bad_dropoff_zone")
        .when(F.col("tpep_dropoff_datetime") < pickup, "bad_times")
        .when(span, "out_of_span")
    )
    return t.select(*ZONED_TRIP_COLUMNS, reason.alias("reason"))


def start_quarantine_zoned_trips(
    feed: DataFrame, zones: DataFrame, clean_out: str, quarantine_out: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append clean rows to ``clean_out`` and failing rows with a reason to ``quarantine_out``.

    Both writes of a micro-batch go to that batch's own folder in each table,
    so a replayed batch replaces exactly what it wrote before.
    """
    tagged = tag_feed_quarantine(feed, zones)
    write_clean = batch_writer(clean_out)
    write_quarantine = batch_writer(quarantine_out)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_clean(batch.where(F.col("reason").isNull()).drop("reason"), batch_id)
        write_quarantine(batch.where(F.col("reason").isNotNull()), batch_id)
        batch.unpersist()

    return triggered(tagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run), every).start()


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, out)


def start_late_row_alerts(feed: DataFrame, out: str, checkpoint: str, late_after_hours: float = 24.0, every: str | None = None) -> StreamingQuery:
    """Append an alert for every row received more than a day after its trip ended."""
    return start_append(late_rows(feed, late_after_hours), out, checkpoint, every)


def start_drop_repeated_deliveries(feed: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append each distinct delivered row once, dropping exact repeats however late they come.

    Exact repeats are equal in every column, ``received_at`` included, so a
    micro-batch is compared only with what earlier ones wrote for its own
    arrival days, and nothing has to be kept in memory between them.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ZONED_TRIP_COLUMNS, arrival_date_batches(batch).alias("arrival_day"))
        days = dict(rows.groupBy("arrival_day").count().collect())
        held = read_if_present(batch.sparkSession, out, _DELIVERIES)
        held = held.where(F.col("arrival_day").isin([*days]) & (F.col(BATCH_COLUMN) < batch_id)).drop(BATCH_COLUMN)
        new = rows.subtract(held).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        # A day is one file, or several if it has many rows.
        busy = F.col("arrival_day").isin([day for day, n in days.items() if n > ROWS_PER_FILE])
        new = new.repartition("arrival_day", F.when(busy, F.pmod(F.xxhash64("trip_id"), F.lit(FILES_OF_BUSY_DAY))))
        new = new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        new.partitionBy("arrival_day", BATCH_COLUMN).parquet(out)

    return triggered(feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run), every).start()


def read_distinct_deliveries(spark: SparkSession, out: str) -> DataFrame:
    return read_if_present(spark, out, _DELIVERIES).select(*ZONED_TRIP_COLUMNS)


def start_windowed_pickups_with_watermark(
    feed: DataFrame, out: str, checkpoint: str, delay: str = WATERMARK_DELAY, every: str | None = None
) -> StreamingQuery:
    """15-minute pickup counts emitted once final: when the pickup-time watermark passes the window.

    Rows whose pickup window is already final when they arrive are dropped.
    """
    t = feed.withColumn("_pickup", wall_clock_instant("tpep_pickup_datetime")).withWatermark("_pickup", delay)
    counts = t.groupBy(F.window("_pickup", WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("trips"))
    counts = counts.select(
        instant_wall_clock("w.start").alias("window_start"), instant_wall_clock("w.end").alias("window_end"), "trips"
    )
    return start_append(counts, out, checkpoint, every)


def start_late_rows_per_day_with_watermark(
    feed: DataFrame,
    out: str,
    checkpoint: str,
    delay: str = ARRIVAL_WATERMARK_DELAY,
    late_after_hours: float = LATE_AFTER_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Late-arrival counts per pickup date, appended one arrival day at a time once that day is final.

    Rows are counted per (pickup date, arrival day): ``rows``, ``late`` (received
    more than ``late_after_hours`` after the trip ended) and the greatest lag.
    The arrival day is a one-day window on ``received_at`` with a watermark
    ``delay`` behind the newest arrival, so a (pickup date, arrival day) row
    is written once, when the watermark passes the end of its arrival day,
    and its state is then dropped: the state holds only the open arrival days.
    A row received after its arrival day was finalized is dropped. Rows
    without ``received_at`` have no arrival day and are left out.
    """
    t = feed.where(F.col("received_at").isNotNull()).select(
        F.to_date("tpep_pickup_datetime").alias("pickup_date"),
        wall_clock_instant("received_at").alias("_arrival"),
        hours_between(trip_end_time(), F.col("received_at")).alias("lag"),
    )
    counts = (
        t.withWatermark("_arrival", delay)
        .groupBy("pickup_date", F.window("_arrival", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > late_after_hours).alias("late"),
            F.max("lag").alias("max_lag_hours"),
        )
    )
    counts = counts.select(
        "pickup_date", F.to_date(instant_wall_clock("w.start")).alias("arrival_date"), "rows", "late", "max_lag_hours"
    )
    return start_append(counts, out, checkpoint, every)


def read_late_rows_per_day(spark: SparkSession, out: str) -> DataFrame:
    """Per pickup date, over every arrival day final so far: rows, late rows, greatest lag, last arrival day."""
    t = spark.read.parquet(out)
    return (
        t.groupBy("pickup_date")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("late").alias("late"),
            F.max("max_lag_hours").alias("max_lag_hours"),
            F.max("arrival_date").alias("last_arrival_date"),
        )
        .orderBy("pickup_date")
    )


def read_appended_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
