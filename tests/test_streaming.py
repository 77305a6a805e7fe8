"""Stream jobs: results after the whole feed equal the batch question, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import re
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farelane import catalog
from farelane.plans import zoned as zoned_plans
from farelane.streaming import closed_hours, jobs
from farelane.streaming.feeds import STATE_PARTITIONS, batch_writer, fold, line_feed, read_latest, start_batches, trip_feed
from tests.compare import same_rows


def _land(trips, feed_dir: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Write ``trips`` into ``feed_dir`` as ``parts`` files in received_at order (files start..stop-1)."""
    order = Window.orderBy("received_at", "trip_id")
    ranked = trips.withColumn("_part", F.floor(F.percent_rank().over(order) * parts * 0.9999).cast("int"))
    for i in range(start, parts if stop is None else stop):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(feed_dir)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_night_counts_survive_a_restart(spark, sf0001, workdir):
    trips = catalog.zoned_trips(spark, sf0001)
    feed, out, ck = (os.path.join(workdir, n) for n in ("feed", "out", "ck"))
    _land(trips, feed, 4, 0, 2)
    _run(jobs.start_night_trips_per_vendor(trip_feed(spark, feed, 1), out, ck))
    _land(trips, feed, 4, 2, 4)
    _run(jobs.start_night_trips_per_vendor(trip_feed(spark, feed, 1), out, ck))
    got = [tuple(r) for r in jobs.read_night_trips_per_vendor(spark, out).collect()]
    want = [tuple(r) for r in zoned_plans.night_trips_per_vendor(trips).collect()]
    assert same_rows(got, want) is None


def test_revenue_stream_matches_batch(spark, sf0001, workdir):
    trips, zones = catalog.zoned_trips(spark, sf0001), catalog.zones(spark, sf0001)
    feed, out, ck = (os.path.join(workdir, n) for n in ("feed", "out", "ck"))
    _land(trips, feed, 3)
    _run(jobs.start_revenue_by_borough(trip_feed(spark, feed, 1), zones, out, ck))
    got = [tuple(r) for r in jobs.read_revenue_by_borough(spark, out).collect()]
    want = [tuple(r) for r in zoned_plans.revenue_by_borough(trips, zones).collect()]
    assert same_rows(got, want) is None


@pytest.fixture()
def many_partitions(spark):
    """A session whose shuffles have more partitions than a running aggregate needs."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    yield
    assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_running_aggregates_keep_few_state_partitions(spark, sf0001, workdir, many_partitions):
    trips, zones = catalog.zoned_trips(spark, sf0001), catalog.zones(spark, sf0001)
    feed, lines = os.path.join(workdir, "feed"), os.path.join(workdir, "lines")
    _land(trips, feed, 1)
    catalog.trip_lines(spark, sf0001).coalesce(1).write.parquet(lines)
    for name, start in (
        ("pairs", lambda *to: jobs.start_zone_pair_flows(trip_feed(spark, feed), zones, *to)),
        ("windows", lambda *to: jobs.start_windowed_pickups_with_watermark(trip_feed(spark, feed), *to)),
        ("late days", lambda *to: jobs.start_late_rows_per_day_with_watermark(trip_feed(spark, feed), *to)),
        ("revenue", lambda *to: jobs.start_revenue_by_borough(trip_feed(spark, feed), zones, *to)),
        ("centroid", lambda *to: jobs.start_hourly_centroid_from_lines(line_feed(spark, lines), None, *to)),
    ):
        query = start(os.path.join(workdir, name), os.path.join(workdir, f"{name}-ck"))
        _run(query)
        assert {o["numShufflePartitions"] for p in query.recentProgress for o in p["stateOperators"]} == {STATE_PARTITIONS}


def test_replayed_batch_changes_nothing(spark, workdir):
    out = os.path.join(workdir, "t")
    write = batch_writer(out)
    a = spark.createDataFrame([(1, 5), (2, 7)], "k int, n bigint")
    b = spark.createDataFrame([(1, 6)], "k int, n bigint")
    write(a, 0)
    write(b, 1)
    write(b, 1)
    assert sorted(tuple(r) for r in read_latest(spark, out, ["k"]).collect()) == [(1, 6), (2, 7)]


def test_repeats_dropped_and_late_alerts(spark, sf0001, workdir):
    trips = catalog.zoned_trips(spark, sf0001)
    feed = os.path.join(workdir, "feed")
    _land(trips, feed, 3)
    out, ck = os.path.join(workdir, "distinct"), os.path.join(workdir, "ck1")
    _run(jobs.start_drop_repeated_deliveries(trip_feed(spark, feed, 1), out, ck))
    assert jobs.read_distinct_deliveries(spark, out).count() == trips.distinct().count()
    # An early day delivered again, with one row that was never seen.
    early = trips.orderBy("received_at").limit(20)
    early.unionByName(early.limit(1).withColumn("tip_amount", F.lit(12345.0))).coalesce(1).write.mode("append").parquet(feed)
    _run(jobs.start_drop_repeated_deliveries(trip_feed(spark, feed, 1), out, ck))
    assert jobs.read_distinct_deliveries(spark, out).count() == trips.distinct().count() + 1
    alerts, ck2 = os.path.join(workdir, "alerts"), os.path.join(workdir, "ck2")
    _run(jobs.start_late_row_alerts(trip_feed(spark, feed, 1), alerts, ck2))
    assert spark.read.parquet(alerts).count() == zoned_plans.late_rows(trips).count()


def test_late_rows_per_day_counts_only_final_arrival_days(spark, sf0001, workdir):
    trips = catalog.zoned_trips(spark, sf0001)
    feed = os.path.join(workdir, "feed")
    _land(trips, feed, 4)
    out, ck = os.path.join(workdir, "late_days"), os.path.join(workdir, "ck")
    _run(jobs.start_late_rows_per_day_with_watermark(trip_feed(spark, feed, 1), out, ck, delay="6 hours"))
    got = jobs.read_late_rows_per_day(spark, out)
    # The last watermark is the newest arrival less the delay; an arrival day is
    # final once its end is at or before it.
    watermark = trips.select(F.max("received_at") - F.expr("INTERVAL 6 HOURS")).first()[0]
    final = trips.where(F.date_add(F.to_date("received_at"), 1).cast("timestamp_ntz") <= F.lit(watermark))
    want = zoned_plans.late_arrival_by_day(final)
    rows = [tuple(r) for r in got.drop("last_arrival_date").collect()]
    assert same_rows(rows, [tuple(r) for r in want.collect()]) is None
    assert final.count() > 0
    assert got.agg(F.max("last_arrival_date")).first()[0] < watermark.date()


def test_late_rows_per_day_resumes_after_a_stop(spark, sf0001, workdir):
    trips = catalog.zoned_trips(spark, sf0001)
    whole, split = os.path.join(workdir, "whole"), os.path.join(workdir, "split")
    _land(trips, whole, 4)
    out1, ck1 = os.path.join(workdir, "out1"), os.path.join(workdir, "ck1")
    _run(jobs.start_late_rows_per_day_with_watermark(trip_feed(spark, whole, 1), out1, ck1))
    out2, ck2 = os.path.join(workdir, "out2"), os.path.join(workdir, "ck2")
    _land(trips, split, 4, 0, 2)
    _run(jobs.start_late_rows_per_day_with_watermark(trip_feed(spark, split, 1), out2, ck2))
    _land(trips, split, 4, 2, 4)
    _run(jobs.start_late_rows_per_day_with_watermark(trip_feed(spark, split, 1), out2, ck2))
    once = [tuple(r) for r in jobs.read_late_rows_per_day(spark, out1).collect()]
    resumed = [tuple(r) for r in jobs.read_late_rows_per_day(spark, out2).collect()]
    assert once
    assert same_rows(resumed, once) is None


def test_folds_change_no_result(spark, sf0001, workdir):
    trips = catalog.zoned_trips(spark, sf0001)
    feed, out, ck = (os.path.join(workdir, n) for n in ("feed", "out", "ck"))
    want = sorted(tuple(r) for r in trips.groupBy(F.coalesce("PULocationID", F.lit(-1))).count().collect())

    def run():
        counts = trip_feed(spark, feed, 1).groupBy(F.coalesce("PULocationID", F.lit(-1)).alias("zone")).agg(F.count("*").alias("n"))
        _run(start_batches(counts, out, ck, ["zone"], fold_every=2))

    _land(trips, feed, 5, 0, 3)
    run()
    _land(trips, feed, 5, 3, 5)
    run()
    latest = read_latest(spark, out, ["zone"])
    assert sorted(tuple(r) for r in latest.collect()) == want
    # Two folds were made; only the batch after the last one is read beside its snapshot.
    assert spark.read.parquet(f"{out}-folds/log").count() == 2
    assert re.search(r"PartitionFilters: \[[^]]*batch_id#\d+L? > 3", latest._jdf.queryExecution().toString())
    fold(spark, out, ["zone"], 4)
    assert sorted(tuple(r) for r in read_latest(spark, out, ["zone"]).collect()) == want


def test_a_job_keeps_running_until_stopped(spark, sf0001, workdir):
    trips = catalog.zoned_trips(spark, sf0001)
    feed, out, ck = (os.path.join(workdir, n) for n in ("feed", "out", "ck"))
    _land(trips, feed, 2, 0, 1)
    query = jobs.start_night_trips_per_vendor(trip_feed(spark, feed), out, ck, every="1 second")
    query.processAllAvailable()
    _land(trips, feed, 2, 1, 2)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    got = [tuple(r) for r in jobs.read_night_trips_per_vendor(spark, out).collect()]
    assert same_rows(got, [tuple(r) for r in zoned_plans.night_trips_per_vendor(trips).collect()]) is None


def test_closed_hours_count_or_set_aside_every_row(spark, sf0001, workdir):
    trips = catalog.zoned_trips(spark, sf0001)
    feed, out, ck = (os.path.join(workdir, n) for n in ("feed", "out", "ck"))
    _land(trips, feed, 5, 0, 3)
    _run(closed_hours.start_hourly_zone_pickups(trip_feed(spark, feed, 1), out, ck))
    before = {(r.zone_id, r.hour_start): r.pickups for r in closed_hours.read_hourly_zone_pickups(spark, out).collect()}
    _land(trips, feed, 5, 3, 5)
    _run(closed_hours.start_hourly_zone_pickups(trip_feed(spark, feed, 1), out, ck))
    rows = closed_hours.read_hourly_zone_pickups(spark, out).collect()
    got = {(r.zone_id, r.hour_start): r.pickups for r in rows}
    assert len(got) == len(rows) and before and before.items() <= got.items()

    def hours(df):
        return df.select("PULocationID", "tpep_pickup_datetime", "received_at").collect()

    # One pass in order of arrival tells which rows were in time whatever the batches.
    every, sure, newest, day = {}, {}, dt.datetime.min + dt.timedelta(days=9), dt.timedelta(days=1)
    arrived = sorted(hours(trips), key=lambda r: r.received_at)
    latest = max(r.tpep_pickup_datetime for r in arrived)
    for at, same in groupby(arrived, key=lambda r: r.received_at):
        same = list(same)
        newest = max(newest, *(r.tpep_pickup_datetime for r in same))
        for r in same:
            key = (r.PULocationID, r.tpep_pickup_datetime.replace(minute=0, second=0, microsecond=0))
            if key[1] + dt.timedelta(hours=1) <= latest - day:
                every[key] = every.get(key, 0) + 1
                sure[key] = sure.get(key, 0) + (key[1] + dt.timedelta(hours=1) > newest - day)
    late = {}
    for r in hours(closed_hours.read_late_pickups(spark, out)):
        key = (r.PULocationID, r.tpep_pickup_datetime.replace(minute=0, second=0, microsecond=0))
        late[key] = late.get(key, 0) + 1
    assert late and set(got) | set(late) == set(every)
    assert all(got.get(k, 0) + late.get(k, 0) == n and got.get(k, 0) >= sure[k] for k, n in every.items())


def test_open_hours_are_few_files(spark, sf0001, workdir, many_partitions):
    trips = catalog.zoned_trips(spark, sf0001)
    feed, out, ck = (os.path.join(workdir, n) for n in ("feed", "out", "ck"))
    _land(trips, feed, 1)
    _run(closed_hours.start_hourly_zone_pickups(trip_feed(spark, feed), out, ck))
    assert 0 < len(spark.read.parquet(f"{out}/closed").inputFiles()) <= STATE_PARTITIONS


def test_windows_are_final_once_the_watermark_passes(spark, workdir):
    feed, out, ck = (os.path.join(workdir, n) for n in ("feed", "out", "ck"))
    for hours in (["10:01", "10:14", "10:16"], ["14:00"], ["10:02", "12:10"], ["18:00"]):
        times = [(dt.datetime.fromisoformat(f"2024-01-05T{h}:00"),) for h in hours]
        spark.createDataFrame(times, "tpep_pickup_datetime timestamp_ntz").coalesce(1).write.mode("append").parquet(feed)
        _run(jobs.start_windowed_pickups_with_watermark(trip_feed(spark, feed, 1), out, ck))
    got = {(f"{r.window_start:%H:%M}", f"{r.window_end:%H:%M}", r.trips) for r in spark.read.parquet(out).collect()}
    # 10:02 came after its window was final.
    assert got == {("10:00", "10:15", 2), ("10:15", "10:30", 1), ("12:00", "12:15", 1), ("14:00", "14:15", 1)}


def test_an_arrival_day_is_few_files(spark, sf0001, workdir):
    trips = catalog.zoned_trips(spark, sf0001)
    feed, out, ck = (os.path.join(workdir, n) for n in ("feed", "out", "ck"))
    trips.repartition(8).write.parquet(feed)
    _run(jobs.start_drop_repeated_deliveries(trip_feed(spark, feed), out, ck))
    files = spark.read.parquet(out).select("arrival_day", "_metadata.file_path").distinct().groupBy("arrival_day").count()
    assert files.agg(F.max("count")).first()[0] == 1
    assert jobs.read_distinct_deliveries(spark, out).count() == trips.distinct().count()
