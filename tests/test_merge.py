"""Incremental merge: any split, stop and resume, or re-applied batch gives the latest versions."""

from __future__ import annotations

import os

from farelane import catalog
from farelane.operators.merge import incremental_merge, read_target
from tests.compare import same_rows

KEYS = ["trip_id", "received_at", "total_amount", "tip_amount"]


def _keys(df):
    return [tuple(r) for r in df.select(*KEYS).collect()]


def test_many_days_take_one_pass(spark, sf0001, workdir):
    from pyspark.sql import functions as F

    trips = catalog.zoned_trips(spark, sf0001)

    def jobs_for(days: int) -> int:
        # The same trips, made up to have arrived on so many days.
        spread = trips.withColumn("received_at", F.timestamp_add("DAY", F.pmod("trip_id", F.lit(days)).cast("int"), F.lit("2024-01-01 08:00:00").cast("timestamp_ntz")))
        target, log = os.path.join(workdir, f"target-{days}"), os.path.join(workdir, f"log-{days}")
        spark.sparkContext.setJobGroup(target, "merge")
        assert len(incremental_merge(spark, spread.repartition(8), target, log)) == days
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(target))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert read_target(spark, target).count() == trips.select("trip_id").distinct().count()
        assert all(sum(f.endswith(".parquet") for f in os.listdir(os.path.join(target, d))) == 1 for d in os.listdir(target) if d.startswith("batch="))
        return jobs

    assert jobs_for(60) <= jobs_for(12) + 1
