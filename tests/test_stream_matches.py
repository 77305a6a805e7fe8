"""Corrections and busy spells from the feed equal those of the whole table, whatever the micro-batches."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farelane import catalog
from farelane.streaming import busy_spells
from farelane.streaming.feeds import trip_feed
from tests.compare import same_rows
from tests.test_streaming import _land, _run


@pytest.fixture(params=["sf0.001", "odd"])
def trips(spark, request):
    return catalog.zoned_trips(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def _in_two_runs(spark, trips, workdir, start, **options):
    """Run the job on the first half of the feed, and again once the rest has arrived; the folder it wrote."""
    feed, out, ck = (os.path.join(workdir, n) for n in ("feed", "out", "ck"))
    for first, last in ((0, 2), (2, 5)):
        _land(trips, feed, 5, first, last)
        _run(start(trip_feed(spark, feed, 1), out, ck, **options))
    return out


def test_busy_spells(spark, trips, workdir):
    times = defaultdict(list)
    for r in trips.collect():
        times[r.PULocationID].append(r.tpep_pickup_datetime)
    want = []
    for zone, pickups in times.items():
        spell = None
        for at in sorted(pickups):
            if spell and at - spell[2] < timedelta(minutes=10):
                spell[2:] = at, spell[3] + 1
            else:
                spell = [zone, at, at, 1]
                want.append(spell)
    # Arrival in pickup order of odd and even trips in turn, so that later batches connect earlier spells.
    mixed = trips.withColumn("received_at", F.when(F.col("trip_id") % 2 == 0, F.col("received_at")).otherwise(F.timestamp_add("DAY", F.lit(100), "received_at")))
    out = _in_two_runs(spark, mixed, workdir, busy_spells.start_busy_spells, fold_every=2)
    assert same_rows([tuple(r) for r in busy_spells.read_busy_spells(spark, out).collect()], [tuple(s) for s in want]) is None
    assert os.path.exists(f"{out}-folds/log")
