"""Moves of idle taxis, waiting times and row previews against brute force."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark import TaskContext

from farelane import catalog
from farelane.plans import geo, idle_taxis, sql, zoned
from tests.compare import same_rows


def test_moves_are_as_cheap_as_the_best_of_all_orders():
    rng = np.random.default_rng(2)
    for _ in range(200):
        spare, needed = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 4))
        miles = np.where(rng.random((len(spare), len(needed))) < 0.3, np.inf, rng.integers(1, 20, (len(spare), len(needed))))
        moves = idle_taxis.cheapest_moves(spare, needed, miles)
        assert (moves.sum(axis=1) <= spare).all() and (moves.sum(axis=0) <= needed).all() and not moves[np.isinf(miles)].any()
        # Every taxi and every gap by itself: the best plan is one of the ways to line them up.
        taxis, gaps = np.repeat(np.arange(len(spare)), spare), np.repeat(np.arange(len(needed)), needed)
        if max(len(taxis), len(gaps)) > 6:
            continue
        cost = np.full((max(len(taxis), len(gaps)),) * 2, np.inf)
        cost[: len(taxis), : len(gaps)] = miles[np.ix_(taxis, gaps)]
        best = min((-np.isfinite(c).sum(), c[np.isfinite(c)].sum()) for c in (cost[np.arange(len(cost)), list(order)] for order in permutations(range(len(cost)))))
        assert (-moves.sum(), (moves * np.where(np.isinf(miles), 0, miles)).sum()) == best


def most_taxis(spare: dict, needed: dict, routes: set) -> int:
    """Greatest number of taxis that can move, one augmenting path at a time."""
    sent, total = Counter(), 0

    def path(zone, seen):
        for to in needed:
            if (zone, to) in routes and to not in seen:
                seen.add(to)
                if needed[to] > 0:
                    needed[to] -= 1
                    sent[zone, to] += 1
                    return True
                for other in [z for z, t in sent if t == to and sent[z, t] > 0]:
                    if path(other, seen):
                        sent[other, to] -= 1
                        sent[zone, to] += 1
                        return True
        return False

    for zone, taxis in spare.items():
        for _ in range(taxis):
            total += path(zone, set())
    return total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_hour_moves_as_many_taxis_as_routes_allow(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = catalog.zoned_trips(spark, tables_dir).collect()
    idle, miles = defaultdict(Counter), defaultdict(list)
    for _, a, b, pu, dz in {(r.trip_id, r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.PULocationID, r.DOLocationID) for r in rows}:
        for at, zone, n in ((a, pu, -1), (b, dz, 1)):
            if zone is not None:
                idle[at.replace(minute=0, second=0, microsecond=0)][zone] += n
    for r in rows:
        if r.trip_distance and r.trip_distance > 0 and None not in (r.PULocationID, r.DOLocationID):
            miles[r.PULocationID, r.DOLocationID].append(r.trip_distance)
    plans = defaultdict(list)
    for r in catalog.rebalance_idle_taxis(spark, tables_dir).collect():
        plans[r.hour_start].append(r)
        assert r.taxis > 0 and r.miles == pytest.approx(np.mean(miles[r.from_id, r.to_id]))
    assert plans and set(plans) <= set(idle)
    for hour, zones in idle.items():
        sent, received = Counter(), Counter()
        for r in plans[hour]:
            sent[r.from_id] += r.taxis
            received[r.to_id] += r.taxis
        assert all(n <= zones[z] for z, n in sent.items()) and all(n <= -zones[z] for z, n in received.items())
        assert sent.total() == most_taxis({z: n for z, n in zones.items() if n > 0}, {z: -n for z, n in zones.items() if n < 0}, set(miles))


def test_last_dropoff_skips_the_trip_itself(spark):
    """Made-up trips of one zone: repeated, with several versions and over several days."""
    rng = np.random.default_rng(4)
    start = datetime(2024, 1, 1)
    trips = []
    for _ in range(300):
        a, b = (start + timedelta(hours=int(h)) for h in rng.integers(0, 240, 2))
        trips.append((int(rng.integers(0, 4)) + 2**60, a, b, int(rng.integers(1, 5)), int(rng.integers(1, 5)) if rng.random() < 0.9 else None))
    table = spark.createDataFrame(trips + trips[:50], "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int")
    want = []
    for trip, a, _, pu, _ in set(trips):
        last = max((b for other, _, b, _, dz in trips if dz == pu and other != trip and b <= a), default=None)
        want.append((trip, pu, a, last, None if last is None else (a - last).total_seconds() / 60))
    assert same_rows([tuple(r) for r in idle_taxis.last_dropoff_before_pickup(table).collect()], want) is None
    assert idle_taxis.last_dropoff_before_pickup(table.where("false")).count() == 0


@pytest.mark.parametrize("k", [0, 5, 10**6])
def test_limit_rows(spark, sf0001, k):
    trips = catalog.geo_trips(spark, sf0001)
    got, table = geo.limit_rows(trips, k), Counter(map(tuple, trips.collect()))
    assert got.schema == trips.schema
    rows = Counter(map(tuple, got.collect()))
    assert rows.total() == min(k, table.total()) and rows <= table


def test_preview_opens_no_more_partitions_than_it_needs(spark, workdir):
    def noted(batches):
        open(os.path.join(workdir, str(TaskContext.get().partitionId())), "w").close()
        yield from batches

    rows = spark.range(0, 1000, numPartitions=50)
    assert geo.limit_rows(rows.mapInArrow(noted, rows.schema), 5).count() == 5
    assert os.listdir(workdir) == ["0"]


def test_vendor_shares_in_sql(spark, sf0001):
    trips = catalog.zoned_trips(spark, sf0001)
    got, want = sql.vendor_share_by_month_sql(spark, trips), zoned.vendor_share_by_month(trips)
    assert got.columns == want.columns
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
