"""Fleet questions against brute-force versions over the small tables, odd rows included."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest

from farelane import catalog


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _trips(spark, folder):
    return catalog.zoned_trips(spark, folder).collect()


def _cents(x):
    return int((Decimal(repr(x)) * 100).quantize(Decimal(1), ROUND_HALF_UP)) if x is not None else 0


def test_revenue_restatement(spark, folder):
    versions = defaultdict(list)
    for r in _trips(spark, folder):
        versions[r.trip_id].append(r)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for rows in versions.values():
        ties = lambda r: (r.total_amount is not None, r.total_amount or 0, datetime(2100, 1, 1) - r.tpep_pickup_datetime)
        first = max(rows, key=lambda r: (datetime(2100, 1, 1) - r.received_at, *ties(r)))
        last = max(rows, key=lambda r: (r.received_at, *ties(r)))
        day = want[last.tpep_pickup_datetime.date()]
        day[0] += 1
        day[1] += first.total_amount != last.total_amount
        day[2] += _cents(first.total_amount)
        day[3] += _cents(last.total_amount)
    got = {r[0]: [r[1], r[2], round(r[3] * 100), round(r[4] * 100)] for r in catalog.revenue_restatement_by_day(spark, folder).collect()}
    assert got == want


def test_peak_trips_under_way(spark, folder):
    one = {(r.trip_id, r.tpep_pickup_datetime, r.tpep_dropoff_datetime) for r in _trips(spark, folder)}
    spans = [(a, b) for _, a, b in one if b > a]
    moments = {a for a, _ in spans}
    for a, b in spans:
        day = a.date() + timedelta(days=1)
        while datetime.combine(day, time()) < b:
            moments.add(datetime.combine(day, time()))
            day += timedelta(days=1)
    starts, ends = sorted(a for a, _ in spans), sorted(b for _, b in spans)
    from bisect import bisect_right

    want = {}
    for at in sorted(moments | {datetime.combine(m.date(), time()) for m in moments}):
        n = bisect_right(starts, at) - bisect_right(ends, at)
        if n > want.get(at.date(), (0, None))[0]:
            want[at.date()] = (n, at)
    assert {r[0]: (r[1], r[2]) for r in catalog.peak_trips_under_way_by_day(spark, folder).collect()} == want


def test_poolable_trips(spark, folder):
    one = {(r.PULocationID, r.DOLocationID, r.tpep_pickup_datetime, r.trip_id) for r in _trips(spark, folder) if None not in (r.PULocationID, r.DOLocationID)}
    routes = defaultdict(list)
    for pickup, dropoff, at, trip in one:
        routes[pickup, dropoff].append((at, trip))
    want = defaultdict(lambda: [0, 0])
    for (pickup, _), rows in routes.items():
        for at, trip in rows:
            want[pickup][0] += 1
            want[pickup][1] += any(t != trip and abs(a - at) <= timedelta(minutes=5) for a, t in rows)
    assert {r[0]: [r[1], r[2]] for r in catalog.poolable_trips_by_zone(spark, folder).collect()} == want


def test_overcharge_suspects(spark, folder):
    one = {(r.PULocationID, r.DOLocationID, r.trip_id, r.fare_amount) for r in _trips(spark, folder) if None not in (r.PULocationID, r.DOLocationID) and (r.fare_amount or 0) > 0}
    routes = defaultdict(list)
    for pickup, dropoff, trip, fare in one:
        routes[pickup, dropoff].append((trip, fare))
    want = set()
    for (pickup, dropoff), rows in routes.items():
        usual = median(_cents(f) for _, f in rows)
        want |= {(t, pickup, dropoff, f, len(rows), usual / 100) for t, f in rows if len(rows) >= 20 and _cents(f) > 3 * usual}
    assert {tuple(r)[:6] for r in catalog.overcharge_suspects(spark, folder).collect()} == want


def test_published_trips_have_known_zones_and_times(spark, folder):
    rows = catalog.publish_clean_trips(spark, folder).collect()
    zones = {z.LocationID: (z.Borough, z.Zone) for z in catalog.zones(spark, folder).collect()}
    latest = {r.trip_id: r for r in catalog.latest_trip_versions(spark, folder).collect()}
    good = {
        k: (*zones[r.PULocationID], *zones[r.DOLocationID])
        for k, r in latest.items()
        if r.PULocationID in zones and r.DOLocationID in zones and r.tpep_dropoff_datetime >= r.tpep_pickup_datetime
        and datetime(2024, 1, 1) <= r.tpep_pickup_datetime < datetime(2024, 4, 1)
    }
    assert {r.trip_id: (r.pickup_borough, r.pickup_zone, r.dropoff_borough, r.dropoff_zone) for r in rows} == good


def test_hourly_travel_shares(spark, folder):
    rows = catalog.hourly_travel_by_file_year(spark, folder).collect()
    trips = _trips(spark, folder)
    for hour in (0, 13):
        own = [r for r in trips if r.tpep_pickup_datetime.hour == hour]
        got = next(r for r in rows if (r.file_year, r.hour) == (2024, hour))
        miles = [r.trip_distance for r in own if r.trip_distance is not None]
        assert got.trips == len(own) and got.trip_share == len(own) / len(trips)
        assert got.avg_miles == pytest.approx(sum(miles) / len(miles))
    assert sum(r.trip_share for r in rows if r.file_year == 2015) == pytest.approx(1)
