"""Demand levels: least cost against all divisions, and levels of zones with a known change."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane import catalog
from farelane.plans.demand_levels import level_starts, zone_demand_levels


def _cost(counts, starts, price):
    parts = np.split(counts, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * price * np.mean(np.diff(counts) ** 2) / 2


def _divisions(n, shortest):
    yield [0]
    for cut in range(shortest, n - shortest + 1):
        for rest in _divisions(n - cut, shortest):
            yield [0, *(cut + k for k in rest)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=2, max_size=13), st.sampled_from([0.5, 2.0, 15.0]))
def test_no_division_costs_less(values, price):
    counts = np.array(values, float)
    starts = level_starts(counts, 3, price)
    assert all(b - a >= 3 for a, b in zip(starts, starts[1:])) and (len(starts) == 1 or len(counts) - starts[-1] >= 3)
    best = min(_cost(counts, s, price) for s in _divisions(len(counts), 3))
    assert _cost(counts, starts, price) <= best * (1 + 1e-9) + 1e-9


def test_a_lasting_change_and_a_constant_zone(spark):
    start, rows = date(2024, 1, 1), []
    for day in range(40):
        at = datetime(2024, 1, 1, 23, 59, 59) + timedelta(days=day)
        rows += [(7, at)] * (2 if day < 25 else 9) + [(8, at)] * 3 + [(None, at)]
    rows += [(7, datetime(2023, 12, 31, 23, 59, 59)), (9, datetime(2024, 2, 10)), (8, None)]
    trips = spark.createDataFrame(rows, "PULocationID int, tpep_pickup_datetime timestamp_ntz")
    got = sorted(tuple(r) for r in zone_demand_levels(trips, start, date(2024, 2, 9)).collect())
    assert got == [
        (7, start, date(2024, 1, 25), 2.0),
        (7, date(2024, 1, 26), date(2024, 2, 9), 9.0),
        (8, start, date(2024, 2, 9), 3.0),
    ]


def test_levels_cover_the_quarter_and_hold_all_pickups(spark, sf0001):
    trips = catalog.zoned_trips(spark, sf0001)
    total, days = {}, {}
    for zone, a, b, mean in catalog.zone_demand_levels(spark, sf0001).collect():
        length = (b - a).days + 1
        assert length >= 14
        total[zone], days[zone] = total.get(zone, 0) + mean * length, days.get(zone, 0) + length
    assert set(days.values()) == {91}
    inside = trips.where("PULocationID is not null and tpep_pickup_datetime >= '2024-01-01' and tpep_pickup_datetime < '2024-04-01'")
    want = {r[0]: r[1] for r in inside.groupBy("PULocationID").count().collect()}
    assert {z: round(n) for z, n in total.items()} == want
