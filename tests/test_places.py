"""Places, boxes, dense areas and the flow backbone against brute force."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from math import floor

import pytest

from farelane import catalog
from tests.compare import same_rows

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _number(text):
    return Decimal(text.strip(" ")) if text and NUMBER.fullmatch(text.strip(" ")) else None


def _cells(trips):
    """Trip rows with a usable pickup position and their cells."""
    for r in trips.collect():
        x, y = _number(r.pickup_longitude), _number(r.pickup_latitude)
        if x and y and abs(x) <= 180 and abs(y) <= 90:
            yield r, (floor(x * 1000), floor(y * 1000))


def test_backbone(spark, folder):
    zones = {r.LocationID for r in catalog.zones(spark, folder).collect()}
    links = Counter()
    for r in catalog.zoned_trips(spark, folder).collect():
        a, b = r.PULocationID, r.DOLocationID
        if a != b and a in zones and b in zones:
            links[min(a, b), max(a, b)] += 1
    group, want = {z: z for z in zones}, []
    for (a, b), n in sorted(links.items(), key=lambda e: (-e[1], e[0])):
        if group[a] != group[b]:
            old, new = group[a], group[b]
            group = {z: new if g == old else g for z, g in group.items()}
            want.append((a, b, n))
    assert sorted(map(tuple, catalog.zone_flow_backbone(spark, folder).collect())) == sorted(want)
