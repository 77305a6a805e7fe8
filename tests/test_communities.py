"""Communities can't be bettered by any single move or merger, and are connected."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from farelane import catalog


def quality(weights: dict[tuple[int, int], float], label: dict[int, int]) -> float:
    total = sum(weights.values())
    inside, held = 0.0, {}
    for (a, b), w in weights.items():
        inside += w * (label[a] == label[b])
        for v in (a, b):
            held[label[v]] = held.get(label[v], 0) + w
    return inside / total - sum((k / (2 * total)) ** 2 for k in held.values())


def check(weights: dict[tuple[int, int], float], rows: list[tuple]) -> None:
    label = {v: c for v, c, _ in rows}
    best = quality(weights, label)
    assert all(abs(q - best) < 1e-9 for _, _, q in rows)
    names = sorted(set(label.values()))
    for c in names:
        members = {v for v in label if label[v] == c}
        assert min(members) == c
        reached, todo = {c}, [c]
        while todo:
            v = todo.pop()
            near = {b if a == v else a for a, b in weights if v in (a, b)} & members - reached
            reached |= near
            todo += near
        assert reached == members
    for v in label:
        assert max(quality(weights, label | {v: c}) for c in [*names, -1]) <= best + 1e-9
    for n, a in enumerate(names):
        for b in names[:n]:
            assert quality(weights, {v: b if c == a else c for v, c in label.items()}) <= best + 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_zones(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    zones = {r[0] for r in duckdb.sql(f"SELECT DISTINCT LocationID FROM '{tables_dir}/zones.parquet' WHERE LocationID IS NOT NULL").fetchall()}
    weights: dict[tuple[int, int], float] = {}
    for a, b in duckdb.sql(f"SELECT PULocationID, DOLocationID FROM '{tables_dir}/zoned_trips.parquet'").fetchall():
        if a != b and a in zones and b in zones:
            weights[min(a, b), max(a, b)] = weights.get((min(a, b), max(a, b)), 0) + 1
    found = [tuple(r) for r in catalog.zone_communities(spark, tables_dir).collect()]
    assert {r[0] for r in found} == zones and len(found) == len(zones)
    if folder == "odd":
        check(weights, found)
    else:
        assert abs(quality(weights, {v: c for v, c, _ in found}) - found[0][2]) < 1e-9
