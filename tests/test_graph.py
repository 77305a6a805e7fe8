"""Graph iterations against brute-force versions on small made-up graphs."""

from __future__ import annotations

import math

import numpy as np
import pytest

EDGES = [(1, 2, 5), (2, 3, 1), (3, 1, 2), (2, 1, 1), (4, 5, 3), (5, 6, 1), (1, 4, 1)]
NODES = [1, 2, 3, 4, 5, 6, 7]


def _frames(spark, edges=EDGES):
    v = spark.createDataFrame([(n,) for n in NODES], "id int")
    e = spark.createDataFrame(edges, "src int, dst int, w bigint")
    return v, e


def _power_iteration(nodes, edges):
    n = len(nodes)
    ix = {x: i for i, x in enumerate(nodes)}
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.ones(n) / n
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (p.T @ r + r[out == 0].sum() / n)
    return {x: r[ix[x]] for x in nodes}


def test_month_pagerank_builds_one_graph_per_pickup_month(spark):
    import datetime as dt

    from farelane.plans.graphs import zone_flow_pagerank_by_month

    zones = spark.createDataFrame([(i, "B", f"z{i}", "s") for i in (1, 2, 3, 4)], "LocationID int, Borough string, Zone string, service_zone string")
    jan, feb = dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 2, 9, 23)
    trips = [
        (jan, 1, 2), (jan, 1, 2), (jan, 2, 3), (jan, 3, 1),
        (jan, 1, 1),  # same zone: not an edge
        (jan, 1, 99),  # unknown drop-off zone: dropped
        (feb, 4, 1), (feb, 1, 4), (feb, 1, 4),
        (None, 2, 4),  # unreadable pickup time: no month
        (feb, None, 2),
    ]
    df = spark.createDataFrame(trips, "tpep_pickup_datetime timestamp_ntz, PULocationID int, DOLocationID int")
    got = {(r.month, r.location_id): r.rank for r in zone_flow_pagerank_by_month(df, zones).collect()}
    want = {}
    for month, nodes, edges in (("2024-01", [1, 2, 3], [(1, 2, 2), (2, 3, 1), (3, 1, 1)]), ("2024-02", [1, 4], [(4, 1, 1), (1, 4, 2)])):
        for node, rank in _power_iteration(nodes, edges).items():
            want[(month, node)] = rank
    assert set(got) == set(want)
    for key, rank in want.items():
        assert math.isclose(got[key], rank, rel_tol=1e-9), key


def test_zone_flow_pagerank_matches_power_iteration_on_the_tables(spark, sf0001):
    import pyarrow.parquet as pq

    from farelane import catalog

    zones = pq.read_table(f"{sf0001}/zones.parquet", columns=["LocationID"]).to_pandas()
    trips = pq.read_table(f"{sf0001}/zoned_trips.parquet", columns=["PULocationID", "DOLocationID"]).to_pandas()
    nodes = sorted(set(zones["LocationID"].dropna().astype(int)))
    known = set(nodes)
    t = trips.dropna()
    t = t[(t.PULocationID != t.DOLocationID) & t.PULocationID.isin(known) & t.DOLocationID.isin(known)]
    counts = t.groupby(["PULocationID", "DOLocationID"]).size()
    edges = [(int(a), int(b), int(c)) for (a, b), c in counts.items()]
    want = _power_iteration(nodes, edges)
    got = {r.location_id: r.rank for r in catalog.zone_flow_pagerank(spark, sf0001).collect()}
    assert set(got) == known
    for node in nodes:
        assert math.isclose(got[node], want[node], rel_tol=1e-9), node
