"""Zone-flow graph questions: PageRank, connected groups, and hops from a zone.

The graph's vertices are the zone ids; its edges are trip counts between
zones. Trips are first counted per (pickup id, drop-off id), one shuffle with
partial aggregation, and only that edge table (bounded by the zone count
squared) enters the iterations of ``farelane.operators.graph``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.communities import communities
from farelane.operators.graph import bfs_hops, connected_components, pagerank, spanning_forest
from farelane.operators.lookup import known_zone_ids

# Damping factor of the PageRank.
DAMPING = 0.85

# Share of all trip rows a zone pair needs, both directions together, to link two zones.
COMPONENT_LINK_SHARE = 0.0002

# Start zone and share of all trip rows a directed edge needs for the hop count.
HOPS_START = 161
HOPS_EDGE_SHARE = 0.0005


def zone_vertices(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("LocationID").alias("id")).distinct()


def zone_flow_edges(trips: DataFrame, zones: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Directed ``groups, src, dst, w``: rows per (pickup id, drop-off id), both ids zones, ids different."""
    ids = known_zone_ids(zones)
    t = trips.select(*groups, "PULocationID", "DOLocationID").where(F.col("PULocationID") != F.col("DOLocationID"))
    t = t.join(ids, t["PULocationID"] == ids["_zone_id"], "left_semi")
    t = t.join(ids, t["DOLocationID"] == ids["_zone_id"], "left_semi")
    return t.groupBy(*groups, F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def zone_flow_pagerank(trips: DataFrame, zones: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of every zone over trip-count-weighted directed flows (``location_id, rank``)."""
    ranks = pagerank(zone_vertices(zones), zone_flow_edges(trips, zones), damping=damping)
    return ranks.select(F.col("id").cast("int").alias("location_id"), "rank")


def zone_flow_pagerank_by_month(trips: DataFrame, zones: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of zones within each pickup month (``month, location_id, rank``).

    ``month`` is the pickup month as ``yyyy-MM``; trips without a readable
    pickup time belong to no month. Each month is its own graph over the
    trip-count-weighted flows of that month, and its vertices are the zones
    that month's flows touch, so ranks sum to 1 per month and a zone with no
    flow in a month has no row for it. Comparing a zone's rank across months
    shows how its weight in the flow network moves. All months iterate
    together: one join and one aggregate per iteration, keyed by month.
    """
    t = trips.select(
        F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("month"), "PULocationID", "DOLocationID"
    ).where(F.col("month").isNotNull())
    edges = zone_flow_edges(t, zones, ["month"]).checkpoint()
    vertices = (
        edges.select("month", F.col("src").alias("id"))
        .union(edges.select("month", F.col("dst").alias("id")))
        .distinct()
    )
    ranks = pagerank(vertices, edges, damping=damping, groups=["month"])
    return ranks.select("month", F.col("id").cast("int").alias("location_id"), "rank")


def zone_flow_components(trips: DataFrame, zones: DataFrame, link_share: float = COMPONENT_LINK_SHARE) -> DataFrame:
    """Connected groups of zones linked by at least ``link_share`` of all rows in either direction.

    The row total is a scalar subquery over all trips (NULL and unmatched ids
    included); the pair weight adds both directions.
    """
    total = trips.select(F.count(F.lit(1))).scalar()
    e = zone_flow_edges(trips, zones)
    undirected = e.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "w"
    ).groupBy("a", "b").agg(F.sum("w").alias("w"))
    links = undirected.where(F.col("w") >= total * F.lit(link_share)).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    comp = connected_components(zone_vertices(zones), links)
    return comp.select(F.col("id").cast("int").alias("location_id"), F.col("component").cast("int"))


def hops_from_hot_zone(
    trips: DataFrame, zones: DataFrame, start: int = HOPS_START, edge_share: float = HOPS_EDGE_SHARE
) -> DataFrame:
    """Fewest directed legs from ``start`` to each zone over edges of at least ``edge_share`` of all rows."""
    total = trips.select(F.count(F.lit(1))).scalar()
    e = zone_flow_edges(trips, zones).where(F.col("w") >= total * F.lit(edge_share))
    hops = bfs_hops(zone_vertices(zones), e, start)
    return hops.select(F.col("id").cast("int").alias("location_id"), F.col("hops").cast("int"))


def zone_flow_backbone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The strongest links that still connect all zones between which trips run: ``zone_a, zone_b, trips``.

    A link counts the trips between two zones in both directions. Of equally
    strong links, those of smaller zone ids come first.
    """
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    links = zone_flow_edges(trips, zones).groupBy(a.alias("src"), b.alias("dst")).agg(F.sum("w").alias("trips"))
    kept = spanning_forest(links, [-F.col("trips"), F.col("src"), F.col("dst")])
    return kept.select(F.col("src").cast("int").alias("zone_a"), F.col("dst").cast("int").alias("zone_b"), "trips")


def zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Regions of zones that keep more trips inside than chance would: ``location_id, community, modularity``."""
    found = communities(zone_vertices(zones), zone_flow_edges(trips, zones))
    return found.select(F.col("id").cast("int").alias("location_id"), F.col("community").cast("int"), "modularity")
