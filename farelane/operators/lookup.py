"""Zone lookups: joining trips to the zone table at one or both ends.

The zone table is a dimension of a few hundred rows, so trips are joined to it
by broadcasting it to every task: no trip row is shuffled for the lookup, and a
zone that holds a large share of all trips causes no skew. A broadcast is only
safe while the broadcast side stays small, so ``checked_broadcast`` counts the
side first and falls back to an ordinary (shuffled) join above the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (one cheap job on the small side)."""
    return small.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    Above the bound the DataFrame is returned unmarked, so Spark plans a
    shuffled join (adaptive execution may still broadcast it if it turns out
    small at run time).
    """
    return F.broadcast(small) if fits_broadcast(small, max_rows) else small


def zone_columns(zones: DataFrame, prefix: str, labels: list[str]) -> DataFrame:
    """Zone id and the chosen labels, renamed ``<prefix>_location_id``, ``<prefix>_<label>``."""
    return zones.select(
        F.col("LocationID").alias(f"{prefix}_location_id"),
        *[F.col(c).alias(f"{prefix}_{c.lower()}") for c in labels],
    )


def with_zone(
    trips: DataFrame,
    zones: DataFrame,
    id_column: str,
    prefix: str,
    labels: list[str],
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Inner-join ``zones`` on ``trips[id_column] = LocationID``, adding prefixed labels.

    A NULL or unmatched id drops the trip. Nothing checks that ``LocationID``
    is unique: a duplicated id would multiply the trips that use it.
    """
    z = checked_broadcast(zone_columns(zones, prefix, labels), max_rows)
    key: Column = trips[id_column] == z[f"{prefix}_location_id"]
    return trips.join(z, key, "inner").drop(f"{prefix}_location_id")


def with_both_zones(
    trips: DataFrame, zones: DataFrame, labels: list[str], max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Look up both ends: ``pu_<label>`` for PULocationID, ``do_<label>`` for DOLocationID.

    Both ends must match; the two lookups are two broadcast hash joins in one
    pipelined stage.
    """
    small = fits_broadcast(zones, max_rows)
    hint = F.broadcast if small else (lambda d: d)
    pu = hint(zones.select(F.col("LocationID").alias("_pu_id"), *[F.col(c).alias(f"pu_{c.lower()}") for c in labels]))
    do = hint(zones.select(F.col("LocationID").alias("_do_id"), *[F.col(c).alias(f"do_{c.lower()}") for c in labels]))
    out = trips.join(pu, trips["PULocationID"] == pu["_pu_id"], "inner")
    out = out.join(do, out["DOLocationID"] == do["_do_id"], "inner")
    return out.drop("_pu_id", "_do_id")


def known_zone_ids(zones: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The zone ids alone, for semi- and anti-joins."""
    return checked_broadcast(zones.select(F.col("LocationID").alias("_zone_id")).distinct(), max_rows)


def with_zone_labels(trips: DataFrame, zones: DataFrame, id_column: str, prefix: str) -> DataFrame:
    """Every trip with ``<prefix>_borough``, ``<prefix>_zone`` and ``<prefix>_known``, the zone's id.

    All three are null where ``id_column`` has no zone, so no trip is dropped.
    """
    labels = zones.select(
        F.col("LocationID").alias(f"{prefix}_known"), F.col("Borough").alias(f"{prefix}_borough"), F.col("Zone").alias(f"{prefix}_zone")
    )
    labels = checked_broadcast(labels)
    return trips.join(labels, trips[id_column] == labels[f"{prefix}_known"], "left")
