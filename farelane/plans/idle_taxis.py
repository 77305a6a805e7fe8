"""Where taxis stand idle and where they are short: waiting times and moves between zones.

Both questions look at zones over time. A zone's pickups and drop-offs are
first reduced to one row per zone and hour, or per zone and moment, so a busy
zone never brings more rows to a task than its time span has moments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.timeparts import duration_minutes
from farelane.operators.lookup import checked_broadcast

_TRIP = ["trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def cheapest_moves(spare: np.ndarray, needed: np.ndarray, miles: np.ndarray) -> np.ndarray:
    """Taxis to send from each row to each column: as many as possible, over the fewest miles.

    ``miles`` is infinite where no move is open. Taxis are sent along the
    shortest path that still helps, which may redirect earlier ones; prices of
    rows and columns keep all path lengths non-negative, so each search visits
    a node once.
    """
    spare, needed = spare.copy(), needed.copy()
    moves = np.zeros(miles.shape, np.int64)
    row_price, column_price = np.zeros(len(spare)), np.zeros(len(needed))
    while True:
        extra = np.maximum(miles + row_price[:, None] - column_price[None, :], 0)
        rows, columns = np.where(spare > 0, 0.0, np.inf), np.full(len(needed), np.inf)
        open_rows, open_columns = np.ones(len(spare), bool), np.ones(len(needed), bool)
        to_row, to_column = np.full(len(spare), -1), np.full(len(needed), -1)
        end = None
        while end is None:
            r = int(np.argmin(np.where(open_rows, rows, np.inf)))
            c = int(np.argmin(np.where(open_columns, columns, np.inf)))
            row_at = rows[r] if open_rows[r] else np.inf
            column_at = columns[c] if open_columns[c] else np.inf
            if np.isinf(min(row_at, column_at)):
                return moves
            if row_at <= column_at:
                open_rows[r] = False
                nearer = open_columns & (row_at + extra[r] < columns)
                columns[nearer], to_column[nearer] = row_at + extra[r][nearer], r
            elif needed[c] > 0:
                end, length = c, column_at
            else:
                open_columns[c] = False
                nearer = open_rows & (moves[:, c] > 0) & (column_at < rows)
                rows[nearer], to_row[nearer] = column_at, c
        row_price += np.minimum(rows, length)
        column_price += np.minimum(columns, length)
        path, c = [], end
        while True:
            r = int(to_column[c])
            path.append((r, c, 1))
            if to_row[r] < 0:
                break
            c = int(to_row[r])
            path.append((r, c, -1))
        taxis = min([spare[r], needed[end], *(moves[a, b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            moves[a, b] += sign * taxis
        spare[r] -= taxis
        needed[end] -= taxis


def idle_by_hour(trips: DataFrame) -> DataFrame:
    """``hour_start, zone_id, idle``: drop-offs minus pickups of each zone and hour, where they differ.

    Rows with the same trip id, times and zones are one trip; null ids are left out.
    """
    one = trips.select(*_TRIP).distinct()
    ends = F.array(
        F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.col("DOLocationID").alias("zone_id"), F.lit(1).alias("n")),
        F.struct(F.col("tpep_pickup_datetime").alias("at"), F.col("PULocationID").alias("zone_id"), F.lit(-1).alias("n")),
    )
    ends = one.select(F.inline(ends)).where("zone_id is not null and at is not null")
    hour = F.date_trunc("hour", "at").cast("timestamp_ntz")
    return ends.groupBy(hour.alias("hour_start"), "zone_id").agg(F.sum("n").alias("idle")).where("idle != 0")


def rebalance_idle_taxis(trips: DataFrame) -> DataFrame:
    """Moves of idle taxis for every hour: ``hour_start, from_id, to_id, taxis, miles``.

    Zones with more drop-offs than pickups send taxis to zones that are short
    of them, along routes that some trip has taken, at that route's mean miles.
    As many taxis as these routes allow are moved, over the fewest miles. An
    hour is planned in one task from its zones' balances; its size depends on
    the number of zones, not of trips.
    """
    routes = trips.where("trip_distance > 0 and PULocationID is not null and DOLocationID is not null")
    routes = routes.groupBy(F.col("PULocationID").alias("from_id"), F.col("DOLocationID").alias("to_id")).agg(F.avg("trip_distance").alias("miles"))
    idle = idle_by_hour(trips).checkpoint()
    spare = idle.where("idle > 0").select("hour_start", F.col("zone_id").alias("from_id"), F.col("idle").alias("spare"))
    needed = idle.where("idle < 0").select("hour_start", F.col("zone_id").alias("to_id"), (-F.col("idle")).alias("needed"))
    choices = spare.join(checked_broadcast(routes), "from_id").join(needed, ["hour_start", "to_id"])

    def plan(hour: pd.DataFrame) -> pd.DataFrame:
        rows, from_ids = pd.factorize(hour["from_id"], sort=True)
        columns, to_ids = pd.factorize(hour["to_id"], sort=True)
        miles = np.full((len(from_ids), len(to_ids)), np.inf)
        miles[rows, columns] = hour["miles"]
        spare, needed = np.zeros(len(from_ids), np.int64), np.zeros(len(to_ids), np.int64)
        spare[rows], needed[columns] = hour["spare"], hour["needed"]
        taxis = cheapest_moves(spare, needed, miles)[rows, columns]
        return hour.assign(taxis=taxis).loc[taxis > 0, ["hour_start", "from_id", "to_id", "taxis", "miles"]]

    ids = trips.schema["PULocationID"].dataType.simpleString()
    return choices.groupBy("hour_start").applyInPandas(plan, f"hour_start timestamp_ntz, from_id {ids}, to_id {ids}, taxis bigint, miles double")


def last_dropoff_before_pickup(trips: DataFrame) -> DataFrame:
    """For every pickup, the latest drop-off of another trip in its zone until then, and the minutes since.

    ``trip_id, pickup_id, pickup_time, last_dropoff, wait_minutes``, the last
    two null where no taxi was dropped off before. Rows with the same trip id,
    times and zones are one trip; pickups without a zone are left out.

    Drop-offs are reduced to one row per zone and moment, and days are searched
    side by side: each begins with what is known from the days before it.
    """
    one = trips.select(*_TRIP).distinct().checkpoint()
    zone, at, day = F.col("zone_id"), F.col("at"), F.to_date("at").alias("day")
    # ``only`` is the trip that a moment's drop-offs belong to, null if there are several.
    ended = one.where("DOLocationID is not null and tpep_dropoff_datetime is not null").groupBy(
        F.col("DOLocationID").alias("zone_id"), F.col("tpep_dropoff_datetime").alias("at")
    ).agg(F.when(F.min("trip_id") == F.max("trip_id"), F.min("trip_id")).alias("only"))
    ended = ended.select(zone, day, at, "only").checkpoint()
    asked = one.where("PULocationID is not null").select(F.col("PULocationID").alias("zone_id"), F.col("tpep_pickup_datetime").alias("at")).distinct()
    asked = asked.select(zone, day, at)

    days = ended.groupBy("zone_id", "day").agg(F.max_by(F.struct("at", "only"), "at").alias("last"))
    other = ended.join(days, ["zone_id", "day"]).where(~F.col("only").eqNullSafe(F.col("last.only"))).groupBy("zone_id", "day").agg(F.max("at").alias("other"))
    days = days.join(other, ["zone_id", "day"], "left").select("zone_id", "day", "last.at", "last.only", "other")
    days = days.join(asked.select("zone_id", "day").distinct(), ["zone_id", "day"], "full")
    before = days.repartition("zone_id").sortWithinPartitions("zone_id", "day").mapInArrow(_known_before, days.schema)

    # Of the drop-offs until a moment: the last one, its trip, and the last one of any other trip.
    order = Window.partitionBy("zone_id", "day").orderBy("at", "kind")
    none = F.lit(None)
    rows = (
        before.where("at is not null").withColumn("kind", F.lit(0))
        .unionByName(ended.withColumns({"other": none.cast("timestamp_ntz"), "kind": F.lit(1)}))
        .unionByName(asked.withColumns({"only": none.cast(ended.schema["only"].dataType), "other": none.cast("timestamp_ntz"), "kind": F.lit(2)}))
    )
    dropped = F.when(F.col("kind") < 2, F.struct("at", "only"))
    rows = rows.withColumn("previous", F.last(dropped, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    changed = (F.col("kind") == 1) & F.col("previous").isNotNull() & ~F.coalesce(F.col("previous.only") == F.col("only"), F.lit(False))
    rows = rows.withColumn("other", F.last(F.when(changed, F.col("previous.at")).otherwise(F.col("other")), ignorenulls=True).over(order))
    known = rows.where("kind = 2").select(zone.alias("pickup_id"), at.alias("pickup_time"), "previous", "other")

    pickups = one.where("PULocationID is not null").select("trip_id", F.col("PULocationID").alias("pickup_id"), F.col("tpep_pickup_datetime").alias("pickup_time"))
    own = F.coalesce(F.col("previous.only") == F.col("trip_id"), F.lit(False))
    found = pickups.join(known, ["pickup_id", "pickup_time"], "left").withColumn("last_dropoff", F.when(own, F.col("other")).otherwise(F.col("previous.at")))
    return found.select("trip_id", "pickup_id", "pickup_time", "last_dropoff", duration_minutes("last_dropoff", "pickup_time").alias("wait_minutes"))


def _known_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each zone's days, in order, into what was known when the day began.

    Of each day come its last drop-off ``at``, the trip ``only`` it belongs to
    and the last one of any ``other`` trip; null if the day had none.
    """
    zone, known = None, (None, None, None)
    for batch in batches:
        rows = []
        for zone_id, day, at, only, other in zip(*(c.to_pylist() for c in batch.columns)):
            if zone_id != zone:
                zone, known = zone_id, (None, None, None)
            rows.append((zone_id, day, *known))
            if at is not None:
                last_at, last_only, last_other = known
                known = at, only, other or (last_other if only is not None and only == last_only else last_at)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), batch.schema)], schema=batch.schema)
