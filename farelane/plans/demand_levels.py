"""Lasting changes in the demand of pickup zones.

A zone's daily pickups are divided into levels, runs of dates around one mean.
The best division is found exactly: the least cost of all dates up to one day is
the least, over all starts of the last level, of the cost up to that start plus
that of the level. Trips are counted per zone and date before anything is
grouped by zone, so a task gets one number per date, however busy the zone is.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest days that make a level, and the price of a level in units of the day-to-day noise.
SHORTEST_LEVEL = 14
LEVEL_PRICE = 15.0


def level_starts(counts: np.ndarray, shortest: int = SHORTEST_LEVEL, price: float = LEVEL_PRICE) -> list[int]:
    """Where the levels of least cost begin in a series.

    The cost is the sum of squared distances to the mean of the level, plus for
    each level ``price`` times the noise, half the mean squared difference of
    neighbouring values. A series shorter than two levels is one level.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [0]
    # Distances from the mean keep the sums of squares small, and so exact enough.
    centred = counts - counts.mean()
    total, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    level_price = price * np.mean(np.diff(counts) ** 2) / 2
    least, last = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    least[0] = 0
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        cost = least[start] + spread + level_price
        last[end] = cost.argmin()
        least[end] = cost[last[end]]
    starts, end = [], n
    while end:
        end = int(last[end])
        starts.append(end)
    return starts[::-1]


def zone_demand_levels(
    trips: DataFrame, first: date, last: date, shortest: int = SHORTEST_LEVEL, price: float = LEVEL_PRICE
) -> DataFrame:
    """Levels of daily pickups per zone from ``first`` to ``last``: ``zone_id, first_date, last_date, daily_pickups``.

    Every row counts, repeated deliveries too; rows without a zone don't. Dates
    without pickups count 0, so the levels of a zone cover all dates.
    ``daily_pickups`` is a level's mean.
    """
    days = (last - first).days + 1
    pickup = F.col("tpep_pickup_datetime")
    inside = (pickup >= F.lit(first).cast("timestamp_ntz")) & (pickup < F.lit(last + timedelta(days=1)).cast("timestamp_ntz"))
    daily = trips.where(inside & F.col("PULocationID").isNotNull()).groupBy(
        F.col("PULocationID").alias("zone_id"), F.date_diff(F.to_date(pickup), F.lit(first)).alias("day")
    ).agg(F.count(F.lit(1)).alias("n"))

    def levels(zone: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days)
        counts[zone["day"]] = zone["n"]
        starts = level_starts(counts, shortest, price)
        ends = [*starts[1:], days]
        return pd.DataFrame({
            "zone_id": zone["zone_id"].iloc[0],
            "first_date": [first + timedelta(days=a) for a in starts],
            "last_date": [first + timedelta(days=b - 1) for b in ends],
            "daily_pickups": [counts[a:b].mean() for a, b in zip(starts, ends)],
        })

    return daily.groupBy("zone_id").applyInPandas(levels, "zone_id int, first_date date, last_date date, daily_pickups double")
