"""Spells in which a zone has one pickup after another, kept up to date from the arriving feed.

Each micro-batch is reduced to its own spells. Spells of several batches join
into longer ones exactly as single pickups do, whatever order they come in, so
a late row may lengthen a spell, begin one or connect two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.timeparts import micros_between
from farelane.streaming.feeds import BATCH_COLUMN, FOLD_EVERY, unfolded, write_snapshot
from farelane.streaming.jobs import start_batches_stateless

# A pause between two pickups that ends a spell.
GAP_MINUTES = 10


def joined_spells(spells: DataFrame, gap_minutes: float, by_date: bool = False) -> DataFrame:
    """Join spells (``zone_id, spell_start, last_pickup, pickups``) that lie less than ``gap_minutes`` apart.

    With ``by_date``, only those that start on one date are joined, which
    spreads a busy zone over tasks.
    """
    parts = ["zone_id", F.to_date("spell_start")] if by_date else ["zone_id"]
    order = Window.partitionBy(*parts).orderBy("spell_start", "last_pickup")
    before = F.max("last_pickup").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = micros_between(before, "spell_start") >= gap_minutes * 60_000_000
    marked = spells.withColumn("new", (before.isNull() | pause).cast("int"))
    marked = marked.withColumn("spell", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(*parts, "spell").agg(
        F.min("spell_start").alias("spell_start"), F.max("last_pickup").alias("last_pickup"), F.sum("pickups").alias("pickups")
    ).select("zone_id", "spell_start", "last_pickup", "pickups")


def busy_spells(trips: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Spells of a batch of trips; every row is a pickup, repeated deliveries too.

    Pickups are first counted per zone and moment, then joined per date, then
    across dates, so no task gets all rows of a busy zone.
    """
    at = F.col("tpep_pickup_datetime")
    moments = trips.groupBy(F.col("PULocationID").alias("zone_id"), at.alias("spell_start")).agg(F.count("*").alias("pickups"))
    moments = moments.where("spell_start is not null").withColumn("last_pickup", F.col("spell_start"))
    return joined_spells(joined_spells(moments, gap_minutes, by_date=True), gap_minutes)


def start_busy_spells(
    feed: DataFrame, out: str, checkpoint: str, gap_minutes: float = GAP_MINUTES, every: str | None = None, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Write the spells of each micro-batch, and fold them into joined ones now and then."""

    def fold(spark: SparkSession, upto: int) -> None:
        write_snapshot(spark, out, upto, lambda parts: joined_spells(parts, gap_minutes).withColumn(BATCH_COLUMN, F.lit(upto).cast("long")))

    return start_batches_stateless(feed, out, checkpoint, lambda batch: busy_spells(batch, gap_minutes), every, fold, fold_every)


def read_busy_spells(spark: SparkSession, out: str, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """The spells of all rows that have arrived: ``zone_id, spell_start, last_pickup, pickups``."""
    return joined_spells(unfolded(spark, out), gap_minutes)
