"""Resumable upserts of delivery batches into a table keyed by trip id.

The target is stored as one folder per merged batch (``<target>/batch=<key>``)
holding that batch's latest version of each trip it touched; the table's row
for a trip is its latest version over all batch folders. Because choosing the
latest version is associative (``farelane.operators.versions``), this equals
merging the batches one by one into a single table, whatever the split:

* merging a batch costs a write of that batch only, not a rewrite of the table,
  and all pending batches are merged in one job, however many days they span;
* re-applying a batch replaces its own folder with the same rows, so it
  changes nothing;
* a progress log (``<log>``, one row per merged batch) records the last merged
  batch, and a restarted run resumes at the next one.

Trips are seldom delivered again, so all batch folders together are hardly
larger than the table that they stand for. The rows of new files are enough to
merge a day further; ``farelane.sources.arrivals`` finds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from farelane.operators.versions import TRIP_VERSION_ORDER, latest_versions, version_order

BATCH_COLUMN = "batch"
# Batch of the rows that don't say when they arrived.
UNDATED = "undated"


def arrival_date_batches(trips: DataFrame) -> Column:
    """The batch key of a delivery: calendar date of ``received_at`` as yyyy-MM-dd text."""
    return F.coalesce(F.date_format("received_at", "yyyy-MM-dd"), F.lit(UNDATED))


def merged_batches(spark: SparkSession, log: str) -> dict[str, set[int]]:
    """What was merged: per batch key, the states (``batch_states``) it had; empty before the first run."""
    try:
        rows = spark.read.parquet(log).distinct().collect()
    except AnalysisException:
        return {}
    found: dict[str, set[int]] = {}
    for r in rows:
        found.setdefault(r[BATCH_COLUMN], set()).add(r["state"])
    return found


def batch_states(keyed: DataFrame) -> dict[str, int]:
    """Per batch key, a number that changes when rows are added to the batch."""
    columns = [c for c in keyed.columns if c != "_batch_key"]
    hashed = F.sum(F.xxhash64(*columns).cast("decimal(38,0)")) % (1 << 62)
    return {r[0]: int(r[1]) for r in keyed.groupBy("_batch_key").agg(hashed).collect()}


def arrival_date_range(keys: list[str]) -> Column:
    """``received_at`` within the days ``keys`` span: a range filter the Parquet scan pushes down."""
    days = [k for k in keys if k != UNDATED]
    undated = F.col("received_at").isNull() if UNDATED in keys else F.lit(False)
    if not days:
        return undated
    start = F.lit(min(days)).cast("timestamp_ntz")
    end = F.timestamp_add("DAY", F.lit(1), F.lit(max(days)).cast("timestamp_ntz"))
    return undated | ((F.col("received_at") >= start) & (F.col("received_at") < end))


def merge_batches(
    spark: SparkSession,
    keyed: DataFrame,
    keys: list[str],
    target: str,
    log: str,
    id_column: str = "trip_id",
    prune: Column | None = None,
    states: dict[str, int] | None = None,
) -> None:
    """Merge the batches ``keys`` of ``keyed`` (rows carrying ``_batch_key``) and log them.

    The latest version per (batch, id), over the new rows and what the target
    holds of these batches already, replaces exactly the folders of these
    batches (dynamic partition overwrite); only then are the keys appended to
    the log. A stop between the two leaves batches written but unlogged, and
    the rerun rewrites them identically. Each batch is written by as few tasks
    as its size allows, so that a day of few rows is one small file.
    """
    rows = keyed.where(F.col("_batch_key").isin(keys))
    if prune is not None:
        rows = rows.where(prune)
    columns = [c for c in rows.columns if c != "_batch_key"]
    again = False
    try:
        held = spark.read.schema(rows.select(*columns, F.col("_batch_key").alias(BATCH_COLUMN)).schema).parquet(target)
        held = held.where(F.col(BATCH_COLUMN).isin(keys)).withColumnRenamed(BATCH_COLUMN, "_batch_key")
        again = not held.isEmpty()
    except AnalysisException:
        pass  # the target doesn't exist yet
    if again:
        rows = rows.unionByName(held)
    # Trips hardly repeat within a batch: rows are dealt out first and sorted once.
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), version_order())
    merged = rows.repartition("_batch_key", id_column).groupBy(F.col("_batch_key").alias(BATCH_COLUMN), id_column).agg(best.alias("_v"))
    if again:
        merged = merged.checkpoint()  # the folders that were read are replaced now
    (
        merged.select("_v.*", BATCH_COLUMN)
        .hint("rebalance", BATCH_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(target)
    )
    logged = [(k, (states or {}).get(k)) for k in keys]
    spark.createDataFrame(logged, f"{BATCH_COLUMN} string, state bigint").write.mode("append").parquet(log)


def incremental_merge(
    spark: SparkSession,
    deliveries: DataFrame,
    target: str,
    log: str,
    batch_key: Column | None = None,
    batches_per_job: int | None = None,
    stop_after: int | None = None,
) -> list[str]:
    """Merge every batch of ``deliveries`` that is new or has new rows into ``target``, in key order.

    Batches are the rows sharing ``batch_key`` (by default the arrival date,
    in which case each job also filters ``received_at`` to its days, so the
    scan skips row groups of other days). What a batch holds is known from
    one small aggregate (one row per batch), so a day merged at noon is merged
    again once the rest of it has arrived. Pending batches are merged in one
    Spark job, or ``batches_per_job`` at a time in key order, each time reading
    the deliveries once more; ``stop_after`` merges at most that many batches (a
    bounded run) and a later call resumes. Returns the keys merged by this call.
    """
    key = arrival_date_batches(deliveries) if batch_key is None else batch_key
    keyed = deliveries.withColumn("_batch_key", key)
    states = batch_states(keyed.where(F.col("_batch_key").isNotNull()))
    done = merged_batches(spark, log)
    pending = sorted(k for k, state in states.items() if state not in done.get(k, ()))
    if stop_after is not None:
        pending = pending[:stop_after]
    size = batches_per_job or len(pending) or 1
    for i in range(0, len(pending), size):
        group = pending[i : i + size]
        prune = arrival_date_range(group) if batch_key is None else None
        merge_batches(spark, keyed, group, target, log, prune=prune, states=states)
    return pending


def read_target(spark: SparkSession, target: str, id_column: str = "trip_id",
                order: tuple[str, ...] = TRIP_VERSION_ORDER) -> DataFrame:
    """The target table: per id, its latest version over all merged batches."""
    parts = spark.read.parquet(target)
    return latest_versions(parts.drop(BATCH_COLUMN), id_column, order)
