"""Arriving feeds as streaming DataFrames, and the sinks the stream jobs write to.

A feed is a folder that new Parquet files land in (a landing zone fed by the
delivery system); Structured Streaming picks files up in arrival order.
Progress lives in each job's checkpoint folder, so a restarted job resumes
after the last committed batch.

Two sink patterns give exactly-once results without a transactional table
format:

* **Append** results use the file sink, whose commit log makes every batch
  appear once even if a batch is retried.
* **Updated aggregates and upserts** use ``foreachBatch`` and write each
  batch's rows to ``<table>/batch_id=<n>``, replacing that folder. A replayed
  batch has the same id and rows, so it overwrites itself; readers take, per
  key, the row of the highest batch.

A stream that never stops would leave ever more batches to read. Their tables
are therefore folded every ``FOLD_EVERY`` batches into one snapshot
beside the table (``<table>-folds``); readers take the newest snapshot and only
the batches after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farelane.sources.schemas import TRIP_LINES_SCHEMA, ZONED_TRIPS_SCHEMA

BATCH_COLUMN = "batch_id"

# Micro-batches between two folds.
FOLD_EVERY = 100

# Parts of a running aggregate's state, at most. Every micro-batch writes all of them, changed or not.
STATE_PARTITIONS = 8


def parquet_feed(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over Parquet files landing in ``path``, oldest first.

    A micro-batch takes all files that have landed, or ``max_files_per_trigger`` at most.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def trip_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The arriving zone-id trip records."""
    return parquet_feed(spark, path, ZONED_TRIPS_SCHEMA, max_files_per_trigger)


def line_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw coordinate-file lines as ``line_no, value``."""
    return parquet_feed(spark, path, TRIP_LINES_SCHEMA, max_files_per_trigger)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>``, replacing it.

    The write sets dynamic partition overwrite, so only that batch's folder
    is replaced and a replay of the same batch rewrites the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    return write


def triggered(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Run a micro-batch ``every`` so often until stopped; with None, take what has landed and stop."""
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def start_aggregate(writer: DataStreamWriter, spark: SparkSession, path: str | None = None) -> StreamingQuery:
    """Start a query whose state is one row per group, in ``STATE_PARTITIONS`` parts or the session's fewer.

    A query takes the number from its session when it first starts and keeps it
    with its checkpoint. The groups of a feed are few beside its rows, which are
    counted per file before they are shuffled.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, min(int(usual), STATE_PARTITIONS))
    try:
        return writer.start(path)
    finally:
        spark.conf.set(setting, usual)


def start_batches(
    df: DataFrame, path: str, checkpoint: str, keys: list[str], every: str | None = None, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Start the running aggregate ``df``, writing the groups each micro-batch changed, and fold them now and then."""
    write = batch_writer(path)

    def run(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold(batch.sparkSession, path, keys, batch_id)

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(run)
    return start_aggregate(triggered(writer, every), df.sparkSession)


def start_append(df: DataFrame, path: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start ``df`` appending to a Parquet file sink at ``path`` (exactly once via its commit log)."""
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return start_aggregate(triggered(writer, every), df.sparkSession, path)


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``; empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _latest(parts: DataFrame, keys: list[str], order: Column | None) -> DataFrame:
    """Per key, the row of the highest batch or greatest ``order``, with its batch."""
    rank = F.struct(order, F.col(BATCH_COLUMN)) if order is not None else F.col(BATCH_COLUMN)
    best = F.max_by(F.struct(*[F.col(c) for c in parts.columns]), rank)
    return parts.groupBy(*keys).agg(best.alias("_r")).select("_r.*")


def unfolded(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest snapshot and of the batches after it."""
    parts = spark.read.parquet(path)
    log = read_if_present(spark, f"{path}-folds/log", "upto bigint, folder string")
    upto, folder = log.select(F.max("upto"), F.max_by("folder", "upto")).first()
    if upto is None:
        return parts
    return parts.where(F.col(BATCH_COLUMN) > upto).unionByName(spark.read.parquet(folder))


def fold(spark: SparkSession, path: str, keys: list[str], upto: int, order: Column | None = None) -> None:
    """Fold the table into its latest row per key; see ``write_snapshot``."""
    write_snapshot(spark, path, upto, lambda parts: _latest(parts, keys, order))


def write_snapshot(spark: SparkSession, path: str, upto: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write what ``merge`` makes of the table's rows up to batch ``upto`` as one snapshot that later reads start from.

    The snapshot counts once it is logged, so a stop in between leaves the
    table as it was. Batch folders up to ``upto`` are no longer read; they are
    kept, for whoever owns the storage to remove.
    """
    folder = f"{path}-folds/{upto}-{uuid.uuid4().hex}"
    merge(unfolded(spark, path).where(F.col(BATCH_COLUMN) <= upto)).write.parquet(folder)
    spark.createDataFrame([(upto, folder)], "upto bigint, folder string").write.mode("append").parquet(f"{path}-folds/log")


def read_latest(spark: SparkSession, path: str, keys: list[str], order: Column | None = None) -> DataFrame:
    """Per key, the row of the highest batch (or greatest ``order``) among the written batches."""
    return _latest(unfolded(spark, path), keys, order).drop(BATCH_COLUMN)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows of every written batch."""
    parts = spark.read.parquet(path)
    return parts.drop(BATCH_COLUMN) if BATCH_COLUMN in parts.columns else parts
