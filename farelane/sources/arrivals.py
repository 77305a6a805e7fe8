"""Trip deliveries that land as files in a growing folder, each file read once.

A daily job must not read years of deliveries to find the few that are new.
Which files it has applied is kept in a log of their paths, times and sizes;
a listing of the folder, without opening any file, tells the new ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.readers import read_parquet
from farelane.sources.schemas import ZONED_TRIPS_SCHEMA, conform
from farelane.streaming.feeds import read_if_present

FILES = "path string, modificationTime timestamp, length bigint"


def apply_new_files(spark: SparkSession, folder: str, log: str, apply: Callable[[DataFrame], object]) -> list[str]:
    """Call ``apply`` with the trips of all Parquet files in ``folder`` that ``log`` lacks; returns their paths.

    A file that was replaced counts as new. The files are logged once ``apply``
    has ended, so after a stop they are applied again: ``apply`` has to bear
    that, as the merges by batch do. Without new files it isn't called.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "modificationTime", "length")
    new = files.join(read_if_present(spark, log, FILES), files.columns, "left_anti").orderBy("modificationTime", "path").collect()
    paths = [r["path"] for r in new]
    if new:
        apply(conform(read_parquet(spark, *paths), ZONED_TRIPS_SCHEMA))
        spark.createDataFrame(new, FILES).write.mode("append").parquet(log)
    return paths
