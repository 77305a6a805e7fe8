"""Keys that tell rows apart where ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.storage import written


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ids_are_unique(docs: DataFrame, id_col: str) -> bool:
    """Whether no id is null or occurs twice."""
    ids = docs.groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias("n"))
    return ids.where("id is null or n > 1").isEmpty()


def numbered(docs: DataFrame, id_col: str, key: str) -> DataFrame:
    """``docs`` with a unique number ``key`` (long) in the order of ``id_col``.

    Nulls come last, equal ids in the order of their rows. The result is on
    shared storage, so a row keeps its number however often it is read.
    """
    place = free_name(docs, "_place")
    placed = docs.withColumn(place, F.monotonically_increasing_id())
    order = [F.col(id_col).asc_nulls_last(), F.col(place)]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop(place)
    return written(ordered.withColumn(key, F.monotonically_increasing_id()), "numbered-rows")


def with_row_key(docs: DataFrame, id_col: str, key: str) -> DataFrame:
    """``docs`` with a unique new column ``key``, never null: the id if it is that already, else a number."""
    return docs.withColumn(key, F.col(id_col)) if ids_are_unique(docs, id_col) else numbered(docs, id_col, key)
