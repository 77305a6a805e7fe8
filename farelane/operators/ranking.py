"""Best row per group and top-n per group.

``best_row_per_group`` is an aggregate (``min_by`` over a struct), so Spark
combines rows inside each task before the shuffle and moves at most one row
per group per task: a group holding a third of all rows costs no more than a
small one. ``top_n_per_group`` numbers rows with a window; for a filter on the
row number Spark adds a per-task group limit before the shuffle, so again only
n rows per group per task are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_row_per_group(
    df: DataFrame, keys: list[str], order: list[Column], columns: list[str]
) -> DataFrame:
    """One row per ``keys``: the row that sorts first under ``order``.

    ``order`` is a list of ascending sort expressions (negate a measure to
    prefer its largest value); later entries break ties. NULL group keys form
    a group of their own. Returns ``keys`` and ``columns``.
    """
    best = F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")


def top_n_per_group(
    df: DataFrame, keys: list[str], order: list[Column], n: int, rank_column: str = "rank"
) -> DataFrame:
    """Rows numbered 1..n within each group of ``keys`` under ``order`` (a row_number).

    Exactly ``min(n, group size)`` rows per group, even on ties.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w).cast("int")).where(F.col(rank_column) <= n)
