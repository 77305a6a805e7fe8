"""Bounded samples of labelled documents, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of ids that models are never fitted on."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def usable_labels(labels: DataFrame, label: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, label`` of the ids that models may learn from: not held out, labelled, and without contradicting labels."""
    one = labels.where(F.col(label).isin(0, 1)).where(~held_out(id_col)).groupBy(id_col).agg(F.min(label).alias(label), F.max(label).alias("_high"))
    return one.where(F.col(label) == F.col("_high")).drop("_high")


def class_totals(labels: DataFrame, label: str, id_col: str = "doc_id") -> dict[int, int]:
    """How many usable labels each class has."""
    return {r[0]: r[1] for r in usable_labels(labels, label, id_col).groupBy(label).count().collect()}


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``text_col`` and ``label`` of at most ``per_class`` documents of each label value.

    Rows are picked by a hash of their id, so the sample is the same in every
    run. Held-out ids, rows without a label and ids with contradicting labels
    are left out.
    """
    one = usable_labels(labels, label, id_col)
    picked = None
    for value in (0, 1):
        part = one.where(F.col(label) == value).orderBy(F.xxhash64(F.col(id_col)), id_col).limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    return docs.select(id_col, text_col).join(F.broadcast(picked), id_col).select(text_col, label)
