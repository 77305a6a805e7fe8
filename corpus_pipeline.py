"""From raw documents to a training mix.

Every stage takes the documents that the stage before kept and returns
documents with the same columns; the last one adds which epoch of the mix a
row belongs to and how many of its tokens count. Stages are written as Parquet
in between, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import decontaminate, mixing, quality, repeated_text, simhash
from farelane.llm.queries import LANGUAGE_WEIGHTS, LEAST_QUALITY, mix_levels, table
from farelane.llm.row_keys import free_name, with_row_key
from farelane.llm.storage import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, quality.train(docs, table(spark, tables_dir, "labels")), LEAST_QUALITY)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id."""
    return simhash.first_of_each_group(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has already; ``n_chars`` follows the text."""
    cut = repeated_text.texts_without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.without_benchmark(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mix, once per epoch, with ``epoch`` and ``tokens_taken``, which replace columns of these names."""
    docs = docs.drop("epoch", "tokens_taken")
    key = free_name(docs, "_key")
    rows = with_row_key(docs, "doc_id", key)
    mix = mixing.mixed(rows, mix_levels(), LANGUAGE_WEIGHTS, id_col=key).select(key, "epoch", "tokens_taken")
    return rows.join(mix, key).select(*docs.columns, "epoch", "tokens_taken")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_text),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
