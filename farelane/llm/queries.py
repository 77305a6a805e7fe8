"""The operators applied to whole tables.

Each function takes a session and a folder of Parquet tables
(``documents``, ``labels``, ``pages``, ``benchmark``, ``embeddings``,
``conversations``), runs one operator with its production settings over the
whole table and returns one row per document, page, query or conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import byte_bpe, decontaminate, main_text, mixing, nearest, quality, repeated_text, simhash, token_links, toxicity, url_filter
from farelane.llm.labelled import held_out

#: Documents scored lower are rejected.
LEAST_QUALITY = 0.7
#: The languages' shares of the mix, within each domain.
LANGUAGE_WEIGHTS = {"src/en": 4.0, "src/de": 2.0, "src/fr": 2.0, "src/es": 2.0}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def mix_levels() -> dict[str, Column]:
    """Domain (the letters that a source's name begins with), language and source of a document."""
    return {"domain": F.regexp_extract("source", "^[^0-9]*", 0), "lang": F.col("lang"), "source": F.col("source")}


def mix_to_target_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and epochs of a mix as large as the corpus, half of it in other languages than English at most."""
    return mixing.mixed(table(spark, tables_dir, "documents"), mix_levels(), LANGUAGE_WEIGHTS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model that held-out documents have no part in."""
    docs = table(spark, tables_dir, "documents")
    scores = quality.quality_scores(docs, quality.train(docs, table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity, grade and toxic flag of every document."""
    docs = table(spark, tables_dir, "documents")
    return toxicity.severity(docs, toxicity.train(docs, table(spark, tables_dir, "labels")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and a digest of which items."""
    hits = decontaminate.benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that every document loses to earlier documents, and a digest of what it keeps."""
    cut = repeated_text.repeats_removed(table(spark, tables_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pages_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page, by rule or by its host's place in the link graph."""
    return url_filter.judged_pages(table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners, among all vectors, of every vector whose id is divisible by 50."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_text.extracted(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of what they decode to."""
    rows = byte_bpe.decoded(byte_bpe.encoded(table(spark, tables_dir, "documents")))
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def linked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how well the corpus supports its links."""
    links = token_links.with_support(token_links.aligned(table(spark, tables_dir, "documents")))
    return links.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
