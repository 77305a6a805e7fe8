"""Exact nearest vectors by inner product with a vector-approximation table.

Vectors are stored twice: exactly, and as cells, one byte for each component.
A scan of the cells alone bounds the inner product of every vector with every
query. Exact vectors are then read in the order of their bounds: first those
with the best ones, whose scores set a bar, then those that can still reach it.

Queries are packed into blocks on shared storage, which Spark pairs with the
blocks of cells, so neither passes through its driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.storage import written

#: Queries and vectors in a block.
QUERIES = 1024
BLOCK = 2048
#: Values of a component in a block are put into at most this many cells; a cell's number fits a byte.
CELLS = 256
_QUERY_BLOCK = "query_rows binary, query_ids binary, queries binary"
_CELL_BLOCK = "rows binary, ids binary, low binary, step binary, cells binary"
_CANDIDATE = "query long, query_id long, row long, id long, lower double, upper double"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _blocks(pack, size: int, schema: str):
    """Packs every ``size`` rows of ``row, id, vector`` into one; ``pack`` turns their vectors into its last fields."""
    names = schema.split()[::2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                fields = [part.column(0).to_numpy(), part.column(1).to_numpy(), *pack(_matrix(part.column(2)))]
                yield pa.RecordBatch.from_arrays([pa.array([f.tobytes()], pa.binary()) for f in fields], names=names)

    return run


def in_cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowest value and width of the cells of each component, and every component's cell."""
    low = vectors.min(axis=0)
    # Unsigned, so that the distance between any two values fits.
    above = (vectors - low).view(np.uint64)
    step = above.max(axis=0) // np.uint64(CELLS) + np.uint64(1)
    return low, step.astype(np.int64), (above // step).astype(np.uint8)


def bounds(queries: np.ndarray, low: np.ndarray, step: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that a vector in each cell can have with each query."""
    width = min(queries.shape[1], len(low))
    queries, low, step, cells = queries[:, :width].astype(float), low[:width], step[:width].astype(float), cells[:, :width]
    middle = low + cells * step + (step - 1) / 2
    product = queries @ middle.T
    size = np.abs(queries) @ np.abs(middle).max(axis=0, initial=0)
    # Sums of halves are exact in doubles up to 2**52; beyond, rounding widens the bounds.
    reach = np.abs(queries) @ ((step - 1) / 2) + np.where(size < 2.0**51, 0, size * 1e-12)
    return product - reach[:, None], product + reach[:, None]


def in_reach(query: np.ndarray, ids: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Places of the candidates that can be among their query's ``k`` best, ties going to the smaller id."""
    order = np.lexsort((ids, -lower, query))
    query, ids, lower, upper = query[order], ids[order], lower[order], upper[order]
    first = np.searchsorted(query, query)
    near = np.arange(len(order)) - first < k
    # Behind the k best lower bounds, a vector has to beat the last of them or tie with it and have a smaller id.
    bar = np.minimum(first + k - 1, len(order) - 1)
    return order[near | (upper > lower[bar]) | ((upper == lower[bar]) & (ids < ids[bar]))]


def _candidates(k: int):
    """Vectors in reach of each query, from pairs of a block of queries and a block of cells."""

    def result(rows: np.ndarray, query_ids: np.ndarray, held: list[np.ndarray]) -> pa.RecordBatch:
        columns = [rows[held[0]], query_ids[held[0]], *held[1:]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_CANDIDATE.replace(",", "").split()[::2])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = None
        for batch in batches:
            for pair in zip(*batch.columns):
                *numbers, cells = (field.as_buffer() for field in pair)
                query_rows, query_ids, queries, rows, ids, low, step = (np.frombuffer(n, np.int64) for n in numbers)
                if asked is None or asked[0][0] != query_rows[0]:
                    if asked:
                        yield result(*asked, held)
                    asked, bar = (query_rows, query_ids), np.full(len(query_rows), -np.inf)
                    held = [np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, float, float)]
                cells = np.frombuffer(cells, np.uint8).reshape(len(rows), len(low))
                lower, upper = bounds(queries.reshape(len(query_rows), len(queries) // len(query_rows)), low, step, cells)
                own = query_ids[:, None] == ids
                lower[own] = upper[own] = -np.inf
                if len(rows) >= k:
                    bar = np.maximum(bar, np.partition(lower, len(rows) - k, axis=1)[:, len(rows) - k])
                query, row = np.nonzero((upper >= bar[:, None]) & ~own)
                held = [np.append(*c) for c in zip(held, (query, rows[row], ids[row], lower[query, row], upper[query, row]))]
                left = in_reach(held[0], *held[2:], k)
                held = [c[left] for c in held]
        if asked:
            yield result(*asked, held)

    return run


def _with_scores(candidates: DataFrame, exact: DataFrame, queries: DataFrame) -> DataFrame:
    pairs = candidates.join(exact.select("row", "vector"), "row").join(queries.select(F.col("row").alias("query"), F.col("vector").alias("asked")), "query")
    products = F.zip_with("vector", "asked", lambda x, y: F.try_multiply(F.coalesce(x, F.lit(0)), F.coalesce(y, F.lit(0))))
    return pairs.select("query", "query_id", "id", F.aggregate(products, F.lit(0).cast("long"), F.try_add).alias("score"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` highest inner products of every query with all other rows.

    Components count as ``floor(scale * x)``, so scores are whole numbers and
    exact; one that doesn't fit a long is null. Ties go to the smaller id; a
    query with fewer than ``k`` partners gets them all. Rows whose id or vector
    is null or whose vector has null, infinite or undefined components take no
    part. If several queries have one id, each has its own ranks, and none has
    another as its partner. Shorter vectors count as if they ended in zeros.
    """
    proper = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale))
    rows = vectors.where(F.col(id_col).isNotNull() & proper).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("asked"))
    number = F.monotonically_increasing_id().alias("row")
    queries = written(rows.where("asked").select(number, "id", "vector"), "query-vectors")

    # Of equal vectors, only those with the k + 1 smallest ids can be partners: one of them may be the query.
    same = rows.groupBy("vector", "id").agg(F.count("*").alias("copies"))
    same = same.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("place") <= k + 1)
    same = same.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k)))))
    exact = written(same.select(number, "id", "vector"), "exact-vectors")

    cells = written(exact.mapInArrow(_blocks(in_cells, BLOCK, _CELL_BLOCK), _CELL_BLOCK), "vector-cells")
    blocks = written(queries.hint("rebalance").mapInArrow(_blocks(lambda v: [v], QUERIES, _QUERY_BLOCK), _QUERY_BLOCK), "query-blocks")
    pairs = blocks.join(cells.hint("shuffle_replicate_nl"))
    found = pairs.mapInArrow(_candidates(k), _CANDIDATE)
    best = Window.partitionBy("query").orderBy(F.desc("upper"), "id")
    found = written(found.withColumn("place", F.row_number().over(best)), "vectors-in-reach")

    first = written(_with_scores(found.where(F.col("place") <= k), exact, queries), "first-scores")
    bar = first.groupBy("query").agg(F.min("score").alias("bar"))
    others = found.where(F.col("place") > k).join(bar, "query").where("bar is null or upper >= bar")
    scored = first.unionByName(_with_scores(others, exact, queries))
    ranks = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = scored.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
