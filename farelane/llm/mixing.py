"""A training mix with target weights over a tree of domains, languages and sources.

A token budget runs down the tree: every node splits its budget among its
children by weight. A child that can't use its share, because even repeating
all its documents falls short, leaves the rest to its siblings; only when all
of them are full does a shortage reach the parent's siblings. Each source then
fills its budget with whole passes (epochs) over its documents and a prefix of
one more pass, in an order drawn from a seed for every epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.storage import written

#: Parts of an epoch whose token sums are known before documents are ordered within one.
PARTS = 4096


def word_tokens(text_col: str = "text") -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")


def _pour(nodes: DataFrame, parent: Sequence[str], node: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, up to their ``room``.

    All children below a common level of ``room / weight`` are full and the
    others get that level times their weight. With the children ordered by
    their own level, the common one is the highest that remains after filling
    those before.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), *node)
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = nodes.withColumn("_level", (F.col("budget") - before) / open_weight)
    level = level.withColumn("_level", F.max("_level").over(Window.partitionBy(*parent)))
    return level.withColumn("budget", F.least("room", F.col("_level") * F.col("weight"))).drop("_level")


def allocate(leaves: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[str, float], max_epochs: int) -> DataFrame:
    """Token budget of every leaf.

    ``leaves`` has the columns ``levels`` and ``tokens``. ``weights`` maps a
    path such as ``"web/en"`` to its weight among its siblings; nodes without
    an entry weigh 1 and nodes of weight 0 get nothing. Returns ``levels,
    tokens, budget``, budgets rounded down to whole tokens.
    """
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map().cast("map<string,double>")
    nodes = [leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs)))]
    for depth in range(len(levels), 0, -1):
        weight = F.coalesce(F.try_element_at(table, F.concat_ws("/", *levels[:depth])).cast("double"), F.lit(1.0))
        level = nodes[0].groupBy(*levels[:depth]).agg(F.sum("room").alias("room")).withColumn("weight", weight).where("weight > 0")
        nodes.insert(0, written(level, "mix-level"))
    above = nodes[0].select(F.lit(float(budget)).alias("budget")).limit(1)
    for depth in range(1, len(levels) + 1):
        parent, node = levels[: depth - 1], levels[:depth]
        level = nodes[depth - 1]
        level = level.join(above, list(parent)) if parent else level.withColumn("budget", F.lit(float(budget)))
        above = _pour(level, parent, node).select(*node, "budget")
    return leaves.join(above, list(levels)).select(*levels, "tokens", F.floor(F.col("budget") + 1e-6).cast("long").alias("budget"))


def mixed(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, float],
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 7,
    id_col: str = "doc_id",
    tokens: Column | None = None,
) -> DataFrame:
    """Documents of the mix: ``id_col``, the levels, ``epoch, tokens, tokens_taken``.

    ``levels`` names the tree's levels from the top and how to compute them
    from a row; null is a node of its own, written as the empty string. The
    budget is ``budget_share`` of all tokens. A row appears once for every
    epoch that takes it; the last one of a source's prefix may count in part
    (``tokens_taken``). Documents without tokens are never taken. Rows with
    equal or null ids are documents of their own.
    """
    names = list(levels)
    keyed = [F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in levels.items()]
    sized = docs.select(F.col(id_col), *keyed, (word_tokens() if tokens is None else tokens).alias("tokens")).where("tokens > 0")
    sized = written(sized.withColumn("_row", F.monotonically_increasing_id()), "mix-tokens")
    leaves = written(sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = allocate(leaves, names, total * budget_share, weights, max_epochs)
    plan = plan.select(
        *names, F.expr("budget div tokens").alias("full"), (F.col("budget") % F.col("tokens")).alias("rest")
    )
    rows = sized.join(written(plan, "mix-plan"), names)
    # The place of a row in the pass that is taken in part, and the part of that pass it lies in.
    place = F.xxhash64(F.lit(seed), "full", id_col).bitwiseAND((1 << 63) - 1)
    rows = written(rows.withColumn("place", place).withColumn("part", F.shiftright("place", 51)), "mix-order")
    parts = rows.groupBy(*names, "part").agg(F.sum("tokens").alias("held"))
    order = Window.partitionBy(*names).orderBy("part")
    parts = written(parts.withColumn("before", F.sum("held").over(order) - F.col("held")), "mix-parts")
    rows = rows.join(parts, [*names, "part"])
    within = Window.partitionBy(*names, "part").orderBy("place", id_col, "_row").rowsBetween(Window.unboundedPreceding, 0)
    edge = rows.where("before < rest and before + held > rest").withColumn("before", F.col("before") + F.sum("tokens").over(within) - F.col("tokens"))
    rest = rows.where("before >= rest or before + held <= rest").unionByName(edge)
    last = F.least("tokens", F.greatest(F.lit(0).cast("long"), F.col("rest") - F.col("before")))
    passes = F.sequence(F.lit(0).cast("long"), F.col("full"))
    taken = rest.withColumn("_last", F.when(F.col("before") + F.col("held") <= F.col("rest"), F.col("tokens")).otherwise(last))
    taken = taken.select(id_col, *names, "tokens", "full", "_last", F.explode(passes).alias("epoch"))
    taken = taken.withColumn("tokens_taken", F.when(F.col("epoch") < F.col("full"), F.col("tokens")).otherwise(F.col("_last")))
    return taken.where("tokens_taken > 0").select(id_col, *names, F.col("epoch").cast("int").alias("epoch"), "tokens", "tokens_taken")
