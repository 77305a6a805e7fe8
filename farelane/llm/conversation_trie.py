"""Counts over the prefix trie of a whole collection of conversations.

A node is a different sequence of first turns. Most conversations soon say what
no other one says, so most nodes have a single member. A count-min sketch of
all prefix digests proves that: where it estimates one, the node is returned
as it is, without a shuffle. Only prefixes that may be shared are grouped.

Texts are read once; from then on a turn is its digest and its number of words.
A conversation may have any number of turns: running sums go over stretches of
it, so it needn't fit a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.storage import written
from farelane.operators.lookup import checked_broadcast

#: Turns of a conversation that one task adds up.
STRETCH = 4096
#: Hash functions of the sketch, and the most counters for each. A counter says none, one or more; tasks hold them all.
SKETCH_ROWS = 3
MOST_COUNTERS = 1 << 25
#: A part of the sketch as it is shuffled.
_SHARD = 1 << 16
#: Nodes are sent to every task if at least this share of all prefixes belongs to them.
HOT_SHARE = 1e-4
#: Conversations whose ids are written in one string.
_IDS_TOGETHER = 4096
_KEY, _PARENT = ["key", "key2"], ["parent", "parent2"]
_WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, position, said, said2, words`` of every turn; positions count from 1.

    Turns are put in order of ``turn_col``, nulls first and ties by role and
    digest. ``said`` and ``said2`` are a digest of role and text, null being
    empty. Rows with a null id belong to no conversation and are left out.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    turns = rows.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("said"), F.xxhash64(F.lit(1), role, text).alias("said2"), F.regexp_count(text, F.lit(_WORD)).alias("words"),
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("said"), F.col("said2")]
    placed = written(turns.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "placed-turns")
    # Conversations cut by the borders of partitions: never more rows than partitions.
    sizes = placed.groupBy("conv_id", "part").agg(F.count("*").alias("before"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut = sizes.withColumn("before", F.sum("before").over(earlier)).where("before is not null")
    number = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order[1:]))
    return placed.withColumn("number", number).join(F.broadcast(cut), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("number") + F.coalesce("before", F.lit(0))).alias("position"), "said", "said2", "words"
    )


def running_sums(rows: DataFrame, place: str, columns: list[str], from_end: bool = False) -> DataFrame:
    """``rows`` with each of ``columns`` summed up over the conversation as far as ``place``, equal places included.

    ``is_last`` tells the rows after which nothing follows in that direction.
    Long conversations are summed in stretches, whose totals are then added.
    """
    sign = -1 if from_end else 1
    rows = rows.withColumn("stretch", F.floor(F.col(place) / STRETCH) * sign)
    totals = rows.groupBy("conv_id", "stretch").agg(*[F.sum(c).alias(f"{c}_before") for c in columns])
    stretches = Window.partitionBy("conv_id").orderBy("stretch")
    earlier = stretches.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "conv_id", "stretch", F.lead("stretch").over(stretches).isNotNull().alias("goes_on"), *[F.sum(f"{c}_before").over(earlier).alias(f"{c}_before") for c in columns]
    ).where(f"goes_on or {columns[0]}_before is not null")
    inside = Window.partitionBy("conv_id", "stretch").orderBy(F.col(place) * sign)
    so_far = inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({c: F.sum(c).over(so_far) for c in columns} | {"is_last": F.lead(place).over(inside).isNull()})
    rows = rows.join(checked_broadcast(totals), ["conv_id", "stretch"], "left")
    rows = rows.withColumns({c: F.col(c) + F.coalesce(f"{c}_before", F.lit(0)) for c in columns} | {"is_last": F.col("is_last") & ~F.coalesce("goes_on", F.lit(False))})
    return rows.drop("stretch", "goes_on", *[f"{c}_before" for c in columns])


def _digest(sums: list[Column]) -> list[Column]:
    return [F.xxhash64(*sums), F.xxhash64(F.lit(1), *sums)]


def prefixes(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One row for every conversation and depth, on shared storage, with digests of the prefix and of the one before it.

    A prefix is the sum of the hashes of its turns and their positions, in four
    parts of 32 bits, so it can be added up in stretches.
    """
    hashes = [F.xxhash64("position", c) for c in ("said", "said2")]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = [f"sum{n}" for n in range(4)]
    own = [f"own{n}" for n in range(4)]
    rows = turns.select("conv_id", F.col("position").alias("depth"), "words", *[h.alias(s) for h, s in zip(halves, sums)], *[h.alias(o) for h, o in zip(halves, own)])
    rows = running_sums(rows, "depth", sums)
    keys = _digest([F.col(s) for s in sums]) + _digest([F.col(s) - F.col(o) for s, o in zip(sums, own)])
    rows = written(rows.select("conv_id", "depth", "words", "is_last", *[k.alias(c) for k, c in zip(keys, _KEY + _PARENT)]), "prefixes")
    begun = rows.where("depth = 1").select("conv_id", F.lit(False).alias("is_last"))
    if turnless is not None:
        begun = begun.unionByName(turnless.select("conv_id", F.lit(True).alias("is_last")))
    root = _digest([F.lit(0).cast("long")] * 4)
    none = F.lit(None).cast("long")
    roots = begun.select("conv_id", F.lit(0).alias("depth"), F.lit(0).alias("words"), "is_last", *[k.alias(c) for k, c in zip([*root, none, none], _KEY + _PARENT)])
    return rows.unionByName(roots)


def _counters(batch: pa.RecordBatch, columns: list[str], bits: int) -> list[np.ndarray]:
    """Which counter each hash function gives a digest; a null digest counts as zero."""
    one, two = (batch.column(c).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) for c in columns)
    return [(one + np.uint64(r) * two) >> np.uint64(64 - bits) for r in range(SKETCH_ROWS)]


def repeated_counters(rows: DataFrame, bits: int) -> np.ndarray:
    """Count-min sketch of the digests with ``2 ** bits`` counters a row: packed bits of those that counted more than one.

    Each task sends two bits a counter, for one and for more, in shards; the
    result is bounded by ``MOST_COUNTERS``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SKETCH_ROWS, 1 << bits), np.uint8)
        for batch in batches:
            for row, at in zip(counts, _counters(batch, _KEY, bits)):
                at, times = np.unique(at, return_counts=True)
                row[at] = np.minimum(row[at] + times, 2)
        shards = counts.reshape(-1, min(_SHARD, 1 << bits))
        used = np.flatnonzero(shards.any(axis=1))
        for k in used:
            yield pa.RecordBatch.from_pydict({"shard": [int(k)], "once": [np.packbits(shards[k] > 0).tobytes()], "again": [np.packbits(shards[k] > 1).tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for shard, *planes in zip(*(c.to_pylist() for c in batch.columns)):
                once, again = (np.frombuffer(p, np.uint8) for p in planes)
                a, b = merged.get(shard, (0, 0))
                merged[shard] = (a | once, b | again | (a & once))
        if merged:
            yield pa.RecordBatch.from_pydict({"shard": list(merged), "again": [b.tobytes() for _, b in merged.values()]})

    parts = rows.select(*_KEY).mapInArrow(count, "shard long, once binary, again binary").repartition("shard").mapInArrow(merge, "shard long, again binary")
    size = min(_SHARD, 1 << bits) // 8
    planes = np.zeros((SKETCH_ROWS << bits) // 8, np.uint8)
    for shard, again in parts.toLocalIterator():
        planes[shard * size : (shard + 1) * size] = np.frombuffer(again, np.uint8)
    return planes.reshape(SKETCH_ROWS, -1)


def screened(rows: DataFrame, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """``rows`` with ``shared`` and ``parent_shared``: false where the sketch proves that no other conversation has the prefix.

    The sketch has eight counters for each prefix, up to ``most_counters``. With
    more prefixes than that it proves less, and more of them are grouped.
    """
    bits = min(max(16, (8 * rows.count()).bit_length()), most_counters.bit_length() - 1)
    planes = repeated_counters(rows, bits)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = []
            for columns in (_KEY, _PARENT):
                shared = np.ones(batch.num_rows, bool)
                for plane, at in zip(planes, _counters(batch, columns, bits)):
                    shared &= (plane[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                flags.append(pa.array(shared))
            yield pa.RecordBatch.from_arrays([*batch.columns, *flags], names=[*batch.schema.names, "shared", "parent_shared"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return written(rows.mapInArrow(screen, f"{fields}, shared boolean, parent_shared boolean"), "screened-prefixes")


def _with_parent(rows: DataFrame, nodes: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` with ``parent_conv_id``, the smallest member of the parent node.

    Nodes with very many members are looked up in every task; there are at most
    ``1 / HOT_SHARE`` of them. Under every other node hang few rows.
    """
    parents = nodes.select(F.col("key").alias("parent"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"), (F.col("n_convs") >= HOT_SHARE * n_rows).alias("hot"))
    own = rows.where("depth = 0 or not parent_shared").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    rows = rows.where("depth > 0 and parent_shared")
    hot = F.broadcast(parents.where("hot").drop("hot"))
    found = rows.join(hot, _PARENT).unionByName(rows.join(hot, _PARENT, "left_anti").join(parents.where("not hot").drop("hot"), _PARENT))
    return own.unionByName(found)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end with each prefix, fed piece by piece."""
    strings = ends.groupBy(*_KEY, F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for one, two, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (one, two) == key:
                    sha.update(b",")
                else:
                    if key:
                        done.append((*key, sha.hexdigest()))
                    key, sha = (one, two), hashlib.sha256()
                sha.update(ids.encode())
            yield _digests(done)
        if key:
            yield _digests([(*key, sha.hexdigest())])

    order = strings.repartition(*_KEY).sortWithinPartitions(*_KEY, "part")
    return order.select(*_KEY, "ids").mapInArrow(digest, "key long, key2 long, ends_sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=[*_KEY, "ends_sha256"])


def prefix_nodes(turns: DataFrame, turnless: DataFrame | None = None, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """One row for every node of the trie, the textless root included.

    ``turns`` has the columns of ``numbered_turns``; ``turnless`` may name
    conversations (``conv_id``) without turns, which belong to the root only.

    ``conv_id`` is the smallest member, ``depth`` the number of turns,
    ``parent_conv_id`` the parent's ``conv_id`` (null for the root).
    ``n_convs`` counts members, ``n_children`` children, ``n_leaves`` childless
    nodes of the subtree and ``saved_tokens`` the words that storing its nodes
    once saves. ``ends_sha256`` is a digest of the members that end here.
    Without conversations there are no nodes.
    """
    rows = screened(prefixes(turns, turnless), most_counters)
    single, several = rows.where("not shared"), rows.where("shared")
    groups = written(
        several.groupBy(*_KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("depth", "words", "parent_shared", *_PARENT)]
        ),
        "shared-prefixes",
    )
    children = groups.where("depth > 0").select(*_PARENT).unionByName(single.where("depth > 0 and parent_shared").select(*_PARENT))
    children = children.groupBy(*[F.col(p).alias(k) for p, k in zip(_PARENT, _KEY)]).agg(F.count("*").alias("n_children"))
    nodes = written(groups.join(children, _KEY, "left").fillna(0, ["n_children"]), "shared-nodes")

    # What a node adds to all nodes above it stands at its smallest member, is summed up along that conversation, and then over members.
    none = [F.lit(None).cast("long").alias(k) for k in _KEY]
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    added = (
        nodes.select("conv_id", "depth", *none, ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), (F.col("n_children") == 0).cast("long").alias("n_leaves"))
        .unionByName(single.where("is_last").select("conv_id", "depth", *none, zero.alias("saved_tokens"), one.alias("n_leaves")))
        .unionByName(several.select("conv_id", "depth", *_KEY, zero.alias("saved_tokens"), zero.alias("n_leaves")))
    )
    sums = ["saved_tokens", "n_leaves"]
    subtrees = running_sums(added, "depth", sums, from_end=True).where("key is not null").groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in sums])
    ends = _end_digests(several.where("is_last").select(*_KEY, "conv_id"))
    shared = nodes.join(subtrees, _KEY).join(ends, _KEY, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

    own_end = F.sha2(F.when(F.col("is_last"), F.col("conv_id").cast("string")).otherwise(""), 256)
    alone = single.withColumns({"n_convs": one, "n_children": (~F.col("is_last")).cast("long"), "n_leaves": one, "saved_tokens": zero, "ends_sha256": own_end})
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "parent_shared", *_PARENT]
    every = _with_parent(shared.select(*columns).unionByName(alone.select(*columns)), nodes, rows.count())
    return every.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *columns[2:7])
