"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles. Two texts are linked when their fingerprints differ in at most
``radius`` bits; linked texts form groups.

The bits are cut into ``radius + 2`` bands. Fingerprints within the radius agree
on at least two of them, so only fingerprints that share two bands are compared.
Inside such a bucket the fingerprints are stored vertically: plane ``k`` holds bit ``k`` of
all of them, 64 to a machine word. Carry-save counters then add one plane of
differences to 64 distances at a time, and a block is abandoned once every
distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.components import connected_groups
from farelane.llm.row_keys import free_name, with_row_key
from farelane.llm.storage import written

SEED = 42
BITS = 64
#: Fingerprints compared with a bucket at a time; bounds the memory of a task.
BLOCK = 512
#: Fingerprints of a bucket above which it is compared in several tasks.
LOT = 1 << 14


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of the ``width``-word shingles of ``text``, as a signed 64-bit number.

    A-Z are lower-cased; words are runs without ASCII white space. Fewer words
    than ``width`` count as one shingle; a text without words (or null) is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4) -> DataFrame:
    """``id_col`` and ``bits`` (long) for every row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=[id_col, "bits"])

    docs = docs.select(id_col, text_col)
    return docs.mapInArrow(scan, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, bits long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit ``k`` of all values in row ``k``, 64 values to a word (the last word padded with zeros)."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within_radius(queries: np.ndarray, planes: np.ndarray, n: int, radius: int) -> np.ndarray:
    """Boolean matrix: which of ``n`` values, given as planes, differ from each query in ``radius`` bits at most.

    The counters start at ``2**k - 1 - radius``, so that the carry out of the
    highest one marks a distance beyond the radius.
    """
    shape = (len(queries), planes.shape[1])
    start = (1 << radius.bit_length()) - 1 - radius
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    counters = [np.full(shape, full if start >> k & 1 else 0, np.uint64) for k in range(radius.bit_length())]
    beyond = np.zeros(shape, np.uint64)
    for k in range(BITS):
        ones = (queries >> np.uint64(k)) & np.uint64(1)
        carry = planes[k][None, :] ^ (ones * full)[:, None]
        for counter in counters:
            total = counter ^ carry
            carry &= counter
            counter[:] = total
        beyond |= carry
        if k % 8 == 7 and (beyond == full).all():
            break
    return np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little")[:, :n].astype(bool)


def bucket_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same values as all pairs within ``radius``, at most one for each value."""
    planes, group = bit_planes(values), np.arange(len(values))
    for at in range(0, len(values), BLOCK):
        near = within_radius(values[at : at + BLOCK], planes, len(values), radius)
        for row in np.flatnonzero(near.sum(axis=1) > 1):
            found = group[near[row]]
            if found.min() < found.max():
                group[np.isin(group, found)] = found.min()
    linked = np.flatnonzero(group != np.arange(len(values)))
    return values[linked], values[group[linked]]


def band_masks(radius: int) -> list[int]:
    """Masks of two bands each, out of ``radius + 2`` that cover the 64 bits, as signed numbers.

    ``radius`` differing bits leave at least two bands alone, so values within
    the radius agree under one of the masks.
    """
    edges = [BITS * k // (radius + 2) for k in range(radius + 3)]
    bands = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(bands, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _in_lots(rows: DataFrame, most: int) -> DataFrame:
    """Split every bucket of more than ``most`` values into lots, and make each two lots a bucket.

    Any two values of the old bucket still share a new one, but no task has to
    compare more than about ``2 * most`` values with each other.
    """
    large = rows.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > most)
    rows = rows.join(large, "bucket", "left").withColumn("lots", F.ceil(F.coalesce("n", F.lit(1)) / most))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("bits"), "lots"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1)))
    return rows.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "bits")


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a, b`` among the distinct numbers in ``prints.bits`` that connect all within ``radius`` bits."""
    keys = [F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(mask).cast("long"))) for k, mask in enumerate(band_masks(radius))]
    rows = prints.select("bits").distinct().select(F.explode(F.array(*keys)).alias("bucket"), "bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in whole_buckets(batches):
            a, b = bucket_links(values.view(np.uint64), radius)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    lots = _in_lots(rows, LOT)
    return lots.repartition("bucket").sortWithinPartitions("bucket", "bits").mapInArrow(link, "a long, b long")


def whole_buckets(batches: Iterator[pa.RecordBatch], least: int = 256) -> Iterator[np.ndarray]:
    """Values from batches of ``(bucket, value)`` in order of their bucket, in lots of ``least`` values or more.

    A lot holds whole buckets. Comparing small buckets together finds no wrong
    links and fills the machine words.
    """
    last, held, size = None, [], 0
    for batch in batches:
        buckets, values = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        at = 0
        while at < len(values):
            if size >= least and buckets[at] != last:
                yield np.unique(np.concatenate(held))
                held, size = [], 0
            # To the end of the bucket in which the lot is full.
            full = min(at + max(least - size, 1), len(values)) - 1
            end = int(np.searchsorted(buckets, buckets[full], "right"))
            held.append(values[at:end])
            size, last, at = size + end - at, buckets[end - 1], end
    if held:
        yield np.unique(np.concatenate(held))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, radius: int = 4
) -> DataFrame:
    """Fingerprint and group of every row: ``id_col, bits, component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Equal fingerprints (exact copies, and all texts without words)
    are merged before anything is compared, so a text copied a million times
    costs as much as a single one.
    """
    prints = written(fingerprints(docs, id_col, text_col, width), "fingerprints")
    firsts = written(prints.groupBy("bits").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    groups = connected_groups(near_links(firsts, radius))
    rooted = firsts.join(groups, firsts.bits == groups.node, "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = written(rooted.join(lowest, "root").select("bits", "component_id"), "fingerprint-groups")
    return prints.join(named, "bits").select(id_col, "bits", "component_id")


def first_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, radius: int = 4
) -> DataFrame:
    """The row with the smallest id of every near-duplicate group; all columns stay.

    Exactly one row of a group is kept, also where ids repeat; a null id is
    larger than any other.
    """
    key = free_name(docs, "_key")
    rows = with_row_key(docs, id_col, key)
    groups = near_duplicate_groups(rows, key, text_col, width, radius)
    later = groups.where(F.col(key) != F.col("component_id")).select(key)
    return rows.join(later, key, "left_anti").select(*docs.columns)
