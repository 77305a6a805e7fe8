"""Documents that repeat passages of benchmark items.

A benchmark item is cut into windows of ten words; a document is contaminated
where it holds all words of a window in the same order. Finding them is a set
join with a prefix filter: every window is a set of word shingles, ordered by
how rare they are in the whole corpus. As all shingles of a window must occur,
its rarest one is prefix enough: documents are searched for those alone, the
shingle's offset and the window's length fix where the window must lie, and
the words there are compared one by one.

The benchmark is searched for in chunks of bounded size, each a scan over the
documents, so it may grow without limit while no task holds more than a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from farelane.llm.row_keys import free_name, ids_are_unique, numbered, with_row_key
from farelane.llm.storage import written

WINDOW = 10
SHINGLE = 5
#: Bytes of benchmark text that are searched for in one scan of the documents.
CHUNK_BYTES = 8 << 20
#: Words of an item that stay together in a chunk, and words of documents that are compared at a time.
PIECE_WORDS = 100_000
BLOCK_WORDS = 1_000_000

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


def shingle_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` word numbers from every position on."""
    if len(ids) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(ids) - width + 1, np.uint64)
    for k in range(width):
        total = (total + ids[k : k + len(total)].astype(np.uint64)) * _PRIME
        total ^= total >> np.uint64(29)
    return total


@dataclass
class Windows:
    """Distinct windows of one length, the items that hold them and the shingle each is searched by."""

    words: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray
    hashes: np.ndarray
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    key_windows: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def length(self) -> int:
        return self.words.shape[1]

    @property
    def width(self) -> int:
        return min(SHINGLE, self.length)

    def order_by_rarity(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        """Search every window by the shingle that is rarest among documents."""
        self.offsets = counts[np.searchsorted(shingles, self.hashes)].argmin(axis=1)
        rarest = self.hashes[np.arange(len(self.words)), self.offsets]
        self.key_windows = np.argsort(rarest, kind="stable")
        self.keys = rarest[self.key_windows]

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and window of every occurrence in a row of word numbers."""
        hashes = shingle_hashes(ids, self.width)
        low = np.searchsorted(self.keys, hashes)
        at = np.flatnonzero((low < len(self.keys)) & (self.keys[np.minimum(low, len(self.keys) - 1)] == hashes))
        n = np.searchsorted(self.keys, hashes[at], "right") - low[at]
        window = self.key_windows[np.repeat(low[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        start = np.repeat(at, n) - self.offsets[window]
        inside = (start >= 0) & (start + self.length <= len(ids))
        start, window = start[inside], window[inside]
        for k in range(self.length):
            same = ids[start + k] == self.words[window, k]
            start, window = start[same], window[same]
        return start, window


@dataclass
class Index:
    """Vocabulary, item names and windows of one chunk of the benchmark."""

    vocabulary: dict[bytes, int]
    names: list[str | None]
    tables: list[Windows]

    def number(self, words: list[bytes]) -> np.ndarray:
        """Number of each word; 0 for words that the chunk doesn't have."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))


def build_index(items: list[tuple[str | None, list[bytes]]]) -> Index:
    """Windows of items given as name and words; an item of fewer than ten words is one window."""
    index = Index({}, sorted({name for name, _ in items if name is not None}), [])
    place = {name: k for k, name in enumerate(index.names)}
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    for name, words in items:
        ids = np.array([index.vocabulary.setdefault(w, len(index.vocabulary) + 1) for w in words], np.int32)
        length = min(WINDOW, len(ids))
        if length:
            found.setdefault(length, []).append((np.lib.stride_tricks.sliding_window_view(ids, length), place.get(name, -1)))
    for parts in found.values():
        rows = np.concatenate([p for p, _ in parts])
        owner = np.repeat([k for _, k in parts], [len(p) for p, _ in parts])
        windows, which = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), owner], axis=1), axis=0)
        starts = np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1))
        width = min(SHINGLE, windows.shape[1])
        hashes = np.stack([shingle_hashes(windows[:, k : k + width].ravel(), width)[::width] for k in range(windows.shape[1] - width + 1)], axis=1)
        index.tables.append(Windows(windows, starts, pairs[:, 1], hashes))
    return index


def _blocks(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids of documents, their numbers of words and all their word numbers, with a 0 after each document."""
    ids, sizes, numbers, total = [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            words = words_of(text.as_py())
            ids.append(doc.as_py())
            sizes.append(len(words))
            numbers.append(np.append(index.number(words), np.int32(0)))
            total += len(words)
            if total > BLOCK_WORDS:
                yield ids, np.array(sizes), np.concatenate(numbers)
                ids, sizes, numbers, total = [], [], [], 0
    if ids:
        yield ids, np.array(sizes), np.concatenate(numbers)


def _count_shingles(docs: DataFrame, index: Index) -> None:
    """Count the chunk's shingles in all documents and order the windows' shingles by it."""
    wanted = {w: np.unique(np.concatenate([t.hashes.ravel() for t in index.tables if t.width == w])) for w in {t.width for t in index.tables}}
    shared = docs.sparkSession.sparkContext.broadcast((index, wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, wanted = shared.value
        totals = {w: np.zeros(len(h), np.int64) for w, h in wanted.items()}
        for _, _, numbers in _blocks(batches, index):
            for width, known in wanted.items():
                hashes = shingle_hashes(numbers, width)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                totals[width] += np.bincount(at[known[at] == hashes], minlength=len(known))
        for width, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), width, np.int32)), pa.array(seen), pa.array(total[seen])], names=["width", "shingle", "n"])

    counts = {w: np.zeros(len(h), np.int64) for w, h in wanted.items()}
    for width, shingle, n in docs.mapInArrow(count, "width int, shingle long, n long").groupBy("width", "shingle").agg(F.sum("n")).collect():
        counts[width][shingle] = n
    for table in index.tables:
        table.order_by_rarity(wanted[table.width], counts[table.width])


def _search(docs: DataFrame, index: Index, id_col: str) -> DataFrame:
    """``id_col, n_words, hits, items`` of every document for one chunk; hits are spans of words."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for ids, sizes, numbers in _blocks(batches, index):
            ends = np.cumsum(sizes + 1)
            hits: list[list] = [[] for _ in ids]
            items: list[set] = [set() for _ in ids]
            for table in index.tables:
                starts, windows = table.find(numbers)
                doc = np.searchsorted(ends, starts, "right")
                for d, start, window in zip(doc.tolist(), starts.tolist(), windows.tolist()):
                    start -= int(ends[d] - sizes[d] - 1)
                    if hits[d] and hits[d][-1]["a"] <= start <= hits[d][-1]["b"]:
                        hits[d][-1]["b"] = max(hits[d][-1]["b"], start + table.length)
                    else:
                        hits[d].append({"a": start, "b": start + table.length})
                    items[d].update(table.items[table.item_starts[window] : table.item_starts[window + 1]].tolist())
            yield pa.RecordBatch.from_pydict(
                {id_col: ids, "n_words": sizes, "hits": hits, "items": [[index.names[k] for k in sorted(i) if k >= 0] for i in items]},
                schema=schema,
            )

    kind = docs.schema[id_col].dataType
    hits_type = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    schema = pa.schema([(id_col, to_arrow_type(kind)), ("n_words", pa.int64()), ("hits", hits_type), ("items", pa.list_(pa.string()))])
    return docs.mapInArrow(search, f"`{id_col}` {kind.simpleString()}, n_words long, hits array<struct<a: long, b: long>>, items array<string>")


def _pieces(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Items as rows of at most ``PIECE_WORDS`` words; neighbouring pieces overlap, so that no window is lost."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                words = words_of(text.as_py())
                for at in range(0, max(1, len(words) - WINDOW + 1), PIECE_WORDS):
                    if words:
                        part = b" ".join(words[at : at + PIECE_WORDS + WINDOW - 1])
                        yield pa.RecordBatch.from_arrays([pa.array([name.as_py()], pa.string()), pa.array([part], pa.binary())], names=["item", "words"])

    return benchmark.select(F.col(item_col).cast("string"), text_col).mapInArrow(cut, "item string, words binary")


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``id_col, n_words, n_hit, items`` for every row of ``docs``, also where ids repeat or are null.

    ``n_hit`` counts words inside any occurrence of a benchmark window,
    ``items`` lists the items that own those windows, sorted. A null text has
    no words and neither hits nor is hit; an item without an id marks words
    but is not listed. Equal items and repeated ids are welcome.
    """
    docs = docs.select(id_col, text_col)
    if ids_are_unique(docs, id_col):
        return _hits(docs, benchmark, id_col, item_col, item_text_col)
    key = free_name(docs, "_key")
    rows = numbered(docs, id_col, key)
    hits = _hits(rows.select(key, text_col), benchmark, key, item_col, item_text_col)
    return rows.select(key, id_col).join(hits, key).drop(key)


def _hits(docs: DataFrame, benchmark: DataFrame, id_col: str, item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``benchmark_hits`` for rows of a unique id and a text."""
    pieces = written(_pieces(benchmark, item_col, item_text_col), "benchmark-pieces")
    size = pieces.agg(F.sum(F.length("words"))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    found = None
    for chunk in range(chunks):
        rows = pieces.where(F.pmod(F.xxhash64("words"), F.lit(chunks)) == chunk).collect()
        index = build_index([(r[0], r[1].split(b" ")) for r in rows])
        if index.tables:
            _count_shingles(docs, index)
        part = _search(docs, index, id_col)
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy(id_col).agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    # Spans in order of their start: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, h: F.struct(
            (s["n"] + F.greatest(F.lit(0).cast("long"), h["b"] - F.greatest(h["a"], s["end"]))).alias("n"), F.greatest(s["end"], h["b"]).alias("end")
        ),
        lambda s: s["n"],
    )
    return merged.select(id_col, "n_words", covered.alias("n_hit"), "items")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` in which no benchmark window occurs; all columns stay. Ids may repeat or be null."""
    key = free_name(docs, "_key")
    rows = with_row_key(docs, id_col, key)
    hit = _hits(rows.select(key, text_col), benchmark, key).where("n_hit > 0").select(key)
    return rows.join(hit, key, "left_anti").select(*docs.columns)
