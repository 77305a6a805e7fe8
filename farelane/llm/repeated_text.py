"""Removal of byte strings that repeat across documents, by column-wise suffix sorting.

A string of ``length`` bytes is a repeat where it also starts in a document
with a smaller id. To find all of them, the suffixes of the whole collection
would have to be sorted; this module sorts them in many independent parts:

* Every string is sent to a part by the smallest hash among its 16-byte
  substrings, so equal strings always meet. Neighbouring strings mostly share
  that hash and travel as one piece of text.
* A first pass looks only at the hashes and drops pieces whose hash no other
  document has; they can't repeat.
* In each part the pieces are sorted column by column: every round puts the
  next symbol in front of all suffixes at once, which takes one stable
  counting pass over the Burrows-Wheeler order of the round before and updates
  the boundaries between suffixes with different prefixes. A symbol is eight
  bytes. After the round that completes ``length`` bytes, suffixes between two
  boundaries start with the same string.

Text moves between the passes in packed, compressed rows that name the part
or the group of documents they belong to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.row_keys import free_name, ids_are_unique, numbered, with_row_key
from farelane.llm.storage import written

GRAM = 16
SYMBOL = 8
#: Bytes of text per part on average, bytes that are hashed at a time and strings that a piece holds at most.
PART_BYTES = 8 << 20
BLOCK_BYTES = 2 << 20
PIECE = 64
#: Lots in which the pieces of a part are sorted; small ones stay in a processor's cache.
LOTS = 64
_MOVE = "home long, kind int, ids binary, starts binary, sizes binary, data binary"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93], np.uint64)


def _least_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """For the string from every position on, the smallest hash of a 16-byte substring."""
    h = text.astype(np.uint64) + np.uint64(1)
    for k, prime in zip((1, 2, 4, 8), _MIX):
        h = h[:-k] * prime + h[k:]
        h ^= h >> np.uint64(29)
    h *= _MIX[4]
    h ^= h >> np.uint64(32)
    reach, wanted = 1, length - GRAM + 1
    while reach * 2 <= wanted:
        h = np.minimum(h[:-reach], h[reach:])
        reach *= 2
    return np.minimum(h[: len(h) - (wanted - reach)], h[wanted - reach :]) if wanted > reach else h


def _blocks(docs: Iterator[tuple[int, bytes]], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in blocks: ids, each one's offset in its document, its end in the block, and the block's bytes.

    A longer text continues in the next block, ``length - 1`` bytes earlier, so
    that every string lies whole in exactly one block.
    """
    ids, offsets, parts, held = [], [], [], 0
    for doc, text in docs:
        for at in range(0, max(0, len(text) - length) + 1, BLOCK_BYTES):
            part = text[at : at + BLOCK_BYTES + length - 1]
            if len(part) < length:
                continue
            ids.append(doc)
            offsets.append(at)
            parts.append(part)
            held += len(part)
            if held >= BLOCK_BYTES:
                yield np.array(ids), np.array(offsets), np.cumsum([len(p) for p in parts]), np.frombuffer(b"".join(parts), np.uint8)
                ids, offsets, parts, held = [], [], [], 0
    if ids:
        yield np.array(ids), np.array(offsets), np.cumsum([len(p) for p in parts]), np.frombuffer(b"".join(parts), np.uint8)


def _pieces(ends: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same least hash: owner, start, number of strings and hash."""
    least = _least_hashes(text, length)
    inside = np.ones(len(least), bool)
    for end in ends[:-1].tolist():
        inside[end - length + 1 : end] = False
    edge = np.ones(len(least), bool)
    edge[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(edge & inside)
    stops = np.flatnonzero(inside & np.append(edge[1:] | ~inside[1:], True)) + 1
    n = stops - starts
    times = -(-n // PIECE)
    which = np.repeat(np.arange(len(n)), times)
    step = (np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)) * PIECE
    starts = starts[which] + step
    return np.searchsorted(ends, starts, "right"), starts, np.minimum(PIECE, n[which] - step), least[starts]


def _symbols(text: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes (8 at most) from every position on, numbered in their order. The text wraps around."""
    value = np.zeros(len(text), np.uint64)
    for k in range(width):
        value = value << np.uint64(8) | np.roll(text, -k)
    if width <= 2:
        return value.astype(np.uint16)
    known, number = np.unique(value, return_inverse=True)
    return number.astype(np.uint16 if len(known) <= 1 << 16 else np.uint32)


def sort_columns(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``text`` in order of their next ``length`` bytes, and the number of each one's distinct string.

    The text wraps around, so strings that pass its end go on at its start.
    """
    symbols = _symbols(text, SYMBOL)
    order, same, fresh = np.arange(len(text)), np.zeros(len(text), np.int64), np.ones(len(text), bool)
    for width in [length % SYMBOL] * (length % SYMBOL > 0) + [SYMBOL] * (length // SYMBOL):
        before = (order - width) % len(text)
        column = (symbols if width == SYMBOL else _symbols(text, width))[before]
        rank = column.argsort(kind="stable")
        order = before[rank]
        both = (column.astype(np.int64) << 32 | same)[rank]
        np.not_equal(both[1:], both[:-1], out=fresh[1:])
        same = fresh.cumsum()
    return order, same


def _row(home: int, kind: int, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, data: bytes = b"") -> tuple:
    return home, kind, ids.astype(np.int64).tobytes(), starts.astype(np.int64).tobytes(), sizes.astype(np.int64).tobytes(), data


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names=["home", "kind", "ids", "starts", "sizes", "data"]
    )


def _by_home(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Rows of each home from batches in order of home and kind."""
    home, held = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and row[0] != home:
                yield home, held
                held = []
            home = row[0]
            held.append((row[1], *(np.frombuffer(x, np.int64) for x in row[2:5]), row[5]))
    if held:
        yield home, held


def _split(home: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each home and the places that belong to it."""
    order = np.argsort(home, kind="stable")
    cuts = np.flatnonzero(np.diff(home[order])) + 1
    for places in np.split(order, cuts):
        if len(places):
            yield int(home[places[0]]), places


def _home_of(ids: np.ndarray, homes: int) -> np.ndarray:
    """Group of a document."""
    mixed = ids.astype(np.int64).view(np.uint64) * _MIX[0]
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(homes)).astype(np.int64)


def _moved(df: DataFrame) -> DataFrame:
    return df.repartition("home").sortWithinPartitions("home", "kind")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            yield doc.as_py(), (text.as_py() or "").encode("utf-8", "surrogatepass")


def _hashes_of(homes: int, length: int):
    """Hashes of every document's pieces, sent to the hash's part under the document's group."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, ends, text in _blocks(_texts(batches), length):
            owner, _, _, least = _pieces(ends, text, length)
            _, doc = np.unique(ids, return_inverse=True)
            order = np.lexsort((doc[owner], least))
            owner, least = owner[order], least[order]
            once = np.ones(len(least), bool)
            once[1:] = (least[1:] != least[:-1]) | (ids[owner][1:] != ids[owner][:-1])
            least, group = least[once], _home_of(ids, homes)[owner[once]]
            rows = []
            for home, places in _split((least % np.uint64(homes)).astype(np.int64)):
                places = places[np.argsort(group[places], kind="stable")]
                groups, sizes = np.unique(group[places], return_counts=True)
                rows.append(_row(home, 0, groups, sizes, sizes[:0], (least[places] >> np.uint64(32)).astype(np.uint32).tobytes()))
            yield _batch(rows)

    return scan


def _shared_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes that several documents have, sent to the groups of these documents."""
    for home, rows in _by_home(batches):
        keys = np.concatenate([np.frombuffer(r[4], np.uint32) for r in rows])
        groups = np.concatenate([np.repeat(r[1], r[2]) for r in rows])
        order = np.argsort(keys, kind="stable")
        keys, groups = keys[order], groups[order]
        again = np.append(keys[1:] == keys[:-1], False)
        again[1:] |= again[:-1].copy()
        keys, groups = keys[again], groups[again]
        yield _batch([_row(group, 0, np.array([home]), keys[:0], keys[:0], np.unique(keys[places]).tobytes()) for group, places in _split(groups)])


def _packed(homes: int):
    """Whole texts, compressed, sent to their document's group."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(held: list[tuple[int, bytes]]) -> pa.RecordBatch:
            rows, squeeze = [], zstandard.ZstdCompressor(level=1)
            ids, sizes = np.array([d for d, _ in held], np.int64), np.array([len(t) for _, t in held], np.int64)
            for home, places in _split(_home_of(ids, homes)):
                rows.append(_row(home, 1, ids[places], sizes[:0], sizes[places], squeeze.compress(b"".join(held[k][1] for k in places.tolist()))))
            return _batch(rows)

        held, size = [], 0
        for doc, text in _texts(batches):
            held.append((doc, text))
            size += len(text)
            if size > PART_BYTES:
                yield flush(held)
                held, size = [], 0
        if held:
            yield flush(held)

    return pack


def _unpacked(rows: list[tuple]) -> Iterator[tuple[int, bytes]]:
    for kind, ids, _, sizes, data in rows:
        if kind == 1:
            text, ends = zstandard.ZstdDecompressor().decompress(data, max_output_size=int(sizes.sum()) or 1) if sizes.sum() else b"", np.cumsum(sizes)
            for doc, end, size in zip(ids.tolist(), ends.tolist(), sizes.tolist()):
                yield doc, text[end - size : end]


def _shared_pieces(homes: int, length: int):
    """Pieces of text whose hash several documents have, sent to the hash's part."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for _, rows in _by_home(batches):
            known = [np.frombuffer(r[4], np.uint32).astype(np.uint64) | r[1].view(np.uint64) << np.uint64(32) for r in rows if r[0] == 0]
            known = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
            if not len(known):
                continue
            for ids, offsets, ends, text in _blocks(_unpacked(rows), length):
                owner, starts, n, least = _pieces(ends, text, length)
                part = least % np.uint64(homes)
                key = least >> np.uint64(32) | part << np.uint64(32)
                hit = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
                owner, starts, n, part = owner[hit], starts[hit], n[hit], part[hit].astype(np.int64)
                lot = (least[hit] >> np.uint64(32) & np.uint64(LOTS - 1)).astype(np.int64)
                at = starts - np.concatenate(([0], ends[:-1]))[owner] + offsets[owner]
                whole, out = text.tobytes(), []
                for home, places in _split(part):
                    data = b"".join([whole[a : a + b] for a, b in zip(starts[places].tolist(), (n[places] + length - 1).tolist())])
                    out.append(_row(home, 0, ids[owner[places]], at[places], n[places] | lot[places] << 8, squeeze.compress(data)))
                yield _batch(out)

    return choose


def repeated_spans(ids: np.ndarray, starts: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of every run of bytes that repeats a smaller document.

    ``pieces`` are texts of documents ``ids`` that begin at ``starts``.
    """
    place: dict[bytes, int] = {}
    which = np.fromiter((place.setdefault(p, len(place)) for p in pieces), np.int64, len(pieces))
    first = np.full(len(place), np.iinfo(np.int64).max)
    np.minimum.at(first, which, ids)
    sizes = np.fromiter(map(len, place), np.int64, len(place))
    begin = np.cumsum(sizes) - sizes
    order, same = sort_columns(np.frombuffer(b"".join(place), np.uint8), length)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    real = order - begin[owner] <= sizes[owner] - length
    order, same, owner = order[real], same[real], owner[real]
    cuts = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
    lowest = np.zeros(int(sizes.sum()), np.int64)
    lowest[order] = np.repeat(np.minimum.reduceat(first[owner], cuts), np.diff(np.append(cuts, len(order))))
    # One entry for every string of every piece.
    n = sizes[which] - length + 1
    piece = np.repeat(np.arange(len(n)), n)
    inner = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    repeat = lowest[begin[which[piece]] + inner] < ids[piece]
    edge = np.append(True, piece[1:] != piece[:-1])
    a = np.flatnonzero(repeat & (edge | np.append(True, ~repeat[:-1])))
    b = np.flatnonzero(repeat & (np.append(edge[1:], True) | np.append(~repeat[1:], True)))
    return ids[piece[a]], starts[piece[a]] + inner[a], starts[piece[b]] + inner[b] + length


def _repeats(homes: int, length: int):
    """Spans of bytes that repeat a document with a smaller id, sent to the documents' groups."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_home(batches):
            ids, starts, n = (np.concatenate([r[k] for r in rows]) for k in (1, 2, 3))
            pieces: list[bytes] = []
            for _, _, _, sizes, data in rows:
                text, at = zstandard.ZstdDecompressor().decompress(data), 0
                for size in ((sizes & 255) + length - 1).tolist():
                    pieces.append(text[at : at + size])
                    at += size
            spans = [repeated_spans(ids[k], starts[k], [pieces[i] for i in k.tolist()], length) for _, k in _split(n >> 8)]
            doc, low, high = (np.concatenate(s) for s in zip(*spans))
            yield _batch([_row(home, 0, doc[k], low[k], high[k]) for home, k in _split(_home_of(doc, homes))])

    return find


def _cut(length: int, as_text: bool):
    """Kept bytes of every document, or the whole characters among them, and what was removed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_home(batches):
            spans = [np.concatenate([r[k] for r in rows if r[0] == 0] or [np.zeros(0, np.int64)]) for k in (1, 2, 3)]
            order = np.lexsort((spans[1], spans[0]))
            doc, low, high = (s[order] for s in spans)
            out, held = [], 0
            for own, text in _unpacked(rows):
                a, b = np.searchsorted(doc, [own, own + 1])
                kept, at, removed, n = [], 0, 0, 0
                for x, y in zip(low[a:b].tolist(), high[a:b].tolist()):
                    if x > at or n == 0:
                        kept.append(text[at:x])
                        n += 1
                        at = x
                    if y > at:
                        removed += y - at
                        at = y
                kept = b"".join([*kept, text[at:]])
                out.append((own, len(text), removed, n, kept.decode("utf-8", "ignore") if as_text else kept))
                held += len(kept)
                if held > BLOCK_BYTES:
                    yield _result(out, as_text)
                    out, held = [], 0
            if out:
                yield _result(out, as_text)

    return cut


def _result(rows: list[tuple], as_text: bool) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeats_removed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes of the text without every byte covered by a
    string of ``length`` bytes (17 or more) that also starts in
    a document with a smaller id; it need not be valid UTF-8. ``n_spans``
    counts the maximal removed runs. Repeats within one document stay, and so
    does the document with the smallest id. Ids are whole numbers. Rows with
    the same id are documents of their own, the first row being the smallest;
    null ids are larger than all others. Null texts are empty.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    if ids_are_unique(docs, "id"):
        return _cut_rows(docs, length)
    rows = numbered(docs, "id", "_key")
    cut = _cut_rows(rows.select(F.col("_key").alias("id"), "text"), length).withColumnRenamed("id", "_key")
    return rows.select("_key", "id").join(cut, "_key").drop("_key")


def _cut_rows(docs: DataFrame, length: int, as_text: bool = False) -> DataFrame:
    """``repeats_removed`` for rows ``id, text`` with unique ids; ``kept`` is binary or a string."""
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM}")
    homes = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    hashes = docs.mapInArrow(_hashes_of(homes, length), _MOVE)
    shared = written(_moved(hashes).mapInArrow(_shared_hashes, _MOVE), "shared-hashes")
    packed = docs.mapInArrow(_packed(homes), _MOVE)
    pieces = _moved(packed.unionByName(shared)).mapInArrow(_shared_pieces(homes, length), _MOVE)
    spans = written(_moved(pieces).mapInArrow(_repeats(homes, length), _MOVE), "repeated-spans")
    return _moved(packed.unionByName(spans)).mapInArrow(
        _cut(length, as_text), f"id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}"
    )


def texts_without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text_col``; all other columns stay.

    Bytes of a character that was cut in half go with the cut. Rows that lose
    their whole text are dropped.
    """
    key, new_text = free_name(docs, "_key"), free_name(docs, "_kept")
    rows = with_row_key(docs, id_col, key)
    cut = _cut_rows(rows.select(F.col(key).cast("long").alias("id"), F.col(text_col).alias("text")), length, as_text=True)
    kept = cut.where("n_removed < n_bytes or n_bytes = 0").select(F.col("id").alias(key), F.col("kept").alias(new_text))
    rest = rows.drop(text_col).join(kept, key)
    return rest.select(*[F.col(new_text).alias(c) if c == text_col else F.col(c) for c in docs.columns])
