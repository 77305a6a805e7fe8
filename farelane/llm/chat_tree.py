"""Conversations as packed training sequences that share their common beginnings.

Conversations that begin with the same turns are merged into a prefix tree.
Walking it depth first emits every turn once. A turn's position ids continue
those of the turn before it in its conversation, and it may attend only to
itself and the turns above it in the tree, given as intervals of the sequence,
so each conversation is learned as if it stood alone.

Texts are framed by a chat template. Control strings inside texts are escaped,
so no text can end its turn or begin another, and unescaping restores it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.storage import written

START, END = "<|im_start|>", "<|im_end|>\n"
#: The role whose texts are learned.
LEARNED = "assistant"
#: Turns from a conversation's first on that may be merged with those of others.
SHARED_TURNS = 4096
#: Text of neighbouring turns that are sorted as one row, and tokens that are returned at a time.
STRETCH_BYTES = 1 << 22
TOKENS_TOGETHER = 1 << 18
#: Turn hashes that are sent to every task; if there are more, they are joined by a shuffle.
MOST_SENT = 1 << 21
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_TREE = pa.schema(
    [
        ("sequence", pa.int64()), ("start", pa.int64()), ("first_position", pa.int64()), ("text", pa.string()), ("tokens", pa.list_(pa.int32())),
        ("attends", pa.list_(_SPAN)), ("learned", _SPAN), ("conversations", pa.list_(pa.int64())),
    ]
)
TREE = (
    "sequence long, start long, first_position long, text string, tokens array<int>, attends array<struct<start:long,end:long>>, "
    "learned struct<start:long,end:long>, conversations array<long>"
)


def escape(text: str) -> str:
    """Make sure that ``<|`` is always followed by a second ``|``, which no control string has."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def framed(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its escaped text starts and ends."""
    head = START + escape(role).replace("\n", "<|n|>") + "\n"
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def turns_of(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = []
    for turn in text.split(END)[:-1]:
        role, _, body = turn.removeprefix(START).partition("\n")
        turns.append((unescape(role.replace("<|n|>", "\n")), unescape(body)))
    return turns


def utf8_tokens(text: str) -> list[int]:
    """Bytes as tokens, the default of ``prefix_trees``."""
    return list(text.encode("utf-8", "surrogatepass"))


class _Turn(NamedTuple):
    """What later turns need to know of one above them."""

    said: bytes
    next_position: int
    attends: list[dict]


class _Sequences:
    """Puts conversations into sequences, one turn at a time; ``done`` collects finished rows."""

    def __init__(self, encode: Callable[[str], list[int]], most_tokens: int, most_shared: int):
        self.encode, self.most_tokens, self.most_shared = encode, most_tokens, most_shared
        self.end, self.row, self.done, self.held = most_tokens, None, [], 0

    def begin(self, talk: int | None) -> None:
        if self.end >= self.most_tokens:
            self.sequence, self.end, self.above, self.newest = talk, 0, [], None
        self.depth, self.shared, self.at = 0, True, None

    def say(self, role: str, text: str) -> None:
        said = hashlib.sha256(f"{len(role)} {role}{text}".encode("utf-8", "surrogatepass")).digest()
        self.parent, self.last = self.at, (role, text, said)
        if self.shared and self.depth < len(self.above) and self.above[self.depth].said == said:
            self.at = self.above[self.depth]
        else:
            self._add()
        self.depth += 1

    def finish(self, talk: int | None) -> None:
        if self.at is not self.newest:
            # The row of this turn is complete; say the turn once more beside it.
            self.depth -= 1
            self._add()
        self.row["conversations"].append(talk)

    def close(self) -> None:
        """Complete the newest row."""
        if self.row:
            self.done.append(self.row)
            self.held += len(self.row["tokens"])
        self.row = None

    def _add(self) -> None:
        self.close()
        role, text, said = self.last
        whole, a, b = framed(role, text)
        tokens = self.encode(whole)
        start, self.end = self.end, self.end + len(tokens)
        spans = [*self.parent.attends] if self.parent else []
        first = spans.pop()["start"] if spans and spans[-1]["end"] == start else start
        spans.append({"start": first, "end": self.end})
        position = self.parent.next_position if self.parent else 0
        self.row = {
            "sequence": self.sequence, "start": start, "first_position": position, "text": whole, "tokens": tokens,
            "attends": spans, "learned": {"start": a, "end": b} if role == LEARNED else None, "conversations": [],
        }
        self.at = self.newest = _Turn(said, position + len(tokens), spans)
        if self.shared:
            del self.above[self.depth :]
        self.shared = False
        if self.depth < self.most_shared:
            self.above.append(self.at)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack neighbouring turns of a conversation into one row, as far as they fit ``STRETCH_BYTES``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, said, role, text = batch.columns
        known, number = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
        size = np.cumsum(pc.binary_length(text).to_numpy().astype(np.int64)) // STRETCH_BYTES
        cut = np.flatnonzero((np.diff(number) != 0) | (known[1:] != known[:-1]) | (np.diff(size) != 0)) + 1
        offsets = pa.array(np.concatenate([[0], cut, [len(ids)]]), pa.int32())
        turns = pa.StructArray.from_arrays([role, text], names=["role", "text"])
        columns = [ids.take(offsets[:-1]), pa.ListArray.from_arrays(offsets, said), pa.ListArray.from_arrays(offsets, turns)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "path", "turns"])


def _in_tree_order(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``id, turns``: stretches of conversations, those that begin alike next to each other."""
    role, text = F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    turns = rows.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), role, text)
    order = [F.col("id"), F.col("turn").asc_nulls_first()]
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order, "role", "text").select("id", F.xxhash64("role", "text").alias("said"), "role", "text")
    packed = turns.mapInArrow(_stretches, "id long, path array<long>, turns array<struct<role:string,text:string>>")
    packed = written(packed.withColumn("place", F.monotonically_increasing_id()), "stretches")

    # Where a conversation has several stretches, the first two of them say where all belong.
    by_id = Window.partitionBy("id").orderBy("place")
    heads = packed.select("id", "place", "path").withColumn("n", F.row_number().over(by_id)).where("n <= 2")
    heads = heads.groupBy(F.col("id").alias("of")).agg(F.max("n").alias("n"), F.flatten(F.array(F.min_by("path", "n"), F.max_by("path", "n"))).alias("begins"))
    heads = heads.where("n > 1").drop("n")
    if (heads.agg(F.sum(F.size("begins"))).first()[0] or 0) <= MOST_SENT:
        heads = F.broadcast(heads)
    placed = packed.join(heads, F.col("id").eqNullSafe(F.col("of")), "left")
    placed = placed.withColumn("path", F.coalesce("begins", "path"))
    return placed.repartitionByRange("path", "id").sortWithinPartitions("path", "id", "place").select("id", "turns")


def prefix_trees(
    rows: DataFrame, encode: Callable[[str], list[int]] = utf8_tokens, most_tokens: int = 1 << 20,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Turns in depth-first order, one row each, in the columns of ``TREE``.

    ``sequence`` and ``start`` say where the turn's tokens stand; the position
    ids of its tokens count on from ``first_position``. ``attends`` lists the
    intervals of the sequence that it sees, its own included, ``learned`` the
    span of ``text`` under the loss mask (null unless the assistant speaks)
    and ``conversations`` those that end with this turn. A sequence ends after
    the conversation that fills ``most_tokens``; turns shared across
    sequences are repeated in each.

    Rows are put in order of ``turn_col``, nulls first and ties by role and
    text; a null role or text counts as empty. Rows with a null id form one
    conversation. A conversation may have any number of turns: they are sorted
    by Spark and read one by one. Turns after the first ``SHARED_TURNS`` are
    not merged with those of other conversations.
    """
    most_shared = SHARED_TURNS

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, talk, begun = _Sequences(encode, most_tokens, most_shared), None, False
        for batch in batches:
            for n in range(batch.num_rows):
                own = batch.column(0)[n].as_py()
                if not begun or own != talk:
                    if begun:
                        tree.finish(talk)
                    talk, begun = own, True
                    tree.begin(talk)
                for turn in batch.column(1)[n].values:
                    tree.say(turn["role"].as_py(), turn["text"].as_py())
                    if tree.held >= TOKENS_TOGETHER:
                        yield pa.RecordBatch.from_pylist(tree.done, schema=_TREE)
                        tree.done, tree.held = [], 0
        if begun:
            tree.finish(talk)
        tree.close()
        yield pa.RecordBatch.from_pylist(tree.done, schema=_TREE)

    return _in_tree_order(rows, id_col, turn_col, role_col, text_col).mapInArrow(merge, TREE)


class _Read(NamedTuple):
    """A conversation as far as one of its turns."""

    start: int
    n_turns: int
    turns: "hashlib._Hash"
    loss_chars: int
    loss: "hashlib._Hash"
    formatted_chars: int


def _with_turn(before: _Read | None, node: dict) -> _Read:
    """``before``, read on by the turn of one row."""
    _, n_turns, turns, loss_chars, loss, formatted = before or _Read(0, 0, hashlib.sha256(), 0, hashlib.sha256(), 0)
    turns, loss = turns.copy(), loss.copy()
    said = turns_of(node["text"])
    for role, text in said:
        turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
    learned = unescape(node["text"][node["learned"]["start"] : node["learned"]["end"]]) if node["learned"] else ""
    loss.update(learned.encode("utf-8", "surrogatepass"))
    return _Read(node["start"], n_turns + len(said), turns, loss_chars + len(learned), loss, formatted + len(node["text"]))


def read_back(trees: DataFrame) -> DataFrame:
    """What every conversation looks like in the packed sequences, with digests of it.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``. Rows of ``trees`` must come in the order in which
    ``prefix_trees`` returns them. Only the packed rows are used: the turns of
    a conversation are those whose tokens its last turn attends to.
    """
    most_shared = SHARED_TURNS

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: list[_Read] = []
        sequence = None
        for batch in batches:
            out = []
            for node in batch.to_pylist():
                if node["sequence"] != sequence or node["start"] == 0:
                    above, sequence = [], node["sequence"]
                while above and not any(s["start"] <= above[-1].start < s["end"] for s in node["attends"]):
                    above.pop()
                above.append(_with_turn(above[-1] if above else None, node))
                if len(above) > most_shared + 1:
                    # No other conversation goes on from the turn before.
                    del above[-2]
                _, n_turns, turns, loss_chars, loss, formatted = above[-1]
                out += [(talk, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted) for talk in node["conversations"]]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)], names=_READ.replace(",", "").split()[::2])

    return trees.drop("tokens").mapInArrow(read, _READ)


_READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
