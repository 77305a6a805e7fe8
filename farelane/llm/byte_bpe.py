"""Byte-level BPE: texts to token ids and back.

A text is split into pieces by a pattern and every piece is merged on its own:
of all neighbouring tokens that are a token together, the pair of lowest rank
is joined, the leftmost first. The ranks of the pairs stand in a segment tree
over the piece's byte positions. Its root names the next merge, and a merge
changes the pairs of the live neighbours only, so a piece of n bytes takes
n log n steps however long it is: a megabyte without a space is no trap.
The trees of many short pieces are worked on side by side.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

#: What the vocabularies were made for: contractions, words, numbers and signs with the space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: A word with the white space before it. No piece of ``SPLIT_PATTERN`` goes on from a word into white space.
WORD = r"\s*\S+|\s+"
#: Words whose ids a Python worker remembers, and the characters of the longest of them.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
#: Characters of a text whose words are listed at once; a longer one is read in runs of words, in bounded memory.
LISTED = 1 << 20
RUN = 1 << 17
#: Pieces whose merges are done side by side.
SIDE_BY_SIDE = 2048
#: Characters of the texts that are encoded together, and so the size of an output batch.
TOGETHER = 1 << 21
_NO_PAIR = np.int32(1 << 30)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def file_bytes(path: str) -> bytes:
    """A vocabulary file, to be shipped with a task: executors needn't have it."""
    with open(path, "rb") as file:
        return file.read()


class KnownWords(dict):
    """What ``find`` says of words, looked up word by word for whole texts.

    Common words are worked on once per worker, and memory stays bounded.
    """

    def __init__(self, word: re.Pattern | regex.Pattern, find: Callable[[list[str]], list]):
        super().__init__()
        self.word, self.find = word, find

    def __missing__(self, word: str):
        return self.find([word])[0]

    def of_texts(self, texts: list[str]) -> Iterator[Iterable[Iterable]]:
        """For every text, what is known of its words in order, in one run or, for a long text, several."""
        listed = [self.word.findall(text) if len(text) <= LISTED else None for text in texts]
        self.learn(set().union(*filter(None, listed)))
        for text, words in zip(texts, listed):
            yield self._of_long(text) if words is None else [map(self.__getitem__, words)]

    def learn(self, words: set[str]) -> None:
        if len(self) + len(words) > REMEMBERED:
            common = {word: self[word] for word in words if word in self}
            self.clear()
            self.update(common)
        new = [word for word in words if word not in self and len(word) <= LONGEST_REMEMBERED]
        self.update(zip(new, self.find(new)))

    def _of_long(self, text: str) -> Iterator[Iterable]:
        for words in batched((found[0] for found in self.word.finditer(text)), RUN):
            self.learn(set(words))
            yield map(self.__getitem__, words)


class BytePairCoder:
    """Encoder and decoder of a vocabulary: bytes of every token and its rank, which is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("a byte-level vocabulary needs all 256 single bytes")
        tokens = {rank: token for token, rank in ranks.items()}
        self._outside = max(tokens) + 1  # stands for the lack of a token
        self.tokens = pa.array([tokens.get(i) for i in range(self._outside)], pa.binary())
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted(
            (ranks[token[:cut]] * (self._outside + 1) + ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in pairs] + [1 << 62])
        self._pair_ranks = np.array([rank for _, rank in pairs] + [0], np.int32)
        self._split = regex.compile(pattern)
        self._common = pattern == SPLIT_PATTERN
        self._words = KnownWords(re.compile(WORD) if self._common else self._split, self.word_ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(map(b"".join, runs)), np.int32) for runs in self._words.of_texts(texts)]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids; none for a null."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or outside the vocabulary")
        _, ends, joined = tokens.buffers()
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.frombuffer(ends, np.int32)[np.concatenate([[0], np.cumsum(lengths)])] if len(tokens) else np.zeros(len(ids) + 1, np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), joined])

    def word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words, as bytes of int32."""
        pieces = [self._pieces(word) for word in words]
        ids, short = {}, defaultdict(list)
        for piece in set(chain.from_iterable(pieces)):
            if (whole := self.ranks.get(piece)) is not None:
                ids[piece] = whole.to_bytes(4, sys.byteorder)
            elif len(words) == 1 or len(piece) > 4 * LONGEST_REMEMBERED:
                ids[piece] = np.array(self.merged(piece), np.int32).tobytes()
            else:
                short[1 << len(piece).bit_length()].append(piece)
        for width, group in short.items():
            for some in batched(group, SIDE_BY_SIDE):
                ids.update(zip(some, self.merged_together(some, width)))
        return [b"".join(map(ids.__getitem__, parts)) for parts in pieces]

    def _pieces(self, word: str) -> list[bytes]:
        if self._common and word.isascii() and word.removeprefix(" ").isalpha():
            return [word.encode()]  # letters after a space or none are one piece of the common pattern
        return [piece.encode("utf-8", "surrogatepass") for piece in self._split.findall(word)]

    def merged(self, piece: bytes) -> list[int]:
        """Ids of one piece of any length that isn't a token itself."""
        rank = self.ranks.get
        # Leaf i is rank * n + i for the pair whose first token starts at byte i: the least is the leftmost of the lowest rank.
        n, none = len(piece), 1 << 62
        leaves = n - 1
        tree = [none] * leaves
        for i in range(leaves):
            r = rank(piece[i : i + 2])
            tree.append(none if r is None else r * n + i)
        for k in range(leaves - 1, 0, -1):
            left, right = tree[2 * k], tree[2 * k + 1]
            tree[k] = left if left < right else right
        end = list(range(1, n + 1))  # of the token that starts at a byte
        before = list(range(-1, n))  # start of the token before it
        while tree[1] < none:
            first = tree[1] % n
            second = end[first]
            stop = end[first] = end[second]
            before[stop] = first
            changed = [first]
            r = rank(piece[first : end[stop]]) if stop < n else None
            tree[leaves + first] = none if r is None else r * n + first
            if second < leaves:
                tree[leaves + second] = none
                changed.append(second)
            if first:
                start = before[first]
                r = rank(piece[start:stop])
                tree[leaves + start] = none if r is None else r * n + start
                changed.append(start)
            for k in changed:
                k = (k + leaves) >> 1
                while k:
                    left, right = tree[2 * k], tree[2 * k + 1]
                    least = left if left < right else right
                    if tree[k] == least:
                        break
                    tree[k] = least
                    k >>= 1
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at : end[at]]])
            at = end[at]
        return ids

    def merged_together(self, pieces: Sequence[bytes], width: int) -> list[bytes]:
        """Ids of pieces of less than ``width`` bytes, a power of two: each step does one merge in the tree of every piece.

        A piece has a row of ``2 * width`` entries in each array. Its bytes are
        at 1 and on, with no token at either end; entry ``width + i`` of the
        tree is the leaf of the pair that starts at i.
        """
        n, row, levels = len(pieces), 2 * width, width.bit_length() - 1
        letters = np.frombuffer(b"".join(piece.ljust(width) for piece in pieces), np.uint8).reshape(n, width)
        there = np.arange(width) < np.fromiter(map(len, pieces), np.int64, n)[:, None]
        ids = np.full((n, row), self._outside, np.int32)
        ids[:, 1 : width + 1] = np.where(there, self._byte_ids[letters], self._outside)
        tree = np.full((n, row), _NO_PAIR)
        tree[:, width + 1 :] = self._leaves(ids[:, 1:width], ids[:, 2 : width + 1], np.arange(1, width, dtype=np.int32), levels)
        for k in (1 << level for level in reversed(range(levels))):
            tree[:, k : 2 * k] = np.minimum(tree[:, 2 * k : 4 * k : 2], tree[:, 2 * k + 1 : 4 * k : 2])
        ids, tree = ids.ravel(), tree.ravel()
        after, before = np.arange(1, n * row + 1, dtype=np.int32), np.arange(-1, n * row - 1, dtype=np.int32)
        rows = np.arange(0, n * row, row, dtype=np.int32)
        while len(rows := rows[tree[rows + 1] < _NO_PAIR]):
            best = tree[rows + 1]
            first, token = rows + (best & (width - 1)), best >> levels
            second, last = after[first], before[first]
            following = after[second]
            ids[first], ids[second] = token, -1
            after[first], before[following] = following, first
            starts = np.stack([last, first, second]) - rows
            tree[last + width] = self._leaves(ids[last], token, starts[0], levels)
            tree[first + width] = self._leaves(token, ids[following], starts[1], levels)
            tree[second + width] = _NO_PAIR
            node = starts + width
            for _ in range(levels):
                node >>= 1
                below = rows + 2 * node
                tree[rows + node] = np.minimum(tree[below], tree[below + 1])
        kept = ((ids >= 0) & (ids < self._outside)).reshape(n, row)
        joined = ids[kept.ravel()].astype(np.int32).tobytes()
        ends = [0, *(4 * np.cumsum(kept.sum(axis=1))).tolist()]
        return [joined[a:b] for a, b in pairwise(ends)]

    def _leaves(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, levels: int) -> np.ndarray:
        """Rank of each pair of neighbours before its start, so that the least is the leftmost of the lowest rank."""
        pair = left.astype(np.int64) * (self._outside + 1) + right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._pair_ranks[at] << levels | start, _NO_PAIR)


def ranks_of(rank_file: bytes) -> dict[bytes, int]:
    """Ranks by token, from a file with a base64 token and its rank per line."""
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def coder(rank_file: bytes, pattern: str) -> BytePairCoder:
    """One coder per worker and vocabulary."""
    return BytePairCoder(ranks_of(rank_file), pattern)


def runs_of_texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``TOGETHER`` characters in the second column, or one longer text."""
    start, size = 0, 0
    for at, length in enumerate(pc.utf8_length(batch.column(1)).fill_null(0).to_pylist(), 1):
        size += length
        if size >= TOGETHER or at == batch.num_rows:
            yield batch.slice(start, at - start)
            start, size = at, 0


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.fromiter(accumulate(map(len, values), initial=0), np.int32, len(values) + 1)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))


def encoded(docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids`` for every row of ``docs``: the token ids of its whole text.

    Strings of special tokens are ordinary text. A null or empty text has no
    tokens; a row whose id is null or repeated is encoded like any other.
    """
    rank_file = file_bytes(ranks_path or tokenizer_file(RANKS_FILE))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(rank_file, pattern)
        for batch in batches:
            for part in runs_of_texts(batch):
                ids = bpe.encode([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(ids)], names=[id_col, "ids"])

    docs = docs.select(id_col, text_col)
    return docs.mapInArrow(encode, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decoded(rows: DataFrame, ranks_path: str | None = None, ids_col: str = "ids", bytes_col: str = "bytes") -> DataFrame:
    """``rows`` with ``bytes_col``, the bytes that the token ids of ``ids_col`` stand for.

    Null ids give no bytes; an id outside the vocabulary is an error.
    """
    rank_file = file_bytes(ranks_path or tokenizer_file(RANKS_FILE))
    at = rows.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(rank_file, SPLIT_PATTERN)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, bpe.decode(batch.column(at))], names=[*batch.schema.names, bytes_col])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField(bytes_col, BinaryType())]))
