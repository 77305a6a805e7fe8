"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers encode a text; where a token of each ends at the same byte,
the text can be cut for both. The ends that two dictionaries from end to token
number share cut the two id lists into groups, the smallest parts of the text
that both write with whole tokens. Inside a group, tokens whose bytes overlap
are linked. Counted over a corpus, links tell which ids of one vocabulary stand
for an id of the other, for example to carry embeddings or logits over.

No token of either side goes on from a word into the space before the next, so
a word's groups and links are the same in every text. They are found once for
all new words of some texts, which are laid end to end for that, and joined.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.byte_bpe import BytePairCoder, KnownWords, file_bytes, runs_of_texts, tokenizer_file
from farelane.llm.storage import written
from farelane.operators.lookup import BROADCAST_MAX_ROWS, checked_broadcast

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A word with the spaces before it. Words that other white space parts stay together, as they don't begin with a space.
SPACED_WORD = r"\s*\S+(?:[^\S ]\s*\S*)*|\s+"
#: Texts that a tokenizer alters if it tidies spaces, letter case or compatible signs before it reads a text.
CHANGEABLE = ("  a  B ", " \ufb01 \u2460 \uff21\u00a0e\u0301\t\n x")
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(rest)}


def byte_level_coder(file: bytes) -> BytePairCoder:
    """The byte-level BPE of a JSON file of the ``tokenizers`` library; special tokens' strings are ordinary text."""
    content = json.loads(file)
    split, model = content["pre_tokenizer"], content["model"]
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("the first tokenizer has to be byte-level BPE with the common split pattern")
    special = {token["content"] for token in content["added_tokens"]}
    bytes_of = {letter: b for b, letter in byte_letters().items()}
    merges = (merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"])
    made = [model["vocab"]["".join(merge)] for merge in merges]
    if made != sorted(made):
        raise ValueError("ids have to be in the order of merges")
    return BytePairCoder({bytes(bytes_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special})


class PieceTokenizer:
    """Ids of a ``sentencepiece`` model with byte fallback, which puts a space before the text.

    ``word`` matches the parts of a text that can be read one by one: words, if
    no token goes on from a word into the next space and the model doesn't
    change texts first; else the whole text.
    """

    def __init__(self, file: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=file)
        names = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        tokens = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.tokens = pa.array(tokens, pa.binary())
        unchanged = all(b"".join(tokens[i] for i in self._model.encode(t[1:])) == t.encode() for t in CHANGEABLE)
        apart = unchanged and " ".encode() in tokens and not any(re.search(rb"[^ ] ", token) for token in tokens)
        self.word = re.compile(SPACED_WORD if apart else r"(?s).+")

    def word_ids(self, words: list[str]) -> list[bytes]:
        """Ids, as bytes of int32, of words that begin with the space that the model puts there."""
        ids = self._model.encode([word[1:] for word in words], num_threads=1)
        space = [self._model.piece_to_id("▁")]
        return [array("i", i or space).tobytes() for i in ids]


#: Numbers of tokens of either side, groups as text with a sign after each, and links as bytes of a * 2^32 + b.
Aligned = tuple[int, int, str, bytes]
#: Stands for what a tokenizer changes.
CHANGED: Aligned = (0, 0, "", b"")


class TokenAligner:
    """Groups and links of texts in the tokens of two vocabularies."""

    def __init__(self, a_file: bytes, b_file: bytes):
        self._a, self._b = byte_level_coder(a_file), PieceTokenizer(b_file)
        n_ids = max(len(self._a.tokens), len(self._b.tokens))
        self._written = pa.array([f"{i}{sign}" for i in range(n_ids) for sign in ",|;"])
        self._words = KnownWords(self._b.word, self._aligned_words)

    def aligned(self, texts: list[str | None]) -> Iterator[tuple[tuple[int, int, int, int], str, np.ndarray]]:
        """For every text its numbers of tokens, groups and links, its groups as text and its links as a * 2^32 + b."""
        for runs in self._words.of_texts([" " + text if text else "" for text in texts]):
            n_a, n_b, groups, links = _joined(map(_joined, runs))
            yield (n_a, n_b, groups.count("|"), len(links) // 8), groups[:-1], np.frombuffer(links, np.int64)

    def _aligned_words(self, words: list[str]) -> list[Aligned]:
        return self._aligned_ids([word.encode() for word in words], self._a.word_ids(words), self._b.word_ids(words))

    def _aligned_ids(self, words: list[bytes], a_words: list[bytes], b_words: list[bytes]) -> list[Aligned]:
        """Groups and links of words, given their ids on either side; found for all of them as one text."""
        if not words:
            return []
        a_ids, b_ids = (np.frombuffer(b"".join(ids), np.int32) for ids in (a_words, b_words))
        a_stops, b_stops = (np.cumsum([len(ids) // 4 for ids in side]) for side in (a_words, b_words))
        (a_ends, a_bytes), (b_ends, b_bytes) = _spelled(self._a.tokens, a_ids), _spelled(self._b.tokens, b_ids)
        if not a_bytes == b_bytes == b"".join(words):
            a_spelled, b_spelled = _cut(a_bytes, a_ends[a_stops - 1]), _cut(b_bytes, b_ends[b_stops - 1])
            same = [a == b == word for a, b, word in zip(a_spelled, b_spelled, words)]
            rest = iter(self._aligned_ids(*(list(compress(side, same)) for side in (words, a_words, b_words))))
            return [next(rest) if kept else CHANGED for kept in same]
        groups_ends, groups = self._groups(a_ids, b_ids, *shared_ends(a_ends, b_ends))
        link_ends, links = links_of(a_ids, b_ids, a_ends, b_ends)
        groups = _cut(groups, groups_ends[a_stops + b_stops - 1])
        links = _cut(links.tobytes(), 8 * np.searchsorted(link_ends, a_ends[a_stops - 1], "right"))
        return [*zip(np.diff(a_stops, prepend=0).tolist(), np.diff(b_stops, prepend=0).tolist(), groups, links)]

    def _groups(self, a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, str]:
        """Where each id ends in the text that lists the ids of each group in order, and the text: ``a1,a2|b1;a3|b2,b3;``."""
        a_signs, b_signs = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_signs[a_cuts - 1], b_signs[b_cuts - 1] = 1, 2
        a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        order = np.empty(len(a_ids) + len(b_ids), np.int64)
        order[np.arange(len(a_ids)) + np.repeat(b_cuts - b_sizes, a_sizes)] = a_ids * 3 + a_signs
        order[np.arange(len(b_ids)) + np.repeat(a_cuts, b_sizes)] = b_ids * 3 + b_signs
        ends, groups = _spelled(self._written, order)
        return ends, groups.decode()


def _joined(parts: Iterable[Aligned]) -> Aligned:
    """Neighbouring parts of a text as one; a changed part stands for all."""
    n_a, n_b, groups, links = [*zip(*parts)] or [()] * 4
    return CHANGED if "" in groups else (sum(n_a), sum(n_b), "".join(groups), b"".join(links))


def _cut(joined: str | bytes, stops: np.ndarray) -> list:
    return [joined[start:stop] for start, stop in pairwise([0, *stops.tolist()])]


def _spelled(tokens: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Where each token ends in the string that they spell, and the string."""
    if not len(ids):
        return np.zeros(0, np.int32), b""
    _, ends, joined = tokens.take(pa.array(ids)).buffers()
    ends = np.frombuffer(ends, np.int32, len(ids) + 1)[1:]
    return ends, joined.to_pybytes()[: ends[-1]]


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side end with each group."""
    a_at = dict(zip(a_ends.tolist(), range(1, len(a_ends) + 1)))
    b_at = dict(zip(b_ends.tolist(), range(1, len(b_ends) + 1)))
    shared = [end for end in a_at if end in b_at]
    return tuple(np.fromiter(map(at.__getitem__, shared), np.int64, len(shared)) for at in (a_at, b_at))


def links_of(a_ids: np.ndarray, b_ids: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ends of either side, and the link at each: between the two tokens that hold the byte before it."""
    ends = np.sort(np.concatenate([a_ends, b_ends]))
    ends = ends[np.diff(ends, append=-1) != 0]
    a, b = a_ids[np.searchsorted(a_ends, ends)], b_ids[np.searchsorted(b_ends, ends)]
    return ends, a.astype(np.int64) << 32 | b


@lru_cache(maxsize=2)
def aligner(a_file: bytes, b_file: bytes) -> TokenAligner:
    """One aligner per worker and pair of vocabularies."""
    return TokenAligner(a_file, b_file)


def aligned(docs: DataFrame, a_path: str | None = None, b_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and links of every row's whole text, on shared storage.

    ``id_col``, ``n_a, n_b, n_groups, n_links``, ``groups_sha256``,
    ``pairs array<struct<a, b, times>>`` (linked ids and how often the document
    links them) and ``row_key``, which tells rows with equal or null ids apart.
    Tokenizer a reads a space and the text, b the text. A null or empty text,
    or one that either tokenizer changes, has no tokens: zeros, an empty
    digest and no pairs.
    """
    return written(token_groups(docs, a_path, b_path, id_col, text_col)
                   .withColumn("groups_sha256", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(""))
                   .drop("groups").withColumn("row_key", F.monotonically_increasing_id()), "aligned-tokens")


def token_groups(docs: DataFrame, a_path: str | None = None, b_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_a, n_b, n_groups, n_links, groups, pairs``, one row for each row of ``docs``.

    ``groups`` lists the ids of each group in order, as ``a1,a2|b1;a3|b2,b3``.
    """
    a_file, b_file = file_bytes(a_path or tokenizer_file(BYTE_LEVEL_FILE)), file_bytes(b_path or tokenizer_file(PIECE_FILE))
    pair = [pa.field(name, pa.int32()) for name in ("a", "b", "times")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a_file, b_file)
        for batch in batches:
            for part in runs_of_texts(batch):
                numbers, groups, links = zip(*both.aligned(part.column(1).to_pylist()))
                links, times = zip(*(np.unique(one, return_counts=True) for one in links))
                ends = pa.array(accumulate(map(len, links), initial=0), pa.int32())
                links = np.concatenate(links)
                fields = [pa.array(c.astype(np.int32)) for c in (links >> 32, links & 0xFFFFFFFF, np.concatenate(times))]
                lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, fields=pair))
                columns = [pa.array(c, pa.int64()) for c in zip(*numbers)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, pa.array(groups, pa.string()), lists], names=[id_col, *_COUNTS, "groups", "pairs"])

    docs = docs.select(id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(align, f"`{id_col}` {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, groups string, pairs array<struct<a:int,b:int,times:int>>")


def pair_counts(links: DataFrame) -> DataFrame:
    """``a, b, n_docs, best``: how many rows of ``aligned`` link two ids, and whether that is the most for this ``a``."""
    pairs = links.select(F.explode("pairs").alias("pair")).groupBy("pair.a", "pair.b").agg(F.count("*").alias("n_docs"))
    pairs = written(pairs, "linked-ids")
    most = pairs.groupBy("a").agg(F.max("n_docs").alias("most"))
    return pairs.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def with_support(links: DataFrame, most_sent: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``links`` with ``n_best`` and ``count_sum`` in place of its pairs.

    ``n_best`` counts a row's links to an id that no other id beats for its
    partner in the corpus, ties included; ``count_sum`` adds up the number of
    documents that hold each link. Two vocabularies can only link so many ids,
    so the counts are sent to every task if they are at most ``most_sent``;
    else they are joined by a shuffle.
    """
    counts = checked_broadcast(pair_counts(links), most_sent)
    one = links.select("row_key", F.explode("pairs").alias("pair")).select("row_key", "pair.a", "pair.b", "pair.times")
    times = F.col("times").cast("long")
    support = one.join(counts, ["a", "b"]).groupBy("row_key").agg(
        F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"), F.sum(times * F.col("n_docs")).alias("count_sum")
    )
    return links.drop("pairs").join(support, "row_key", "left").fillna(0, ["n_best", "count_sum"])
