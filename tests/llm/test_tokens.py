"""Byte-level BPE and token alignment, against the tokenizer libraries and brute force on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from farelane.llm import byte_bpe, token_links

# Made up for the tests: control strings, broken words, rare letters and long runs.
TEXTS = [
    None, "", " ", "  two  spaces ", "Hello world, it's 2024!", "<|endoftext|> <s> </s> <unk>", "äöü ß çé 漢字 😀 ▁ x", "a\r\n\tb\x00　c\n\n",
    "the cat sat on the mat. " * 50, "a" * 5000, " " * 3000 + "x", "ab" * 2000, "Hello world, it's 2024!",
]


def made_up_texts(n: int = 300) -> list[str]:
    rng = random.Random(3)
    parts = ["the", " of", " and", "ing ", "é", "漢", " 12", "'s", "\n", "  ", "xq", "Z", ".", "😀", " token", "ization"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(n)]


def reference_encoder() -> tiktoken.Encoding:
    coder = byte_bpe.coder(byte_bpe.file_bytes(byte_bpe.tokenizer_file(byte_bpe.RANKS_FILE)), byte_bpe.SPLIT_PATTERN)
    return tiktoken.Encoding("made", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def made_up_words(n: int = 5000) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice("aeinorst'é漢 ") for _ in range(rng.randrange(1, 70))) for _ in range(n)]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    texts = TEXTS + made_up_texts()
    docs = spark.createDataFrame([(None if k == 3 else k // 2, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = byte_bpe.decoded(byte_bpe.encoded(docs)).collect()
    encode = reference_encoder().encode_ordinary
    want = Counter((None if k == 3 else k // 2, tuple(encode(t or "")), (t or "").encode()) for k, t in enumerate(texts))
    assert Counter((r["doc_id"], tuple(r["ids"]), bytes(r["bytes"])) for r in got) == want
    assert byte_bpe.encoded(docs.where("false")).count() == 0


def test_long_pieces_and_long_texts(monkeypatch):
    coder = byte_bpe.coder(byte_bpe.file_bytes(byte_bpe.tokenizer_file(byte_bpe.RANKS_FILE)), byte_bpe.SPLIT_PATTERN)
    encode = reference_encoder().encode_ordinary
    for text in ("na" * 100_000, "é" * 100_000, "ab cd" * 1000):
        assert coder.encode([text])[0].tolist() == encode(text)
    monkeypatch.setattr(byte_bpe, "LISTED", 10)
    monkeypatch.setattr(byte_bpe, "RUN", 2)
    assert coder.encode(["it's a text of several pieces"])[0].tolist() == encode("it's a text of several pieces")
    with pytest.raises(ValueError):
        byte_bpe.BytePairCoder({b"a": 0})


@pytest.mark.parametrize("remembered", [0, 3000, 400_000])
def test_many_new_words_at_once(monkeypatch, remembered):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", remembered)
    ranks = byte_bpe.ranks_of(byte_bpe.file_bytes(byte_bpe.tokenizer_file(byte_bpe.RANKS_FILE)))
    texts = made_up_words()
    want = reference_encoder().encode_ordinary_batch(texts)
    coder = byte_bpe.BytePairCoder(ranks)
    for _ in range(2):
        got = [ids.tolist() for start in range(0, len(texts), 1000) for ids in coder.encode(texts[start : start + 1000])]
        assert got == want
    other = byte_bpe.BytePairCoder(ranks, r"(?s).{1,7}")  # pieces that go on from words into spaces
    assert b"".join(other.tokens[i].as_py() for i in other.encode(["a bc  def"])[0].tolist()) == b"a bc  def"


def brute_force_alignment(text: str | None) -> tuple[list[int], list[int], list[tuple], list[tuple[int, int]]]:
    """Ids of both libraries, groups cut at every shared end, and links by comparing all byte ranges."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(byte_bpe.tokenizer_file(token_links.BYTE_LEVEL_FILE))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=byte_bpe.tokenizer_file(token_links.PIECE_FILE))
    if not text:
        return [], [], [], []
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    bytes_of = {letter: n for n, letter in token_links.byte_letters().items()}
    a_bytes = [bytes(bytes_of[c] for c in a_model.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], [], []
    ranges = []
    for tokens in (a_bytes, b_bytes):
        at, found = 0, []
        for token in tokens:
            found.append((at, at + len(token)))
            at += len(token)
        ranges.append(found)
    cuts = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
    groups = []
    for low, high in zip([0, *cuts], cuts):
        groups.append(tuple(tuple(i for i, (s, e) in zip(ids, r) if low <= s and e <= high) for ids, r in zip((a, b), ranges)))
    links = [(i, j) for i, (s, e) in zip(a, ranges[0]) for j, (t, f) in zip(b, ranges[1]) if max(s, t) < min(e, f)]
    return a, b, groups, links


@pytest.mark.parametrize("most_sent", [0, 1_000_000])
def test_alignment_equals_brute_force(spark, most_sent):
    texts = [t if t is None or len(t) < 1000 else t[:1000] for t in TEXTS] + made_up_texts(60)
    docs = spark.createDataFrame([(None if k == 4 else k // 2, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_a int")
    got = token_links.with_support(token_links.aligned(docs), most_sent).drop("row_key").collect()
    parts = [brute_force_alignment(t) for t in texts]
    held = Counter(pair for *_, links in parts for pair in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    want = Counter()
    for k, (a, b, groups, links) in enumerate(parts):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        best = sum(held[pair] == most[pair[0]] for pair in links)
        want[None if k == 4 else k // 2, len(a), len(b), len(groups), len(links), best, sum(map(held.get, links)), digest] += 1
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(tuple(r[c] for c in columns) for r in got) == want
    assert any(a and b for a, b, *_ in parts) and not all(a for a, *_ in parts[2:])
    empty = token_links.with_support(token_links.aligned(docs.where(F.lit(False))), most_sent)
    assert empty.count() == 0


def test_a_word_is_aligned_once_however_many_texts_hold_it(monkeypatch):
    files = [byte_bpe.file_bytes(byte_bpe.tokenizer_file(name)) for name in (token_links.BYTE_LEVEL_FILE, token_links.PIECE_FILE)]
    both = token_links.TokenAligner(*files)
    seen, shared_ends = [], token_links.shared_ends
    monkeypatch.setattr(token_links, "shared_ends", lambda a, b: seen.append(len(a)) or shared_ends(a, b))
    first, *others = both.aligned(["tokenization of made-up words"] * 50)
    assert sum(seen) == first[0][0] and all(other[:2] == first[:2] for other in others)
    # The second word is made up to be changed by one tokenizer: its text has no tokens, others keep theirs.
    changed, kept = both.aligned(["words ▁ of", "words of"])
    assert changed[:2] == ((0, 0, 0, 0), "") and kept[0][0] == 2
