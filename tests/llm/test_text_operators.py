"""Text operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from farelane.llm import decontaminate, quality, repeated_text, simhash, toxicity
from farelane.llm.components import connected_groups
from farelane.llm.labelled import held_out

WORDS = "river stone amber velvet quiet harbor lantern meadow copper winter orchard signal".split()


def _prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# An extra column with a name that the operators use themselves.
SCHEMA = "doc_id long, text string, bits string, home int"


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)


def _odd_texts():
    passage = _prose(1, 30)
    return [
        None, "", "  \n ", passage, passage, f"{_prose(2, 40)} {passage}", f"{passage.upper()}, {_prose(3, 5)}", "a b", "A B",
        "é" * 60, "é" * 60 + "ü", "na " * 400, _prose(4, 3000), _prose(4, 3000) + " end", "\u2028tail\x00 of", "\U0001f600" * 30,
    ]


def _brute_print(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + width]).encode(), 42) for k in range(n)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)
    return bits - (1 << 64) if bits >> 63 else bits


def test_simhash_groups(spark):
    texts = _odd_texts()
    got = {r[0]: (r[1], r[2]) for r in simhash.near_duplicate_groups(_docs(spark, texts)).collect()}
    prints = [_brute_print(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if ((p ^ q) & (1 << 64) - 1).bit_count() <= 4) for p in prints]
    assert got == {k: (p, g) for k, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.first_of_each_group(_docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "bits", "home"]
    assert {r[0] for r in kept.collect()} == set(group)


def test_bit_planes_count_all_distances():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    values[100:200] = values[0] ^ (np.uint64(1) << rng.integers(0, 64, 100).astype(np.uint64))
    for radius in (0, 1, 2, 4, 7):
        near = simhash.within_radius(values, simhash.bit_planes(values), len(values), radius)
        assert (near == (np.bitwise_count(values[:, None] ^ values[None, :]) <= radius)).all()


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LOT", 20)
    rng = np.random.default_rng(8)
    # A chain of close values, most of which share their upper half, and values on their own.
    values = [int(v) for v in rng.integers(-(1 << 62), 1 << 62, 50)]
    for _ in range(400):
        values.append(values[-1] ^ 1 << int(rng.integers(0, 32)) ^ 1 << int(rng.integers(0, 32)))
    groups = connected_groups(simhash.near_links(spark.createDataFrame([(v,) for v in values], "bits long")))
    root = {r[0]: r[1] for r in groups.collect()}
    for a in values:
        for b in values:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                assert root.get(a, a) == root.get(b, b)
    assert len({root.get(v, v) for v in values}) == 50


def _brute_cut(texts, length=50):
    seen, out = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[i : i + length] for i in range(len(data) - length + 1)]
        gone = np.zeros(len(data), bool)
        for i, s in enumerate(own):
            if s in seen:
                gone[i : i + length] = True
        seen.update(own)
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        out[k] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeated_text(spark):
    texts = _odd_texts()
    texts += [texts[12][500:900] + texts[3], texts[12][450:520] + "|" + texts[12][3000:3049] + "|" + texts[12][3000:3050]]
    docs = _docs(spark, texts)
    got = {r[0]: tuple(r)[1:4] + (bytes(r[4]),) for r in repeated_text.repeats_removed(docs).collect()}
    assert got == _brute_cut(texts)
    rest = repeated_text.texts_without_repeats(docs)
    assert rest.columns == docs.columns
    assert {r[0] for r in rest.collect()} == {k for k, v in got.items() if v[1] < v[0] or not v[0]}


def test_stages_with_repeated_and_missing_ids(spark, tmp_path):
    a, b, c, d, e = (_prose(k, 60) for k in range(20, 25))
    rows = [(1, a), (1, a), (1, b), (None, c), (None, d), (None, a), (2, e), (2, b)]
    docs = spark.createDataFrame([(k, t, "en", "web1") for k, t in rows], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([("x", c)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    once = corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in once.collect()) == sorted([(1, a), (1, b), (0, c), (0, d), (2, e)])
    cut = corpus_pipeline.cut_repeated_text(spark, docs, str(tmp_path))
    assert sorted(r.text for r in cut.collect()) == sorted([a, b, c, d, e])
    clean = corpus_pipeline.drop_benchmark_text(spark, once, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted([a, b, d, e])
    mix = corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).groupBy("text", "epoch").count().collect()
    assert mix and all(r["count"] <= sum(t == r.text for _, t in rows) for r in mix)
    removed = repeated_text.repeats_removed(docs).collect()
    assert sorted((r.id or 0, r.n_removed > 0) for r in removed) == [(0, False), (0, False), (0, True), (1, False), (1, False), (1, True), (2, False), (2, True)]


def test_texts_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 700)
    text = _prose(9, 900).encode()
    strings = []
    for ids, offsets, ends, block in repeated_text._blocks(iter([(1, text), (2, b"short"), (3, text[:60])]), 50):
        owner, starts, n, _ = repeated_text._pieces(ends, block, 50)
        at = starts - np.concatenate(([0], ends[:-1]))[owner] + offsets[owner]
        strings += [(int(ids[o]), int(a) + k) for o, a, m in zip(owner, at, n) for k in range(m)]
    assert sorted(strings) == [(1, k) for k in range(len(text) - 49)] + [(3, k) for k in range(11)]


def test_benchmark_hits(spark, monkeypatch):
    long_item = _prose(20, 300)
    items = [("a", long_item), ("a", long_item), ("b", _prose(21, 4)), ("c", None), ("d", "..."), (None, _prose(22, 12)), ("e", "na " * 15)]
    texts = [*_odd_texts(), f"x {long_item[:400]} y", f"so {_prose(21, 4)}, {_prose(21, 4).upper()}!", _prose(22, 12), " ".join(long_item.split()[:9])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for k, text in enumerate(texts):
        words, hit, names = find(text), set(), set()
        for name, item in items:
            own = find(item)
            n = min(10, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1 if n else 0):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    names.add(name)
        want[k] = (len(words), len(hit), sorted(x for x in names if x))
    docs = _docs(spark, texts)
    for chunk in (8 << 20, 500):
        monkeypatch.setattr(decontaminate, "CHUNK_BYTES", chunk)
        monkeypatch.setattr(decontaminate, "PIECE_WORDS", 40 if chunk == 500 else 100_000)
        assert {r[0]: tuple(r)[1:] for r in decontaminate.benchmark_hits(docs, benchmark).collect()} == want
    kept = decontaminate.without_benchmark(docs, benchmark)
    assert {r[0] for r in kept.collect()} == {k for k, v in want.items() if not v[1]}


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id string, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert repeated_text.repeats_removed(docs).count() == 0
    assert decontaminate.benchmark_hits(docs, items).count() == 0
    assert [tuple(r) for r in decontaminate.benchmark_hits(_docs(spark, ["one two"]), items).collect()] == [(0, 2, 0, [])]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.train(docs, labels) is None and toxicity.train(docs, labels) is None
    assert quality.quality_scores(_docs(spark, [None]), None).first()["score"] == 0.5
    assert toxicity.severity(_docs(spark, [None]), None).first()["toxic"] is False


def test_models_on_held_out_documents(spark):
    # Made-up texts: bad ones hold one block of symbols, toxic ones an invented insult.
    rows = []
    for k in range(1200):
        text = _prose(100 + k, 20 + k % 300)
        bad, toxic = k % 3 == 0, k % 4 == 0
        text += " %%#$ &&* !!@ ~~^ " * 12 if bad else ""
        text += " you zornak" * (1 + k % 5) + " " + _prose(k, 9) if toxic else ""
        rows.append((k, text, "x", 1, int(not bad), int(toxic)))
    rows += [(5000, None, "x", 1, None, None), (5001, "", "x", 1, 1, 0)]
    full = spark.createDataFrame(rows, SCHEMA + ", quality int, toxic int")
    docs, labels = full.drop("quality", "toxic"), full.select("doc_id", "quality", "toxic")
    model = quality.train(docs, labels)
    scored = quality.quality_scores(docs, model).join(labels, "doc_id").where(held_out() & F.col("quality").isNotNull())
    assert scored.where((F.col("score") >= 0.7) != (F.col("quality") == 1)).count() <= 0.02 * scored.count()
    assert quality.good_documents(docs, model, 0.7).columns == docs.columns
    severity = toxicity.severity(docs, toxicity.train(docs, labels)).withColumnRenamed("toxic", "found")
    both = severity.join(labels, "doc_id").where(held_out() & F.col("toxic").isNotNull())
    assert both.where(F.col("found") != (F.col("toxic") == 1)).count() <= 0.02 * both.count()
    assert severity.count() == docs.count()


def test_models_learn_from_every_passage_but_not_from_held_out_labels(spark):
    # Made-up texts: a bad one gives itself away in its 65th passage only.
    good = lambda k: _prose(k, 70 * quality.PASSAGE_WORDS)
    spoilt = lambda k: " ".join([_prose(k, 64 * quality.PASSAGE_WORDS), "#$% " * quality.PASSAGE_WORDS + _prose(k, 5 * quality.PASSAGE_WORDS)])
    rows = [(k, good(k) if k % 2 else spoilt(k), k % 2, k % 2) for k in range(80)]
    full = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").withColumn("held", held_out())
    docs, labels = full.select("doc_id", "text").checkpoint(), full.select("doc_id", "quality", "toxic", "held").checkpoint()
    turned = labels.withColumns({c: F.when(F.col("held"), 0).otherwise(F.col(c)) for c in ("quality", "toxic")})
    model, other = quality.train(docs, labels), quality.train(docs, turned)
    scores = {r[0]: r[1] for r in quality.quality_scores(docs, model).collect()}
    assert scores == {r[0]: r[1] for r in quality.quality_scores(docs, other).collect()}
    assert all((scores[k] >= 0.5) == (label == 1) for k, _, label, _ in rows)
    grades = [toxicity.severity(docs, toxicity.train(docs, table)).orderBy("doc_id").collect() for table in (labels, turned)]
    assert grades[0] == grades[1]


def test_gradient_of_the_attention_model():
    rng = np.random.default_rng(0)
    bags = [rng.normal(size=(n, quality.FEATURES)) for n in (1, 3, 2)]
    target, weight = np.array([0.0, 1.0, 1.0]), np.array([1.0, 2.0, 0.5])
    model = quality.fit(bags, target, weight, width=3, steps=1)
    sizes = np.array([len(b) for b in bags])
    place = np.concatenate(([0], np.cumsum(sizes)[:-1])), np.repeat(np.arange(3), sizes)

    def loss():
        score = model.score(bags)
        return -(weight * (target * np.log(score) + (1 - target) * np.log(1 - score))).sum() / weight.sum()

    grads = model.gradient(np.concatenate(bags), *place, target, weight)
    for name, grad in grads.items():
        flat = model.weights[name].reshape(-1)
        for at in (0, len(flat) - 1):
            held, steps = flat[at], []
            for flat[at] in (held + 1e-5, held - 1e-5):
                steps.append(loss())
            flat[at] = held
            assert abs((steps[0] - steps[1]) / 2e-5 - grad.reshape(-1)[at]) < 1e-6, name


def test_stages_keep_columns_with_any_name(spark, tmp_path):
    # Made up: columns named like the ones that operators add for themselves.
    rows = [(k // 2 if k % 5 else None, _prose(k, 60), "en", f"src{k % 3}", 1, *[f"{name} {k}" for name in CLASHING]) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{name} string" for name in CLASHING))
    spark.createDataFrame([("i", _prose(3, 60))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(10)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        last = "mix" in name
        assert sorted(got.columns) == sorted(docs.columns), name
        kept = [c for c in docs.columns if c not in ("text", "n_chars") and not (last and c in ("epoch", "tokens_taken"))]
        assert {tuple(r) for r in got.select(*kept).collect()} <= {tuple(r) for r in docs.select(*kept).collect()}, name
        assert got.count() >= (1 if "quality" in name else 19), name


CLASHING = ["epoch", "tokens_taken", "_id", "_kept", "_key", "_row", "_place", "tokens", "place", "key"]


def test_benchmark_hits_of_repeated_ids(spark):
    item = _prose(30, 12)
    docs = spark.createDataFrame([(1, item), (1, "other words"), (None, item + " more"), (None, None), (2, "")], "doc_id long, text string")
    got = decontaminate.benchmark_hits(docs, spark.createDataFrame([("i", item)], "item_id string, text string")).collect()
    assert sorted((r[0] or 0, *r[1:]) for r in got) == [(0, 0, 0, []), (0, 13, 12, ["i"]), (1, 2, 0, []), (1, 12, 12, ["i"]), (2, 0, 0, [])]
