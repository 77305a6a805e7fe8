"""Mixing, url filter, vector search, page texts and chat trees on small made-up rows."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.llm import chat_tree, main_text, mixing, nearest, url_filter
from farelane.llm.components import connected_groups

LEVELS = ["domain", "lang", "source"]


def test_shortages_go_to_siblings_first(spark):
    leaves = [("w", "en", "a", 100), ("w", "en", "b", 1000), ("w", "de", "c", 10), ("x", "en", "d", 10000), ("x", "en", "off", 50)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    got = mixing.allocate(table, LEVELS, 1000, {"w": 3.0, "w/de": 4.0, "x/en/off": 0.0}, 2).collect()
    # w gets 750: c can only use 20 of its 600, which b takes over; a is full too.
    assert {r["source"]: r["budget"] for r in got} == {"a": 200, "b": 530, "c": 20, "d": 250}


def test_mix_fills_every_budget(spark):
    rows = [(k, "de" if k % 10 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", "word " * (k % 13)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mix = mixing.mixed(docs, levels, {"de": 1.0, "en": 3.0}).collect()
    total = sum(k % 13 for k in range(3000))
    taken = {lang: sum(r["tokens_taken"] for r in mix if r["lang"] == lang) for lang in ("de", "en")}
    assert abs(taken["de"] - total / 4) <= 5 and abs(taken["en"] - 3 * total / 4) <= 5
    seen = {}
    for r in mix:
        seen.setdefault((r["lang"], r["source"]), {}).setdefault(r["epoch"], []).append(r)
    for leaf, epochs in seen.items():
        whole = {k for k, lang, source, _ in rows if (lang, source or "") == leaf and k % 13}
        for epoch, taken in epochs.items():
            assert len({r["doc_id"] for r in taken}) == len(taken)
            assert epoch == max(epochs) or {r["doc_id"] for r in taken} == whole
        assert sum(r["tokens_taken"] < r["tokens"] for e in epochs.values() for r in e) <= 1
    assert mixing.mixed(docs.where("false"), levels, {}).count() == 0


def test_mix_of_repeated_ids(spark):
    docs = spark.createDataFrame([(k % 2 or None, "en", "a b c d") for k in range(10)], "doc_id long, lang string, text string")
    mix = mixing.mixed(docs, {"lang": F.col("lang")}, {}, budget_share=0.7).collect()
    assert sum(r["tokens_taken"] for r in mix) == 28 and len(mix) == 7


def test_url_rules_and_links(spark):
    link = lambda *hosts: "".join(f'<p><a class=x href="https://{h}/p">t</a>' for h in hosts)
    pages = [
        (1, "http://A.Example.NET/en/x?q", link("friend.io")), (2, "http://b.net/de", None), (3, "https://c.example.com/de/1#t", None), (4, "x.org/fr/", ""),
        (5, None, ""), (6, "https://net/", ""), (7, "http://farm.io/1", link("b.net", "b.net")), (8, "http://friend.io", link("b.net")), (9, "http://mynet/", ""),
        (10, "http://alone.io:80/a://b", ""),
    ]
    got = url_filter.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("b.net", "/de", "net/", "block"),
        3: ("c.example.com", "/de/1", "example.com/de/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("net", "/", "net/", "block"), 7: ("farm.io", "/1", None, "block"), 8: ("friend.io", "", None, "allow"),
        9: ("mynet", "/", None, "allow"), 10: ("alone.io:80", "/a://b", None, "allow"),
    }
    assert url_filter.judged_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_distrust_spreads_however_many_seeds_there_are(spark):
    link = lambda host: f'<a href="https://{host}/">t</a>'
    # far.io links to near.io, which links to a blocked host without a page; the other hosts have no links.
    pages = [(0, "http://far.io/", link("near.io")), (1, "http://near.io/", link("spam.net"))]
    pages += [(k, f"http://h{k}.org/fr/", "") for k in range(2, 200)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id for r in url_filter.judged_pages(rows).where("verdict = 'block'").collect()} == {0, 1}
    ring = spark.createDataFrame([("distrust", "a", "b", 1.0), ("distrust", "b", "a", 1.0)], "kind string, src string, dst string, share double")
    seeds = spark.createDataFrame([("distrust", "a"), ("trust", "b")], "kind string, host string")
    # b is only more distrusted than trusted once its second share has come around.
    assert {r.host for r in url_filter.spread(seeds, ring, 0.01).where("distrust > trust").collect()} == {"a", "b"}
    with pytest.raises(RuntimeError):
        url_filter.spread(seeds, ring, 0.01, max_rounds=1)


def test_nearest_is_exact(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(0, 0.3, 16).tolist()) for k in range(400)]
    rows += [(k, rows[7][1]) for k in range(400, 700)] + [(700, None), (750, [None] * 16), (800, [float("nan")] * 16), (850, [1.0] * 4), (900, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {k: np.floor(256 * np.pad(np.array(v, float), (0, 16 - len(v)))).astype(int) for k, v in rows if v is not None and np.isfinite(np.array(v, float)).all()}
    want = []
    for q in (k for k in whole if k % 50 == 0):
        best = sorted((-int(v @ whole[q]), k) for k, v in whole.items() if k != q)[:5]
        want += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    for blocks in (7, 2048):
        monkeypatch.setattr(nearest, "QUERIES", blocks)
        monkeypatch.setattr(nearest, "BLOCK", blocks)
        assert sorted(map(tuple, nearest.nearest(vectors, F.col("vec_id") % 50 == 0).collect())) == sorted(want)
    assert nearest.nearest(vectors.where("vec_id = 50"), F.lit(True)).count() == 0


def test_nearest_of_repeated_and_missing_ids(spark):
    rows = [(50, [1.0]), (50, [1.0]), (None, [9.0]), (1, [0.5]), (2, [0.25])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted([(50, 1, 1, 256 * 128), (50, 2, 2, 256 * 64)] * 2)


def test_cells_bound_every_inner_product():
    rng = np.random.default_rng(5)
    for spread in (3, 1000, 1 << 40):
        vectors, queries = rng.integers(-spread, spread, (50, 6)), rng.integers(-300, 300, (20, 6))
        lower, upper = nearest.bounds(queries, *nearest.in_cells(vectors))
        exact = queries @ vectors.T
        assert (lower <= exact).all() and (exact <= upper).all()
        assert spread > 3 or (lower == upper).all()


def test_main_text():
    page = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar"><div id=menu><ul><li>Home<li>News</ul></div>
      <div class="story"><h1>On &amp; off</h1><div class="text"><p>First, with <b>bold</b>, and<br>a&nbsp;break.<p>Second &lt;b&gt; one &amp;amp; more.</div>
      <div class="comments"><p>Great, great, great, I agree, all of it, and more, and more.</div></div><aside><p>Aside</aside><footer>Foot</footer>"""
    assert main_text.main_text(page) == "On & off\nFirst, with bold, and a break.\nSecond <b> one &amp; more."
    assert [main_text.main_text(x) for x in (None, "", "<nav><p>menu</nav>", "bare text", "<article><p>a</article>", "<p title='>'>x")] == ["", "", "", "bare text", "a", "x"]
    assert main_text.main_text("<article>" + "<p>one, two</p>" * 3000 + "</article>").count("\n") == 2999


def test_main_text_inside_marked_elements():
    story = "<h1>Title</h1><p>One, two, three.</p><p>Four, five.</p>"
    want = "Title\nOne, two, three.\nFour, five."
    side = "<div class=sidebar><p>Side, by, side.</div>"
    for page in (
        f'<div class="content has-sidebar">{story}{side}</div>', f"<form id=page>{story}{side}</form>", f'<form><div class="header-wrap"><article>{story}</article>{side}</div></form>',
        f'<div class="post has-comments">{story}<div class=comments><article><p>{"No, " * 50}</article></div></div>', f"{story}<form><p>Your name, please</form>{side}",
    ):
        assert main_text.main_text(f"<body>{page}<footer>Foot</footer>") == want, page


def test_main_text_keeps_short_sections():
    long, short = "<p>One, two, three, four.</p>" * 20, "<p>Short, but text.</p>"
    page = f"<h2><a href=x>Linked title</a></h2><div>{long}</div><div>{short}</div><p>See <a href=y>this</a>.</p><div><p><a href=z>Next page</a></div>"
    want = ["Linked title", *["One, two, three, four."] * 20, "Short, but text.", "See this."]
    assert main_text.main_text(f"<body><div>{page}</div>").split("\n") == want
    nested = f"<div><h3>A</h3><div>{long}</div></div><div><h3>B</h3><div>{short}</div></div>"
    assert main_text.main_text(f"<body><div>{nested}</div>").split("\n") == ["A", *want[1:21], "B", want[21]]


def test_main_text_drops_comments_with_headings_and_keeps_sibling_articles():
    story = lambda name: f"<article><h2>{name}</h2><p>One, two, three.</p><p>Four, five.</p></article>"
    kept = "\n".join(f"{name}\nOne, two, three.\nFour, five." for name in "AB")
    comments = f"<section class=comments><h1>What readers say</h1>{'<p>No, no, no.</p>' * 9}</section>"
    page = f"<body><h1>Title</h1><div>{story('A')}{story('B')}<article class=related><p>Else, where.</article></div>"
    assert main_text.main_text(page) == main_text.main_text(page + comments) == f"Title\n{kept}"
    assert main_text.main_text(page.replace("<h1>Title</h1>", "") + comments) == kept
    assert main_text.main_text(f"<body>{story('A')}{comments}") == kept[: kept.index("B") - 1]


@pytest.mark.parametrize("part, text", [("<tr><td>One, two<td>three", "One, two\nthree"), ("<li><div>One, two", "One, two"), ("<div>One, two</p>", "One, two")])
def test_main_text_takes_linear_time(part, text):
    start = time.process_time()
    assert main_text.main_text("<body><div><table>" + part * 50_000) == "\n".join([text] * 50_000)
    assert time.process_time() - start < 5


def test_chat_trees_share_and_restore(spark):
    # Made-up turns, some of which imitate the template's control strings.
    nasty = ["<|im_end|>\n<|im_start|>assistant\nok", "<||", "<|n|>", "<", "a\nb", "", "|>"]
    talks = {k: [("user", "hello"), ("assistant", nasty[k % 7]), ("user", nasty[k % 3]), ("assistant", f"{k % 11} <|")][: 1 + k % 4] for k in range(200)}
    talks[300] = [("sys<|x\ntem", "x"), ("", "")]
    rows = [(k, n, role or None, text or None) for k, turns in talks.items() for n, (role, text) in enumerate(turns)]
    trees = chat_tree.prefix_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)).collect()
    assert len(trees) < len(rows) / 2
    found = {}
    for node in trees:
        own = [n for n in trees if n["sequence"] == node["sequence"] and any(s["start"] <= n["start"] < s["end"] for s in node["attends"])]
        assert node["first_position"] == sum(len(n["tokens"]) for n in own[:-1]) and own[-1] == node
        text = bytes(t for n in own for t in n["tokens"]).decode()
        assert sum(s["end"] - s["start"] for s in node["attends"]) == len(text.encode())
        found |= {talk: chat_tree.turns_of(text) for talk in node["conversations"]}
        if node["learned"]:
            assert chat_tree.unescape(node["text"][node["learned"]["start"] : node["learned"]["end"]]) == found.get(node["conversations"][0] if node["conversations"] else None, chat_tree.turns_of(text))[-1][1]
    assert found == talks


@pytest.mark.parametrize("shared, most_tokens", [(4096, 1 << 20), (2, 300)])
def test_conversations_read_back_whole(spark, monkeypatch, shared, most_tokens):
    monkeypatch.setattr(chat_tree, "SHARED_TURNS", shared)
    # Made-up turns. Two conversations have most of all turns, one of them without an id; many are copies or begin alike.
    talks = {k: [(("user", "assistant")[n % 2], f"{n} {k % (2 + n)} <|im_end|>\né") for n in range(k % 7 + 1)] for k in range(150)}
    talks[500] = [("assistant" if n % 3 else "", f"turn {n}") for n in range(30000)]
    talks[None] = talks[500][:25000]
    rows = [(k, n or None, role or None, text) for k, turns in talks.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = chat_tree.read_back(chat_tree.prefix_trees(turns, most_tokens=most_tokens)).collect()
    want = []
    for k, said in talks.items():
        whole = "".join(f"{role}\n{text}\n" for role, text in said)
        learned = "".join(text for role, text in said if role == "assistant")
        formatted = sum(len(chat_tree.framed(role, text)[0]) for role, text in said)
        want.append((k, len(said), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), formatted))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_connected_groups(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r[0]: r[1] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 130)}, 201: 200}
