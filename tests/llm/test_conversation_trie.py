"""The conversation prefix trie against a direct construction."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from farelane.llm import conversation_trie
from farelane.llm.conversation_trie import numbered_turns, prefix_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force_nodes(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for talk in sorted(talks):
        for depth in range(len(talks[talk]) + 1):
            members[tuple(talks[talk][:depth])].append(talk)
    nodes = set()
    for path, inside in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(t) for t in inside if len(talks[t]) == len(path))
        parent = members[path[:-1]][0] if path else None
        nodes.add((inside[0], len(path), parent, len(inside), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def made_up_talks() -> dict[int, list[tuple[str, str]]]:
    """Made-up turns: few different ones at first, so that beginnings are shared, and later their own."""
    rng = random.Random(5)
    talks = {}
    for talk in range(200):
        said = [("user", rng.choice(["hi", "good day to you", ""])), ("assistant", rng.choice(["hello there", "yes"]))]
        talks[talk * 3 - 30] = (said + [("user", f"question {rng.randrange(60)}"), ("assistant", f"answer\t{talk}")])[: rng.randrange(1, 5)]
    for talk in range(1000, 1090):
        talks[talk] = [("user", "hi"), ("assistant", "yes"), ("user", "the same again")]
    talks[2000] = [("user", f"turn {k % 5}") for k in range(40)]
    talks[2001] = talks[2000][:25] + [("user", "another turn")]
    return talks


@pytest.mark.parametrize("stretch, counters, together", [(4096, 1 << 25, 4096), (4, 1 << 16, 7), (3, 8, 2)])
def test_nodes_equal_brute_force(spark, monkeypatch, stretch, counters, together):
    monkeypatch.setattr(conversation_trie, "STRETCH", stretch)
    monkeypatch.setattr(conversation_trie, "_IDS_TOGETHER", together)
    talks = made_up_talks()
    rows = [(t, n if n else None, r or None, x or None, "x") for t, said in talks.items() for n, (r, x) in enumerate(said)]
    rows += [(None, 1, "user", "no conversation", "x")]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    turnless = spark.createDataFrame([(-500,), (5000,)], "conv_id long")
    got = prefix_nodes(numbered_turns(turns), turnless, counters).select(*COLUMNS).collect()
    want = brute_force_nodes(talks | {-500: [], 5000: []})
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_repeated_turns_and_no_conversations(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "user", "a"), (2, 9, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = prefix_nodes(numbered_turns(turns)).collect()
    assert {tuple(r)[:7] for r in got} == {tuple(n)[:7] for n in brute_force_nodes({1: [("user", "a")] * 2, 2: [("user", "a")] * 2})}
    assert prefix_nodes(numbered_turns(turns.where("false"))).count() == 0
    alone = prefix_nodes(numbered_turns(turns.where("conv_id = 1"))).collect()
    assert {tuple(r) for r in alone} == brute_force_nodes({1: [("user", "a")] * 2})
