"""The trie of shared beginnings against one built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from gavel.llm import prefixes
from gavel.llm.queries import trie_report


def plain_trie(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(c)
    rows = []
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in found if len(paths[c]) == len(node))))
        rows.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [1, 7, 20_000])
def test_trie_equals_plain_python(spark, monkeypatch, shard):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", shard)
    r = random.Random(shard)
    words = [("user", "Hi"), ("user", "Hi "), ("user", ""), ("system", "Hi"), ("user", "日本語 😀")]  # made-up turns
    paths = {i * 3: [r.choice(words) for _ in range(r.choice([0, 1, 2, 5, 9]))] for i in range(90)}
    paths |= {i: [words[0], *words] for i in range(1000, 1060)}  # a group of equal conversations
    paths |= {2000: words * 50, 2001: words * 50}
    rows = [(c, t, role or None, text or None, 0) for c, path in paths.items() for t, (role, text) in enumerate(path)]
    rows += [(None, 0, "user", "of no conversation", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").repartition(5)
    found = trie_report(turns, spark.createDataFrame([(c,) for c in [*paths, None]], "conv_id long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.select(columns).collect()), key=str) == plain_trie(paths)


def test_no_conversations_and_turns_without_number(spark):
    turns = spark.createDataFrame([(5, None, "user", "first"), (5, 0, "user", "second"), (5, 0, "user", "second")],
                                  "conv_id long, turn long, role string, text string")
    nodes, ends = prefixes.prefix_trie(turns)
    assert sorted(map(tuple, nodes.drop("node").collect())) == [(d, 5, 5 if d else None, 1, int(d < 3), 1, 0) for d in range(4)]
    assert [r["conv_ids"] for r in ends.collect()] == [[5]]
    nodes, ends = prefixes.prefix_trie(turns.limit(0))
    assert nodes.collect() == [] and ends.collect() == []
