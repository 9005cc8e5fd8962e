"""Near-duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from gavel.llm import neardup

ODD = [(-1, None), (-2, ""), (-3, " \n"), (-4, "One"), (-5, "one"), (-6, "one two"), (-7, "ONE\ttwo "),
       (-8, "É two three four"), (-9, "é two three four")]


def brute(rows, words, percent):
    sets = {}
    for key, text in rows:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    component = {k: k for k in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = low
    return {(k, len(sets[k]), component[k], component[k] == k) for k in sets}


def copies(seed, groups=12, members=14):
    """Made-up texts in groups: copies of a text with a few words changed, some in chains."""
    r = random.Random(seed)
    rows, key = list(ODD), 0
    for _ in range(groups):
        base = [r.choice("abcdefghij") * r.randint(1, 3) + str(r.randint(0, 40)) for _ in range(r.randint(3, 200))]
        for _ in range(members):
            text = list(base)
            for _ in range(r.randint(0, 6)):
                text[r.randrange(len(text))] = f"new{r.randint(0, 10**6)}"
            rows.append((key, " ".join(text)))
            key += 1
            if r.random() < 0.3:
                base = text
    return rows


@pytest.mark.parametrize(("words", "percent", "list_rows"), [(3, 85, 1024), (5, 80, 4)])
def test_components_equal_brute_force(spark, monkeypatch, words, percent, list_rows):
    monkeypatch.setattr(neardup, "LIST_ROWS", list_rows)  # 4: lists and families are split into blocks
    rows = copies(words)
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == brute(rows, words, percent)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (1, "other words here now"), (None, "a b c d e"), (2, "A b c d e"),
            (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, neardup.near_duplicates(frame).collect()), key=str)
    assert got == sorted([(1, 1, 1, True), (1, 1, 1, True), (1, 1, 1, True), (None, 1, 1, False), (2, 1, 1, False),
                          (None, 0, None, False)], key=str)
    assert neardup.near_duplicates(frame.limit(0)).collect() == []


def test_texts_that_share_a_frequent_passage_are_not_compared_in_pairs(spark, monkeypatch):
    monkeypatch.setattr(neardup, "LIST_ROWS", 16)
    dealt, cells = [], neardup._cells
    monkeypatch.setattr(neardup, "_cells", lambda rows, key: dealt.append(cells(rows, key).cache()) or dealt[-1])
    r = random.Random(5)
    passage = " ".join(f"common{i}" for i in range(20))  # made up, like the words around it
    rows = [(i, " ".join(f"own{r.randrange(10**9)}" for _ in range(40)) + " " + passage) for i in range(400)]
    rows += [(1000 + i, text.replace(" common7 ", " other ")) for i, text in rows[::20]]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {tuple(r) for r in got} == brute(rows, 3, 85)
    assert sum(d.count() for d in dealt) < 8 * len(rows)
