"""Clusters and mixtures against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from gavel.llm import clusters, mixing, queries
from gavel.session import fresh_path


@pytest.mark.parametrize("scale", [1, 2 ** 24])
def test_lloyd_equals_plain_rounds(spark, monkeypatch, scale):
    monkeypatch.setattr(clusters, "BLOCK", 16)
    monkeypatch.setattr(clusters, "COLUMNS", 3)
    r = np.random.default_rng(7)
    vectors = r.integers(-9, 9, (200, 7)) * scale
    vectors[50:120] = vectors[0]  # a third of all rows are equal
    starts = [vectors[i].tolist() for i in (0, 50, 3, 4, 5)]  # equal centroids: the second stays empty
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [0] * 7), (900, None), (901, [1, None, 1, 1, 1, 1, 1]), (902, [1]), (903, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(4)
    members, centroids = clusters.lloyd(frame, starts, 4)
    now = np.array(starts)
    for left in range(4, -1, -1):
        distances = ((vectors[:, None, :] - now) ** 2).sum(2)
        near = distances.argmin(1)
        if left:
            now = np.array([vectors[near == c].sum(0) // (near == c).sum() if (near == c).any() else now[c] for c in range(5)])
    assert sorted(map(tuple, members.collect())) == [(i, near[i], distances[i].min()) for i in range(200)]
    assert [r["centroid"] for r in centroids.orderBy("cluster").collect()] == now.tolist()


def test_nothing_to_cluster(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    for starts in ([], [[1, 2]]):
        members, centroids = clusters.lloyd(empty, starts, 2)
        assert members.collect() == [] and [r["centroid"] for r in centroids.collect()] == starts


def plain_targets(sizes: dict, weights: dict, most: int) -> dict:
    """Shares by weight; sources at their limit stop, and the others share what is left."""
    stopped = {}
    while True:
        left = sum(sizes.values()) - sum(stopped.values())
        open_ = {s: w for s, w in weights.items() if s not in stopped}
        targets = stopped | {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = {s: most * sizes[s] for s in open_ if targets[s] > most * sizes[s]}
        if not over:
            return targets
        stopped |= over


@pytest.mark.parametrize("block", [5, 4096])
def test_mixture_takes_its_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", block)
    monkeypatch.setattr(mixing, "RANGE_ROWS", 20)
    texts = ["a b\tc", "", None, " x   y", "word " * 3000, "one", "one", " \n "]
    rows = [(i % 150, f"s{i % 5}" if i % 7 else None, texts[i % 8]) for i in range(200)]
    rows += [(1000, "tiny", "w"), (1001, "none", ""), (None, "s0", "x y z")] + [(2000 + i, "hot", "some words here " * (i % 40)) for i in range(100)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted({s for _, s, _ in rows}, key=lambda s: (s is None, s or "")))}
    sizes = mixing.document_sizes(documents).cache()
    words = Counter()
    for _, source, text in rows:
        words[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = mixing.source_targets(sizes, spark.createDataFrame(list(weights.items()), "source string, weight int")).cache()
    want = plain_targets(dict(words), weights, 3)
    found = {r["source"]: r for r in targets.collect()}
    assert {s: r["source_size"] for s, r in found.items()} == dict(words)
    assert all(abs(found[s]["target"] - want[s]) < 1e-6 * (1 + want[s]) for s in want)
    mixture = mixing.mix(sizes, targets).collect()
    taken, of_document = Counter(), {}
    for r in mixture:
        taken[r["source"]] += r["length"]
        assert r["length"] > 0
        of_document.setdefault(r["key"], Counter()).update(range(r["start"], r["start"] + r["length"]))
    for source, target in want.items():
        assert abs(taken[source] - target) <= 1 + words[source] / min(words[source] or 1, 256) / 2, source
    for r in sizes.collect():  # every word is taken as often as the others of its source, or once more
        times = of_document.get(r["key"], Counter())
        least = int(want[r["source"]] / words[r["source"]] + 1e-9) if words[r["source"]] else 0
        assert set(times) <= set(range(r["size"])) and all(least - 1 <= times[w] <= min(3, least + 1) for w in range(r["size"]))
    assert sorted(map(str, mixing.mix(sizes, targets).collect())) == sorted(map(str, mixture))
    order = sorted((r["place"], str(r["source"]), r["length"]) for r in mixture)
    half = Counter()
    for _, source, length in order[:len(order) // 2]:
        half[source] += length
    assert abs(half["hot"] / sum(half.values()) - taken["hot"] / sum(taken.values())) < 0.05


def test_nothing_to_mix(spark):
    documents = spark.createDataFrame([(1, "a", ""), (2, None, None)], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1), (None, 2)], "source string, weight int")
    for given in (documents, documents.limit(0)):
        sizes = mixing.document_sizes(given)
        targets = mixing.source_targets(sizes, weights)
        assert all(r["target"] == 0 for r in targets.collect()) and mixing.mix(sizes, targets).collect() == []


def test_clusters_of_embeddings(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    odd = [(-1, None), (-2, [float("nan")] * 64), (-3, [1.0] * 3), (-4, [None] * 64), (-5, [float("inf")] * 64), (-6, [])]
    folder = fresh_path(spark, "vectors")
    spark.createDataFrame([*map(tuple, rows), *odd], "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    vectors = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in rows}
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    now, everything = np.array([vectors[i] for i in first]), np.array(list(vectors.values()))
    for left in range(5, -1, -1):
        distances = ((everything[:, None, :] - now) ** 2).sum(2)
        near = distances.argmin(1)
        if left:
            now = np.array([everything[near == c].sum(0) // (near == c).sum() if (near == c).any() else now[c] for c in range(40)])
    best = distances.min(1)
    want = [(i, near[n], best[n], best[near == near[n]].sum(), best.sum(), hashlib.sha256(",".join(map(str, now[near[n]])).encode()).hexdigest())
            for n, i in enumerate(vectors)]
    assert sorted(map(tuple, queries.vector_clusters(spark, folder).collect())) == sorted(want)
