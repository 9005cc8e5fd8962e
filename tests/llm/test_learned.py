"""Learned operators: held-out accuracy on the test tables, and defined results for odd rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.llm import langid, quality, queries, toxicity

ODD = [(1, None), (2, ""), (2, ""), (None, "12 34"), (3, "x"), (4, "nur ein Satz " * 3000)]


def test_languages_of_held_out_documents(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, mid_dir).where("held_out").join(documents, "doc_id")
    share = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97


def test_languages_of_odd_rows(spark):
    frame = spark.createDataFrame(ODD, "doc_id long, text string")
    prototypes = langid.language_prototypes(spark.createDataFrame(
        [("der die das und nicht", "de"), ("the and of that", "en"), (None, "en"), ("x", None)], "text string, lang string"))
    assert list(prototypes) == ["de", "en"]
    got = frame.select(langid.language_of(F.col("text"), prototypes).alias("x")).select("x.*").collect()
    assert [r["lang"] for r in got[:4]] == ["und"] * 4 and got[5]["lang"] == "de"
    none = langid.language_prototypes(frame.limit(0).withColumn("lang", F.lit("en")))
    assert {r["x"]["lang"] for r in frame.select(langid.language_of(F.col("text"), none).alias("x")).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("toxic is not null").select("doc_id", "toxic").distinct()
    rows = queries.toxicity_scores(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    bad, good = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    pairs = [(b > g) + 0.5 * (b == g) for b in bad for g in good]
    assert sum(pairs) / len(pairs) > 0.8


def test_toxicity_of_misspelt_words(spark):
    # Made-up insults: "grumbleton" stands for a rude word.
    texts = [f"you are a grumbleton {i % 7} indeed" for i in range(60)] + [f"you are a good friend {i % 7} indeed" for i in range(60)]
    model = toxicity.train(texts, np.array([1] * 60 + [0] * 60))
    frame = spark.createDataFrame([("a grumbletoon he is",), ("a friend he is",), ("",), (None,)], "text string")
    misspelt, kind, empty, null = (r[0] for r in frame.select(toxicity.toxicity_score(F.col("text"), model)).collect())
    assert misspelt > 0.5 > kind and empty == null == 0


def test_toxicity_score_is_average_and_maximum_of_word_vectors(spark):
    r = np.random.default_rng(6)
    model = toxicity.ToxicityModel(r.normal(0, 2, (toxicity.BUCKETS, 2)), -0.3)
    texts = ["One", "a b, a", "many Words in a row " * 40, "ünï_cödé 12", "word " * 100_000]

    def plain(text):
        words = []
        for word in toxicity.WORD.findall(text.lower()):
            buckets = toxicity.word_grams([word])[1]
            assert len(buckets) == sum(max(0, len(word) + 3 - n) for n in toxicity.SIZES)
            words.append(model.gram_scores[buckets].mean(0))
            if len(words) == 200 and len(set(text.split())) == 1:
                break  # more of the same word change nothing
        mean, peak = np.array(words).T
        logit = mean.mean() + np.log(np.mean(np.exp(toxicity.SHARPNESS * peak))) / toxicity.SHARPNESS - 0.3
        return 1 / (1 + math.exp(-logit))

    frame = spark.createDataFrame([*enumerate(texts)], "i int, text string")
    found = dict(map(tuple, frame.select("i", toxicity.toxicity_score(F.col("text"), model)).collect()))
    assert [found[i] for i in range(len(texts))] == pytest.approx([plain(t) for t in texts])
    nothing = toxicity.train_on_sample(frame.withColumnRenamed("i", "doc_id").limit(0), spark.createDataFrame([], "doc_id int, toxic int"))
    assert frame.limit(0).select(toxicity.toxicity_score(F.col("text"), nothing)).collect() == []


def kneser_ney(texts: list[str]):
    """Log-likelihood under interpolated modified Kneser-Ney trigrams, straight from the definition."""
    marked = [["<", "<", *t, ">"] for t in texts]
    three = Counter(tuple(t[i:i + 3]) for t in marked for i in range(len(t) - 2))
    two = Counter(g[1:] for g in three)
    one = Counter(g[1:] for g in two)

    def level(counts):
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        cut = [min(max(i - (i + 1) * y * n[i + 1] / n[i] if n[i] and n[i + 1] else 0.5 * i, 0.05), i - 0.05) for i in (1, 2, 3)]
        total, left = defaultdict(int), defaultdict(float)
        for gram, c in counts.items():
            total[gram[:-1]] += c
            left[gram[:-1]] += cut[min(c, 3) - 1]
        def share(gram, lower):
            if gram[:-1] not in total:
                return lower
            c = counts.get(gram, 0)
            return ((c - cut[min(c, 3) - 1] if c else 0) + left[gram[:-1]] * lower) / total[gram[:-1]]
        return share
    p1, p2, p3 = level(one), level(two), level(three)

    def perplexity(text):
        t = ["<", "<", *text, ">"]
        log = sum(math.log(p3(tuple(t[i - 2:i + 1]), p2(tuple(t[i - 1:i + 1]), p1((t[i],), 1 / quality.SYMBOLS))))
                  for i in range(2, len(t)))
        return math.exp(-log / (len(t) - 2))
    return perplexity


def test_perplexity_equals_the_definition(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_GRAMS", 20)
    good = ["the cat sat on the mat", "a cat and a hat", "that is the hat", "", "ein Hut é", "the then there these"]
    texts = ["the hat", "qqq", "", "a cat sat on the hat é𝒜", "the cat sat on the mat"]
    model = quality.train(spark.createDataFrame([(t,) for t in [*good, None]], "text string"))
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["perplexity"] for r in quality.perplexity(rows, model).collect()}
    want = kneser_ney(good)
    assert all(math.isclose(got[i], want(t), rel_tol=1e-6) for i, t in enumerate(texts)), (got, [want(t) for t in texts])


def test_quality_of_odd_rows(spark):
    frame = spark.createDataFrame([(*r, None) for r in ODD], "doc_id long, text string, lang string").withColumn("kept", F.lit(1))
    nothing = frame.limit(0)
    assert all(r["kept"] for r in quality.quality(frame, nothing, F.lit(False)).collect())
    assert quality.quality(nothing, nothing, F.lit(False)).collect() == []


def test_bad_texts_lower_the_limit_that_one_odd_trusted_text_sets(spark):
    good = [(i, "en", float(i % 50)) for i in range(100)] + [(100, "en", 900.0), (101, "de", 5.0)]
    bad = [(200 + i, "en", 100.0 + i) for i in range(20)]
    columns = "doc_id long, lang string, perplexity double"
    limits = quality._limits(spark.createDataFrame(good, columns), spark.createDataFrame(bad, columns)).collect()
    found = {r["lang"]: r["own"] for r in limits}
    assert 45 <= found["en"] < 100 and found["de"] == 5
