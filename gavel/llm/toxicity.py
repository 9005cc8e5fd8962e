"""Toxicity scores from averaged subword vectors and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a
misspelt or inflected word shares most of its parts with the known one.  The
average of a text's word vectors goes through a two-class linear softmax.  Beside
it stands a smooth maximum over the words, scored by weights of its own, so that
one insult in a long text counts.  Vectors and weights are trained together in
numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
BUCKETS = 1 << 18
SIZES = (3, 4, 5, 6)   # characters of an n-gram, with a mark before and after the word
DIMENSIONS = 8
SHARPNESS = 8.0        # of the smooth maximum
STEPS = 60
LEAST_TEXTS = 4        # an n-gram of fewer training texts says nothing (of very few texts, 2 are enough)
DECAY = 20.0           # pulls vectors to zero, so that n-grams of many texts prevail
SAMPLE = 4000          # most documents used for training, half of each label
SAMPLE_CHARS = 40_000_000  # most characters of them all together
LONG_TEXT = 400_000    # characters from which on a text is scored, but not used for training
KNOWN_WORDS = 400_000  # most word scores that a worker remembers


class ToxicityModel(NamedTuple):
    gram_scores: np.ndarray  # per n-gram bucket: its vector times the weights of the average and of the maximum
    bias: float


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) for every character n-gram of every word, in order of words within a size."""
    text = "".join(f"<{w}>" for w in words)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owners, buckets = [], []
    for size in SIZES:
        if len(points) < size:
            continue
        value = np.zeros(len(points) - size + 1, dtype=np.uint64)
        for i in range(size):
            value = (value ^ points[i:len(points) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(32)
        inside = owner[:len(value)] == owner[size - 1:]
        owners.append(owner[:len(value)][inside])
        buckets.append((value[inside] % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


def _word_scores(words: list[str], gram_scores: np.ndarray) -> np.ndarray:
    """words x 2: the mean of each word's n-grams, for the average and for the maximum."""
    owner, bucket = word_grams(words)
    grams = np.bincount(owner, minlength=len(words))
    return np.stack([np.bincount(owner, gram_scores[bucket, i], len(words)) / grams for i in (0, 1)], axis=1)


def _pooled(scores: np.ndarray) -> float:
    """The average of the first column and the smooth maximum of the second."""
    top = scores[:, 1].max()
    return scores[:, 0].mean() + top + np.log(np.mean(np.exp(SHARPNESS * (scores[:, 1] - top)))) / SHARPNESS


def _texts_with(docs: list[np.ndarray], owner: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """In how many texts each bucket occurs."""
    order = np.argsort(owner, kind="stable")
    bucket = bucket[order]
    ends = np.searchsorted(owner[order], np.arange(owner.max() + 2))
    found = np.zeros(BUCKETS, dtype=np.int64)
    for doc in docs:
        words = np.unique(doc)
        length = ends[words + 1] - ends[words]
        place = np.repeat(ends[words] - np.cumsum(length) + length, length) + np.arange(length.sum())
        found[np.unique(bucket[place])] += 1
    return found


def train(texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and softmax weights together by gradient descent (Adam).

    Classes weigh the same in the loss.  With one class only, or no words, the
    model is constant.
    """
    tokens = [WORD.findall(t.lower()) for t in texts]
    used = [i for i, t in enumerate(tokens) if t]
    labels = np.asarray(labels, dtype=np.float64)[used]
    if not used or labels.min() == labels.max():
        return ToxicityModel(np.zeros((BUCKETS, 2)), 3.0 if len(labels) and labels.min() == 1 else -3.0)
    numbers: dict[str, int] = {}
    docs = [np.array([numbers.setdefault(w, len(numbers)) for w in tokens[i]]) for i in used]
    del tokens  # the largest thing in memory
    owner, bucket = word_grams(list(numbers))
    grams = np.bincount(owner, minlength=len(numbers))
    texts_with = _texts_with(docs, owner, bucket)
    common = texts_with[bucket] >= min(LEAST_TEXTS, 2 + len(docs) // 200)
    owner, bucket = owner[common], bucket[common]
    buckets, bucket = np.unique(bucket, return_inverse=True)
    words = np.concatenate(docs)
    length = np.array([len(d) for d in docs])
    begins = np.concatenate([[0], np.cumsum(length)[:-1]])
    doc = np.repeat(np.arange(len(docs)), length)
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())

    rng = np.random.default_rng(seed)
    vectors = np.zeros((len(buckets), DIMENSIONS))
    softmax = rng.normal(0, 1, (DIMENSIONS, 2))  # difference of the weights of the two classes, for average and maximum
    bias = np.zeros(1)
    state = [(np.zeros_like(x), np.zeros_like(x)) for x in (vectors, softmax, bias)]
    for step in range(1, STEPS + 1):
        by_bucket = (vectors @ softmax)[bucket]
        mean, peak = (np.bincount(owner, by_bucket[:, i], len(numbers))[words] / grams[words] for i in (0, 1))
        top = np.maximum.reduceat(peak, begins)
        share = np.exp(SHARPNESS * (peak - top[doc]))
        summed = np.add.reduceat(share, begins)
        logit = np.add.reduceat(mean, begins) / length + top + np.log(summed / length) / SHARPNESS + bias[0]
        error = weight * (1 / (1 + np.exp(-logit)) - labels)
        by_word = [np.bincount(words, slope, len(numbers)) / grams for slope in ((error / length)[doc], error[doc] * share / summed[doc])]
        by_gram = np.stack([np.bincount(bucket, w[owner], len(buckets)) for w in by_word], axis=1)
        for x, slope, (drift, square) in zip(
                (vectors, softmax, bias), (by_gram @ softmax.T + DECAY / len(buckets) * vectors, vectors.T @ by_gram, np.array([error.sum()])),
                state, strict=True):
            drift += 0.1 * (slope - drift)
            square += 0.01 * (slope * slope - square)
            x -= 0.05 * (drift / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    gram_scores = np.zeros((BUCKETS, 2))
    gram_scores[buckets] = vectors @ softmax
    return ToxicityModel(gram_scores, float(bias[0]))


def train_on_sample(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on at most SAMPLE of ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic), half of each label.

    Labels are taken in order of a hash of the id, so the sample is repeatable,
    and their texts until SAMPLE_CHARS characters are together.  Texts of
    LONG_TEXT characters or more are left out: one would stand for hundreds of
    others.  Without labelled texts every score is low.
    """
    place = F.xxhash64("doc_id").alias("place")
    chosen = [labels.where(F.col("toxic") == label).select("doc_id", "toxic", place).orderBy("place").limit(SAMPLE // 2)
              for label in (0, 1)]
    labelled = documents.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # SAMPLE rows at most
    size = F.length("text")
    texts, marks = [], []
    for label in (0, 1):
        rows = (labelled.where((F.col("toxic") == label) & (size > 0) & (size < LONG_TEXT))
                .select("text", "place").orderBy("place", "text").limit(SAMPLE // 2))
        left = SAMPLE_CHARS // 2
        for row in rows.toLocalIterator():
            left -= len(row["text"])
            if left < 0:
                break
            texts.append(row["text"])
            marks.append(label)
    return train(texts, np.array(marks))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; the higher, the likelier toxic.

    A text that is null or has no words gets 0.  Texts of any length are scored whole.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)  # BUCKETS numbers

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gram_scores, bias = shared.value
        known: dict[str, list[float]] = {}
        for texts in batches:
            out = np.zeros(len(texts))
            for i, text in enumerate(texts):
                words = WORD.findall((text or "").lower())
                new = list({w for w in words if w not in known})
                if new:
                    if len(known) > KNOWN_WORDS:
                        known, new = {}, list(set(words))
                    known.update(zip(new, _word_scores(new, gram_scores).tolist(), strict=True))
                if words:
                    logit = _pooled(np.array([known[w] for w in words])) + bias
                    out[i] = 1 / (1 + np.exp(-logit))
            yield pd.Series(out)

    return score(text)
