"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product
of its letters' vectors, each rotated by its place; a text's vector is the sum
over its trigrams, a language's prototype the sum over its texts.  A text gets
the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
CHARS_AT_ONCE = 1_500_000
UNIT = 1 << 24  # unit vectors are summed as whole numbers: the sum has no order


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """The +1 / -1 vector of each code point, always the same for a code point."""
    x = points.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    x = (x + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    bits = np.unpackbits((x ^ (x >> np.uint64(31))).view(np.uint8), axis=1)
    return bits.astype(np.float32) * 2 - 1


def text_vectors(texts: list[str]) -> np.ndarray:
    """Unit vector of each text; zero for a text without letters.

    Runs of anything but letters count as one gap, also before and after the text.
    """
    points, owner = [], []
    for i, text in enumerate(texts):
        x = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        x = np.where(_letters()[x], x, 0)
        x = x[np.flatnonzero(x | np.concatenate([[0], x[:-1]]))]  # one 0 after each word
        points += [[0], x, [0]] if len(x) and x[-1] else [[0], x]
        owner.append(sum(map(len, points[-3:] if len(x) and x[-1] else points[-2:])))
    points = np.concatenate(points).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), owner)
    alphabet = np.flatnonzero(np.bincount(points))
    place = np.zeros(alphabet[-1] + 1, dtype=np.int64)
    place[alphabet] = np.arange(len(alphabet))
    letter, size = place[points], len(alphabet)
    inside = (owner[:-2] == owner[2:]) & (points[1:-1] + points[2:] > 0)
    # Trigram and text in one number: sorting brings equal ones together, which counts them.
    code = (((letter[:-2] * size + letter[1:-1]) * size + letter[2:]) * len(texts) + owner[:-2])[inside]
    code.sort()
    first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else np.zeros(0, dtype=np.int64)
    count = np.diff(first, append=len(code))
    gram, owner = np.divmod(code[first], len(texts))
    number = np.cumsum(np.diff(gram, prepend=gram[:1]) > 0)
    known = gram[np.flatnonzero(np.diff(gram, prepend=-1))]
    own = letter_vectors(alphabet)
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    step = max(1, 8_000_000 // max(DIMENSIONS, len(texts)))
    for low in range(0, len(known), step):
        part = known[low:low + step]
        a, b = np.searchsorted(number, [low, low + len(part)])
        counts = np.zeros((len(texts), len(part)), dtype=np.float32)
        counts[owner[a:b], number[a:b] - low] = count[a:b]
        vectors = (np.roll(own, 2, 1)[part // (size * size)] * np.roll(own, 1, 1)[part // size % size]
                   * own[part % size])
        out += counts @ vectors
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _chunks(texts: pd.Series) -> Iterator[list[str]]:
    """The texts (null as empty) in lists of at most about CHARS_AT_ONCE characters."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CHARS_AT_ONCE or len(held) == 1000:
            yield held
            held, size = [], 0
    if held:
        yield held


def language_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype of each language of ``labelled`` (text, lang); null languages are left out.

    Each task sums its texts by language; only one vector a language reaches
    the driver.  Empty without usable rows.
    """
    def bundles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for chunk in _chunks(texts):
                    total = np.rint(text_vectors(chunk) * UNIT).astype(np.int64).sum(axis=0)
                    sums[lang] = sums.get(lang, 0) + total
        if sums:
            yield pd.concat([pd.DataFrame({"lang": k, "place": range(DIMENSIONS), "value": v})
                             for k, v in sums.items()])

    summed = (labelled.where("lang is not null and text is not null").select("text", "lang")
              .mapInPandas(bundles, "lang string, place int, value long")
              .groupBy("lang", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", F.col("value").cast("double"))))
                                   .alias("bundle")))
    found = {row["lang"]: np.array([x[1] for x in row["bundle"]]) for row in summed.collect()}
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in sorted(found.items()) if np.any(v)}


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct (lang, score) for a text column: the closest language and its cosine, 0 to 1.

    A text that is null or has no letter, or any text without prototypes, gets
    ``und`` and score 0; of equal cosines the first language by name wins.
    """
    names = list(prototypes)
    matrix = np.stack([prototypes[k] for k in names], axis=1) if names else None

    @F.pandas_udf("lang string, score double")
    def closest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = [], []
            for chunk in _chunks(texts):
                vectors = text_vectors(chunk)
                cosine = vectors @ matrix if names else np.zeros((len(chunk), 1))
                best = cosine.argmax(axis=1)
                some = vectors.any(axis=1) & bool(names)
                langs += [names[i] if ok else UNKNOWN for i, ok in zip(best, some, strict=True)]
                scores += np.where(some, cosine.max(axis=1).clip(0, 1), 0.0).tolist()
            yield pd.DataFrame({"lang": langs, "score": scores})

    return closest(text)
