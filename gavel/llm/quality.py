"""Text quality by perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of character trigrams.
Its probabilities are stored so that a text's log-likelihood is a plain sum of
one value per n-gram of any order.  Texts are scored by joining their n-gram
counts with the values, both dealt into shards by n-gram.  Per language, the
highest perplexity to keep is the quantile of held-out trusted texts that best
tells them from texts known to be bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.tables import written

START, END, FIRST = 1, 2, 3       # symbols: the marks around a text, then the code points
SYMBOLS = 0x110000                # a text can hold no other characters than these
CHARS_AT_ONCE = 500_000
SHARD_GRAMS = 25_000              # n-grams of the model in a shard, about
QUANTILES = (0.9, 0.92, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99, 0.995, 0.999)  # the last without bad texts
BROADCAST_GRAMS = 1_000_000       # a larger model is joined by shuffle
BROADCAST_IDS = 1_000_000         # so are more trusted ids


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts in a row, two start marks before and an end mark after each, and whose they are."""
    parts = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for t in texts]
    marked = [x for p in parts for x in ([START - FIRST] * 2, p.astype(np.int64), [END - FIRST])]
    return np.concatenate(marked) + FIRST, np.repeat(np.arange(len(texts)), [len(p) + 3 for p in parts])


def _numbered(*symbols: np.ndarray) -> np.ndarray:
    """N-grams as numbers, a symbol at 21 bits; no two orders share a number."""
    gram = symbols[0]
    for more in symbols[1:]:
        gram = (gram << 21) | more
    return gram


def _text_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram, text, count) for the orders 1 to 3, by n-gram.

    Symbols get small numbers first, so n-gram and text fit one sortable number.
    """
    symbols, owner = _symbols(texts)
    alphabet = np.flatnonzero(np.bincount(symbols))
    number = np.zeros(alphabet[-1] + 1, dtype=np.int64)
    number[alphabet] = np.arange(len(alphabet))
    small, size, found = number[symbols], len(alphabet), []
    for order in (1, 2, 3):
        last = np.arange(max(order, 2) - 1, len(symbols))
        last = last[owner[last] == owner[last - max(order, 2) + 1]]  # the first start mark ends no n-gram
        code = sum(small[last - i] * size ** i for i in range(order)) * len(texts) + owner[last]
        code.sort()
        edge = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        count, code = np.diff(edge, append=len(code)), code[edge]
        gram, text = np.divmod(code, len(texts))
        found.append((_numbered(*(alphabet[gram // size ** i % size] for i in reversed(range(order)))), text, count))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _chunks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    size = frame["text"].str.len().cumsum() // CHARS_AT_ONCE
    for _, part in frame.groupby(size, sort=False):
        yield part


def _trigrams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for part in _chunks(frame):
            symbols, owner = _symbols(part["text"].tolist())
            triples = _numbered(symbols[:-2], symbols[1:-1], symbols[2:])[owner[:-2] == owner[2:]]
            gram, n = np.unique(triples, return_counts=True)
            yield pd.DataFrame({"gram": gram, "n": n})


def _interpolated(counts: DataFrame, context: str) -> tuple[DataFrame, DataFrame]:
    """Discounted shares of ``counts`` (context, gram, n, ...) and each context's left-over weight.

    The three discounts follow from how many n-grams occur once to four times.
    """
    found = {row["n"]: row["found"] for row in
             counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("found")).collect()}
    n1, n2, n3, n4 = (found.get(i, 0) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    cut = [min(max(i - (i + 1) * y * more / less if more and less else 0.5 * i, 0.05), i - 0.05)
           for i, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    discount = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
    weights = written(counts.groupBy(context).agg(F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("left")),
                      "weights")
    return counts.join(weights, context).withColumn("share", (F.col("n") - discount) / F.col("total")), \
        weights.select(context, "left")


def train(trusted: DataFrame) -> DataFrame:
    """(gram, value) of the model of ``trusted`` (text): a text's log-likelihood is the sum over its n-grams.

    Counts cover all texts.  Gram 0 holds the value of an unknown character;
    without texts it is the only row, and every character is as likely.
    """
    last = (1 << 21) - 1
    triples = written(trusted.where("text is not null").select("text").mapInPandas(_trigrams, "gram long, n long")
                      .groupBy("gram").agg(F.sum("n").alias("n"))
                      .select("gram", F.shiftright("gram", 21).alias("context"),
                              F.col("gram").bitwiseAND((1 << 42) - 1).alias("pair"), "n"), "triples")
    pairs = written(triples.groupBy("pair").agg(F.count("*").alias("n"))
                    .select("pair", F.shiftright("pair", 21).alias("middle"),
                            F.col("pair").bitwiseAND(last).alias("symbol"), "n"), "pairs")
    singles = pairs.groupBy("symbol").agg(F.count("*").alias("n")).withColumn("all", F.lit(0))
    one, rest = _interpolated(singles, "all")
    left = rest.first()
    uniform = (left["left"] if left else 1.0) / SYMBOLS
    one = written(one.select("symbol", (F.col("share") + uniform).alias("p1")), "one")
    two, left_two = _interpolated(pairs, "middle")
    two = written(two.join(one, "symbol").withColumn("p2", F.col("share") + F.col("left") * F.col("p1")), "two")
    three, left_three = _interpolated(triples, "context")
    three = three.join(two.select("pair", "p2"), "pair")
    log = F.log
    values = (three.select("gram", (log(F.col("share") + F.col("left") * F.col("p2")) - log("left") - log("p2")).alias("value"))
              .union(left_three.select("context", log("left")))
              .union(two.select("pair", log("p2") - log("left") - log("p1")))
              .union(left_two.select("middle", log("left")))
              .union(one.select("symbol", log("p1"))))
    unknown = trusted.sparkSession.createDataFrame([(0, float(np.log(uniform)))], "gram long, value double")
    return written(values.groupBy("gram").agg(F.sum("value").alias("value")).union(unknown), "values")


def _counted(shards: int):
    """Rows of n-gram counts of a chunk of texts, one per shard, as compressed arrays in order of the n-grams."""
    def packed(x: np.ndarray) -> bytes:
        return pa.compress(x.tobytes(), codec="zstd", asbytes=True)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in _chunks(frame.assign(text=frame["text"].fillna(""))):
                rows = []
                gram, owner, count = _text_counts(part["text"].tolist())
                for shard in range(shards):
                    own = gram % shards == shard
                    rows.append((shard, part["doc_id"].tolist(), part["lang"].tolist(), int(own.sum()),
                                 packed(np.diff(gram[own], prepend=0)), packed(owner[own].astype(np.uint16)),
                                 packed(count[own].astype(np.uint32))))
                yield pd.DataFrame(rows, columns=["shard", "doc_ids", "langs", "size", "grams", "owners", "counts"])
    return run


def _summed(unknown: float):
    """Each text's log-likelihood and symbols from the n-grams of one shard."""
    def unpacked(data: bytes, size: int, kind) -> np.ndarray:
        return np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, "zstd"), dtype=kind)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                gram = np.cumsum(unpacked(row.grams, row.size, np.int64))
                owner, count = unpacked(row.owners, row.size, np.uint16), unpacked(row.counts, row.size, np.uint32)
                single = gram <= SYMBOLS + FIRST
                value = np.where(single & (gram != START), unknown, 0.0)
                if row.known is not None and len(row.known):
                    place = np.minimum(np.searchsorted(row.known, gram), len(row.known) - 1)
                    value = np.where(row.known[place] == gram, row.values_[place], value)
                yield pd.DataFrame({
                    "doc_id": row.doc_ids, "lang": row.langs,
                    "likelihood": np.bincount(owner, value * count, len(row.doc_ids)),
                    "symbols": np.bincount(owner, count * (single & (gram != START)), len(row.doc_ids)).astype(np.int64)})
    return run


def perplexity(documents: DataFrame, model: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity) of ``documents`` (doc_id, text, lang) under a trained ``model``.

    Rows that share an id (also a null id) are scored together, under their
    first language by name.  A null text counts as empty: its end alone is scored.
    """
    size = model.count()
    shards = 2 * (size // (2 * SHARD_GRAMS)) + 1  # odd: then all symbols of an n-gram matter
    unknown = model.where("gram = 0").first()["value"]
    values = (model.where("gram != 0").groupBy((F.col("gram") % shards).cast("int").alias("shard"))
              .agg(F.sort_array(F.collect_list(F.struct("gram", "value"))).alias("m"))
              .select("shard", F.col("m.gram").alias("known"), F.col("m.value").alias("values_")))
    counts = documents.select(F.col("doc_id").cast("string"), "text", "lang").mapInPandas(
        _counted(shards), "shard int, doc_ids array<string>, langs array<string>, size long, grams binary, owners binary, "
                          "counts binary")
    values = written(values, "shards")
    return (counts.join(F.broadcast(values) if size <= BROADCAST_GRAMS else values, "shard", "left")
            .mapInPandas(_summed(unknown), "doc_id string, lang string, likelihood double, symbols long")
            .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("lang").alias("lang"),
                                   F.exp(-F.sum("likelihood") / F.sum("symbols")).alias("perplexity")))


def _limits(good: DataFrame, bad: DataFrame) -> DataFrame:
    """(lang, own): the quantile of ``good`` with the least share of good texts above it and of ``bad`` ones below, added.

    Both have lang and perplexity.  Of equal sums the highest quantile wins.
    """
    limits = good.groupBy("lang").agg(F.percentile("perplexity", F.array(*map(F.lit, QUANTILES))).alias("limits"))
    rejected = bad.join(limits, "lang").groupBy("lang").agg(F.array(*(
        F.avg((F.col("perplexity") > F.col("limits")[i]).cast("double")) for i in range(len(QUANTILES)))).alias("rejected"))
    best = F.array_max(F.array(*(
        F.struct(F.round(F.coalesce(F.col("rejected")[i], F.lit(0.0)) + q, 9).alias("sum"), F.lit(q).alias("quantile"),
                 F.col("limits")[i].alias("limit")) for i, q in enumerate(QUANTILES))))
    return limits.join(rejected, "lang", "left").select(
        "lang", F.when(F.col("rejected").isNull(), F.col("limits")[len(QUANTILES) - 1]).otherwise(best["limit"]).alias("own"))


def quality(documents: DataFrame, trusted: DataFrame, held_out: Column, bad: DataFrame | None = None) -> DataFrame:
    """Perplexity of all ``documents`` (doc_id, text, lang) and whether to keep them.

    ``trusted`` has the doc_id of texts known to be good.  Those that the
    condition ``held_out`` holds for set the limits, the others train the model.
    ``bad`` has the doc_id of texts known to be bad; the held-out ones help to set
    the limits.  Returns doc_id, lang, perplexity, threshold (one of QUANTILES of
    the held-out trusted texts of the language; of all languages where it has
    none) and kept.  Without
    held-out trusted texts all documents are kept.  An empty
    or null text has the perplexity of a text's end, which is high.
    """
    trusted = written(trusted.select("doc_id").distinct(), "trusted")
    teachers = trusted.where(~held_out)
    if teachers.count() <= BROADCAST_IDS:
        teachers = F.broadcast(teachers)
    model = train(documents.join(teachers, "doc_id", "left_semi"))
    scores = written(perplexity(documents, model), "perplexity")
    bad = trusted.limit(0) if bad is None else bad.select("doc_id").distinct().join(trusted, "doc_id", "left_anti")
    good, poor = (written(scores.join(F.broadcast(x) if x.count() <= BROADCAST_IDS else x, "doc_id", "left_semi"), "judged")
                  for x in (trusted.where(held_out), bad.where(held_out)))
    limits = _limits(good.where("lang is not null"), poor)
    row = _limits(good.withColumn("lang", F.lit("")), poor.withColumn("lang", F.lit(""))).first()
    overall = row["own"] if row else None
    threshold = F.coalesce("own", F.lit(overall if overall is not None else float("inf")))
    return (scores.join(limits, "lang", "left")
            .select("doc_id", "lang", "perplexity", threshold.alias("threshold"))
            .withColumn("kept", F.col("perplexity") <= F.col("threshold")))
