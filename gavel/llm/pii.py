"""Personal data by patterns, and by contexts learned from what they find.

Expressions with checks find e-mail addresses, IP addresses, payment cards and
phone numbers.  These are the seeds of a bootstrap: the words before and after
a value are its contexts, and contexts are scored by the values they hold.
Contexts full of seeds vouch for values of other shapes.  Those that hardly stand
elsewhere, and whose shape enough such values share, count like seeds in the next
turn; in the end they are the identifiers of no known form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from string import ascii_letters, digits

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gavel.llm.tables import written

KINDS = ("email", "ip", "card", "phone", "learned")
ROUNDS = 3
CONFIDENCE = 0.7   # least score of a context or value that may be learned from
SUPPORT = 5        # least number of different values a context or shape must have

LOCAL = frozenset(ascii_letters + digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Values worth learning: words with a digit, @ or _, rows of words with digits, rows of capitalised words.
WORD = re.compile(r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D0-9@_]*+[0-9@_])[^\x20\x09-\x0D]{5,}+")
NUMBERS = re.compile(r"(?<![^\x20\x09-\x0D])(?:[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+(?:\x20(?=[^\x20])|(?![^\x20\x09-\x0D]))){2,}+")
UPPER = "".join(c for c in map(chr, range(0x530)) if c.isupper())
NAMES = re.compile(rf"(?<![^\x20\x09-\x0D])[{UPPER}][\w'-]++(?:\x20[{UPPER}][\w'-]++)++")
EDGES = ".,;:!?()[]{}<>\"'\x20"  # around a value, not of it
BEFORE = re.compile(r"([^\x20\x09-\x0D]{1,40})[\x20\x09-\x0D]+[(\[{<\"']*\Z")
AFTER = re.compile(r"[.,;:!?)\]}>\"']*[\x20\x09-\x0D]+([^\x20\x09-\x0D]{1,40})")
SPAN = "struct<order:int,start:int,kind:string,end:int>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the local characters before it and a domain after it, from left to right."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(number: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number)))
    return total % 10 == 0


def known_spans(text: str) -> tuple[list[tuple[int, int, str, int]], list[tuple[int, int]]]:
    """(order, start, kind, end) of the values of known form; (start, end) of numbers like cards that fail their check."""
    found, failed = [], []
    if "@" in text:
        found += [(0, a, "email", b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((1, m.start(), "ip", m.end()))
    for m in CARD.finditer(text):
        number = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(number) <= 19:
            if _luhn(number):
                found.append((2, m.start(), "card", m.end()))
            else:
                failed.append((m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c in digits for c in m[0]) <= 15:
                found.append((3, m.start(), "phone", m.end()))
    return found, failed


def shape(value: str) -> str:
    """Letters as A, Aa or a by their case, up to four digits as 9 each, more as 9+; other characters stay."""
    value = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "Aa" if m[0].istitle() else "a", value)
    return re.sub("[0-9]+", lambda m: "9" * len(m[0]) if len(m[0]) <= 4 else "9+", value)


def _hashed(value: str) -> int:
    return int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


def _mentions(text: str, spans: list[tuple[int, int, str, int]],
              failed: list[tuple[int, int]]) -> Iterator[tuple[str | None, str | None, int, int, int, int, bool]]:
    """(before, after, shape, value, start, end, seed) for known values and for candidates outside them and the failed ones.

    Shapes and values are hashes.
    """
    seeds = sorted((start, end) for _, start, _, end in spans)
    places = {(a, b): True for a, b in seeds}
    taken = sorted(seeds + failed)
    for expression in (WORD, NUMBERS, NAMES):
        last = 0
        for m in expression.finditer(text):
            while last < len(taken) and taken[last][1] <= m.start():
                last += 1
            if last == len(taken) or taken[last][0] >= m.end():
                start = m.end() - len(m[0].lstrip(EDGES))
                end = start + len(m[0].strip(EDGES))
                if end - start >= 5:
                    places.setdefault((start, end), False)
    for (start, end), seed in places.items():
        before, after = BEFORE.search(text, max(0, start - 60), start), AFTER.match(text, end, end + 60)
        if before or after:
            value = text[start:end]
            yield (before and before[1].lower(), after and after[1].lower().rstrip(EDGES), _hashed(shape(value)), _hashed(value),
                   start, end, seed)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entry = TaskContext.get().partitionId() << 36
    span = pa.struct([("order", pa.int32()), ("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
    mention = pa.struct([("before", pa.string()), ("after", pa.string()), ("shape", pa.int64()), ("value", pa.int64()),
                         ("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_())])
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        known = [known_spans(t) for t in texts]
        spans = [found for found, _ in known]
        mentions = [list(_mentions(t, *k)) for t, k in zip(texts, known, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(entry, entry + len(texts)), pa.int64()), batch.column("own"),
             pa.array(spans, pa.list_(span)), pa.array(mentions, pa.list_(mention))],
            ["entry", "own", "spans", "mentions"])
        entry += len(texts)


def learned_mentions(mentions: DataFrame) -> DataFrame:
    """Those of ``mentions`` (before, after, shape, value, seed, ...) that are no seeds but identifiers by their contexts.

    A context's score is the share of seeds and learned values among its
    different values.  A value's score is the mean, over its places, of the
    better of both contexts' scores; it is learned if SUPPORT values of its
    shape reach CONFIDENCE.  Each of ROUNDS turns learns values from contexts
    and contexts from values.
    """
    graph = written(mentions.groupBy("before", "after", "shape", "value").agg(F.max("seed").alias("seed")), "graph")
    known = graph.withColumn("good", F.col("seed"))

    def contexts(side: str) -> DataFrame:
        values = known.where(F.col(side).isNotNull()).groupBy(side, "value").agg(F.max("good").cast("double").alias("good"))
        return written(values.groupBy(side).agg(F.avg("good").alias(f"{side}_score"), F.count("*").alias("values"))
                       .where((F.col("values") >= SUPPORT) & (F.col(f"{side}_score") > 0)).drop("values"), side)

    best = F.greatest(F.coalesce("before_score", F.lit(0.0)), F.coalesce("after_score", F.lit(0.0)))
    for _ in range(ROUNDS):
        before, after = contexts("before"), contexts("after")
        values = (graph.where("not seed").join(before, "before", "left").join(after, "after", "left")
                  .groupBy("shape", "value").agg(F.avg(best).alias("score")))
        sure = written(values.where(F.col("score") >= CONFIDENCE).select("shape", "value"), "sure")
        shapes = sure.groupBy("shape").agg(F.count("*").alias("values")).where(F.col("values") >= SUPPORT).select("shape")
        learned = written(sure.join(shapes, "shape").select("value"), "learned")
        known = graph.join(learned.withColumn("learned", F.lit(True)), "value", "left") \
            .withColumn("good", F.col("seed") | F.coalesce("learned", F.lit(False)))
    return (mentions.where("not seed").join(learned, "value").join(before, "before", "left").join(after, "after", "left")
            .where(best >= CONFIDENCE))


def _found(documents: DataFrame, columns: list[str]) -> DataFrame:
    """(own, spans, learned) of every row; ``own`` holds the named columns."""
    own = documents.select("text", F.struct(*(F.col(f"`{c}`") for c in columns)).alias("own"))
    mention = "struct<before:string,after:string,shape:long,value:long,start:int,end:int,seed:boolean>"
    scanned = written(own.mapInArrow(_scanned, f"entry long, own {own.schema['own'].dataType.simpleString()}, "
                                               f"spans array<{SPAN}>, mentions array<{mention}>"), "scanned")
    mentions = scanned.select("entry", F.explode("mentions").alias("m")).select("entry", "m.*")
    learned = (learned_mentions(mentions)
               .groupBy("entry").agg(F.sort_array(F.collect_list(F.struct(
                   F.lit(len(KINDS) - 1).alias("order"), "start", F.lit(KINDS[-1]).alias("kind"), "end")))
                   .alias("learned")))
    return (scanned.select("entry", "own", "spans").join(learned, "entry", "left")
            .select("own", "spans", F.coalesce("learned", F.array().cast(f"array<{SPAN}>")).alias("learned")))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every row of ``documents`` (doc_id, text).

    Returns doc_id, spans (values of known form) and learned (values that
    their contexts mark), arrays of (order, start, kind, end) with exclusive
    ends in characters.  Null and empty texts have none; repeated rows and null
    ids are searched like any other; other columns are ignored.
    """
    return _found(documents, ["doc_id"]).select("own.doc_id", "spans", "learned")


@F.pandas_udf(StringType())
def _masked_text(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans, strict=True):
        parts, done = [], 0
        for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in found):
            if end > done:
                parts += [text[done:start], f"<{kind}>"] if start >= done else []
                done = end
        out.append("".join([*parts, text[done:]]) if parts else text)
    return pd.Series(out, dtype=object)


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind, as in ``<email>``.

    Of values that overlap, the first gives the kind.  All rows and columns stay.
    """
    found = _found(documents, documents.columns)
    text = F.when(F.size("spans") + F.size("learned") > 0, _masked_text("own.text", F.concat("spans", "learned"))) \
        .otherwise(F.col("own.text"))
    return found.withColumn("masked", text).select(
        *(F.col("masked").alias(c) if c == "text" else F.col(f"own.`{c}`") for c in documents.columns))
