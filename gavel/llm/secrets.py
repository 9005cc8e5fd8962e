"""Secret scanning with a trigram index in front of the regular expressions.

From each rule's expression follows which trigrams any match must contain.  An
inverted index of these trigrams finds the documents that can match; only they
are searched with the expression.  A rule that needs no trigram searches all.
"""

from __future__ import annotations

from collections.abc import Callable
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 128  # matches whose places are summed up at a time
SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"


class Rule(NamedTuple):
    kind: str
    pattern: str      # understood alike by Java and Python
    group: int = 0    # this group must have at least ``least`` characters
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("hub_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of which any match contains all trigrams of one, in lower case.

    An empty alternative means that matches need no trigram.
    """
    def walk(items, states):
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                states = [(grams | {run[-2:] + chr(value).lower()} if len(run) >= 2 else grams, run + chr(value).lower())
                          for grams, run in states]
            elif name == "SUBPATTERN":
                states = walk(value[3], states)
            elif name == "BRANCH":
                states = [s for branch in value[1] for s in walk(branch, states)]
            elif name == "MAX_REPEAT" and value[0] > 0:
                states = [(grams, "") for grams, _ in walk(value[2], states)]
            else:
                states = [(grams, "") for grams, _ in states]
        return states

    found = {grams for grams, _ in walk(regex_parser.parse(pattern), [(frozenset(), "")])}
    return sorted((g for g in found if not any(h < g for h in found)), key=sorted)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, kind, end) of the leftmost non-overlapping matches, in characters.

    The text between matches and the matches themselves add up to the places:
    first within runs of RUN matches, then over the runs, as each step of a sum
    copies what it has found so far.
    """
    pattern = F.lit(rule.pattern)
    # The last part is the text after the last match.
    parts = F.transform(
        F.filter(F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                              F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                              F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("checked")),
                 lambda part: part["match"].isNotNull()),
        lambda part: F.struct(F.length(part["gap"]).alias("gap"), F.length(part["match"]).alias("match"),
                              (F.length(part["checked"]) >= max(rule.least, 1)).alias("holds")))
    places = "array<struct<start:int,end:int>>"

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + part["match"]
        return F.struct(end.alias("at"), F.when(part["holds"], F.concat(done["places"], F.array(F.struct(start.alias("start"), end.alias("end")))))
                        .otherwise(done["places"]).alias("places"))

    def runs(parts: Column) -> Column:
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(places).alias("places"))
        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / RUN).cast("int"))
        return F.transform(numbers, lambda i: F.aggregate(F.slice(parts, i * RUN + 1, RUN), empty, step))

    def joined(runs: Column) -> Column:
        starts = F.aggregate(runs, F.array(F.lit(0)), lambda done, run: F.concat(done, F.array(F.element_at(done, -1) + run["at"])))
        return F.flatten(F.zip_with(runs, F.slice(starts, F.lit(1), F.size(runs)), lambda run, at: F.transform(run["places"], lambda place: F.struct(
            (at + place["start"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), (at + place["end"]).alias("end")))))

    return F.when(text.rlike(rule.pattern), _bound(_bound(parts, runs), joined)).otherwise(F.array().cast(SPANS))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every row of ``documents`` (doc_id, text).

    Returns doc_id and spans: array of (start, order, kind, end) by start, then
    rule; ends are exclusive.  Null and empty texts have no spans; repeated rows
    and null ids are searched like any other; other columns are ignored.  Texts
    of any length are searched whole.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents.select("doc_id", text.alias("text")).withColumn("entry", F.xxhash64("doc_id", "text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = [(kind, i, gram, len(grams)) for kind, alternatives in queries.items() if all(alternatives)
              for i, grams in enumerate(alternatives) for gram in sorted(grams)]
    spans = {rule.kind: _spans(F.col("text"), rule, i) for i, rule in enumerate(rules)}
    if wanted:
        query = documents.sparkSession.createDataFrame(wanted, "kind string, alternative int, gram string, needed int")
        lower = documents.select("entry", F.lower("text").alias("text"))
        postings = lower.select("entry", F.explode(F.array_compact(F.array(
            *(F.when(F.contains("text", F.lit(g)), F.lit(g)) for g in sorted({w[2] for w in wanted})))))
            .alias("gram")).distinct()
        candidates = (postings.join(F.broadcast(query), "gram")  # a few rows per rule
                      .groupBy("entry", "kind", "alternative", "needed").count().where("count = needed")
                      .groupBy("entry").agg(F.collect_set("kind").alias("kinds")))
        documents = documents.join(candidates, "entry", "left")
        for kind in {w[0] for w in wanted}:
            spans[kind] = F.when(F.array_contains("kinds", kind), spans[kind]).otherwise(
                F.array().cast(SPANS))
    return documents.select("doc_id", F.sort_array(F.concat(*spans.values())).alias("spans"))
