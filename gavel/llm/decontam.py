"""Benchmark decontamination by templates.

Numbers, names and units of a text are replaced by typed placeholders, so a
benchmark question with other values in it keeps its template.  Windows of
template words are joined by hash; where enough windows of a document and an
item line up, the document holds the item if a long run of the words is the same, or
if most values behind the placeholders correspond.  Items too short for this, or
mostly placeholders, are found by all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.tables import written

WINDOW = 8          # template words of a window, a power of two
PLAIN = 4           # of these, as many at least are ordinary words
LEAST_WINDOWS = 3   # that line up, or all of a shorter item
CONSISTENT = 0.6    # least share of the placeholders whose values correspond
LEAST_WORDS = 3     # of an item; one or two words stand in many texts by chance
BROADCAST_WINDOWS = 200_000  # more benchmark windows are joined by shuffle

UNITS = ("mm|cm|km|kg|mg|ml|lb|lbs|oz|ft|mph|kmh|hz|kb|mb|gb|inches|inch|feet|foot|yards|yard|miles|mile|meters|meter|"
         "metres|metre|grams|gram|pounds|pound|liters|liter|litres|litre|gallons|gallon|seconds|second|minutes|minute|"
         "hours|hour|days|day|weeks|week|months|month|years|year|dollars|dollar|cents|cent|euros|euro|percent|degrees")


def words_of(text: Column) -> Column:
    """The words of a text between white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def template_of(text: Column) -> Column:
    """The text with each number, name and unit, a word each, replaced by its type.

    A name is a capitalised word that follows another word of the sentence; a
    unit is a unit's word after a number.  The rest is in lower case without
    punctuation at the ends of words.  The number of words stays.
    """
    begin, end, mark = r"(?<![^\x20\x09-\x0D])", r"(?![^\x20\x09-\x0D])", r"[^\x20\x09-\x0D\p{L}\p{N}]"
    other = r"(?=[^a-z\x20])"  # passes over most characters at once
    text = F.regexp_replace(text, rf"{other}{begin}{mark}*+\p{{N}}[\p{{N}}.,:/%-]*+{mark}*+{end}", "#number")
    text = F.regexp_replace(text, rf"(?i)(#number[\x20\x09-\x0D])(?:{UNITS}){mark}*+{end}", "$1#unit")
    text = F.regexp_replace(text, rf"{other}(?<=[\p{{L}}\p{{N}},;]\x20)\p{{Lu}}\p{{Ll}}++(?:'s)?{mark}*+{end}", "#name")
    return F.regexp_replace(F.lower(text), rf"{other}(?<=[\p{{L}}\p{{N}}]){mark}++{end}", "")


def is_slot(word: Column) -> Column:
    """Whether a template word is a placeholder."""
    return word.isin("#number", "#unit", "#name")


def _windows(table: DataFrame, key: str, place: str) -> DataFrame:
    """(key, place, window): hash of every WINDOW template words of the texts.

    Hashes of single words are joined to hashes of two, four and eight.
    """
    hashes = table.select(key, F.transform(words_of(template_of(F.col("text"))), lambda w: F.xxhash64(w)).alias("hashes"))
    span = 1
    while span < WINDOW:
        pairs = F.greatest(F.size("hashes") - span, F.lit(0))
        hashes = hashes.select(key, F.zip_with(
            F.slice("hashes", 1, pairs), F.slice("hashes", span + 1, pairs), lambda a, b: F.xxhash64(a, b)).alias("hashes"))
        span *= 2
    return hashes.select(key, F.posexplode(F.coalesce("hashes", F.array().cast("array<long>"))).alias(place, "window"))


def _consistent(pairs: Column) -> Column:
    """How many of ``pairs`` (a, b) have the b that is most frequent with their a."""
    start = F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b"),
                     F.lit(0).alias("run"), F.lit(0).alias("best"), F.lit(0).alias("total"))

    def add(so_far: Column, pair: Column) -> Column:
        same = so_far["a"].eqNullSafe(pair["a"])
        run = F.when(same & so_far["b"].eqNullSafe(pair["b"]), so_far["run"] + 1).otherwise(F.lit(1))
        before = F.when(same, so_far["best"]).otherwise(F.lit(0))
        best = F.greatest(before, run)
        return F.struct(pair["a"].alias("a"), pair["b"].alias("b"), run.alias("run"), best.alias("best"),
                        (so_far["total"] + best - before).alias("total"))

    return F.aggregate(F.array_sort(pairs), start, add, lambda found: found["total"])


def _longest_run(flags: Column) -> Column:
    """Length of the longest run of true values."""
    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def add(so_far: Column, flag: Column) -> Column:
        run = F.when(flag, so_far["run"] + 1).otherwise(F.lit(0))
        return F.struct(run.alias("run"), F.greatest(so_far["best"], run).alias("best"))

    return F.aggregate(flags, start, add, lambda found: found["best"])


def _whole_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id) where all words of an item (item_id, text) follow each other in a document.

    Case and punctuation at the ends of words do not matter.  Items of WINDOW
    words or more are found by all their windows, shorter ones by one of their length.
    """
    def words(text: Column) -> Column:
        return words_of(F.regexp_replace(F.lower(text), r"""(?<![^\x20\x09-\x0D])["'(\[]++|[.,;:!?"')\]]++(?![^\x20\x09-\x0D])""", ""))

    def windows(table: DataFrame, key: str, place: str, length: Column) -> DataFrame:
        hashes = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1),
                             lambda i: F.xxhash64(length, F.slice("words", i, length)))
        return table.where(F.size("words") >= length).select(key, F.posexplode(hashes).alias(place, "window"))

    items = items.select(F.struct("item_id", F.xxhash64("text").alias("text")).alias("item"), words(F.col("text")).alias("words")).where(F.size("words") >= LEAST_WORDS) \
        .withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    lengths = [r["length"] for r in items.select("length").distinct().collect()]
    if not lengths:
        return documents.select("doc_id").limit(0).crossJoin(items.select("item.item_id"))
    parts = written(windows(items, "item", "item_place", F.col("length")), "whole_items")
    needed = parts.groupBy("item").agg(F.count("*").alias("needed"))
    split = documents.select("doc_id", words(F.col("text")).alias("words"))
    found = windows(split.withColumn("length", F.explode(F.array(*map(F.lit, sorted(lengths))))), "doc_id", "place", F.col("length"))
    return (found.join(F.broadcast(parts) if parts.count() <= BROADCAST_WINDOWS else parts, "window")
            .groupBy("doc_id", "item", (F.col("place") - F.col("item_place")).alias("shift"))
            .agg(F.countDistinct("item_place").alias("windows")).join(needed, "item")
            .where("windows = needed").select("doc_id", "item.item_id").distinct())


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in ``documents`` (doc_id, text).

    ``benchmark`` has item_id and text.  Returns doc_id, item_id, windows (how
    many line up) and item_windows, one row per document and item.  An item is
    found if LEAST_WINDOWS of its windows (all, if it has fewer) follow each
    other as in the item and either as many words in a row are the same, or at
    least CONSISTENT of the placeholders have values that correspond: each value
    of one text mostly has the same counterpart in the other.  Windows of mostly
    placeholders do not count, nor do those that items of different templates
    share, such as an instruction.  An item with at most LEAST_WINDOWS windows
    that count is also found where all its words stand in a row; then windows
    equals item_windows.  Items of fewer than LEAST_WORDS words are not
    searched.  Texts of any length are searched whole.  Null
    texts, texts without words and rows without an id are not found; repeated
    rows count once; other columns are ignored.
    """
    documents = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    benchmark = (benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
                 .withColumn("item_template", words_of(template_of(F.col("text"))))
                 .withColumn("item_words", words_of(F.col("text"))))
    plain = F.filter(F.slice("item_template", F.col("item_place") + 1, WINDOW), lambda w: ~is_slot(w))
    items = written(_windows(benchmark, "item_id", "item_place").join(benchmark.select("item_id", "item_template"), "item_id")
                    .where(F.size(plain) >= PLAIN)
                    .select("item_id", "item_place", "window", F.xxhash64("item_template").alias("template")).distinct(), "windows")
    common = items.groupBy("window").agg(F.countDistinct("template").alias("templates")).where("templates > 1")
    items = written(items.join(common, "window", "left_anti").drop("template").distinct(), "items")
    usable = written(benchmark.select("item_id").distinct().join(
        items.groupBy("item_id").agg(F.countDistinct("item_place").alias("item_windows")), "item_id", "left")
        .fillna(0, ["item_windows"]), "usable")
    few = usable.where(F.col("item_windows") <= LEAST_WINDOWS)
    whole = (_whole_items(documents, benchmark.join(few, "item_id")).join(usable, "item_id")
             .withColumn("item_windows", F.greatest("item_windows", F.lit(1)))
             .select("doc_id", "item_id", "item_windows", F.col("item_windows").alias("windows")))
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    shifted = (_windows(documents, "doc_id", "place").join(items, "window")
               .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
               .agg(F.countDistinct("item_place").alias("windows"), F.min("item_place").alias("first"),
                    (F.max("item_place") - F.min("item_place") + WINDOW).alias("length")))
    # Written, so that a small result is known to be small and whole documents need no shuffle to join it.
    aligned = written(shifted.join(usable, "item_id")
                      .where(F.col("windows") >= F.least(F.lit(LEAST_WINDOWS), "item_windows")).distinct(), "aligned")

    def stretch(words: str, start: Column) -> Column:
        return F.slice(words, start + 1, F.col("length"))

    def bare(word: Column) -> Column:
        return F.regexp_replace(word, r"^[^\p{L}\p{N}]+|(?:'s)?[^\p{L}\p{N}]*$", "")

    slots = F.filter(F.arrays_zip(
        stretch("item_template", F.col("first")).alias("type"), stretch("item_words", F.col("first")).alias("item_value"),
        stretch("words", F.col("first") + F.col("shift")).alias("value")), lambda x: is_slot(x["type"]))

    def paired(a: str, b: str) -> Column:
        return F.transform("slots", lambda x: F.struct(x[a].alias("a"), x[b].alias("b")))

    same = F.zip_with(stretch("item_words", F.col("first")), stretch("words", F.col("first") + F.col("shift")),
                      lambda a, b: a.eqNullSafe(b))
    return (documents.join(aligned, "doc_id").withColumn("words", words_of(F.col("text"))).drop("text")
            .join(benchmark.drop("text"), "item_id")
            .withColumn("slots", F.transform(slots, lambda x: F.struct(
                bare(x["item_value"]).alias("item_value"), bare(x["value"]).alias("value"))))
            .where((_longest_run(same) >= WINDOW + LEAST_WINDOWS - 1)
                   | (F.greatest(_consistent(paired("item_value", "value")), _consistent(paired("value", "item_value")))
                      >= CONSISTENT * F.size("slots")))
            .select("doc_id", "item_id", "item_windows", "windows").union(whole)
            .groupBy("doc_id", "item_id")
            .agg(F.max("windows").alias("windows"), F.max("item_windows").alias("item_windows")))
