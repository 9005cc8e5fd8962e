"""Preparation of a text corpus for training, in stages.

Each stage takes what the one before it kept; between stages the documents are
written to the shared work folder.  The last stage packs them into sequences.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import decontam, langid, neardup, packing, pii
from gavel.llm.tables import written

LEAST_COSINE = 0.1  # three times what a text unlike every language gets by chance; short texts get little more
MANY_WORDS = 32     # different words from which on a text of a known language is clearly like it


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters and of unknown languages go.

    A text of many different words must reach half the cosine that is usual for
    labelled documents of about as many.  The cosine of fewer words depends too
    much on which they are: those texts need only LEAST_COSINE.
    """
    found = langid.language_of(F.col("text"), langid.language_prototypes(docs))
    words = F.size(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    scored = written(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), found.alias("found"),
                                 F.floor(F.log2(words)).cast("int").alias("size")), "languages")
    usual = (scored.where((F.col("row.lang") == F.col("found.lang")) & (F.col("size") >= int(math.log2(MANY_WORDS))))
             .groupBy("size").agg(F.percentile_approx("found.score", 0.5).alias("usual")))
    usual = written(usual, "usual")
    lowest = usual.agg(F.min("usual")).first()[0] or 0.0  # for sizes that no labelled document has
    least = F.when(F.col("size") < int(math.log2(MANY_WORDS)), LEAST_COSINE) \
        .otherwise(F.greatest(F.lit(LEAST_COSINE), F.coalesce("usual", F.lit(lowest)) / 2))
    return scored.join(F.broadcast(usual), "size", "left").where(F.col("found.score") >= least).select("row.*")


def _identified(docs: DataFrame) -> DataFrame:
    """(key, row): each document as one value, with a key that only rows of the same id and text share."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.  Of repeated rows one stays; so does every text without words."""
    keyed = _identified(docs)
    kept = neardup.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), words=5, percent=80) \
        .where("kept").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _identified(docs)
    leaks = decontam.leaked_items(keyed.select(F.col("key").alias("doc_id"), "row.text"),
                                  spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaked = written(leaks.select(F.col("doc_id").alias("key")).distinct(), "leaked")
    return keyed.join(leaked, "key", "left_anti").select("row.*")


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind in angle brackets; n_chars follows the text."""
    return pii.masked(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", without_benchmarks),
    ("personal_data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
