"""The corpus pipeline stage by stage."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_what_they_should(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first()["text"]
    clean = "Die Katze sitzt auf der Matte und sieht den Vögeln im Garten zu, bis es Abend wird."
    rows = [(-1, clean), (-2, clean), (-2, clean), (-3, f"{clean} {item}"), (-4, "Schreib an ich@beispiel.de, bitte."),
            (None, "Noch ein anderer Satz ohne Nummer steht hier."), (-5, None), (-6, "12 34"), (-7, "Привет, мир")]
    added = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("de").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs = documents.union(added.where("doc_id != -7 or doc_id is null")).union(added.where("doc_id = -7").withColumn("lang", F.lit(None))) \
        .withColumn("key", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, small_dir), name)
        assert docs.columns == [*documents.columns, "key"]
    kept = {r["doc_id"]: r for r in docs.where("doc_id < 0 or doc_id is null").collect()}
    assert len({-1, -2} & set(kept)) == 1 and not {-3, -5, -6, -7} & set(kept) and None in kept
    assert kept[-4]["text"] == "Schreib an <email>, bitte." and {r["key"] for r in kept.values()} == {"own"}
    packed = corpus_pipeline.packed(spark, docs, small_dir)
    assert packed.where("start = 0").count() == docs.count()


def test_long_texts_of_a_language_without_labels_go(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").where("doc_id is not null and lang is not null and n_chars > 0")
    words = F.size(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    long = {r["doc_id"]: r["lang"] for r in docs.where(words >= corpus_pipeline.MANY_WORDS).collect()}
    unlabelled = docs.withColumn("lang", F.when(F.col("lang") != "es", F.col("lang")))
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, unlabelled, mid_dir).collect()}
    assert "es" in long.values() and {k for k, lang in long.items() if lang != "es"} == kept & set(long)


def test_empty_table_passes_all_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0
