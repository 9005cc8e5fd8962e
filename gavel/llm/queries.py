"""Jobs that apply the corpus operators to the tables of a data folder.

Each takes (spark, folder) and returns a DataFrame over all rows and whole
texts.  The folder holds documents, labels, benchmark and embeddings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm import clusters, decontam, langid, mixing, neardup, packing, pii, prefixes, quality, secrets, topk, toxicity
from gavel.llm.folds import in_fold
from gavel.llm.tables import written


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether it is kept."""
    labels = _read(spark, folder, "labels")
    return quality.quality(_read(spark, folder, "documents").select("doc_id", "text", "lang"), labels.where("quality = 1"),
                           in_fold("doc_id", 5, 0), labels.where("quality = 0"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fold."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    labels = _read(spark, folder, "labels").where("toxic is not null").select("doc_id", "toxic").distinct()
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity.train_on_sample(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack(_read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places by kind."""
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return secrets.find_secrets(_read(spark, folder, "documents")).select(
        "doc_id", *(_count("spans", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return decontam.leaked_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    documents = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 4, 2)
    prototypes = langid.language_prototypes(documents.where(~held_out & F.col("doc_id").isNotNull()))
    return (documents.select("doc_id", held_out.alias("held_out"), langid.language_of(F.col("text"), prototypes).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document, and which document of each stays."""
    return neardup.near_duplicates(_read(spark, folder, "documents"), words=3, percent=85)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places by kind."""
    return pii.find_personal_data(_read(spark, folder, "documents")).select(
        "doc_id", *(_count("spans", kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
        _listed(F.concat("spans", "learned")).alias("spans"))


def _whole_numbers(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector): embeddings in steps of 1/256; those that are null or hold a null or non-finite value are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in steps of 1/256."""
    return topk.top_k(_whole_numbers(_read(spark, folder, "embeddings")), "vec_id % 50 = 0", 5)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the vectors of 64 components, with their inertia and a digest of each centroid."""
    vectors = _whole_numbers(_read(spark, folder, "embeddings")).where("size(vector) = 64 and vec_id is not null")
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    starts = [r["vector"] for r in vectors.orderBy(drawn, "vector").limit(40).collect()]
    members, centroids = clusters.lloyd(vectors, starts, rounds=5)
    inertia = (members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
               .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # a row per cluster
               .join(centroids, "cluster")
               .select("cluster", "cluster_inertia", "inertia",
                       F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")))
    return members.join(inertia, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document in a mixture of all sources, which weigh 1, 2, 3 in turn."""
    sizes = mixing.document_sizes(_read(spark, folder, "documents"))
    sources = sizes.select("source").distinct()  # a row per source goes through the window
    weights = sources.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    targets = written(mixing.source_targets(sizes, weights), "targets")
    taken = mixing.mix(sizes, targets).groupBy("key").agg(F.sum("length").alias("taken"))
    return (sizes.join(taken, "key", "left").alias("d")
            .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def trie_report(conversations: DataFrame, members: DataFrame) -> DataFrame:
    """Nodes of the trie of the conversations' turns, with a digest of the conversations that end at each."""
    nodes, ends = prefixes.prefix_trie(conversations, members)
    return (nodes.join(prefixes.end_digests(ends), "node", "left").drop("node")
            .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("digest")
            .withColumn("depth", F.col("depth").cast("long")))
