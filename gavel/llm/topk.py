"""Exact top-k vector search by selecting on global score histograms.

Vectors are dealt into blocks; each pair of a query block and a candidate block
is scored as one matrix product.  Histograms of the scores, summed over all
blocks, narrow down each query's k-th highest score step by step.  The last
pass keeps what reaches it and breaks ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.tables import written

BLOCK = 2048   # vectors of a candidate block, and of a query block
BINS = 1024    # of a histogram


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows (size, blocks, block, ids, data, norm): about BLOCK vectors of one dimension as one array."""
    vectors = vectors.withColumn("size", F.size("vector"))
    counts = vectors.groupBy("size").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (vectors.join(F.broadcast(counts), "size")  # one row per dimension
            .groupBy("size", "blocks", F.expr("pmod(xxhash64(vec_id), blocks)").alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("members"), F.max(square).alias("norm"))
            .select("size", "blocks", "block", F.col("members.vec_id").alias("ids"),
                    F.flatten("members.vector").alias("data"), "norm"))


def _scores(row) -> np.ndarray:
    """Inner products of a row's queries with its candidates; a query's own row counts as lowest."""
    wide = row.size
    queries = np.asarray(row.query_data, dtype=np.float64).reshape(-1, wide)
    others = np.asarray(row.data, dtype=np.float64).reshape(-1, wide)
    if np.abs(queries).max(initial=0) * np.abs(others).max(initial=0) * wide < 2 ** 53:
        scores = (queries @ others.T).astype(np.int64)
    else:
        scores = queries.astype(np.int64) @ others.astype(np.int64).T
    scores[np.asarray(row.query_ids)[:, None] == np.asarray(row.ids)[None, :]] = np.iinfo(np.int64).min
    return scores


def _histograms(k: int):
    """Counts of scores by bin; of each block only the highest bins that hold k scores matter."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                scores = _scores(row)
                low, width = np.asarray(row.low)[:, None], row.width
                bins = np.where(scores >= low, np.minimum((scores - low) // width, BINS), -1)
                top = -np.sort(-np.partition(bins, max(0, bins.shape[1] - k), axis=1)[:, -k:], axis=1)
                query, place = np.nonzero(top >= 0)
                yield pd.DataFrame({"query_id": np.asarray(row.query_ids)[query], "bin": top[query, place]}) \
                    .value_counts().rename("found").reset_index()
    return run


def _reaching(k: int):
    """Scores above each query's k-th, and of those equal to it the k smallest ids."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                scores = _scores(row)
                query, other = np.nonzero(scores >= np.maximum(np.asarray(row.low), np.iinfo(np.int64).min + 1)[:, None])
                found = pd.DataFrame({"query_id": np.asarray(row.query_ids)[query], "vec_id": np.asarray(row.ids)[other],
                                      "score": scores[query, other]})
                yield (found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                       .groupby("query_id").head(k))
    return run


def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and vector (array of long); rows for which the SQL
    condition ``is_query`` holds are the queries.  Returns query_id, rank (from
    1), vec_id, score; fewer rows where fewer candidates exist; ties go to the
    smaller vec_id.  Rows with a null id, a null or empty vector or a null
    component take no part; vectors are compared with those of their own dimension; of
    rows that repeat an id the largest vector counts; other columns are
    ignored.
    """
    usable = (vectors.where("vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
              .groupBy("vec_id").agg(F.max("vector").alias("vector")))
    blocks = written(_blocks(usable), "blocks")
    # No inner product is beyond the largest squared length.
    norm = blocks.agg(F.max("norm")).first()[0]
    if norm is None:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    bound = int(norm) + 1
    # Every query block meets every candidate block of its dimension.
    queries = written(_blocks(usable.where(is_query)).select(
        "size", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("data").alias("query_data")),
        "queries")
    met = blocks.groupBy("size").agg(F.first("blocks").alias("blocks"))
    blocks = blocks.select("size", "block", "ids", "data")

    def pairs(low: DataFrame) -> DataFrame:
        """A row per pair of blocks, with the score that each query's k-th has reached so far."""
        return (queries.join(low.drop("query_ids"), ["size", "query_block"]).join(F.broadcast(met), "size")
                .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).join(blocks, ["size", "block"]))

    width = 1
    while width * BINS < 2 * bound + 1:
        width *= BINS
    low = queries.select("size", "query_block", "query_ids", F.transform(
        "query_ids", lambda _: F.lit(-bound).cast("long")).alias("low"))
    while True:
        counts = (pairs(low).withColumn("width", F.lit(width).cast("long"))
                  .mapInPandas(_histograms(k), "query_id long, bin long, found long")
                  .groupBy("query_id", "bin").agg(F.sum("found").alias("found")))
        above = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        kth = (counts.withColumn("reached", F.sum("found").over(above)).where(F.col("reached") >= k)
               .groupBy("query_id").agg(F.max("bin").alias("bin")))
        each = low.select("size", "query_block", F.explode(F.arrays_zip("query_ids", "low")).alias("q")) \
            .select("size", "query_block", F.col("q.query_ids").alias("query_id"), F.col("q.low").alias("old"))
        low = written(
            each.join(kth, "query_id", "left")
            .withColumn("low", F.col("old") + F.coalesce("bin", F.lit(0)) * width)
            .groupBy("size", "query_block")
            .agg(F.sort_array(F.collect_list(F.struct("query_id", "low"))).alias("q"))
            .select("size", "query_block", F.col("q.query_id").alias("query_ids"), F.col("q.low").alias("low")), "low")
        if width == 1:
            break
        width //= BINS
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs(low).mapInPandas(_reaching(k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
