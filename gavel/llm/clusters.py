"""Lloyd's clustering with the vectors' columns dealt into shards, in exact whole numbers.

A task reads one block of columns and compares it with that slice of the
centroids only.  The partial distances of all column blocks add up to the exact
ones, whose smallest names the nearest centroid; then each shard averages its
own columns into its slice of the new centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.tables import written
from gavel.session import fresh_path

BLOCK = 4096   # vectors whose columns lie together
COLUMNS = 32   # of a shard


def _packed(values: np.ndarray) -> tuple[bytes, int]:
    """Whole numbers as bytes of the narrowest type that holds them, and its width."""
    largest = np.abs(values).max(initial=0)
    width = next(w for w in (1, 2, 4, 8) if w == 8 or largest < 2 ** (8 * w - 1))
    return values.astype(f"<i{width}").tobytes(), width


def _slices(dimension: int):
    """Rows (shard, block, ids, data, width) of a shard's columns; the first shard holds the ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                part = batch.slice(low, BLOCK)
                whole = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
                found = [_packed(whole[:, at:at + COLUMNS]) for at in range(0, dimension, COLUMNS)]
                ids = [part.column("vec_id").to_pylist(), *[None] * (len(found) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(found)), pa.int32()), pa.array([block] * len(found), pa.int64()),
                     pa.array(ids, pa.list_(pa.int64())), pa.array([d for d, _ in found]), pa.array([w for _, w in found], pa.int32())],
                    ["shard", "block", "ids", "data", "width"])
                block += 1
    return run


def _distances(rows: np.ndarray, slice_: np.ndarray) -> np.ndarray:
    """Squared distances between whole-number rows, exact; as floating-point products where those are exact too."""
    largest = max(int(np.abs(rows).max(initial=0)), int(np.abs(slice_).max(initial=0)))
    kind = np.float64 if 4 * largest ** 2 * rows.shape[1] < 2 ** 53 else np.int64
    rows, slice_ = rows.astype(kind), slice_.astype(kind)
    return ((rows ** 2).sum(1)[:, None] - 2 * (rows @ slice_.T) + (slice_ ** 2).sum(1)).astype(np.int64)


def lloyd(vectors: DataFrame, starts: list[list[int]], rounds: int) -> tuple[DataFrame, DataFrame]:
    """Cluster whole-number vectors from given starting centroids.

    ``vectors`` has vec_id (long) and vector (array of long).  Each of
    ``rounds`` rounds assigns every vector to its nearest centroid (squared
    Euclidean distance, ties to the smaller number) and replaces each centroid
    that has vectors by the floor of their mean in every component.  Returns
    (vec_id, cluster, distance) for the final centroids and (cluster,
    centroid).  Squared distances must fit a long.

    Vectors that are null, hold a null or are not as long as the centroids take
    no part, nor do rows without vec_id; repeated rows count each; other
    columns are ignored; without starts or vectors the result is empty.  The
    centroids, as many numbers as ``starts`` holds, are all that the driver
    sees.
    """
    spark = vectors.sparkSession
    if not starts:
        return (spark.createDataFrame([], "vec_id long, cluster int, distance long"),
                spark.createDataFrame([], "cluster int, centroid array<long>"))
    dimension = len(starts[0])
    path = fresh_path(spark, "slices")
    (vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") == dimension)
                   & F.forall("vector", lambda x: x.isNotNull()))
     .select(F.col("vec_id").cast("long"), "vector")
     .mapInArrow(_slices(dimension), "shard int, block long, ids array<long>, data binary, width int")
     .write.partitionBy("shard").parquet(path))
    slices = spark.read.schema("block long, ids array<long>, data binary, width int, shard int").parquet(path)
    centroids = np.array(starts, dtype=np.int64)

    def columns(row) -> np.ndarray:
        wide = min(COLUMNS, dimension - row["shard"] * COLUMNS)
        return np.frombuffer(row["data"], f"<i{row['width']}").reshape(-1, wide)

    def nearest(centroids: np.ndarray) -> DataFrame:
        """(block, clusters, distances) of all vectors."""
        def partial(row) -> tuple[int, np.ndarray]:
            low = row["shard"] * COLUMNS
            found = _distances(columns(row), centroids[:, low:low + COLUMNS])
            return row["block"], found.astype(np.int32) if found.max(initial=0) < 2 ** 31 else found

        def smallest(distances: np.ndarray) -> tuple[list[int], list[int]]:
            return distances.argmin(1).tolist(), distances.min(1).tolist()

        summed = (slices.select("shard", "block", "data", "width").rdd.map(partial)
                  .reduceByKey(lambda a, b: np.add(a, b, dtype=np.int64)).mapValues(smallest))
        return written(spark.createDataFrame(summed.map(lambda x: (x[0], *x[1])), "block long, clusters array<int>, distances array<long>",
                                             verifySchema=False), "nearest")

    def averaged(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
        """Each shard's sums over its own columns, as its slice of the new centroids."""
        def sums(row) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
            rows, clusters = columns(row), np.asarray(row["clusters"])
            order = np.argsort(clusters, kind="stable")
            found, first = np.unique(clusters[order], return_index=True)
            total = np.zeros((len(centroids), rows.shape[1]), dtype=np.int64)
            total[found] = np.add.reduceat(rows[order], first, axis=0, dtype=np.int64)
            return row["shard"], (total, np.bincount(clusters, minlength=len(centroids)))

        def new_slice(shard: int, total: np.ndarray, count: np.ndarray) -> tuple[int, np.ndarray]:
            old = centroids[:, shard * COLUMNS:(shard + 1) * COLUMNS]
            return shard, np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], old)

        updated = (slices.select("shard", "block", "data", "width").join(assigned.select("block", "clusters"), "block").rdd.map(sums)
                   .reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).map(lambda x: new_slice(x[0], *x[1])).collectAsMap())
        return np.concatenate([updated[shard] for shard in sorted(updated)], axis=1) if updated else centroids

    for _ in range(rounds):
        centroids = averaged(nearest(centroids), centroids)
    members = (slices.where("shard = 0").select("block", "ids").join(nearest(centroids), "block")
               .select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("v"))
               .select(F.col("v.ids").alias("vec_id"), F.col("v.clusters").alias("cluster"), F.col("v.distances").alias("distance")))
    return members, spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
