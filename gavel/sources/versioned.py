"""Versioned parquet tables with a commit log, for upserts that are safe to rerun.

A table lives under one root folder.  Each commit writes its named parts to a
folder of its own, then appends the batches it applied to the log.  Only logged
folders are read, so after a crash between the two steps the batch counts as
unapplied and a rerun writes it anew; a logged batch is skipped.

A part is either written whole by each commit (:meth:`VersionedTable.read`) or
holds just the rows that changed (:meth:`VersionedTable.change`), of which
:meth:`VersionedTable.latest` picks the newest per key, or just differences
(:meth:`VersionedTable.add`), which :meth:`VersionedTable.total` sums.  Every COMPACT_EVERY-th
commit writes such a part whole, so a reader needs few folders.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.session import path_exists

LOG_SCHEMA = "version INT, folder STRING, batch STRING, committed_at TIMESTAMP_NTZ"
COMPACT_EVERY = 16


class VersionedTable:
    """A table of named parts, committed together as numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._entries: list | None = None

    def _log(self) -> list:
        """One row per applied batch: the only thing collected."""
        if self._entries is None:
            if path_exists(self.spark, self.log_path):
                self._entries = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
            else:
                self._entries = []
        return self._entries

    def version(self) -> int:
        """Newest committed version, 0 when empty."""
        return max((r.version for r in self._log()), default=0)

    def applied(self) -> set[str]:
        """Batches already committed."""
        return {r.batch for r in self._log()}

    def _part(self, version: int, part: str) -> DataFrame:
        folder = next(r.folder for r in self._log() if r.version == version)
        return self.spark.read.parquet(f"{self.root}/{folder}/{part}")

    def read(self, part: str = "data") -> DataFrame | None:
        """``part`` as the newest commit wrote it, or None before the first commit."""
        return self._part(self.version(), part) if self.version() else None

    def _recent(self, part: str) -> list[DataFrame]:
        """What each commit wrote of a part since the last one that wrote it whole."""
        newest = self.version()
        first = max(newest - newest % COMPACT_EVERY, 1)
        return [self._part(v, part).withColumn("_commit", F.lit(v)) for v in range(first, newest + 1)]

    def latest(self, key: list[str], version: str, part: str = "data") -> DataFrame | None:
        """The newest row per ``key`` of a part that is committed as changes, or None before the first commit."""
        if not self.version():
            return None
        return _newest(reduce(DataFrame.unionByName, self._recent(part)), key, version).drop("_commit")

    def total(self, key: list[str], part: str = "data") -> DataFrame | None:
        """The sums per ``key`` of a part that is committed as differences, or None before the first commit."""
        if not self.version():
            return None
        return _summed(reduce(DataFrame.unionByName, self._recent(part)).drop("_commit"), key)

    def add(self, rows: DataFrame, key: list[str], part: str = "data") -> DataFrame:
        """What the next commit is to write for differences ``rows``: just their sums, or now and then the whole part."""
        total = None if (self.version() + 1) % COMPACT_EVERY else self.total(key, part)
        return _summed(rows if total is None else total.unionByName(_summed(rows, key)), key)

    def change(self, rows: DataFrame, key: list[str], version: str, part: str = "data") -> DataFrame:
        """What the next commit is to write for upserted ``rows``: just these, or now and then the whole part."""
        if (self.version() + 1) % COMPACT_EVERY:
            return upsert_latest(None, rows, key, version)
        return upsert_latest(self.latest(key, version, part), rows, key, version)

    def commit(self, parts: dict[str, DataFrame], batch: str | list[str]) -> int:
        """Write all parts as the next version, then log it as applying ``batch`` (one or several)."""
        v = self.version() + 1
        folder = f"v{v:06d}-{uuid.uuid4().hex[:8]}"
        for name, df in parts.items():
            df.write.parquet(f"{self.root}/{folder}/{name}")
        now = datetime.now()
        batches = [batch] if isinstance(batch, str) else list(batch)
        entry = self.spark.createDataFrame([(v, folder, b, now) for b in batches], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        self._entries = None
        return v


def _summed(rows: DataFrame, key: list[str]) -> DataFrame:
    """The sum of every other column per key, in that column's own type."""
    return rows.groupBy(*key).agg(*(F.sum(c).cast(t).alias(c) for c, t in rows.dtypes if c not in key))


def _newest(rows: DataFrame, key: list[str], version: str) -> DataFrame:
    """One row per key: the greatest ``version``, of equal ones the last commit."""
    order = Window.partitionBy(*key).orderBy(F.col(version).desc_nulls_last(), F.col("_commit").desc())
    return rows.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1).drop("_rank")


def upsert_latest(current: DataFrame | None, updates: DataFrame, key: list[str], version: str) -> DataFrame:
    """Rows of ``current`` replaced by ``updates`` per key when the update's version is equal or later.

    New keys are inserted; an update older than the stored row is ignored.
    Implemented as one ranking over the union, partitioned by the key.
    """
    staged = updates.withColumn("_commit", F.lit(1))
    if current is not None:
        staged = staged.unionByName(current.withColumn("_commit", F.lit(0)))
    return _newest(staged, key, version).drop("_commit")
