"""Token counts of documents in flat token files without an index.

A file is nothing but token ids of fixed width, documents ended by a separator
id.  Blocks of the files are searched for the separator as whole arrays; a scan
over the blocks' open ends joins the documents that cross them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.tables import written

BLOCK_BYTES = 8 << 20
BROADCAST_BLOCKS = 500_000  # more block summaries are joined by shuffle


def token_blocks(spark: SparkSession, path: str, width: int = 2) -> DataFrame:
    """(file, block, data): the files under ``path`` in blocks of BLOCK_BYTES.

    One task holds one file at a time: write streams as files of some hundred
    MB.  Files are taken whole whatever their names; a file that does not end
    with a whole id is an error.
    """
    size = F.length("content")
    return (spark.read.format("binaryFile").load(path)
            .withColumn("whole", F.when(size % width == 0, size).otherwise(F.raise_error(
                F.concat(F.lit("not a file of whole token ids: "), "path"))))
            .where(F.col("whole") > 0)
            .select(F.col("path").alias("file"), F.posexplode(F.transform(
                F.sequence(F.lit(0), F.expr(f"cast((whole - 1) div {BLOCK_BYTES} as int)")),
                lambda i: F.substring("content", i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))).alias("block", "data")))


def _ends(row, separator: int, width: int) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(row.data, dtype=f"<u{width}") == separator)


def document_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """Token count of every document in ``blocks`` (file, block, data).

    Returns file, document (from 0 in each file), start (tokens of the file
    before it) and n_tokens (without the separator).  Tokens after a file's
    last separator are its last document; documents do not cross files.  Empty
    documents count 0; no blocks, no rows.
    """
    def summary(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                ends = _ends(row, separator, width)
                rows.append((row.file, row.block, len(row.data) // width, len(ends), ends[-1] + 1 if len(ends) else None))
            yield pd.DataFrame(rows, columns=["file", "block", "tokens", "found", "open_from"])

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ends = _ends(row, separator, width) + row.before
                if row.last and row.before + len(row.data) // width > (ends[-1] + 1 if len(ends) else row.open_at):
                    ends = np.append(ends, row.before + len(row.data) // width)
                starts = np.concatenate([[row.open_at], ends[:-1] + 1])[:len(ends)]
                yield pd.DataFrame({"file": row.file, "document": row.documents + np.arange(len(ends)),
                                    "start": starts, "n_tokens": ends - starts})

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = blocks.mapInPandas(summary, "file string, block int, tokens long, found long, open_from long")
    # One row per block: what is before it, and where its first document began.
    scan = (found.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
            .withColumn("documents", F.coalesce(F.sum("found").over(earlier), F.lit(0)))
            .withColumn("open_at", F.coalesce(F.max(F.col("before") + F.col("open_from")).over(earlier), F.lit(0)))
            .withColumn("last", F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull())
            .select("file", "block", "before", "documents", "open_at", "last"))
    scan = written(scan, "scan")
    if scan.count() <= BROADCAST_BLOCKS:
        scan = F.broadcast(scan)
    return blocks.join(scan, ["file", "block"]).mapInPandas(
        counted, "file string, document long, start long, n_tokens long")
