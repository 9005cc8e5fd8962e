"""Written intermediate tables, and whole groups out of sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gavel.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: a lost executor re-reads the table instead of repeating
    the work behind it, and later joins see plain scans.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str,
                 rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables in which no group is cut, with the offsets of the groups.

    The batches must be sorted by ``key``.  A table holds complete groups of
    about ``rows`` rows together, or one larger group.
    """
    held: list[pa.Table] = []
    count = 0

    def offsets(table: pa.Table) -> np.ndarray:
        keys = table.column(key).combine_chunks()
        if isinstance(keys, pa.ChunkedArray):
            keys = pa.concat_arrays(keys.chunks)
        changed = np.asarray(pc.not_equal(keys[1:], keys[:-1]))
        return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(table)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.concat_tables(held)
        found = offsets(table)
        if len(found) > 2:
            yield table.slice(0, found[-2]), found[:-1]
            table = table.slice(found[-2])
        held, count = [table], len(table)
    if count:
        table = pa.concat_tables(held)
        yield table, offsets(table)
