"""Auction extracts: typing, union and consolidation.

Extracts arrive as quarterly files.  The current layout (``auction_runs``)
is already typed; the older layout (``early_extract``) stores times and
odometer as text and lacks two columns.  :func:`multi_file_union` stacks all
delivered rows; :func:`consolidate_extracts` keeps the latest delivered
version of each auction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gavel.functions.columns import parse_odometer, parse_text_timestamp
from gavel.schema import AUCTION_FIELDS, AUCTION_SCHEMA, OLDER_EXTRACT_SCHEMA
from gavel.session import child_names
from gavel.sources.csv_io import CSV_OPTIONS, read_csv
from gavel.sources.tables import read_table

_TEXT_TIMES = ("auction_start_time", "auction_end_time")


def conform_extract(df: DataFrame) -> DataFrame:
    """Bring one extract, of either layout, to the 30 typed auction columns.

    Text times and text odometer are parsed; absent columns become typed
    nulls; every other value passes unchanged.
    """
    types = dict(df.dtypes)
    cols = []
    for name, dtype in AUCTION_FIELDS:
        if name not in types:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif types[name] == "string" and name in _TEXT_TIMES:
            cols.append(parse_text_timestamp(F.col(name)).alias(name))
        elif types[name] == "string" and name == "auction_odometer":
            cols.append(parse_odometer(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)


def union_extracts(extracts: list[DataFrame]) -> DataFrame:
    """Stack extracts by column name after typing each one."""
    typed = [conform_extract(df) for df in extracts]
    return reduce(lambda a, b: a.unionByName(b), typed)


def latest_version(rows: DataFrame, key: str = "auction_id",
                   version: str = "extracted_at") -> DataFrame:
    """One row per ``key``: the one with the greatest ``version``.

    A window numbers the rows of each key; the shuffle is on the key only, so
    it spreads evenly however skewed vehicles or listers are.  The rows are
    counted: for row_number() Spark would sort them before the shuffle as well,
    and spill large extracts, to leave out the few older versions in a task.
    """
    w = (Window.partitionBy(key).orderBy(F.col(version).desc(), F.col("extract_file"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_rank", F.count(F.lit(1)).over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def consolidate_extracts(extracts: list[DataFrame]) -> DataFrame:
    """Union extracts and keep the latest delivered version of each auction."""
    return latest_version(union_extracts(extracts))


def read_extracts(spark: SparkSession, source_dir: str,
                  names: tuple[str, ...] = ("auction_runs", "early_extract")) -> list[DataFrame]:
    """The raw extract tables of a data folder."""
    return [read_table(spark, source_dir, n) for n in names]


def read_csv_extracts(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Load CSV extract files of ``folder`` (default: all of them) and unite them by column name.

    Files may differ in their columns and in the order of these; those with
    the same header are read in one scan.  Files of the older layout hold times
    and odometer as free text, which :func:`conform_extract` parses; in other
    files a value that does not fit its column fails the job, as does a file
    that is not there.  A name may also be a folder of part files.  Quoted line
    breaks need a file to be read by one task: deliver large extracts in parts.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for name in sorted(child_names(spark, folder) if names is None else set(names)):
        path = f"{folder}/{name}"
        by_header.setdefault(tuple(spark.read.options(**CSV_OPTIONS).csv(path).columns), []).append(path)
    older = {f.name: f.dataType for f in OLDER_EXTRACT_SCHEMA}
    found = []
    for header, paths in by_header.items():
        types = older if set(header) == set(older) else dict(AUCTION_FIELDS)
        found.append(read_csv(spark, paths, StructType([StructField(c, types.get(c, StringType())) for c in header])))
    return union_extracts(found) if found else empty_auctions(spark)


def empty_auctions(spark: SparkSession) -> DataFrame:
    """An empty frame with the auction schema."""
    return spark.createDataFrame([], AUCTION_SCHEMA)
