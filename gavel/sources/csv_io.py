"""Headed CSV output and input of auction tables, lossless both ways.

CSV has no types and one empty token, so the options are chosen to keep
every value: nulls are written as an unquoted empty field and empty strings
as a quoted one (``""``), quotes are doubled (RFC 4180), surrounding spaces
are kept, fields may span lines, and timestamps carry all six fraction
digits.  Spark's reader maps a quoted empty field to its ``emptyValue`` and
then to null when that equals ``nullValue``; reading quoted empties as a NUL
placeholder and mapping it back to ``""`` keeps the two apart.  A text value
made of one NUL character alone is the only one that reads back changed
(as an empty string).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gavel.schema import AUCTION_SCHEMA

# What a quoted empty field reads as before it is mapped back to "".
EMPTY_PLACEHOLDER = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files, replacing what is there."""
    df.write.options(**CSV_OPTIONS).option("quoteAll", "false").option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType = AUCTION_SCHEMA) -> DataFrame:
    """Read folders written by :func:`write_csv`, or such files, with an explicit schema in the order of their header."""
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("emptyValue", EMPTY_PLACEHOLDER)
           .option("mode", "FAILFAST").schema(schema).csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == EMPTY_PLACEHOLDER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])


def csv_roundtrip(df: DataFrame, path: str, schema: StructType = AUCTION_SCHEMA) -> DataFrame:
    """Write ``df`` to ``path`` as CSV and return what reads back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)
