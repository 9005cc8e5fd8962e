"""Streaming jobs over the extract tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.session import fresh_path
from gavel.streaming import ingest

from gavel.schema import AUCTION_SCHEMA, OLDER_EXTRACT_SCHEMA

# Extract files by name pattern and layout.
EXTRACT_LAYOUTS = [("auction_runs*.parquet", AUCTION_SCHEMA), ("early_extract*.parquet", OLDER_EXTRACT_SCHEMA)]


def extract_stream_ingest(spark: SparkSession, source_dir: str, sink_root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Stream both extracts into a sink holding the latest version of each auction."""
    root = sink_root or fresh_path(spark, "stream-auctions")
    return ingest.ingest_latest(spark, source_dir, EXTRACT_LAYOUTS, root, checkpoint or f"{root}/_checkpoint")


def hourly_rollup_stream(spark: SparkSession, source_dir: str, sink_root: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Stream both extracts into a continuously updated hourly activity rollup."""
    root = sink_root or fresh_path(spark, "stream-rollup")
    return ingest.rollup_latest(spark, source_dir, EXTRACT_LAYOUTS, root, checkpoint or f"{root}/_checkpoint")


def stream_late_rows(spark: SparkSession, source_dir: str, sink_root: str | None = None,
                     checkpoint: str | None = None, delay_hours: float = 0) -> DataFrame:
    """The streamed hourly rollup with the number of auctions that count with a late row."""
    root = sink_root or fresh_path(spark, "stream-late-rows")
    return ingest.rollup_with_late_rows(spark, source_dir, EXTRACT_LAYOUTS, root, checkpoint or f"{root}/_checkpoint",
                                        delay_hours=delay_hours)
