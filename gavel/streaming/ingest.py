"""Streaming ingest of extract rows: latest version per auction, and an hourly rollup.

Both jobs read the extract tables as file streams, type them exactly as the
batch consolidation does, and apply each micro-batch with ``foreachBatch``
to a versioned sink (:class:`gavel.sources.versioned.VersionedTable`).  The
streaming checkpoint records source progress; the sink log records applied
batch ids, so a batch replayed after a restart is skipped and nothing is
counted twice.  ``trigger(availableNow=True)`` processes what is present
and stops, which suits scheduled runs; a continuous deployment uses a
processing-time trigger with the same code.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gavel.functions.columns import floor_units_between
from gavel.operators.features import flag_columns
from gavel.operators.rollups import ROLLUP_SUMS
from gavel.sources import extracts
from gavel.sources.tables import stored
from gavel.sources.versioned import VersionedTable

DEFAULT_ORIGIN = datetime(2021, 1, 1)
AUCTION_VERSION = (["auction_id"], "extracted_at")


def extract_streams(spark: SparkSession, folder: str, layouts: list[tuple[str, StructType]],
                    files_per_trigger: int = 100) -> DataFrame:
    """Tables in ``folder`` matching each (glob pattern, schema) layout, as one typed stream.

    A match is a file or a folder of part files.  New files are picked up as they land,
    ``files_per_trigger`` at a time; the schemas are declared, so a layout
    with no file yet is simply empty.
    """
    streams = []
    for pattern, schema in layouts:
        streams.append(spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
                       .parquet(f"{folder}/{pattern}"))
    return extracts.union_extracts(streams)


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_latest(spark: SparkSession, folder: str, layouts: list[tuple[str, StructType]],
                  sink_root: str, checkpoint: str) -> DataFrame:
    """Keep the newest version (by extracted_at) of every auction seen, in a versioned sink."""
    sink = VersionedTable(spark, sink_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in sink.applied():
            return
        sink.commit({"data": sink.change(batch, *AUCTION_VERSION)}, tag)

    _run(extract_streams(spark, folder, layouts), apply, checkpoint)
    stored = sink.latest(*AUCTION_VERSION)
    return stored if stored is not None else extracts.empty_auctions(spark)


# What an auction adds to its hour.  Money is summed as decimals: what is taken back later then leaves nothing behind.
MONEY = ("auction_ending_amount", "auction_premium")
DECIMAL = "decimal(38,10)"
HOUR = ["hours_since_start", "extracted_at"]


def _versions(rows: DataFrame, origin: datetime) -> DataFrame:
    """(auction_id, version): what each row adds to its hour, in structs of which the smallest is the newest.

    The latest delivery comes first, of one delivery the first file, and of
    equal rows the one that arrived first.  All rows of a batch arrive at once.
    """
    flags = flag_columns()
    hour = floor_units_between(F.lit(str(origin)).cast("timestamp_ntz"), F.col("auction_end_time"), 3600)
    age = F.timestamp_diff("MICROSECOND", F.col("extracted_at"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return rows.select("auction_id", F.struct(
        age.alias("age"), F.col("extract_file"), F.col("extracted_at"), hour.alias("hours_since_start"),
        *(F.coalesce(flags.get(c, F.col(c)).try_cast(DECIMAL if c in MONEY else "long"), F.lit(0)).cast(DECIMAL if c in MONEY else "long").alias(c)
          for c in ROLLUP_SUMS), F.current_timestamp().alias("arrived")).alias("version"))


def _differences(updated: DataFrame) -> DataFrame:
    """What the newest versions add to their hours, and what the versions they replace take back.

    ``updated`` has the versions of every auction of the last batch, which are
    those that arrived last.
    """
    now = F.array_max(F.transform("versions", lambda v: v["arrived"]))
    return (updated.select(F.array_min("versions").alias("new"), F.array_min(F.filter("versions", lambda v: v["arrived"] < now)).alias("old"),
                           now.alias("now"))
            .where("new.arrived = now")
            .select(F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")),
                                      F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))).alias("c"))
            .where("c.v.hours_since_start is not null")
            .select(*(F.col(f"c.v.{c}") for c in HOUR),
                    *((F.col(f"c.v.{c}") * F.col("c.sign")).cast(DECIMAL if c in MONEY else "long").alias(c) for c in ROLLUP_SUMS),
                    F.col("c.sign").cast("long").alias("auction_id")))


def rollup_changes(spark: SparkSession, folder: str, layouts: list[tuple[str, StructType]], sink_root: str,
                   checkpoint: str, origin: datetime = DEFAULT_ORIGIN) -> VersionedTable:
    """Keep sums per hour and delivery of the latest auction versions as rows stream in.

    The stream's state holds the few versions of each auction.  A batch looks up
    only the auctions it carries and commits only the differences to the hours
    it touches.  Neither batching nor the order of arrival matters.
    """
    sink = VersionedTable(spark, sink_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag not in sink.applied():
            sink.commit({"hours": sink.add(_differences(batch), HOUR, "hours")}, tag)

    versions = _versions(extract_streams(spark, folder, layouts), origin)
    _run(versions.groupBy("auction_id").agg(F.collect_set("version").alias("versions")), apply, checkpoint, "update")
    return sink


def _hours(spark: SparkSession, sink: VersionedTable) -> DataFrame:
    """Sums per hour and delivery, without those that hold no auction any more."""
    total = sink.total(HOUR, "hours")
    if total is None:
        columns = [f"{c} {DECIMAL if c in MONEY else 'long'}" for c in ROLLUP_SUMS]
        total = spark.createDataFrame([], ", ".join(["hours_since_start int", "extracted_at timestamp_ntz", *columns, "auction_id long"]))
    return total.where("auction_id > 0")


def _by_hour(hours: DataFrame, *more: Column) -> DataFrame:
    return hours.groupBy("hours_since_start").agg(
        *(F.sum(c).cast("double" if c in MONEY else "long").alias(c) for c in ROLLUP_SUMS), F.sum("auction_id").alias("auction_id"), *more)


def rollup_latest(spark: SparkSession, folder: str, layouts: list[tuple[str, StructType]], sink_root: str,
                  checkpoint: str, origin: datetime = DEFAULT_ORIGIN) -> DataFrame:
    """The hourly rollup of the latest auction versions, kept up to date as rows stream in."""
    return _by_hour(_hours(spark, rollup_changes(spark, folder, layouts, sink_root, checkpoint, origin)))


def delivery_watermarks(rows: DataFrame, delay_hours: float = 0) -> DataFrame:
    """(extracted_at, watermark): the latest end time of all earlier deliveries, less the delay; one row per delivery.

    ``rows`` has extracted_at and auction_end_time.  The first delivery has no watermark.
    """
    earlier = Window.orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max("latest").over(earlier)
    return (rows.groupBy("extracted_at").agg(F.max("auction_end_time").alias("latest"))
            .select("extracted_at", F.timestamp_add("SECOND", F.lit(-int(delay_hours * 3600)), latest).alias("watermark")))


def rollup_with_late_rows(spark: SparkSession, folder: str, layouts: list[tuple[str, StructType]], sink_root: str,
                          checkpoint: str, origin: datetime = DEFAULT_ORIGIN, delay_hours: float = 0) -> DataFrame:
    """The hourly rollup, with how many of an hour's auctions count with a row that came late.

    A row is late if its hour had ended by the watermark of its delivery.
    Watermarks follow from the times of all deliveries seen so far, kept in a
    table, not from the order in which rows arrive; late rows count like any
    other.  They are listed in a new folder ``late-...`` under ``sink_root``.
    """
    delivered = VersionedTable(spark, f"{sink_root}/delivered")

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag not in delivered.applied():
            rows = batch.select("auction_id", "extract_file", "extracted_at", "auction_end_time").distinct()
            rows.write.mode("overwrite").parquet(f"{sink_root}/rows/batch={batch_id}")
            times = rows.groupBy("extracted_at").agg(F.max("auction_end_time").alias("auction_end_time"))
            delivered.commit({"data": delivered.change(times, ["extracted_at"], "auction_end_time")}, tag)

    _run(extract_streams(spark, folder, layouts), apply, f"{checkpoint}/delivered")
    hours = _hours(spark, rollup_changes(spark, folder, layouts, f"{sink_root}/rollup", f"{checkpoint}/rollup", origin))
    times = delivered.latest(["extracted_at"], "auction_end_time")
    if times is None:
        return _by_hour(hours, F.lit(0).cast("long").alias("late_auctions"))
    marks = stored(delivery_watermarks(times, delay_hours), "watermarks")
    start = F.lit(str(origin)).cast("timestamp_ntz")
    late = F.timestamp_add("HOUR", F.col("hours_since_start") + 1, start) <= F.col("watermark")
    rows = spark.read.option("basePath", f"{sink_root}/rows").parquet(f"{sink_root}/rows").drop("batch").distinct()
    (rows.withColumn("hours_since_start", floor_units_between(start, F.col("auction_end_time"), 3600))
     .join(marks, "extracted_at").where(late).write.parquet(f"{sink_root}/late-{uuid.uuid4().hex[:12]}"))
    return _by_hour(hours.join(marks, "extracted_at", "left"),
                    F.coalesce(F.sum(F.when(late, F.col("auction_id"))), F.lit(0)).alias("late_auctions"))
