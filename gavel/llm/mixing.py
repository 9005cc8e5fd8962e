"""Mixing of sources to target weights by a low-discrepancy schedule.

Multiples of the golden ratio, mapped through the cumulative shares of the
sources, name the source of each slot, so that every stretch of the mixture has
nearly the right shares.  A source's slots take its blocks in turn: runs of
equally many words of its shuffled documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.tables import written

BLOCK_WORDS = 4096     # most words of a block
LEAST_BLOCKS = 256     # of a source that has as many words
RANGE_ROWS = 5_000    # documents, or slots, that one running sum goes through
GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"


def document_sizes(documents: DataFrame) -> DataFrame:
    """(key, doc_id, source, size): words of every document, null texts having none; keys tell equal rows apart."""
    sizes = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return written(sizes.withColumn("key", F.monotonically_increasing_id()), "sizes")


def source_targets(sizes: DataFrame, weights: DataFrame, most: int = 3) -> DataFrame:
    """(source, docs, source_size, target): words that the mixture takes of each source.

    The targets add up to the size of all sources.  They are in proportion to
    the weights, except that none is above ``most`` times its source: what is
    too much goes to the others, again by weight.  A source without a positive
    weight gets 0.
    """
    sources = (sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size")).alias("s")
               .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
               .select("s.*", F.greatest(F.coalesce("w.weight", F.lit(0)), F.lit(0)).cast("double").alias("weight"))
               .withColumn("limit", F.when(F.col("weight") > 0, most * F.col("source_size")).otherwise(0)))
    # Sources reach their limits in the order of limit by weight.  One row per source goes through this window.
    order = Window.orderBy(F.try_divide("limit", "weight").asc_nulls_first(), "weight", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.try_divide(F.sum("source_size").over(Window.partitionBy()) - before, left)
    stays = level * F.col("weight") <= F.col("limit")
    return (sources.withColumn("level", F.when(stays & (F.col("weight") > 0), level))
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .withColumn("target", F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .select("source", "docs", "source_size", "target"))


def _in_order(rows: DataFrame, part: str, order: list[str], amount: Column) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over earlier rows of the same source_no.

    ``part`` cuts the order into ranges, so that no task goes through a whole source.
    """
    parts = rows.groupBy("source_no", part).agg(F.sum(amount).alias("amount"))
    earlier = Window.partitionBy("source_no").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", part, F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("before_part"))
    within = Window.partitionBy("source_no", part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(parts, ["source_no", part]).withColumn("before", F.col("before_part") + F.coalesce(F.sum(amount).over(within), F.lit(0)))


def _slots(sources: DataFrame) -> DataFrame:
    """(place, source_no, rank): which source comes when; ranks count the slots of a source from 0."""
    spark = sources.sparkSession
    ends = sources.withColumn("end", F.sum("slots").over(Window.orderBy("source_no"))).withColumn("low", F.col("end") - F.col("slots"))
    slots, count = sources.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    # A point looks for its source among the few whose shares touch the same cell.
    cell = max(1, slots // (4 * max(1, count)))
    cells = ends.where("slots > 0").withColumn("cell", F.explode(F.expr(f"sequence(low div {cell}, (end - 1) div {cell})")))
    # Split, so that the product keeps its fraction however many slots there are.
    part = 2 ** 20
    point = F.pmod((F.col("id") % part) * GOLDEN + F.floor(F.col("id") / part) * (part * GOLDEN % 1), F.lit(1.0))
    drawn = (spark.range(slots).withColumn("point", F.least(F.floor(point * slots), F.lit(slots - 1)))
             .withColumn("cell", F.expr(f"point div {cell}")).join(cells, "cell").where("point >= low and point < end")
             .select("id", "source_no", F.expr(f"id div {RANGE_ROWS}").alias("part")))
    drawn = written(_in_order(drawn, "part", ["id"], F.lit(1)).select("id", "source_no", F.col("before").alias("rank")), "slots")
    # The sequence is a few slots off for each source: it leaves out what is too much, and adds what is missing where it is due.
    missing = (sources.join(drawn.groupBy("source_no").agg(F.count("*").alias("found")), "source_no", "left")
               .withColumn("found", F.coalesce("found", F.lit(0))).where("found < slots")
               .withColumn("rank", F.explode(F.expr("sequence(found, slots - 1)"))))
    return (drawn.join(sources.select("source_no", "slots"), "source_no").where("rank < slots")
            .select(F.col("id").cast("double").alias("place"), "source_no", "rank")
            .unionByName(missing.select(((F.col("rank") + 0.5) / F.col("slots") * slots).alias("place"), "source_no", "rank")))


def _pieces(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """(source_no, block, key, doc_id, start, length): what each block holds of each document."""
    shuffled = F.xxhash64("doc_id", "size")
    rows = (sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).where("size > 0 and slots > 0")
            .select("key", "doc_id", "size", "source_no", "blocks", "source_size", shuffled.alias("shuffled"),
                    F.floor((shuffled / 2.0 ** 64 + 0.5) * F.ceil(F.col("docs") / RANGE_ROWS)).alias("part")))
    rows = _in_order(rows, "part", ["shuffled", "doc_id", "size", "key"], F.col("size"))
    # Block b begins after b / blocks of the source's words; the neighbours of the estimated blocks make up for rounding.
    share = [f"cast(floor(({word}) / cast(source_size as double) * blocks) as long)" for word in ("before", "before + size - 1")]
    begins = "({0} * (source_size div blocks) + ({0} * (source_size % blocks)) div blocks)"
    start = F.expr(f"greatest(before, {begins.format('block')})")
    end = F.expr(f"least(before + size, {begins.format('(block + 1)')})")
    return (rows.withColumn("block", F.explode(F.expr(f"sequence(greatest(0L, {share[0]} - 1), least(blocks - 1, {share[1]} + 1))")))
            .select("source_no", "block", "key", "doc_id", (start - F.col("before")).alias("start"), (end - start).alias("length"))
            .where("length > 0"))


def mix(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The mixture: (place, source, epoch, key, doc_id, start, length), to be read in the order of place, then source.

    ``sizes`` comes from :func:`document_sizes`, ``targets`` from
    :func:`source_targets`.  Each row takes ``length`` words of a document from
    its word ``start`` on; epoch counts how often its source was used up
    before.  A source yields its target to within half a block.  Blocks have
    up to BLOCK_WORDS words, fewer in sources of less than LEAST_BLOCKS such
    blocks, and no word is taken more often than the target asks for, rounded
    up.

    Null sources are a source; documents without words are in no row; rows that
    repeat a document are documents; very long documents span many blocks; no
    words, no rows.  The order depends on ids and sizes only.
    """
    sources = written(targets.select(
        "source", "docs", "source_size", "target", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no"),
        F.least("source_size", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS))).alias("blocks"))
        .withColumn("slots", F.coalesce(F.round(F.try_divide("target", "source_size") * F.col("blocks")), F.lit(0)).cast("long")), "sources")
    slots = (_slots(sources).join(sources.select("source_no", "source", "blocks"), "source_no")
             .select("place", "source", "source_no", F.expr("rank div blocks").alias("epoch"), F.expr("rank % blocks").alias("block")))
    return slots.join(_pieces(sizes, sources), ["source_no", "block"]).drop("source_no", "block")
