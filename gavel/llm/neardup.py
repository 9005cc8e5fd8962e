"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's sketch keeps the smallest hashes of its shingles.  Inverted lists
of the smallest kept values bring similar documents together; the overlap of
two sketches estimates their similarity and joins likely relatives into
families; inside each family the links are confirmed on the full shingle sets.
Documents that share little but a frequent passage meet in the lists of their
rarer values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.components import connected_components
from gavel.llm.shingles import shingle_set
from gavel.llm.tables import whole_groups, written

SKETCH = 48          # kept hashes per document
LISTED = 8           # of these, as many have inverted lists
LIST_ROWS = 1024     # of a block; a longer list is compared block by block
FAMILY_SHINGLES = 1_000_000  # so is a family with more shingles
SLOTS = 512          # columns of the matrix that counts shared hashes


def _digest(hashes: np.ndarray) -> bytes:
    return blake2b(hashes.tobytes(), digest_size=16).digest()


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, kept = [], [], []
            for text in batch.column("text").to_pylist():
                hashes = shingle_set(text, words)
                sizes.append(len(hashes))
                digests.append(_digest(hashes) if len(hashes) else None)
                kept.append(hashes[:SKETCH].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(kept, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "sketch"])
    return run


def _cells(rows: DataFrame, key: str) -> DataFrame:
    """Deal the rows of each ``key`` into cells that hold every pair of blocks with one of the first ``apart``.

    Rows carry the number of their block as ``own`` and the number of blocks as
    ``blocks``.  No cell gets more than two blocks of a group.
    """
    others = F.expr("filter(sequence(0L, if(own < apart, blocks, apart) - 1), x -> x != own or blocks = 1)")
    return (rows.withColumn("other", F.explode(others))
            .withColumn("cell", F.xxhash64(F.col(key), F.least("own", "other"), F.greatest("own", "other")))
            .drop("own", "other", "apart", "blocks"))


def _linked(rows: DataFrame, key: str, compare: Callable[[DataFrame], DataFrame],
            regroup: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Links (a, b) that ``compare`` finds within the groups of ``rows`` (key, node, weight), enough for their components.

    A group that weighs more than 1 is cut into blocks, all of which are first
    compared with one of them.  Members that are in one component by then need
    no further comparison with each other; only those still apart from the
    group's largest component meet all the others.  So a large group of copies
    costs as much as its rows, and no link between components is lost.

    With ``regroup``, which deals nodes into other groups that bring all similar
    ones together, the members of groups with some still apart meet in those instead,
    but for groups that are in one component already.
    """
    groups = written(rows.groupBy(key).agg(F.ceil(F.sum("weight")).alias("blocks"), F.count("*").alias("members"))
                     .where("members > 1").drop("members"), "groups")
    dealt = rows.join(groups, key).withColumn("own", F.expr("pmod(xxhash64(node), blocks)")).withColumn("apart", F.lit(1).cast("long"))
    links = written(compare(_cells(dealt, key)), "compared")
    cut = groups.where("blocks > 1").select(key)
    if cut.isEmpty():
        return links
    inside = written(rows.join(cut, key).join(connected_components(links), "node", "left")
                     .withColumn("component", F.coalesce("component", "node")), "inside")
    largest = (inside.groupBy(key, "component").count().groupBy(key)
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    inside = inside.join(largest, key).withColumn("joined", F.col("component") == F.col("largest")).drop("largest")
    counts = inside.groupBy(key).agg(F.ceil(F.sum(F.when(~F.col("joined"), F.col("weight")))).alias("apart"),
                                     F.ceil(F.sum(F.when(F.col("joined"), F.col("weight")))).alias("rest")).where("apart > 0")
    if regroup:
        rows = written(regroup(inside.join(counts, key, "left_semi").select("node", "component").distinct()), "regrouped")
        several = rows.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        return links.union(_linked(rows.join(several, key, "left_semi").drop("component"), key, compare))
    own = F.when(F.col("joined"), F.expr("apart + pmod(xxhash64(node), rest)")).otherwise(F.expr("pmod(xxhash64(node), apart)"))
    left = inside.join(counts, key).withColumn("own", own).withColumn("blocks", F.col("apart") + F.col("rest")).drop("joined", "rest", "component")
    return links.union(compare(_cells(left, key)))


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        low = np.where(linked, label, len(label)).min(axis=1)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _least_shared(n: int, percent: int) -> int:
    """How many values the sketch of a set of size ``n`` shares at least with that of a similar one."""
    if 100 * n <= percent * SKETCH:  # both sketches are the whole sets
        return -(-percent * n // 100)
    share, union = percent / 100, min(SKETCH, n)
    return max(1, int(np.ceil(share * union - 4.5 * np.sqrt(share * (1 - share) * union))))


def _rarest(frequent: np.ndarray, percent: int):
    """The values of a sketch in whose lists it meets all similar ones, ``frequent`` ones only if it has too few others.

    In any common order of all values, the first that two sketches share has all
    others they share behind it.  So it is among the first of either sketch.
    """
    @F.pandas_udf("array<long>")
    def chosen(sketches: pd.Series, sizes: pd.Series) -> pd.Series:
        found = []
        for sketch, n in zip(sketches, sizes, strict=True):
            last = np.isin(sketch, frequent)
            found.append(np.concatenate([sketch[~last], sketch[last]])[:len(sketch) - _least_shared(n, percent) + 1])
        return pd.Series(found)

    return chosen("sketch", "n_shingles")


def _as_links(nodes: list[bytes], roots: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(roots, pa.binary())], ["a", "b"])


def _related(percent: int):
    """Links of rows in one inverted list whose sketches overlap enough for the similarity."""
    share = percent / 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, "cell"):
            sizes = table.column("n_shingles").to_numpy()
            lists = table.column("slots").combine_chunks()
            if isinstance(lists, pa.ChunkedArray):
                lists = pa.concat_arrays(lists.chunks)
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
            slots = lists.flatten().to_numpy()
            nodes = table.column("node").to_pylist()
            a, b = [], []
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                if end - start < 2:
                    continue
                n = sizes[start:end]
                shared = np.zeros((end - start, SLOTS), dtype=np.float32)
                np.add.at(shared, (np.repeat(np.arange(end - start), np.diff(ends[start:end + 1])),
                                   slots[ends[start]:ends[end]]), 1)
                shared = shared @ shared.T
                large = np.maximum.outer(n, n)
                union = np.minimum(SKETCH, large)
                least = share * union - 4.5 * np.sqrt(share * (1 - share) * union)
                alike = (shared >= least) & (np.minimum.outer(n, n) * 100 >= percent * large)
                for i, root in enumerate(_forest(alike)):
                    if i != root:
                        a.append(nodes[start + i])
                        b.append(nodes[start + root])
            yield _as_links(a, b)
    return run


def _confirmed(words: int, percent: int):
    """Links of rows in one family whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, "cell", 2_000):
            nodes, texts = table.column("node").to_pylist(), table.column("text")
            a, b = [], []
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                if end - start < 2:
                    continue
                sets = [shingle_set(t, words) for t in texts[start:end].to_pylist()]
                # Rows that repeat a doc_id with another text came along with the join.
                sets = [s if _digest(s) == node else s[:0]
                        for s, node in zip(sets, nodes[start:end], strict=True)]
                n = np.array([len(s) for s in sets])
                _, place, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
                column = np.cumsum(found > 1) - 1  # a hash of one document is in no intersection
                row = np.repeat(np.arange(len(sets)), n)
                shared = (found > 1)[place]
                row, column = row[shared], column[place[shared]]
                common = np.zeros((len(sets), len(sets)))
                step = max(256, 8_000_000 // len(sets))
                for low in range(0, int(column.max(initial=-1)) + 1, step):
                    part = (column >= low) & (column < low + step)
                    has = np.zeros((len(sets), min(step, int(column.max()) + 1 - low)), dtype=np.float32)
                    has[row[part], column[part] - low] = 1
                    common += has @ has.T
                alike = 100 * common >= percent * (np.add.outer(n, n) - common)
                alike &= common > 0
                for i, root in enumerate(_forest(alike)):
                    if i != root:
                        a.append(nodes[start + i])
                        b.append(nodes[start + root])
            yield _as_links(a, b)
    return run


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of near-duplicates of every row of ``documents`` (doc_id, text).

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more.  Returns one row per input
    row: doc_id, n_shingles, component_id (smallest doc_id of the component)
    and kept (doc_id = component_id).  Texts that are null or have no words are
    linked with nothing.  Rows that repeat a doc_id with the same text are in
    one component and are all marked kept or not alike; a null doc_id is never
    kept while its component has another id.  Documents without an id are
    linked only with equal shingle sets.  Other columns are ignored.  Texts of
    any length are compared whole.

    Two linked documents share none of their smallest LISTED union hashes with
    probability (1 - percent / 100) ** LISTED or less.  Sketches that overlap
    4.5 standard deviations less than expected are not compared: about 3 in
    100,000 pairs right at the limit, hardly any above it.
    """
    documents = documents.select("doc_id", "text")
    sketches = written(documents.mapInArrow(
        _sketches(words), "doc_id long, n_shingles long, node binary, sketch array<long>"), "sketches")
    sets = written(sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")), "sets")

    def related(cells: DataFrame) -> DataFrame:
        # Two bytes a hash are enough to count what two sketches share.
        slots = F.transform("sketch", lambda x: F.pmod(x, F.lit(SLOTS)).cast("short")).alias("slots")
        return (cells.select("node", "cell").join(sets.select("node", "n_shingles", slots), "node")
                .repartition("cell").sortWithinPartitions("cell").mapInArrow(_related(percent), "a binary, b binary"))

    def confirmed(cells: DataFrame) -> DataFrame:
        return (documents.join(cells.select("doc_id", "node", "cell"), "doc_id").repartition("cell").sortWithinPartitions("cell")
                .select("cell", "node", "text").mapInArrow(_confirmed(words, percent), "a binary, b binary"))

    row = F.lit(1 / LIST_ROWS)

    def by_rarer_values(nodes: DataFrame) -> DataFrame:
        members = written(sets.join(nodes, "node").select("node", "component", "n_shingles", "sketch"), "relisted")
        # Some of the sketches show which values are frequent; that decides on the order of values only.
        every = max(1, LIST_ROWS // 64)
        counts = members.where(F.pmod(F.xxhash64("node"), F.lit(every)) == 0).select(F.explode("sketch").alias("value")).groupBy("value").count()
        frequent = np.array([r.value for r in counts.where(F.col("count") * every > LIST_ROWS).collect()], dtype=np.int64)
        return members.select("node", "component", F.explode(_rarest(frequent, percent)).alias("value"), row.alias("weight"))

    listed = sets.select("node", F.explode(F.slice("sketch", 1, LISTED)).alias("value"), row.alias("weight"))
    families = connected_components(_linked(listed, "value", related, by_rarer_values))
    members = written(families.join(sets.select("node", "doc_id", "n_shingles"), "node")
                      .withColumn("weight", F.greatest(F.col("n_shingles") / FAMILY_SHINGLES, row)).drop("n_shingles"), "members")
    components = connected_components(_linked(members.withColumnRenamed("component", "family"), "family", confirmed))

    first = written(components.join(sets.select("node", "doc_id"), "node")
                    .groupBy("component").agg(F.min("doc_id").alias("linked_id")), "first")
    linked = components.join(first, "component").select("node", "linked_id")
    found = written(sets.select("node", F.col("doc_id").alias("own_id")).join(linked, "node", "left")
                    .select("node", F.coalesce("linked_id", "own_id").alias("component_id")), "found")
    return (sketches.select("doc_id", "n_shingles", "node").join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
