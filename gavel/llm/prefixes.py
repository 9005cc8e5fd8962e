"""Trie of the turns that conversations have in common, by vertical bitmaps.

Conversations are dealt into shards of consecutive ids.  A shard's index maps
(position, turn) to the bitset of its conversations with that turn there; going
down from the root, a parent's bitset and the postings of the next position give
its children.  Nodes carry a digest of their turns, by which Spark joins those
that several shards hold: a prefix shared by any number of conversations is one
row per shard, never one group.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gavel.llm.tables import written

SHARD_TURNS = 20_000  # a shard ends with the conversation that reaches this many turns
NODES = pa.schema([("shard", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()),
                   *((c, pa.int64()) for c in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                               "code_points", "member_points", "node_points")),
                   ("ends", pa.list_(pa.int64()))])
TOPS = ("shard long, node binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, member_points long, node_points long")


def _turns(conversations: DataFrame, members: DataFrame | None) -> DataFrame:
    """(conv_id, turn, digest, code_points): turns without their texts; a null digest only names a conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", digest.alias("digest"), F.length(text).cast("long").alias("code_points"))
    if members is None:
        return turns
    return turns.unionByName(members.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct(),
                             allowMissingColumns=True)


def _shard_nodes(ids: list[int], paths: list[list[bytes]], sizes: list[list[int]]) -> pa.RecordBatch:
    """All nodes of one shard; bit i stands for its i-th conversation, in ascending order of ids."""
    postings: list[dict[bytes, int]] = [defaultdict(int) for _ in range(max(map(len, paths)))]
    ended = defaultdict(int)
    for i, path in enumerate(paths):
        ended[len(path)] |= 1 << i
        for position, turn in enumerate(path):
            postings[position][turn] |= 1 << i
    # Parents come before their children, so that sums over subtrees go backwards.
    nodes, open_nodes = [], [((1 << len(ids)) - 1, 0, -1, b"", b"", 0)]
    while open_nodes:
        bits, depth, parent, above, node, points = open_nodes.pop()
        first = ids[(bits & -bits).bit_length() - 1]
        rest, ends = bits & ~ended[depth], bits & ended[depth]
        here = []
        while ends:
            here.append(ids[(ends & -ends).bit_length() - 1])
            ends &= ends - 1
        at, count = len(nodes), bits.bit_count()
        nodes.append([ids[0], node, above, depth, first, nodes[parent][4] if depth else None, count, 0, int(not rest),
                      points, count * points, points, here, parent])
        while rest:
            i = (rest & -rest).bit_length() - 1
            turn = paths[i][depth]
            child = rest & postings[depth][turn]
            rest ^= child
            open_nodes.append((child, depth + 1, at, node, hashlib.blake2b(node + turn, digest_size=16).digest(), sizes[i][depth]))
    for row in reversed(nodes[1:]):
        parent = nodes[row.pop()]
        parent[7] += 1
        for summed in (8, 10, 11):
            parent[summed] += row[summed]
    nodes[0].pop()
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*nodes), NODES)], schema=NODES)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of shard after shard, from turns sorted by conversation."""
    ids, paths, sizes, held = [], [], [], 0
    for batch in batches:
        for conversation, digest, points in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "code_points"))):
            if not ids or ids[-1] != conversation:
                if held >= SHARD_TURNS:
                    yield _shard_nodes(ids, paths, sizes)
                    ids, paths, sizes, held = [], [], [], 0
                ids.append(conversation)
                paths.append([])
                sizes.append([])
                held += 1
            if digest is not None:
                paths[-1].append(digest)
                sizes[-1].append(points)
                held += 1
    if ids:
        yield _shard_nodes(ids, paths, sizes)


def _counted_once(rows: pd.DataFrame) -> pd.DataFrame:
    """What a shard adds to the nodes that it shares with others.

    Only the first shard that holds a node counts it in the sums of the nodes
    above; a node is a leaf if no shard has children of it.  The nodes above a
    shared node are shared too, so the rows of a shard are the top of its trie.
    """
    rows = rows.sort_values("depth", ascending=False, kind="stable")
    place = {node: i for i, node in enumerate(rows["node"])}
    repeated = (rows["shard"] != rows["first_shard"]).astype("int64").tolist()
    children = [0] * len(rows)
    leaves = ((rows["n_children"] == 0) & ((rows["shard"] != rows["first_shard"]) | ~rows["is_leaf"])).astype("int64").tolist()
    points = [again * size for again, size in zip(repeated, rows["code_points"].tolist())]
    above = [place[parent] if depth else None for parent, depth in zip(rows["parent"], rows["depth"])]
    for i, parent in enumerate(above):  # the deepest come first
        if parent is not None:
            children[parent] += repeated[i]
            leaves[parent] += leaves[i]
            points[parent] += points[i]
    first = rows["first_conv"].tolist()
    return rows.assign(conv_id=first, parent_conv_id=pd.array([None if p is None else first[p] for p in above], "Int64"),
                       n_children=rows["n_children"] - children, n_leaves=rows["n_leaves"] - leaves,
                       node_points=rows["node_points"] - points)[[c.split()[0] for c in TOPS.split(", ")]]


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of the conversations, and which conversations end there.

    ``conversations`` has conv_id, turn, role and text, a row per turn, ordered
    by turn (null first; equal turns by their content); ``members`` may name
    further conversations (conv_id), which have no turns.  Returns

    - nodes: node (digest of the turns), depth (0 for the root, which all
      share), conv_id (smallest member), parent_conv_id (that of the parent),
      n_convs (members), n_children, n_leaves (in the subtree) and saved_tokens
      (code points that the subtree's nodes spare by holding each turn once),
    - ends: node, part, conv_ids: the members that have no further turn, in
      ascending order by part and within it.  A part is what one shard holds.

    A null role or text counts as empty; repeated rows are repeated turns; rows
    without conv_id take no part; other columns are ignored; no conversations,
    no nodes.  Texts of any length are read once, for a digest; one task holds
    the digests of one shard, or of one conversation if that is longer.
    """
    turns = written(_turns(conversations, members), "turns")
    nodes = written(turns.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
                    .mapInArrow(_shards, from_arrow_schema(NODES)), "nodes")
    shared = written(nodes.groupBy("node").agg(
        F.count("*").alias("shards"), F.min("shard").alias("first_shard"), F.min("conv_id").alias("first_conv"),
        (F.max("n_children") == 0).alias("is_leaf")).where("shards > 1").drop("shards"), "shared")
    tops = written(nodes.drop("ends", "conv_id", "parent_conv_id").join(shared, "node").groupBy("shard").applyInPandas(
        _counted_once, TOPS), "tops")
    sums = ("n_convs", "n_children", "n_leaves", "member_points", "node_points")
    several = tops.groupBy("node").agg(*(F.first(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id")),
                                       *(F.sum(c).alias(c) for c in sums))
    # A shard has few children of a shared parent, however many there are in all.
    parents = tops.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    alone = (nodes.join(shared, "node", "left_anti").join(parents, ["shard", "parent"], "left")
             .withColumn("parent_conv_id", F.coalesce("shared_parent", "parent_conv_id")))
    found = alone.select(several.columns).unionByName(several).select(
        "node", "depth", "conv_id", "parent_conv_id", *sums[:3], (F.col("member_points") - F.col("node_points")).alias("saved_tokens"))
    return found, nodes.where(F.size("ends") > 0).select("node", F.col("shard").alias("part"), F.col("ends").alias("conv_ids"))


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, digest): SHA-256 of each node's conversation ids in decimal, joined by commas.

    A digest has to be taken in order, so one task reads all parts of a node,
    but one at a time and already in order.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if now != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = now, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                             ["node", "digest"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "digest"])

    return (ends.select("node", "part", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "part").mapInArrow(digests, "node binary, digest string"))
