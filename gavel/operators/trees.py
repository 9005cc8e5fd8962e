"""Regression trees over vectors of indicators and numbers, boosted round by round or grown as a forest.

One-hot vectors have thousands of features, of which a row sets a few.  Here a row
costs what it sets: each level of the trees is one job in which tasks sum up the
targets of each node by indicator and by bin of the numbers, a shuffle adds
the sums, and the best split of each node returns to the driver.  Several fits can
grow side by side.  The finished trees are MLlib models, to be applied, saved and
loaded like any other.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.session import fresh_path

BINS = 32            # of a number
BLOCK_ROWS = 100_000
SUMS_AT_ONCE = 16_000_000  # numbers that a task adds up in one job; many large trees take several jobs a level
REBUILD_EVERY = 20   # rounds after which the state of the rows is made anew from all trees, to keep lineages short


class Layout(NamedTuple):
    """Where the features stand in the sums: indicators at their own place, then bins of numbers."""

    size: int
    numbers: np.ndarray     # features that are no indicators
    cuts: list[np.ndarray]  # upper ends of their bins but the last
    starts: np.ndarray      # first place of each number, and the end of the last

    @property
    def total(self) -> int:
        return int(self.starts[-1])


class Block(NamedTuple):
    """Some rows; ``state`` is what a fit knows of each of them."""

    number: int
    ones: np.ndarray     # slots x rows: the indicators that a row sets; ``size`` fills up
    bins: np.ndarray     # numbers x rows
    targets: np.ndarray  # targets x rows, NaN where a row has none
    state: np.ndarray    # fits x rows


class Tree(NamedTuple):
    """Nodes in order of levels, two below each; a node without split passes all rows to its first."""

    feature: np.ndarray  # -1: no split
    bin: np.ndarray      # of a number: the last one that goes to the first node
    gain: np.ndarray
    weight: np.ndarray   # these two have an entry for the last level, too
    value: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.weight).bit_length() - 1


def _element(i: int) -> Column:
    x = F.unwrap_udt("features")
    return F.when(x["type"] == 1, F.get(x["values"], F.lit(i))).otherwise(
        F.coalesce(F.get(x["values"], F.array_position(x["indices"], F.lit(i)).cast("int") - 1), F.lit(0.0)))


def layout_of(data: DataFrame) -> Layout:
    """The layout of the column ``features``: what its metadata call binary are indicators."""
    attributes = data.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    size = len(data.select("features").first()[0])
    binary = {a["idx"] for a in attributes.get("binary", [])}
    numbers = np.array([i for i in range(size) if i not in binary], dtype=np.int64)
    cuts = []
    if len(numbers):
        ends = data.select(*(_element(int(i)).alias(f"n{i}") for i in numbers))
        shares = list(np.linspace(0, 1, BINS + 1)[:-1])
        cuts = [np.unique(q) for q in ends.approxQuantile(ends.columns, shares, 0.001)]
    return Layout(size, numbers, cuts, size + 1 + np.cumsum([0, *(len(c) + 1 for c in cuts)]))


def entries(features: pa.StructArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) of all non-zero values, by row."""
    kind, values, indices = (features.field(name) for name in ("type", "values", "indices"))
    dense = kind.to_numpy(zero_copy_only=False) == 1
    count = values.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row, value = np.repeat(np.arange(len(count)), count), values.flatten().to_numpy(zero_copy_only=False)
    feature = np.empty(len(row), dtype=np.int64)
    feature[~dense[row]] = indices.flatten().to_numpy(zero_copy_only=False)
    feature[dense[row]] = np.tile(np.arange(size), int(dense.sum()))
    set_ = value != 0
    return row[set_], feature[set_], value[set_]


def _block(number: int, batch: pa.Table, layout: Layout, fits: int) -> Block:
    parts, low = [], 0
    for chunk in batch.column("features").chunks:
        row, feature, value = entries(chunk, layout.size)
        parts.append((row + low, feature, value))
        low += len(chunk)
    row, feature, value = (np.concatenate(x) for x in zip(*parts))
    column = np.full(layout.size, -1)
    column[layout.numbers] = np.arange(len(layout.numbers))
    found = np.zeros((len(layout.numbers), low))
    number_of = column[feature]
    found[number_of[number_of >= 0], row[number_of >= 0]] = value[number_of >= 0]
    row, feature = row[number_of < 0], feature[number_of < 0]
    slot = np.arange(len(row)) - np.searchsorted(row, row)
    ones = np.full((int(slot.max(initial=-1)) + 1, low), layout.size, dtype=np.int32)
    ones[slot, row] = feature
    bins = np.array([np.searchsorted(c, x) for c, x in zip(layout.cuts, found)], dtype=np.uint8).reshape(len(found), low)
    targets = np.array([batch.column(c).to_numpy() for c in batch.column_names[1:]], dtype=float)
    return Block(number, ones, bins, targets, np.zeros((fits, low)))


def blocks_of(data: DataFrame, targets: list[str], layout: Layout, fits: int) -> RDD:
    """The rows of ``data`` (features and targets) as blocks, kept for all rounds."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 20, []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": [pickle.dumps(_block(number, pa.Table.from_batches(waiting), layout, fits), 5)]})

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                yield block()
                number, waiting = number + 1, []
        if sum(map(len, waiting)):
            yield block()

    columns = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"target{i}") for i, c in enumerate(targets)]
    # One task per core: a round has many short jobs.
    rows = data.select("features", *columns).coalesce(data.sparkSession.sparkContext.defaultParallelism).mapInArrow(packed, "block binary").rdd
    return rows.map(lambda r: pickle.loads(r[0])).persist(StorageLevel.MEMORY_AND_DISK)


def places(tree: Tree, block: Block, layout: Layout) -> np.ndarray:
    """The node of the last level that each row comes to."""
    place, first = np.zeros(block.targets.shape[1], dtype=np.int64), 0
    for level in range(tree.depth):
        nodes = slice(first, first + 2 ** level)
        feature, last = tree.feature[nodes][place].astype(np.int32), tree.bin[nodes]
        second = np.zeros(len(place), dtype=bool)
        for ones in block.ones:
            second |= ones == feature
        for number in np.intersect1d(tree.feature[nodes], layout.numbers):
            second |= (feature == number) & (block.bins[np.searchsorted(layout.numbers, number)] > last[place])
        place = 2 * place + second
        first += 2 ** level
    return place


def _sums(block: Block, place: np.ndarray, nodes: int, value: np.ndarray, weight: np.ndarray, layout: Layout) -> np.ndarray:
    """2 x nodes x places: the weights and weighted values of rows by node, indicator and bin; all rows stand at ``size``."""
    found = np.zeros((2, nodes, layout.total))
    rows = np.flatnonzero(weight)
    if len(rows) < len(weight):
        place, value, weight = place[rows], value[rows], weight[rows]
    else:
        rows = slice(None)
    value = value * weight
    weights = None if (weight == 1).all() else weight

    def add(at: np.ndarray, low: int, width: int) -> None:
        at = place * width + at
        for i, x in enumerate((weights, value)):
            found[i, :, low:low + width] += np.bincount(at, x, nodes * width).reshape(nodes, width)

    for ones in block.ones:
        ones = ones[rows]
        if len(ones):
            add(ones - ones.min(), int(ones.min()), int(ones.max() - ones.min()) + 1)
    for bins, low, high in zip(block.bins, layout.starts, layout.starts[1:]):
        add(bins[rows], int(low), int(high - low))
    for i, x in enumerate((weights, value)):
        found[i, :, layout.size] = np.bincount(place, x, nodes)
    return found


def _best_splits(sums: np.ndarray, layout: Layout) -> tuple[np.ndarray, ...]:
    """Per node: feature, bin and gain of its best split, then weights and means of the nodes below."""
    weight, amount = sums[0].copy(), sums[1].copy()  # of the second node, for indicators; of the first, for bins
    whole = weight[:, layout.size].copy(), amount[:, layout.size].copy()
    for low, high in zip(layout.starts, layout.starts[1:]):
        for x in (weight, amount):
            x[:, low:high] = x[:, low:high].cumsum(1)
    rest, other = whole[0][:, None] - weight, whole[1][:, None] - amount
    least = 1e-12 * whole[0][:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = amount ** 2 / weight + other ** 2 / rest - (whole[1] ** 2 / whole[0])[:, None]
        gain[~((weight > least) & (rest > least))] = -np.inf
        gain[:, layout.size] = -np.inf
        best, node = gain.argmax(1), np.arange(len(gain))
        gain = gain[node, best]
        split = gain > 1e-12 * np.maximum(whole[1] ** 2 / whole[0], 1e-300)
        mean = np.where(whole[0] > 0, whole[1] / whole[0], 0.0)
        found = np.array([[weight[node, best], rest[node, best]], [amount[node, best], other[node, best]]])
        is_number = best > layout.size
        found = np.where(is_number, found, found[:, ::-1])  # rows with the indicator go to the second node
        below = np.where(split, found[0], [whole[0], 0 * whole[0]]), np.where(split, found[1] / found[0], mean)
        gain = np.where(split, gain / whole[0], 0.0)
    column = np.searchsorted(layout.starts, best, side="right") - 1
    feature = np.where(is_number, layout.numbers[column] if len(layout.numbers) else -1, best)
    return (np.where(split, feature, -1), np.where(is_number, best - layout.starts[column], 0), gain,
            below[0].T.ravel(), below[1].T.ravel())


def grow(blocks: RDD, depths: dict[int, int], layout: Layout,
         aim: Callable[[Block, int], tuple[np.ndarray, np.ndarray]]) -> dict[int, Tree]:
    """A tree for each fit in ``depths``; ``aim`` gives the values and weights of a block's rows for a fit."""
    none = np.zeros(0, dtype=np.int64)
    trees = {fit: Tree(none, none, np.zeros(0), np.zeros(1), np.zeros(1)) for fit in depths}
    for level in range(max(depths.values(), default=0)):
        growing, best = {fit: trees[fit] for fit, depth in depths.items() if level < depth}, {}
        for some in batched(growing.items(), max(1, SUMS_AT_ONCE // (2 ** (level + 1) * layout.total))):
            def sums(part: Iterator[Block], some=some, nodes=2 ** level) -> Iterator[tuple[int, np.ndarray]]:
                found: dict[int, np.ndarray] = {}
                for block in part:
                    for fit, tree in some:
                        new = _sums(block, places(tree, block, layout), nodes, *aim(block, fit), layout)
                        found[fit] = found[fit] + new if fit in found else new
                return iter(found.items())

            best |= blocks.mapPartitions(sums).reduceByKey(np.add, min(len(some), blocks.getNumPartitions())) \
                .mapValues(lambda x: _best_splits(x, layout)).collectAsMap()
        for fit, tree in growing.items():
            feature, last, gain, weight, value = best[fit]
            if level == 0:
                tree = tree._replace(weight=np.array([weight.sum()]), value=np.array([weight @ value / weight.sum()]))
            trees[fit] = Tree(*(np.concatenate(x) for x in zip(tree, (feature, last, gain, weight, value))))
    return trees


def fitted_values(tree: Tree, block: Block, layout: Layout) -> np.ndarray:
    """The tree's prediction for each row."""
    return tree.value[2 ** tree.depth - 1:][places(tree, block, layout)]


def in_rounds(blocks: RDD, rounds: int, turn: Callable[[RDD, int], object | None],
              moved: Callable[[Block, object], Block]) -> list:
    """What ``turn`` returns in each round, until it returns None; ``moved`` applies it to the state of the rows."""
    steps, now, before = [], blocks, None
    for i in range(rounds):
        step = turn(now, i)
        if before is not None and before is not blocks:
            before.unpersist()
        if step is None:
            break
        steps.append(step)
        if i + 1 < rounds:
            start, left = (blocks, list(steps)) if len(steps) % REBUILD_EVERY == 0 else (now, [step])

            def advanced(block: Block, left=left) -> Block:
                for x in left:
                    block = moved(block, x)
                return block

            before, now = now, start.map(advanced).persist(StorageLevel.MEMORY_AND_DISK)
    for x in {id(x): x for x in (before, now, blocks) if x is not None}.values():
        x.unpersist()
    return steps


def tree_model(spark: SparkSession, tree: Tree, layout: Layout) -> DecisionTreeRegressionModel:
    """The tree as MLlib's model; its nodes carry weights and gains but no impurities."""
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    ml = jvm.org.apache.spark.ml
    column = {int(f): i for i, f in enumerate(layout.numbers)}

    def node(i: int):
        stats = gateway.new_array(jvm.double, 3)
        weight, value = float(tree.weight[i]), float(tree.value[i])
        stats[0], stats[1] = weight, weight * value
        found = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(stats, round(weight))
        if i >= len(tree.feature) or tree.feature[i] < 0:
            return ml.tree.LeafNode(value, 0.0, found)
        feature = int(tree.feature[i])
        end = float(layout.cuts[column[feature]][tree.bin[i]]) if feature in column else 0.5
        return ml.tree.InternalNode(value, 0.0, float(tree.gain[i]), node(2 * i + 1), node(2 * i + 2),
                                    ml.tree.ContinuousSplit(feature, end), found)

    return DecisionTreeRegressionModel(ml.regression.DecisionTreeRegressionModel(node(0), layout.size))


class Boosting(NamedTuple):
    """How a target is boosted: ``sample`` is the share of rows that a round looks at."""

    target: str
    classes: bool  # the target is 0 or 1, and its log loss counts
    maxIter: int
    stepSize: float
    maxDepth: int
    seed: int
    subsamplingRate: float = 1.0


def boosted(data: DataFrame, fits: list[Boosting]) -> list[GBTRegressionModel | GBTClassificationModel]:
    """Gradient-boosted trees for each fit over ``features``, all in the same jobs.

    Rows without a value of a fit's target take no part in it.  As in MLlib, the
    first tree fits the target itself (classes count as -1 and 1), the others the
    negative gradients of squared or log loss.
    """
    layout = layout_of(data)
    targets = list(dict.fromkeys(f.target for f in fits))
    at = [targets.index(f.target) for f in fits]

    def turn(blocks: RDD, i: int) -> tuple[int, dict[int, Tree]]:
        def aim(block: Block, fit: int) -> tuple[np.ndarray, np.ndarray]:
            f, y, before = fits[fit], block.targets[at[fit]], block.state[fit]
            used = ~np.isnan(y)
            if f.subsamplingRate < 1:
                used &= np.random.default_rng([f.seed, i, block.number]).random(len(y)) < f.subsamplingRate
            if f.classes:
                y = 2 * y - 1
                y = y if i == 0 else 4 * y / (1 + np.exp(np.minimum(2 * y * before, 700)))
            elif i:
                y = 2 * (y - before)
            return np.where(used, y, 0.0), used.astype(float)

        return i, grow(blocks, {n: f.maxDepth for n, f in enumerate(fits) if i < f.maxIter}, layout, aim)

    def moved(block: Block, step: tuple[int, dict[int, Tree]]) -> Block:
        state = block.state.copy()
        for fit, tree in step[1].items():
            state[fit] += (fits[fit].stepSize if step[0] else 1.0) * fitted_values(tree, block, layout)
        return block._replace(state=state)

    steps = in_rounds(blocks_of(data, targets, layout, len(fits)), max(f.maxIter for f in fits), turn, moved)
    return [_boosted_model(data.sparkSession, [trees[n] for _, trees in steps if n in trees], f, layout) for n, f in enumerate(fits)]


def _boosted_model(spark: SparkSession, trees: list[Tree], fit: Boosting, layout: Layout):
    gateway, ml = spark.sparkContext._gateway, spark._jvm.org.apache.spark.ml
    models = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(spark._jvm.double, len(trees))
    for i, tree in enumerate(trees):
        models[i], weights[i] = tree_model(spark, tree, layout)._java_obj, fit.stepSize if i else 1.0
    if fit.classes:
        return GBTClassificationModel(ml.classification.GBTClassificationModel("boostedTrees", models, weights, layout.size, 2))
    return GBTRegressionModel(ml.regression.GBTRegressionModel("boostedTrees", models, weights, layout.size))


class BoostedTrees(Estimator):
    """:func:`boosted` for one target, the column ``label``."""

    def __init__(self, classes: bool, **preset):
        super().__init__()
        self.fit_of = Boosting("label", classes, **preset)

    def _fit(self, rows: DataFrame) -> GBTRegressionModel | GBTClassificationModel:
        return boosted(rows, [self.fit_of])[0]


def _forest_model(spark: SparkSession, trees: list[Tree], layout: Layout) -> RandomForestRegressionModel:
    """The trees as MLlib's model, by way of a saved one: they have too many nodes to be made one by one."""
    gateway, ml = spark.sparkContext._gateway, spark._jvm.org.apache.spark.ml
    models, nodes = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees)), []
    for i, tree in enumerate(trees):
        only = tree._replace(feature=tree.feature[:0], weight=tree.weight[:1], value=tree.value[:1])
        models[i] = tree_model(spark, only, layout)._java_obj
        feature = np.concatenate([tree.feature, np.full(len(tree.weight) - len(tree.feature), -1)])
        used = np.zeros(len(feature), dtype=bool)
        used[0], first = True, 1
        while first < len(feature):  # a level's nodes are used where the one above splits
            above = slice(first // 2, first)
            used[first:2 * first + 1] = np.repeat(used[above] & (feature[above] >= 0), 2)
            first = 2 * first + 1
        number, at = np.cumsum(used) - 1, np.flatnonzero(used)
        feature, split = feature[at], feature[at] >= 0
        end = np.full(len(at), 0.5)
        for column, cuts in zip(layout.numbers, layout.cuts, strict=True):
            end[feature == column] = cuts[tree.bin[at[feature == column]]]
        below = np.where(split, 2 * at + 1, 0)
        nodes.append(pa.table({
            "treeID": np.full(len(at), i, dtype=np.int32), "id": number[at].astype(np.int32), "value": tree.value[at], "weight": tree.weight[at],
            "gain": np.where(split, np.append(tree.gain, np.zeros(len(used) - len(tree.gain)))[at], -1.0),
            "left": np.where(split, number[below], -1).astype(np.int32), "right": np.where(split, number[below] + 1, -1).astype(np.int32),
            "feature": feature.astype(np.int32), "end": end}))
    path = fresh_path(spark, "forest")
    empty = ml.regression.RandomForestRegressionModel("forest", models, layout.size)
    empty.set("numTrees", len(trees))
    RandomForestRegressionModel(empty).save(path)
    weight, none = F.col("weight"), F.array().cast("array<double>")
    split = F.struct(F.col("feature").alias("featureIndex"), F.when(F.col("feature") >= 0, F.array("end")).otherwise(none)
                     .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    node = F.struct("id", F.col("value").alias("prediction"), F.lit(0.0).alias("impurity"), F.array(weight, weight * F.col("value"), F.lit(0.0))
                    .alias("impurityStats"), F.round(weight).cast("long").alias("rawCount"), "gain", F.col("left").alias("leftChild"),
                    F.col("right").alias("rightChild"), split.alias("split"))
    spark.createDataFrame(pa.concat_tables(nodes)).select("treeID", node.alias("nodeData")).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestRegressionModel.load(path)


class Forest(Estimator):
    """A random forest for the column ``label``: each tree sees its own draw of the rows, with repeats, and all features."""

    def __init__(self, trees: int, depth: int, seed: int):
        super().__init__()
        self.trees, self.depth, self.seed = trees, depth, seed

    def _fit(self, rows: DataFrame) -> RandomForestRegressionModel:
        layout = layout_of(rows)
        blocks = blocks_of(rows, ["label"], layout, 0)

        def drawn(block: Block, fit: int) -> tuple[np.ndarray, np.ndarray]:
            y = block.targets[0]
            times = np.random.default_rng([self.seed, fit, block.number]).poisson(1.0, len(y))
            return np.nan_to_num(y), np.where(np.isnan(y), 0, times).astype(float)

        grown = grow(blocks, dict.fromkeys(range(self.trees), self.depth), layout, drawn)
        blocks.unpersist()
        return _forest_model(rows.sparkSession, [t for t in grown.values() if t.weight[0] > 0], layout)
