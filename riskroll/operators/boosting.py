"""Second-order boosted trees with penalties, for a 0/1 label.

Every tree is grown level by level.  Tasks add up the first and second derivatives of the loss for
each open node, feature and bin; the sums of all tasks are added on the executors, and the driver
sees one histogram, whose size does not depend on the rows.  The derivatives are worked out once for a
tree and kept with the rows while it grows.  The driver picks the splits by the penalised gain

    T(G)^2 / (H + l2),  with T(G) = sign(G) max(|G| - l1, 0),

of both sides less that of the whole.  The rows are read once, binned and kept as blocks; a lost
block is made again from the stored training table.  The result is an MLlib boosted model, so
it is saved, loaded, applied and explained like any other.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.session import checkpoint_dir, ship_package, stored

#: Trees after which the blocks take over the scores of their rows, so that no task applies more trees than these.
KEEP_SCORES = 10
#: Rows that make a task worth its start; there are never more tasks than the training table has partitions.
ROWS_PER_TASK = 20_000
#: Partial histograms that the driver adds up itself.
FEW_TASKS = 64
#: Derivatives are multiples of this, so that their sums do not depend on the order of the rows.
GRAIN = 2.0**-24

_NODES = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double, "
          "leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


@dataclass
class Tree:
    """Nodes by number; a leaf has feature -1.  A row goes left if its bin is at most cut."""

    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    cover: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)

    def add(self, value: float, cover: float) -> int:
        for column, first in ((self.feature, -1), (self.cut, 0), (self.left, -1), (self.right, -1), (self.value, value), (self.cover, cover), (self.gain, 0.0)):
            column.append(first)
        return len(self.feature) - 1

    def node_of(self, bins: np.ndarray) -> np.ndarray:
        """The node where each row ends."""
        feature, cut, left, right = map(np.array, (self.feature, self.cut, self.left, self.right))
        at, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        while (inner := feature[at] >= 0).any():
            at = np.where(inner, np.where(bins[rows, feature[at]] <= cut[at], left[at], right[at]), at)
        return at


@dataclass
class PenalisedBoostedTrees:
    """Fits a GBTClassificationModel; the same rows and seed give the same model."""

    featuresCol: str = "features"
    labelCol: str = "label"
    weightCol: str | None = None
    rounds: int = 100
    rate: float = 0.1
    depth: int = 5
    l1: float = 0.0
    l2: float = 1.0
    child_weight: float = 1.0
    column_share: float = 1.0
    bins: int = 64
    seed: int = 99

    def fit(self, df: DataFrame) -> GBTClassificationModel:
        spark = df.sparkSession
        ship_package(spark)
        weight = F.col(self.weightCol).cast("double") if self.weightCol else F.lit(1.0)
        data = stored(df.select(vector_to_array(self.featuresCol).alias("x"), F.col(self.labelCol).cast("double").alias("y"), weight.alias("w")), "training-rows")
        first = data.first()
        if first is None:
            raise ValueError("no training rows")
        borders = self._borders(data, len(first["x"]))
        tasks = -(-data.count() // ROWS_PER_TASK)
        blocks = data.coalesce(tasks).mapInArrow(binned(borders), "bins binary, y binary, w binary").rdd.map(_unpacked).persist(StorageLevel.MEMORY_AND_DISK)
        trees: list[Tree] = []
        recent: list[Tree] = []
        for number in range(self.rounds):
            if len(recent) == KEEP_SCORES:
                before, blocks = blocks, blocks.map(_scored(recent)).persist(StorageLevel.MEMORY_AND_DISK)
                blocks.count()
                before.unpersist()
                recent = []
            chosen = np.random.default_rng([self.seed, number]).permutation(len(borders))[:max(1, int(self.column_share * len(borders)))]
            sloped = blocks.map(_sloped([*recent])).persist(StorageLevel.MEMORY_AND_DISK)
            recent.append(self._grow(sloped, np.sort(chosen)))
            sloped.unpersist()
            trees.append(recent[-1])
        blocks.unpersist()
        return self._as_model(df, trees, borders)

    def _borders(self, data: DataFrame, width: int) -> list[np.ndarray]:
        """For each feature the values that end its bins, the last one left out."""
        columns = data.select(*[F.col("x")[k].alias(f"x{k}") for k in range(width)])
        shares = [(k + 1) / self.bins for k in range(self.bins)]
        return [np.unique(q)[:-1] for q in columns.approxQuantile(columns.columns, shares, 0.1 / self.bins)]

    def _leaf(self, g: np.ndarray | float, h: np.ndarray | float) -> np.ndarray | float:
        return -self.rate * np.sign(g) * np.maximum(np.abs(g) - self.l1, 0) / (h + self.l2)

    def _score(self, g: np.ndarray | float, h: np.ndarray | float) -> np.ndarray | float:
        return np.maximum(np.abs(g) - self.l1, 0) ** 2 / (h + self.l2)

    def _grow(self, sloped: RDD, chosen: np.ndarray) -> Tree:
        tree, open_nodes = Tree(), [0]
        for _ in range(self.depth):
            sums = _added(sloped.map(_histogram(tree, open_nodes, chosen, self.bins)))
            if not tree.feature:
                g, h = sums[0, 0].sum(0)
                tree.add(float(self._leaf(g, h)), float(h))
            children = []
            for node, of_node in zip(open_nodes, sums):
                g, h = of_node[0].sum(0)
                left = of_node.cumsum(1)[:, :-1]
                lg, lh = left[..., 0], left[..., 1]
                gain = self._score(lg, lh) + self._score(g - lg, h - lh) - self._score(g, h)
                allowed = (lh >= self.child_weight) & (h - lh >= self.child_weight) & (lh > 0) & (h - lh > 0)
                gain = np.where(allowed, gain, 0)
                column, cut = np.unravel_index(np.argmax(gain), gain.shape)
                if gain[column, cut] <= 1e-9:
                    continue
                sides = [(lg[column, cut], lh[column, cut]), (g - lg[column, cut], h - lh[column, cut])]
                tree.left[node], tree.right[node] = (tree.add(float(self._leaf(*side)), float(side[1])) for side in sides)
                tree.feature[node], tree.cut[node], tree.gain[node] = int(chosen[column]), int(cut), float(gain[column, cut])
                children += [tree.left[node], tree.right[node]]
            open_nodes = children
            if not open_nodes:
                break
        return tree

    def _as_model(self, df: DataFrame, trees: list[Tree], borders: list[np.ndarray]) -> GBTClassificationModel:
        """The trees as an MLlib model, written in its saved form after the pattern of a model of one tree."""
        spark = df.sparkSession
        folder = f"{checkpoint_dir(spark)}/boosted-{uuid.uuid4().hex}"
        pattern = GBTClassifier(featuresCol=self.featuresCol, labelCol=self.labelCol, maxIter=1, maxDepth=1, stepSize=min(self.rate, 1.0), seed=self.seed)
        tiny = spark.createDataFrame([(Vectors.dense([float(k)] * len(borders)), float(k)) for k in (0, 1)], [self.featuresCol, self.labelCol]).coalesce(1)
        pattern.fit(tiny).save(f"{folder}/pattern")
        about = json.loads(spark.read.text(f"{folder}/pattern/metadata").first()[0])
        about["numTrees"] = len(trees)
        about["paramMap"] |= {"maxIter": self.rounds, "maxDepth": self.depth}
        spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{folder}/model/metadata")
        ids = spark.createDataFrame([(k,) for k in range(len(trees))], "id int").coalesce(1)
        names = spark.read.parquet(f"{folder}/pattern/treesMetadata")
        one = names.first()
        ids.select(F.col("id").alias(names.columns[0]), F.lit(one[1]).alias(names.columns[1]), F.lit(1.0).alias(names.columns[2])).write.parquet(f"{folder}/model/treesMetadata")
        rows = [(k, node) for k, tree in enumerate(trees) for node in _saved_nodes(tree, borders)]
        spark.createDataFrame(rows, _NODES).coalesce(1).write.parquet(f"{folder}/model/data")
        return GBTClassificationModel.load(f"{folder}/model")


def _saved_nodes(tree: Tree, borders: list[np.ndarray]) -> Iterator[tuple]:
    """MLlib doubles the sum of the trees, so values are halved; it weighs gains by the cover, so they are divided by it."""
    for node, feature in enumerate(tree.feature):
        cover = tree.cover[node]
        split = (feature, [float(borders[feature][tree.cut[node]])], -1) if feature >= 0 else (-1, [], -1)
        yield (node, tree.value[node] / 2, 0.0, [cover, 0.0, 0.0], int(np.ceil(cover)), tree.gain[node] / cover if feature >= 0 else -1.0,
               tree.left[node], tree.right[node], split)


def binned(borders: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(borders))
            bins = np.column_stack([np.searchsorted(b, x[:, k]) for k, b in enumerate(borders)]).astype(np.uint8)
            columns = [bins.tobytes(), *(np.asarray(batch.column(c), np.float64).tobytes() for c in ("y", "w"))]
            yield pa.record_batch([pa.array([c], pa.binary()) for c in columns], ["bins", "y", "w"])

    return run


def _unpacked(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bins, labels, weights, log-odds so far) of a block of rows."""
    y = np.frombuffer(row["y"], np.float64)
    return np.frombuffer(row["bins"], np.uint8).reshape(len(y), -1), y, np.frombuffer(row["w"], np.float64), np.zeros(len(y))


def _scored(trees: list[Tree]):
    def run(block: tuple) -> tuple:
        bins, y, w, score = block
        return bins, y, w, score + sum(np.array(tree.value)[tree.node_of(bins)] for tree in trees)

    return run


def _sloped(recent: list[Tree]):
    """(bins, first derivatives, second derivatives) of a block, with the scores that the recent trees add."""
    def run(block: tuple) -> tuple:
        bins, y, w, score = _scored(recent)(block) if recent else block
        chance = 1 / (1 + np.exp(-score))
        return bins, *(np.rint(d / GRAIN) * GRAIN for d in (w * (chance - y), w * chance * (1 - chance)))

    return run


def _histogram(tree: Tree, open_nodes: list[int], chosen: np.ndarray, width: int):
    """Sums of both derivatives, as an array (open node, chosen feature, bin, 2)."""
    def run(block: tuple) -> np.ndarray:
        bins, *slopes = block
        first = np.zeros(len(bins), np.int64)
        if tree.feature:
            slot = np.full(len(tree.feature), -1)
            slot[open_nodes] = np.arange(len(open_nodes))
            place = slot[tree.node_of(bins)]
            inside = place >= 0
            bins, first, slopes = bins[inside], place[inside] * width, [d[inside] for d in slopes]
        sums = np.empty((len(open_nodes), len(chosen), width, 2))
        for k, column in enumerate(chosen):
            cells = first + bins[:, column]
            for which, d in enumerate(slopes):
                sums[:, k, :, which] = np.bincount(cells, d, len(open_nodes) * width).reshape(-1, width)
        return sums

    return run


def _added(parts: RDD) -> np.ndarray:
    return parts.reduce(np.add) if parts.getNumPartitions() <= FEW_TASKS else parts.treeReduce(np.add, 3)
