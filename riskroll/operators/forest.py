"""Feature importances of a deep random forest whose trees never leave the executors.

A deep tree has up to as many nodes as rows, so no single process holds one.  The first levels are
grown over all rows: tasks count the classes for each open node, tried feature and bin, and the driver
sees the best split of each node only.  As soon as a node has few enough rows, they are brought
together, and one task grows the rest below it.  What it returns is the impurity decrease by feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.operators.boosting import ROWS_PER_TASK, Tree, binned
from riskroll.session import ship_package, stored

#: Rows of a node from which on one task grows what is below it.
LOCAL_ROWS = 50_000
#: Nodes whose classes are counted in one pass over all rows.
NODES_PER_PASS = 2_000
#: Bins whose classes a task counts at once.
CELLS = 4_000_000
BINS = 32


def importances(df: DataFrame, features_col: str, label_col: str, class_weights: Sequence[float], trees: int = 100,
                depth: int = 30, seed: int = 99, local_rows: int = LOCAL_ROWS) -> list[float]:
    """Each feature's share of the Gini decrease, as the mean of all trees.

    Labels are 0, 1, ... with a weight each.  Every tree sees a bootstrap sample of the rows, and every
    split tries the square root of the number of features.
    """
    spark = df.sparkSession
    ship_package(spark)
    data = stored(df.select(vector_to_array(features_col).alias("x"), F.col(label_col).cast("double").alias("y"), F.lit(1.0).alias("w")), "forest-rows")
    width, n = len(data.first()["x"]), data.count()
    columns = data.select(*[F.col("x")[k].alias(f"x{k}") for k in range(width)])
    found = columns.approxQuantile(columns.columns, np.linspace(0, 1, BINS).tolist(), 0.1 / BINS)
    borders = [np.unique(q)[:-1] for q in found]
    blocks = (data.mapInArrow(binned(borders), "bins binary, y binary, w binary").rdd.mapPartitionsWithIndex(_numbered)
              .repartition(-(-n // ROWS_PER_TASK)).persist(StorageLevel.MEMORY_AND_DISK))
    grower = _Grower(np.asarray(class_weights, float), width, seed)

    tops = [Tree() for _ in range(trees)]
    decrease = np.zeros((trees, width))
    for top in tops:
        top.add(0.0, n)
    level, small = [(t, 0) for t in range(trees)], {}
    for used in range(depth + 1):
        small |= {(t, node): depth - used for t, node in level if tops[t].cover[node] <= local_rows}
        level = [at for at in level if at not in small]
        if not level or used == depth:
            break
        children = []
        for start in range(0, len(level), NODES_PER_PASS):
            nodes: dict[int, list[int]] = {}
            for t, node in level[start:start + NODES_PER_PASS]:
                nodes.setdefault(t, []).append(node)
            counts = blocks.mapPartitions(grower.counted(tops, nodes)).reduceByKey(np.add, min(len(nodes), blocks.getNumPartitions()))
            for t, splits in sorted(counts.map(grower.split_of(nodes)).collect()):
                for node, feature, cut, gain, sides in splits:
                    top = tops[t]
                    decrease[t, feature] += gain
                    top.feature[node], top.cut[node] = feature, cut
                    top.left[node], top.right[node] = (top.add(0.0, rows) for rows, _ in sides)
                    children += [(t, child) for child, (_, mixed) in zip((top.left[node], top.right[node]), sides) if mixed]
        level = children

    # Small nodes share a task as long as they have few rows together.
    task_of, rows = {}, 0
    for t, node in small:
        rows += tops[t].cover[node]
        task_of[t, node] = int(rows // local_rows)
    if small:
        tasks = max(task_of.values()) + 1
        grown = blocks.flatMap(grower.dealt(tops, task_of)).partitionBy(tasks, int).mapPartitions(grower.grown(small))
        for t, part in grown.collect():
            decrease[t] += part
    blocks.unpersist()
    totals = decrease.sum(1, keepdims=True)
    shares = np.divide(decrease, totals, out=np.zeros_like(decrease), where=totals > 0).sum(0)
    return (shares / (shares.sum() or 1.0)).tolist()


def _numbered(partition: int, rows: Iterator) -> Iterator[tuple]:
    """(number, bins, labels) of each block of rows."""
    for k, row in enumerate(rows):
        y = np.frombuffer(row["y"], np.float64).astype(np.int64)
        yield (partition, k), np.frombuffer(row["bins"], np.uint8).reshape(len(y), -1), y


class _Grower:
    """What the tasks do.  All random choices follow from the seed and the place of a row or node."""

    def __init__(self, weights: np.ndarray, width: int, seed: int):
        self.weights, self.width, self.seed = weights, width, seed
        self.tried = math.ceil(math.sqrt(width))

    def _drawn(self, t: int, number: tuple[int, int], n: int) -> np.ndarray:
        """How often each row of a block is in the bootstrap sample of a tree."""
        return np.random.default_rng([self.seed, t, *number]).poisson(1.0, n)

    def _features(self, rng: np.random.Generator, nodes: int) -> np.ndarray:
        """The features that each node tries."""
        return np.argpartition(rng.random((nodes, self.width), np.float32), self.tried - 1)[:, :self.tried]

    def _of_nodes(self, t: int, nodes: list[int]) -> np.ndarray:
        return np.concatenate([self._features(np.random.default_rng([self.seed, t, node, 0]), 1) for node in nodes])

    def _tally(self, place: np.ndarray, bins: np.ndarray, y: np.ndarray, drawn: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Drawn rows, as an array (node, tried feature, bin, class)."""
        nodes, classes = len(features), len(self.weights)
        values = np.take_along_axis(bins, features[place], 1).astype(np.int64)
        cells = ((place[:, None] * self.tried + np.arange(self.tried)) * BINS + values) * classes + y[:, None]
        return np.bincount(cells.ravel(), np.repeat(drawn, self.tried), nodes * self.tried * BINS * classes).reshape(nodes, self.tried, BINS, classes)

    def _best(self, tally: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each node the best place among its tried features, the bin that ends the left side, and the decrease."""
        weighed = tally * self.weights
        left = weighed.cumsum(2)
        whole = left[:, :, -1:]
        left = left[:, :, :-1]
        gain = _purity(left) + _purity(whole - left) - _purity(whole)
        gain = gain.reshape(len(tally), -1)
        best = gain.argmax(1)
        return best // (BINS - 1), best % (BINS - 1), gain[np.arange(len(tally)), best]

    def counted(self, tops: list[Tree], nodes: dict[int, list[int]]):
        def run(blocks: Iterator[tuple]) -> Iterator[tuple]:
            sums: dict[int, np.ndarray] = {}
            features = {t: self._of_nodes(t, of_tree) for t, of_tree in nodes.items()}
            for number, bins, y in blocks:
                for t, of_tree in nodes.items():
                    slot = np.full(len(tops[t].feature), -1)
                    slot[of_tree] = np.arange(len(of_tree))
                    drawn, place = self._drawn(t, number, len(y)), slot[tops[t].node_of(bins)]
                    inside = (place >= 0) & (drawn > 0)
                    tally = self._tally(place[inside], bins[inside], y[inside], drawn[inside], features[t])
                    sums[t] = sums[t] + tally if t in sums else tally
            yield from sums.items()

        return run

    def split_of(self, nodes: dict[int, list[int]]):
        """(tree, [(node, feature, cut, decrease, sides)]) with the drawn rows of each side and whether its classes are mixed."""
        def run(counted: tuple) -> tuple:
            t, tally = counted
            features, out = self._of_nodes(t, nodes[t]), []
            for k, (column, cut, gain) in enumerate(zip(*self._best(tally))):
                if gain > 1e-9:
                    sides = tally[k, column, :cut + 1].sum(0), tally[k, column, cut + 1:].sum(0)
                    out.append((nodes[t][k], int(features[k, column]), int(cut), float(gain), [(float(s.sum()), bool((s > 0).sum() > 1)) for s in sides]))
            return t, out

        return run

    def dealt(self, tops: list[Tree], task_of: dict[tuple[int, int], int]):
        """(task, rows of one small node), column by column, as equal values then lie together."""
        def run(block: tuple) -> Iterator[tuple]:
            number, bins, y = block
            for t, top in enumerate(tops):
                drawn, ends = self._drawn(t, number, len(y)), top.node_of(bins)
                rows = np.flatnonzero(drawn)
                rows = rows[np.argsort(ends[rows], kind="stable")]
                starts = np.flatnonzero(np.diff(ends[rows], prepend=-1))
                for part in np.split(rows, starts[1:]):
                    if len(part) and (t, node := int(ends[part[0]])) in task_of:
                        yield task_of[t, node], (t, node, number, bins[part].T.tobytes(), y[part].astype(np.uint8), drawn[part].astype(np.uint8))

        return run

    def grown(self, depths: dict[tuple[int, int], int]):
        def run(dealt: Iterator[tuple]) -> Iterator[tuple]:
            parts: dict[tuple[int, int], list] = {}
            for _, (t, node, *rows) in dealt:
                parts.setdefault((t, node), []).append(rows)
            for t, node in sorted(parts):
                rows = sorted(parts.pop((t, node)), key=lambda r: r[0])
                bins = np.concatenate([np.frombuffer(b, np.uint8).reshape(self.width, -1).T for _, b, _, _ in rows])
                y, drawn = (np.concatenate([r[k] for r in rows]).astype(np.int64) for k in (2, 3))
                yield t, self._below(bins, y, drawn, depths[t, node], np.random.default_rng([self.seed, t, node, 1]))

        return run

    def _below(self, bins: np.ndarray, y: np.ndarray, drawn: np.ndarray, depth: int, rng: np.random.Generator) -> np.ndarray:
        """The decrease by feature of all splits below a node, grown level by level."""
        decrease, place, classes = np.zeros(self.width), np.zeros(len(y), np.int64), len(self.weights)
        for _ in range(depth):
            mixed = (np.bincount(place * classes + y, minlength=(place.max(initial=0) + 1) * classes).reshape(-1, classes) > 0).sum(1) > 1
            rows = np.flatnonzero(mixed[place])
            if not len(rows):
                break
            rows = rows[np.argsort(place[rows], kind="stable")]
            bins, y, drawn, place = bins[rows], y[rows], drawn[rows], (np.cumsum(mixed) - 1)[place[rows]]
            nodes = int(place[-1]) + 1
            feature, cut = np.full(nodes, -1), np.zeros(nodes, np.int64)
            step = max(1, CELLS // (self.tried * BINS * classes))
            for first in range(0, nodes, step):
                some = slice(*np.searchsorted(place, (first, first + step)))
                features = self._features(rng, min(step, nodes - first))
                column, ends, gain = self._best(self._tally(place[some] - first, bins[some], y[some], drawn[some], features))
                good = np.flatnonzero(gain > 1e-9)
                feature[first + good], cut[first + good] = features[good, column[good]], ends[good]
                decrease += np.bincount(features[good, column[good]], gain[good], self.width)
            split = feature[place] >= 0
            bins, y, drawn, place = bins[split], y[split], drawn[split], place[split]
            place = 2 * place + (bins[np.arange(len(place)), feature[place]] > cut[place])
        return decrease


def _purity(weighed: np.ndarray) -> np.ndarray:
    """Sum of squared class weights over their sum; a split's gain in it is its weighted Gini decrease."""
    total = weighed.sum(-1)
    return np.divide((weighed * weighed).sum(-1), total, out=np.zeros_like(total), where=total > 0)
