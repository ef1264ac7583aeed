"""A random forest for sparse text vectors, grown level by level with one aggregate per level.

Spark's own tree learners keep a number per vocabulary term for every message.
A message has a few dozen of the 5,000 terms, so here only those are stored and
counted: each pass finds the node that every drawn message has reached in every
tree and counts classes per (node, term, value bin).  What lies in no bin lacks
the term, which the node's totals tell.  The grown trees are handed over as
Spark's ``RandomForestClassificationModel``.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.session import run_dir

#: Bins per term; the lowest holds messages without it.
BINS = 32

#: Messages of which one step looks up all terms at once: 250 of 5,000 terms take 1.25 MB, which a processor's cache holds.
STEP_ROWS = 250

#: Parts of the training vectors that one task counts, as soon as there are enough for all processors.
PARTS_PER_TASK = 10

#: Chances of at most 0, 1, 2, ... copies of a message in a tree's sample, drawn with replacement.
_COPIES = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any others (the finalizer of SplitMix64)."""
    keys = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _prime_from(n: int) -> int:
    """The smallest prime that is at least ``n``."""
    while any(n % d == 0 for d in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def bin_limits(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """Upper limits of all bins but the last, one column per term: 0, then quantiles of the weights found."""
    found = vectors.select(F.explode(F.arrays_zip("indices", "values")).alias("e")).groupBy(
        F.col("e.indices").alias("term"), F.round("e.values", 3).alias("value")).agg(F.count("*").alias("n"))
    term = Window.partitionBy("term")
    share = F.sum("n").over(term.orderBy("value")) / F.sum("n").over(term)
    limits = (found.select("term", "value", F.ceil(share * (BINS - 1)).alias("part")).groupBy("term", "part").agg(F.max("value").alias("value"))
              .groupBy("term").agg(F.sort_array(F.collect_list("value")).alias("limits")))
    out = np.full((BINS - 1, n_terms), np.inf)
    out[0] = 0.0
    for r in limits.collect():
        out[1:len(r.limits), r.term] = r.limits[:-1]  # nothing lies above the last
    return out


@dataclass
class Trees:
    """Nodes of all trees; the first are the roots, and a right child follows its left one."""

    key: np.ndarray  # random number of the node
    tree: np.ndarray
    term: np.ndarray  # -1 where the node isn't split
    cut: np.ndarray  # the highest bin that goes left
    left: np.ndarray
    gain: np.ndarray
    counts: np.ndarray  # drawn messages per class

    @classmethod
    def fresh(cls, key: np.ndarray, tree: np.ndarray, counts: np.ndarray) -> Trees:
        none = np.full(len(key), -1, np.int32)
        return cls(key, tree.astype(np.int32), none, none.copy(), none.copy(), np.full(len(key), -1.0), counts)

    def with_more(self, more: Trees) -> Trees:
        return Trees(*[np.concatenate([old, new]) for old, new in zip(vars(self).values(), vars(more).values())])


def _summed(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with its total."""
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, sums, minlength=len(keys)).astype(np.int64)


def _level_counts(trees: Trees, n_trees: int, is_open: np.ndarray, limits: np.ndarray):
    """A function from batches of (row, label, indices, values) to class counts in the open nodes, all on one level.

    Each count has a node and a code: the class for the node's totals, and
    2 + (term * BINS + bin) * 2 + class for the terms that the node may split on.
    """
    n_terms = limits.shape[1]
    width = 2 + n_terms * BINS * 2
    prime, wanted = _prime_from(n_terms), int(np.ceil(np.sqrt(n_terms)))
    # A node's terms are those that its own random line maps below ``wanted``, modulo ``prime``.  In units of
    # 2**64 / prime, whole multiples of the prime overflow by themselves, so no division is needed.
    unit = 2 ** 64 // prime + 1
    highest, unit = np.uint64(min(unit * wanted, 2 ** 64) - 1), np.uint64(unit % 2 ** 64)
    lowest = int(np.argmax(is_open))
    key = trees.key[lowest:]
    slope = (1 + key % np.uint64(max(prime - 1, 1))) * unit
    shift = (key >> np.uint64(32)) % np.uint64(prime) * unit
    # No bin lies above the cut of a node that isn't split (-1, here 255), so whoever is there stays.
    roots, term, cut, left = trees.key[:n_trees], trees.term, trees.cut.astype(np.uint8), np.where(trees.term < 0, np.arange(len(trees.term)), trees.left)

    def reach(row, table):
        """Each drawn message's place, open node and number of copies, once for every tree that draws it; by place."""
        chance = ((_mixed(row ^ roots[:, None]) >> np.uint64(11)) * 2.0 ** -53).ravel()
        drawn = np.flatnonzero(chance >= _COPIES[0])
        node, message = np.divmod(drawn, len(row))
        place, cells = message * n_terms, table.ravel()
        while True:
            on = term.take(node)
            going = on >= 0
            some = np.count_nonzero(going)
            if not some:
                break
            if some < 0.8 * len(on):  # open nodes lie deepest: what has stopped before them is done
                drawn, node, place, on = drawn.compress(going), node.compress(going), place.compress(going), on.compress(going)
            node = left.take(node) + (cells.take(place + on) > cut.take(node))
        counted = is_open.take(node)
        drawn, node = drawn.compress(counted), node.compress(counted)
        message = drawn % len(row)
        order = np.argsort(message.astype(np.uint16), kind="stable")
        return message.take(order), node.take(order), np.searchsorted(_COPIES, chance.take(drawn.take(order)), side="right")

    def count(row, label, sizes, indices, values) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(-sizes, kind="stable")  # with the longest first, those with an i-th term come before the others
        row, label, size = row[order], label[order], sizes[order]
        start = np.cumsum(size) - size
        entry = np.repeat((np.cumsum(sizes) - sizes)[order] - start, size) + np.arange(len(indices))
        terms, values, of = indices[entry], values[entry], np.repeat(np.arange(len(row)), size)
        bins = np.zeros(len(terms), np.uint8)
        for limit in limits:
            bins += limit[terms] < values
        codes, lines = 2 + (terms * BINS + bins) * 2 + label[of], terms.astype(np.uint64)
        totals, keys, sums = np.zeros(2 * (len(term) - lowest)), [], []
        for first in range(0, len(row), STEP_ROWS):
            last = min(first + STEP_ROWS, len(row))
            entries = slice(start[first], start[last - 1] + size[last - 1])
            table = np.zeros((last - first, n_terms), np.uint8)
            table[of[entries] - first, terms[entries]] = bins[entries]
            message, node, copies = reach(row[first:last], table)
            totals += np.bincount((node - lowest) * 2 + label[first:last].take(message), copies, minlength=len(totals))
            a, b, begin = slope.take(node - lowest), shift.take(node - lowest), start[first:last]
            for i in range(size[first]):
                begin = begin[:np.searchsorted(-size[first:last], -i)]
                n = np.searchsorted(message, len(begin))
                line = lines[begin + i].take(message[:n])
                line *= a[:n]
                line += b[:n]
                chosen = np.flatnonzero(line <= highest)
                keys.append(node.take(chosen) * width + codes.take(begin.take(message.take(chosen)) + i))
                sums.append(copies.take(chosen))
        some = np.flatnonzero(totals)
        return _summed(np.concatenate([(some // 2 + lowest) * width + some % 2, *keys]), np.concatenate([totals[some], *sums]))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                row, label, indices, values = batch.columns
                more = count(row.to_numpy().astype(np.uint64), label.to_numpy(), np.diff(indices.offsets.to_numpy()).astype(np.int64),
                             indices.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy())
                found = _summed(*map(np.concatenate, zip(found, more))) if len(found[0]) else more
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found[0] // width, found[0] % width, found[1])], ["node", "code", "n"])

    return counts


def _best_splits(weights: tuple[float, float], min_rows: int):
    """A function from all counts of some nodes to the nodes' totals and the splits with the largest fall in Gini impurity.

    Ties go to the earlier term and bin; a node without a split has gain -1.
    """
    def spread(n):  # impurity times weight
        a, b = n[:, 0] * weights[0], n[:, 1] * weights[1]
        return np.divide(2 * a * b, a + b, out=np.zeros(len(n)), where=a + b > 0)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, code, n = [np.concatenate(c) for c in zip(*[[c.to_numpy() for c in b.columns] for b in batches])] or [np.zeros(0, np.int64)] * 3
        if not len(node):
            return
        width = code.max() + 2 - code.max() % 2
        cell, place = np.unique(node * (width // 2) + code // 2, return_inverse=True)
        sums = np.stack([np.bincount(place, n * (code % 2 == c), minlength=len(cell)) for c in (0, 1)], axis=1).astype(np.int64)
        node, code = np.divmod(cell, width // 2)
        first = np.flatnonzero(code == 0)  # the totals; every node has them
        of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(cell))))
        total, term = sums[first][of], (code - 1) // BINS
        # Messages in this or a higher bin of the term go right.
        ends = np.flatnonzero(np.append((np.diff(node) != 0) | (np.diff(term) != 0), True))
        run = np.cumsum(sums, axis=0)
        right = run[ends[np.searchsorted(ends, np.arange(len(cell)))]] - run + sums
        fits = (code > 0) & (right.sum(axis=1) >= min_rows) & ((total - right).sum(axis=1) >= min_rows)
        gain = (spread(total) - spread(total - right) - spread(right)) / (total[:, 0] * weights[0] + total[:, 1] * weights[1])
        gain = np.where(fits, gain, -1.0)
        top = np.flatnonzero(gain == np.maximum.reduceat(gain, first)[of])
        top = top[np.unique(of[top], return_index=True)[1]]
        columns = node[top], *total[top].T, gain[top], term[top], (code[top] - 1) % BINS, *right[top].T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "t0", "t1", "gain", "term", "bin", "r0", "r1"])

    return best


@dataclass
class SparseForest:
    """Random forest on unit-length sparse vectors with labels 0 and 1.

    Each node chooses among about the square root of all terms.  ``weight_col``,
    if named, holds one weight per class.  Trees depend on the rows, their order
    and partitions, and ``seed``; a tree doesn't depend on how many others there are.
    """

    num_trees: int = 100
    min_rows: int = 1
    max_depth: int = 20
    seed: int = 42
    weight_col: str | None = None

    def grow(self, data: DataFrame) -> tuple[Trees, np.ndarray, tuple[float, float]]:
        """The trees, the limits of the bins and the class weights; ``data`` is read once per level: pass it cached."""
        v = F.unwrap_udt("features")
        vectors = data.select(F.monotonically_increasing_id().alias("row"), F.col("label").cast("long").alias("label"),
                              v["indices"].alias("indices"), v["values"].alias("values"))
        found = dict(data.groupBy(F.col("label").cast("int")).agg(F.max(self.weight_col) if self.weight_col else F.lit(1.0)).collect())
        weights = found.get(0, 1.0), found.get(1, 1.0)
        limits = bin_limits(vectors, data.select(v["size"]).first()[0])
        trees = Trees.fresh(_mixed(_mixed(np.arange(self.num_trees)) ^ np.uint64(self.seed)), np.arange(self.num_trees),
                            np.zeros((self.num_trees, 2), np.int64))
        is_open = np.ones(self.num_trees, bool)
        # Neighbouring parts are counted together: their counts are summed before they are dealt out by node.
        parts = data.rdd.getNumPartitions()
        tasks = max(min(parts, data.sparkSession.sparkContext.defaultParallelism), parts // PARTS_PER_TASK)
        vectors = vectors.coalesce(tasks)
        for _ in range(self.max_depth):
            if not is_open.any():
                break
            counts = vectors.mapInArrow(_level_counts(trees, self.num_trees, is_open, limits), "node long, code long, n long")
            level = counts.repartition(tasks, "node").mapInArrow(
                _best_splits(weights, self.min_rows), "node long, t0 long, t1 long, gain double, term long, bin long, r0 long, r1 long").toArrow().sort_by("node")
            node, t0, t1, gain, term, bin_, r0, r1 = [c.to_numpy() for c in level.columns]
            trees.counts[node] = np.stack([t0, t1], axis=1)
            split = gain > 0
            at, first = node[split], len(trees.key) + 2 * np.arange(split.sum())
            trees.term[at], trees.cut[at], trees.left[at], trees.gain[at] = term[split], bin_[split] - 1, first, gain[split]
            right = np.stack([r0, r1], axis=1)[split]
            below = np.stack([trees.counts[at] - right, right], axis=1).reshape(-1, 2)
            keys = _mixed(np.repeat(trees.key[at], 2) + np.tile(np.array([0, 1], np.uint64), len(at)))
            is_open = np.concatenate([np.zeros(len(trees.key), bool), below.all(axis=1) & (below.sum(axis=1) >= 2 * self.min_rows)])
            trees = trees.with_more(Trees.fresh(keys, np.repeat(trees.tree[at], 2), below))
        return trees, limits, weights

    def fit(self, data: DataFrame) -> RandomForestClassificationModel:
        return self.fit_sizes(data, [self.num_trees])[0]

    def fit_sizes(self, data: DataFrame, sizes: list[int]) -> list[RandomForestClassificationModel]:
        """Forests of several sizes, up to ``num_trees``: each is the beginning of the largest."""
        grown = self.grow(data)
        return [as_spark_model(data.sparkSession, *grown, size) for size in sizes]


def as_spark_model(spark: SparkSession, trees: Trees, limits: np.ndarray, weights: tuple[float, float],
                   n_trees: int) -> RandomForestClassificationModel:
    """Write the first ``n_trees`` trees in the layout of a saved Spark forest and load it."""
    order = np.argsort(trees.tree, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) - np.searchsorted(trees.tree[order], trees.tree[order])
    split = trees.term >= 0
    stats = trees.counts * np.array(weights)
    total = np.maximum(stats.sum(axis=1), 1e-300)
    left = np.where(split, place[trees.left], -1)
    nodes = spark.createDataFrame(pa.table({
        "tree": trees.tree, "id": place, "prediction": (stats[:, 1] > stats[:, 0]).astype(float),
        "impurity": 1 - ((stats / total[:, None]) ** 2).sum(axis=1), "s0": stats[:, 0], "s1": stats[:, 1], "n": trees.counts.sum(axis=1),
        "gain": trees.gain, "left": left, "right": np.where(split, place[np.where(split, trees.left + 1, 0)], -1),
        "term": trees.term, "limit": np.where(split, limits[trees.cut, trees.term], 0.0)}))
    limit = F.when(F.col("term") >= 0, F.array("limit")).otherwise(F.array().cast("array<double>"))
    node = F.struct(F.col("id").cast("int").alias("id"), "prediction", "impurity", F.array("s0", "s1").alias("impurityStats"), F.col("n").alias("rawCount"),
                    "gain", F.col("left").cast("int").alias("leftChild"), F.col("right").cast("int").alias("rightChild"),
                    F.struct(F.col("term").alias("featureIndex"), limit.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")).alias("split"))

    def about(name: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.classification.{name}", "timestamp": 0, "sparkVersion": spark.version,
                           "uid": f"{name}_{uuid.uuid4().hex[:12]}", "paramMap": {"featuresCol": "features", "labelCol": "label", "impurity": "gini", **params},
                           "defaultParamMap": {}, **more})

    path = run_dir(spark, "forest")
    nodes.where(F.col("tree") < n_trees).select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(os.path.join(path, "data"))
    spark.createDataFrame([(i, about("DecisionTreeClassificationModel", {}, numFeatures=limits.shape[1], numClasses=2), 1.0) for i in range(n_trees)],
                          "_1 int, _2 string, _3 double").coalesce(1).write.parquet(os.path.join(path, "treesMetadata"))
    spark.createDataFrame([(about("RandomForestClassificationModel", {"numTrees": n_trees}, numFeatures=limits.shape[1], numClasses=2, numTrees=n_trees),)],
                          "value string").coalesce(1).write.text(os.path.join(path, "metadata"))
    return RandomForestClassificationModel.load(path)
