"""The forest on small made-up vectors."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from spamsift.operators import forest
from spamsift.operators.forest import SparseForest


@pytest.fixture(scope="module")
def vectors(spark):
    """Term 0 or a large weight of term 1 makes a message spam; other terms say nothing."""
    draw = random.Random(3)
    rows = []
    for _ in range(600):
        weights = {t: draw.uniform(0.1, 1.0) for t in range(9) if draw.random() < 0.4}
        rows.append((Vectors.sparse(9, weights), float(0 in weights or weights.get(1, 0) > 0.6)))
    return spark.createDataFrame(rows, ["features", "label"]).repartition(3).cache()


def test_forest_learns_presence_and_weight(vectors):
    model = SparseForest(num_trees=30).fit(vectors)
    right = model.transform(vectors).agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    assert right > 0.98 and model.getNumTrees == 30
    assert sorted(range(9), key=lambda t: -model.featureImportances[t])[:2] == [0, 1]


def test_nodes_hold_what_scoring_sends_there(vectors):
    """Class counts of a grown node's children add up to its own, and small nodes are never made."""
    trees, _, _ = SparseForest(num_trees=5, min_rows=7).grow(vectors)
    split = trees.term >= 0
    left = trees.left[split]
    assert split.any() and (trees.counts[left] + trees.counts[left + 1] == trees.counts[split]).all()
    assert trees.counts[5:].sum(axis=1).min() >= 7


def test_smaller_forest_is_the_beginning_of_a_larger_one(vectors):
    def scores(model):
        return [r[0] for r in model.transform(vectors).select(vector_to_array("probability")[1]).collect()]

    small, large = SparseForest(num_trees=8).fit_sizes(vectors, [3, 8])
    assert scores(small) == scores(SparseForest(num_trees=3).fit(vectors)) != scores(large)


def test_small_steps_add_up_to_one_batch_of_counts(monkeypatch):
    """However few messages one step looks up, a batch gives its counts once, not once per step."""
    draw = random.Random(4)
    found = [sorted(draw.sample(range(9), draw.randint(0, 5))) for _ in range(100)]
    batch = pa.record_batch([pa.array(range(100)), pa.array([i % 2 for i in range(100)]), pa.array(found, pa.list_(pa.int32())),
                             pa.array([[draw.random() for _ in terms] for terms in found], pa.list_(pa.float64()))],
                            ["row", "label", "indices", "values"])
    limits = np.vstack([np.zeros(9), np.full(9, 0.5), np.full((forest.BINS - 3, 9), np.inf)])
    trees = forest.Trees.fresh(forest._mixed(np.arange(4)), np.arange(4), np.zeros((4, 2), np.int64))
    whole = list(forest._level_counts(trees, 4, np.ones(4, bool), limits)([batch]))
    monkeypatch.setattr(forest, "STEP_ROWS", 7)
    assert list(forest._level_counts(trees, 4, np.ones(4, bool), limits)([batch, batch.slice(0, 0)])) == whole and len(whole) == 1
    # So do the batches of one task: each count leaves it once, however many batches it reads.
    parts = list(forest._level_counts(trees, 4, np.ones(4, bool), limits)([batch.slice(0, 40), batch.slice(40)]))
    assert parts == whole
