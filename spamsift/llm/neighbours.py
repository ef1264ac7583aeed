"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects a vector on a few random Gaussian directions and cuts the
lines into cells; the cells together are its bucket.  A query visits its own
bucket and then perturbed ones, in the order of the estimated chance that a
near neighbour fell there.  The candidates of all tables are merged and ranked
by their exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.sources.tables import read_table

#: Tables, directions per table, and a cell's width by the distance of the neighbours sought.
TABLES, DIRECTIONS, WIDTH = 6, 6, 2.0
#: Chance that the visited buckets of all tables together hold a neighbour.
SUCCESS = 0.985
#: Queries the neighbours' distance is measured for, at most; queries sent to the executors at once.
MOST_PROBES, QUERY_BLOCK = 200, 2_048
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Tables:
    """The hash functions of all tables and the distance they are made for."""

    directions: np.ndarray
    offsets: np.ndarray
    reach: float

    @classmethod
    def draw(cls, size: int, reach: float, seed: int = 42) -> Tables:
        random = np.random.default_rng(seed)
        return cls(random.normal(size=(TABLES, DIRECTIONS, size)), random.random((TABLES, DIRECTIONS)), reach)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where vectors lie on each direction, in cells: (table, vector, direction)."""
        return np.einsum("nd,tkd->tnk", vectors, self.directions) / (WIDTH * self.reach) + self.offsets[:, None]

    def buckets(self, cells: np.ndarray) -> np.ndarray:
        """One number per bucket from its cells along the last axis."""
        with np.errstate(over="ignore"):
            mixed = np.zeros(cells.shape[:-1], np.uint64)
            for k in range(DIRECTIONS):
                mixed = (mixed ^ cells[..., k].astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
        return mixed

    def probes(self, query: np.ndarray) -> list[np.ndarray]:
        """The buckets a query visits in each table, most promising first.

        A neighbour's place differs from the query's by a normal deviate whose
        scale is their distance.  Buckets are visited until the chances add up.
        """
        needed = 1 - (1 - SUCCESS) ** (1 / TABLES)
        visited = []
        for places in self.places(query[None])[:, 0]:
            home = np.floor(places)
            edges = (home[:, None] + np.arange(-2, 4) - places[:, None]) * WIDTH
            below = np.array([[0.5 + erf(e / sqrt(2)) / 2 for e in row] for row in edges])
            chances = np.diff(below, axis=1)
            joint = chances[0]
            for own in chances[1:]:
                joint = np.multiply.outer(joint, own)
            order = np.argsort(-joint, axis=None)
            enough = np.searchsorted(np.cumsum(joint.ravel()[order]), needed) + 1
            steps = np.stack(np.unravel_index(order[:enough], joint.shape), -1) - 2
            visited.append(self.buckets(home + steps))
        return visited


def usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """One row per key and vector that can be compared: neither null, zero, nor with a null or non-finite part.

    Of different lengths the most frequent one counts.
    """
    fine = df.where(F.col(key).isNotNull() & F.col(vector).isNotNull()
                    & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                    & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    sizes = fine.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return fine.where(F.size("vector") == (sizes[0].size if sizes else 0))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(float)


def reach_of(rows: DataFrame, queries: DataFrame, k: int) -> float:
    """The distance within which most queries have their ``k`` nearest rows.

    It is measured on all rows for a bounded number of queries.  Queries whose
    neighbours all equal them don't count: equal vectors share every bucket.
    """
    asked = queries.orderBy(F.xxhash64("id"), "id").limit(MOST_PROBES).toPandas()
    compared = rows.mapInPandas(_compared(asked["id"].to_numpy(), _matrix(asked["vector"]), k), FOUND)
    furthest = _ranked(compared, k).groupBy("query_id").agg(F.max("score").alias("score")).where("score > 0").collect()
    return max(float(np.quantile([r.score for r in furthest], 0.9)), 1e-9) if furthest else 1e-9


def _closest(best: tuple[np.ndarray, np.ndarray], scores: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` smallest distances of ``best`` and the new candidates, each name once."""
    if len(best[0]) == k:
        near = scores <= best[0][-1]
        scores, names = scores[near], names[near]
    scores, names = np.concatenate((best[0], scores)), np.concatenate((best[1], names))
    first = np.lexsort((names, scores))
    first = first[np.sort(np.unique(names[first], return_index=True)[1])][:k]
    return scores[first], names[first]


def _none(queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.empty(0), np.empty(0, np.int64))] * len(queries)


def _found(ids: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
    for i, (scores, names) in enumerate(best):
        if len(names):
            yield pd.DataFrame({"query_id": ids[i], "vec_id": names, "score": scores})


def _compared(ids: np.ndarray, queries: np.ndarray, k: int):
    """Reads rows and yields each query's ``k`` nearest among them, from the distances to all."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _none(queries)
        for batch in batches:
            if not len(batch):
                continue
            keys, vectors = batch["id"].to_numpy(), _matrix(batch["vector"])
            for i, query in enumerate(queries):
                away, other = vectors - query, keys != ids[i]
                best[i] = _closest(best[i], np.sqrt(np.einsum("nd,nd->n", away, away))[other], keys[other], k)
        yield from _found(ids, best)

    return read


def _searched(tables: Tables, ids: np.ndarray, queries: np.ndarray, k: int):
    """Reads rows and yields each query's ``k`` nearest candidates among them."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        visits = [tables.probes(q) for q in queries]
        best = _none(queries)
        for batch in batches:
            if not len(batch):
                continue
            keys, vectors = batch["id"].to_numpy(), _matrix(batch["vector"])
            buckets = tables.buckets(np.floor(tables.places(vectors)))
            order = np.argsort(buckets, axis=1)
            ranked = np.take_along_axis(buckets, order, 1)
            for i, visited in enumerate(visits):
                found = np.zeros(len(keys), bool)
                for table, probes in enumerate(visited):
                    starts = np.searchsorted(ranked[table], probes)
                    ends = np.searchsorted(ranked[table], probes, "right")
                    for start, end in zip(starts[starts < ends], ends[starts < ends]):
                        found[order[table, start:end]] = True
                near = np.flatnonzero(found & (keys != ids[i]))
                best[i] = _closest(best[i], np.sqrt(((vectors[near] - queries[i]) ** 2).sum(1)), keys[near], k)
        yield from _found(ids, best)

    return read


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` nearest of what was found in all parts of the rows, with ``rank`` from 1."""
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest(df: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """Each query's ``k`` nearest rows found, with ``rank`` from 1 and the Euclidean distance as ``score``.

    The queries go to the rows in blocks of ``QUERY_BLOCK``, so rows are never
    shuffled and a crowded bucket stays spread over all tasks.  A row with the
    query's own key is no candidate; rows with one key count once, at their
    smallest distance.  Ties go to the smaller key.  Vectors that ``usable``
    leaves out take no part.
    """
    rows, asked = usable(df, key, vector), usable(queries, key, vector).dropDuplicates(["id"])
    first, count = rows.first(), asked.count()
    found = None
    tables = Tables.draw(len(first.vector), reach_of(rows, asked, k)) if first and count else None
    blocks = -(-count // QUERY_BLOCK)
    for block in range(max(1, blocks)):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))) == block).orderBy("id").toPandas()
        searched = _searched(tables, own["id"].to_numpy(), _matrix(own["vector"]) if len(own) else [], k)
        part = rows.mapInPandas(searched, FOUND)
        found = part if found is None else found.unionByName(part)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def neighbours_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest(rows, rows.where("vec_id % 100 = 0"))
