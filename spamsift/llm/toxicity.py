"""Toxicity scores by a factorization machine over hashed terms."""

from __future__ import annotations

import string
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import checkpointed
from spamsift.sources.tables import read_table

#: Labelled documents a model is fitted on, at most, and terms it has, at most.
MOST_LABELLED, MOST_TERMS = 20_000, 512
#: Documents of the sample a term must be in, and how far (in standard errors) its toxic share must stand out.
FEWEST_DOCUMENTS, LEAST_Z = 3, 5.0
FACTORS = 4
PREDICTED_FROM = 0.7
_PLAIN = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(),
                         (string.ascii_lowercase + " " * len(string.punctuation)).encode())


def terms(text: str | None) -> set[int]:
    """Hashes of a whole text's distinct words, without case and punctuation."""
    return set(map(crc32, set((text or "").encode().translate(_PLAIN).split())))


class FactorizationMachine:
    """Logistic model of terms and, through their factors, of pairs of terms."""

    def __init__(self, vocabulary: list[int], seed: int = 42):
        self.places = {term: i for i, term in enumerate(vocabulary)}
        self.bias, self.weights = 0.0, np.zeros(len(vocabulary))
        self.factors = np.random.default_rng(seed).normal(0, 0.1, (len(vocabulary), FACTORS))

    def _raw(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - x @ self.factors ** 2  # terms are there or not, so x is its own square
        return self.bias + x @ self.weights + pairs.sum(1) / 2

    def fit(self, x: np.ndarray, y: np.ndarray, times: np.ndarray,
            steps: int = 400, rate: float = 0.05, decay: float = 1e-5) -> None:
        """Adam on the mean log loss; row ``i`` of ``x`` and ``y`` stands for ``times[i]`` documents."""
        names = ("bias", "weights", "factors")
        first, second = {n: 0.0 for n in names}, {n: 0.0 for n in names}
        for step in range(1, steps + 1):
            error = (1 / (1 + np.exp(-self._raw(x))) - y) * times / times.sum()
            slopes = {"bias": error.sum(), "weights": x.T @ error + decay * self.weights,
                      "factors": x.T @ (error[:, None] * (x @ self.factors))
                      - (x.T @ error)[:, None] * self.factors + decay * self.factors}
            for n in names:
                first[n] = 0.9 * first[n] + 0.1 * slopes[n]
                second[n] = 0.999 * second[n] + 0.001 * slopes[n] ** 2
                move = first[n] / (1 - 0.9 ** step) / (np.sqrt(second[n] / (1 - 0.999 ** step)) + 1e-8)
                setattr(self, n, getattr(self, n) - rate * move)

    def score(self, found: set[int]) -> float:
        """Chance that a document with these terms is toxic."""
        own = [self.places[t] for t in found & self.places.keys()]
        factors = self.factors[own]
        raw = self.bias + self.weights[own].sum() + (factors.sum(0) ** 2 - (factors ** 2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(raw, -500, 500))))


def fitted(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A model fitted on a bounded sample of ``labels`` (doc_id, toxic 0 or 1) and their documents.

    Only terms whose share of toxic documents stands out enter the model.
    Without labels, or with one kind only, all texts get the same score.
    """
    chosen = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)

    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(sorted(terms(t)), np.int64) for t in texts], dtype=object)

    sample = checkpointed(docs.join(F.broadcast(chosen), "doc_id").select("toxic", F.pandas_udf(find, "array<long>")("text").alias("terms")))
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base = toxic / rows if rows else 0.5
    per_term = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("k")).where(F.col("n") >= FEWEST_DOCUMENTS)
    z = F.abs(F.col("k") - F.col("n") * base) / F.sqrt(F.col("n") * max(base * (1 - base), 1e-9))
    telling = per_term.where(z >= LEAST_Z).orderBy(z.desc(), "term").limit(MOST_TERMS)
    model = FactorizationMachine([r.term for r in telling.collect()])
    model.bias = float(np.log((toxic + 0.5) / (rows - toxic + 0.5)))
    if 0 < toxic < rows and model.places:
        own = F.array_intersect("terms", F.array(*[F.lit(t).cast("long") for t in model.places]))
        found = sample.groupBy(own.alias("terms"), "toxic").count().collect()
        x = np.zeros((len(found), len(model.places)))
        for i, row in enumerate(found):
            x[i, [model.places[t] for t in row.terms]] = 1
        model.fit(x, np.array([r.toxic for r in found], float), np.array([r["count"] for r in found], float))
    return model


def scored(df: DataFrame, model: FactorizationMachine, text: str = "text", into: str = "score") -> DataFrame:
    """Add the toxicity score of each whole text, from 0 to 1; null and empty texts get the base score."""
    sent = df.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(terms(t)) for t in texts], dtype=float)

    return df.withColumn(into, F.pandas_udf(score, "double")(df[text]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's labels are kept for testing, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; a third of the labels stays unseen for testing."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fitted(docs.select("doc_id", "text"), labels.where(~held_out()))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
