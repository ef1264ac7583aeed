"""Quality rules on repetition inside one document.

A document is rejected when too many of its characters lie in word n-grams or
lines that occur more than once in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.sources.tables import read_table

#: Largest share of a document's word characters that may lie in repeated n-grams, by n.  Repeats of long n-grams
#: are repeats of short ones too, so their limits are lower, just above what documents labelled as good reach.
NGRAM_LIMITS = {5: 0.30, 8: 0.28, 10: 0.20}
#: Largest share of word characters that may lie in lines equal to an earlier line.
LINE_LIMIT = 0.30
#: Words of the window whose repeats the base rule counts, and its limits.
WINDOW, FEWEST_WORDS, REPEAT_PERCENT = 8, 20, 30
SYMBOLS = "#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "dup_line_share double, dup_ngram_excess double, base_failed boolean, kept boolean")


def window_hashes(words: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Rolling hashes of all windows of each size, from the words' own hashes."""
    rolled, width = words, 1
    with np.errstate(over="ignore"):
        for n in range(1, max(sizes) + 1):
            if n > 1:
                rolled, width = rolled[:-1] * _BASE + words[n - 1:], n
            if len(words) < n:
                return
            if width in sizes:
                yield width, rolled


def covered(hashes: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window whose hash occurs at least twice."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    twin = ranked[1:] == ranked[:-1]
    edge = np.zeros(len(hashes) + width, np.int32)
    if not twin.any():
        return edge[:-1].astype(bool)
    again = np.zeros(len(hashes), bool)
    again[order[1:][twin]] = True
    again[order[:-1][twin]] = True
    starts = np.flatnonzero(again)
    edge[starts] += 1
    edge[starts + width] -= 1
    return np.cumsum(edge[:-1]) > 0


def measure(text: str | None) -> tuple:
    """The values of ``MEASURES`` for one whole text; null counts as empty."""
    data = (text or "").encode()
    words = data.split()  # splits at the six ASCII white-space characters only
    n = len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    repeated = [line for line in lines if line in seen or seen.add(line)]
    symbols = sum(map(data.count, SYMBOLS.encode()))
    if not n:
        return 0, 0, symbols, 0, 0, 0.0, 0.0, True, False
    chars = np.fromiter(map(len, words if data.isascii() else map(bytes.decode, words)), np.int64, n)
    total = int(chars.sum())
    line_share = sum(len(b"".join(line.split()).decode()) for line in repeated) / total
    hashed = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    excess, repeat_words = -1.0, 0
    for width, hashes in window_hashes(hashed, sorted({*NGRAM_LIMITS, WINDOW})):
        inside = covered(hashes, width)
        if width == WINDOW:
            repeat_words = int(inside.sum())
        if width in NGRAM_LIMITS:
            excess = max(excess, int(chars[inside].sum()) / total - NGRAM_LIMITS[width])
    failed = n < FEWEST_WORDS or 100 * repeat_words > REPEAT_PERCENT * n
    return (n, total, symbols, len(repeated), repeat_words, line_share, excess, failed,
            not failed and line_share <= LINE_LIMIT and excess <= 0)


def with_repetition(df: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """Add a struct of ``MEASURES`` for each whole text as column ``into``.

    Every row stays, repeated rows included; a null or empty text has no words
    and is rejected.  ``kept`` is false where the base rule fails (too few
    words, or too many words in repeated windows) or where repeated lines or
    repeated n-grams of any length in ``NGRAM_LIMITS`` hold too many characters.
    """
    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        return pd.DataFrame([measure(t) for t in texts], columns=names)

    return df.withColumn(into, measured(df[text]))


def repetition_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repetition measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    return with_repetition(docs).select("doc_id", "repetition.*")
