"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Fingerprints that differ in at most ``radius`` bits are linked.  The bits are
spread over the non-zero vectors of length ``radius + 1``; each such vector
gives a mask of the bits whose vector has an odd overlap with it.  At most
``radius`` differing bits never span the whole space, so some mask leaves them
all out: every linked pair agrees on the masked bits of some table, and no
pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import checkpointed
from spamsift.sources.tables import read_table

BITS, RADIUS, SHINGLE_WORDS, SEED = 64, 4, 4, 42
#: Buckets with more distinct fingerprints than this are split by a second set of masks.
LARGE_BUCKET = 4096
_CHUNK = 1 << 16


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text; null and texts without words give 0.

    A bit is set if more than half of the shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()  # both change or split ASCII characters only
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[i:i + _CHUNK], ends[i:i + _CHUNK])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])



def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(t) for t in texts], "<u8").view("<i8"))


def covering_masks(radius: int = RADIUS, step: int = 1) -> list[int]:
    """Masks of which at least one leaves out any ``radius`` bits; ``step`` deals the bits anew."""
    vectors = (1 << radius + 1) - 1
    own = [i * step % vectors + 1 for i in range(BITS)]
    masks = [sum(1 << i for i, v in enumerate(own) if (v & mask).bit_count() % 2) for mask in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]


def _bucketed(df: DataFrame, masks: list[int], into: str) -> DataFrame:
    """One row per fingerprint and mask; ``into`` names the table and the masked bits."""
    tables = [F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]
    return df.select("*", F.explode(F.array(*tables)).alias(into))


def stars(found: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the members of each connected part of a bucket to its first member."""
    left = found
    while len(left):
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            near = np.bitwise_count(left ^ waiting.pop()) <= radius
            if near.any():
                waiting.extend(left[near])
                yield from ((int(fp), int(first)) for fp in left[near])
                left = left[~near]


def _linked(keys: list[str], radius: int, most: int | None):
    """Reads buckets from sorted rows and yields their links.

    Of a bucket beyond ``most`` rows it yields the rows themselves, without a
    partner, so that it never holds more than that and one batch.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, large = None, None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if not len(rows):
                continue
            key = rows[keys].to_numpy()
            borders = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            starts = np.concatenate(([0], borders))
            sizes = np.diff(np.concatenate((starts, [len(rows)])))
            fps = rows["fp"].to_numpy()
            open_key, open_start = tuple(key[-1]), starts[-1]
            passed = []
            if large is not None and tuple(key[0]) == large:
                passed.append((0, sizes[0]))
                starts, sizes = starts[1:], sizes[1:]
            for start, size in zip(starts.tolist(), sizes.tolist()):
                if most and size > most:
                    passed.append((start, size))
            large = open_key if passed and sum(passed[-1]) == len(rows) else None
            held = None if large else rows.iloc[open_start:]
            yield from _links_of(fps, [(a, n) for a, n in zip(starts.tolist(), sizes.tolist())
                                       if 1 < n and not (most and n > most) and a != open_start], radius)
            for start, size in passed:
                yield pd.DataFrame({"a": fps[start:start + size], "b": None}).astype({"b": "Int64"})
        if held is not None and len(held) > 1:
            yield from _links_of(held["fp"].to_numpy(), [(0, len(held))], radius)

    return read


def _links_of(fps: np.ndarray, buckets: list[tuple[int, int]], radius: int) -> Iterator[pd.DataFrame]:
    pairs = np.array([a for a, n in buckets if n == 2], np.int64)
    near = pairs[np.bitwise_count((fps[pairs] ^ fps[pairs + 1]).view(np.uint64)) <= radius]
    found = list(zip(fps[near + 1].tolist(), fps[near].tolist()))
    for start, size in buckets:
        if size > 2:
            found += stars(fps[start:start + size].view(np.uint64), radius)
    if found:
        links = np.array([(a & 0xFFFFFFFFFFFFFFFF, b & 0xFFFFFFFFFFFFFFFF) for a, b in found], np.uint64).view(np.int64)
        yield pd.DataFrame({"a": links[:, 0], "b": links[:, 1]}).astype({"b": "Int64"})


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that connect all pairs within ``radius`` bits.

    Members of a bucket are joined to one of them, not to each other.  The rows
    of large buckets meet again under a second set of masks, which together
    with the first leave too few free bits for another large bucket.
    """
    def met(df: DataFrame, keys: list[str], most: int | None) -> DataFrame:
        return (df.repartition(*keys).sortWithinPartitions(*keys, "fp")
                  .mapInPandas(_linked(keys, radius, most), "a long, b long"))

    first = _bucketed(prints.select("fp"), covering_masks(radius), "t").select("fp", "t.mask", "t.bits")
    found = checkpointed(met(first, ["mask", "bits"], LARGE_BUCKET))
    crowded = found.where("b is null").select(F.col("a").alias("fp"))
    crowded = _bucketed(crowded.distinct(), covering_masks(radius), "t").select("fp", "t.mask", "t.bits")
    again = _bucketed(crowded, covering_masks(radius, step=7), "u").select(
        "fp", "mask", "bits", F.col("u.mask").alias("mask_2"), F.col("u.bits").alias("bits_2"))
    return found.where("b is not null").unionByName(met(again, ["mask", "bits", "mask_2", "bits_2"], None))


def components(found: DataFrame) -> DataFrame:
    """The smallest member ``root`` of each ``node``'s connected part of the links (a, b).

    Stars are widened and narrowed in turn: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones, until every
    part is one star.  Hubs are aggregated before the shuffle and joined, so
    that no node's neighbours are gathered in one place.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges = checkpointed(found.select(low, high).where("low < high").distinct())
    before = None
    while before != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()):
        before = state
        both = edges.select("low", "high").union(edges.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        wide = both.where("other > node").join(least, "node").select(F.col("root").alias("low"), F.col("other").alias("high"))
        wide = wide.where("low < high").distinct()
        least = wide.groupBy("high").agg(F.min("low").alias("root"))
        narrow = wide.join(least, "high").select("root", F.explode(F.array("low", "high")).alias("node"))
        edges = checkpointed(narrow.where("root < node").distinct().select(F.col("root").alias("low"), F.col("node").alias("high")))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def near_copies(df: DataFrame, key: list[str | Column], text: str = "text", radius: int = RADIUS) -> DataFrame:
    """Each row's ``key`` columns, its fingerprint ``fp`` and ``first``, the smallest key struct of its component.

    Equal fingerprints are always linked, also those of null, empty and
    word-less texts (0).  Repeated rows stay.  Nulls in the key sort last, so a
    null id names a component only if no member has another.
    """
    prints = checkpointed(df.select(*key, F.pandas_udf(_fingerprints, "long")(df[text]).alias("fp")))
    own = [c for c in prints.columns if c != "fp"]

    def smallest(prefix: str = "") -> Column:
        keys = [F.col(prefix + c) for c in own]
        return F.min_by(F.struct(*[k.alias(c) for k, c in zip(keys, own)]), F.struct(*[v for k in keys for v in (k.isNull(), k)])).alias("first")

    groups = prints.groupBy("fp").agg(smallest())
    parts = components(links(groups.select("fp"), radius))
    rooted = groups.join(parts, groups.fp == parts.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    firsts = rooted.groupBy("root").agg(smallest("first."))
    of_print = rooted.drop("first").join(firsts, "root").drop("root")
    return prints.join(of_print, "fp")


def near_copies_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id that links lead to from it."""
    docs = read_table(spark, data_dir, "documents")
    return near_copies(docs, ["doc_id"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))
