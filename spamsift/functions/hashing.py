"""Seeded, partition-independent row hash used for sampling and splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(*cols: str | Column, seed: int = 42) -> Column:
    """First 15 hex digits of md5(seed ':' key) as a non-negative BIGINT.

    The key is the listed columns joined with ':'.  The value depends only on
    the row's key and the seed, never on partitioning, so every operator that
    orders rows by it is reproducible.  60 bits leave the top bits free for
    bucketing (``hash_bucket``).
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    key = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


HASH_BITS = 60


def hash_bucket(h: Column, buckets_log2: int = 10) -> Column:
    """Top ``buckets_log2`` bits of a ``seeded_hash`` value: a monotone bucket."""
    return F.shiftright(h, HASH_BITS - buckets_log2)
