"""Reproducible per-key pseudo-random numbers for splits and samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def keyed_uniform(purpose: str, seed: int, key: Column | str) -> Column:
    """Integer in [0, 2^32) from the first 8 hex digits of md5('<purpose>:<seed>:<key>').

    The value depends only on the key, never on partitioning or row order, so
    repeated rows always land on the same side of any threshold, and different
    purposes (a split and a sample) are independent of each other.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_keep(purpose: str, seed: int, key: Column | str, fraction: float) -> Column:
    """True for the keys whose :func:`keyed_uniform` falls below ``fraction * 2^32``."""
    return keyed_uniform(purpose, seed, key) < F.lit(fraction * TWO_POW_32)
