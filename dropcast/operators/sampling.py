"""Reproducible, key-based splits and samples.

``randomSplit`` and ``sample`` depend on partitioning, so the same seed can
select different rows on different clusters.  Hashing a key instead makes the
choice a pure function of the key: stable under repartitioning and retries,
identical for repeated rows, and expressible in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropcast.functions.hashing import keyed_keep


def assign_split(
    df: DataFrame,
    key: str,
    train_fraction: float = 0.8,
    seed: int = 42,
    purpose: str = "split",
    out: str = "split",
) -> DataFrame:
    """Add ``out`` = 'train' for keys whose hash falls below ``train_fraction``, else 'test'."""
    return df.withColumn(
        out,
        F.when(keyed_keep(purpose, seed, key, train_fraction), F.lit("train")).otherwise(F.lit("test")),
    )


def train_test_split(
    df: DataFrame, key: str | None, train_fraction: float = 0.8, seed: int = 42, purpose: str = "split"
) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test DataFrames that together hold every row.

    With ``key`` the split is a pure function of the key.  Without one it falls
    back to ``randomSplit``, whose rows depend on the partitioning: persist
    ``df`` first so both sides see the same input.
    """
    if key is None:
        train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed)
        return train, test
    keep = keyed_keep(purpose, seed, key, train_fraction)
    return df.filter(keep), df.filter(~keep)


def keyed_sample(
    df: DataFrame, key: str | None, fraction: float = 0.3, seed: int = 42, purpose: str = "sample"
) -> DataFrame:
    """Sample without replacement: rows whose key hash falls below ``fraction``.

    Without ``key`` this is Spark's Bernoulli ``sample``, which depends on the partitioning.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.filter(keyed_keep(purpose, seed, key, fraction))
