"""Row filters and null policies.

Each operator is a plain ``DataFrame -> DataFrame`` function, so they compose
with ``DataFrame.transform`` and stay lazy: Catalyst merges the filters,
pushes them into the Parquet scan and collapses the projections.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropcast.functions.numeric import decimal_text


def present(df: DataFrame, cols: Iterable[str]) -> Column:
    """Predicate: no null in ``cols`` (and no NaN in floating-point ones)."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null (or NaN, for floating columns) in any of ``cols``.

    Written as ``IS NOT NULL`` predicates so the Parquet scan can skip data.
    """
    return df.filter(present(df, cols))


def non_negative(cols: Iterable[str]) -> Column:
    """Predicate: every column in ``cols`` is present and >= 0; never null, so safe inside ``NOT``.

    ``IS NOT NULL AND >= 0`` is false (not null) for a null value and is
    pushed down to the Parquet scan as two simple filters.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) >= 0)
    return cond


def filter_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose ``cols`` are all present and >= 0; zero is kept, null is dropped."""
    return df.filter(non_negative(cols))


def null_sentinel(df: DataFrame, col: str, value) -> DataFrame:
    """Turn exactly ``value`` in ``col`` into null; every other value, null included, stays."""
    return df.withColumn(col, F.when(F.col(col) != F.lit(value), F.col(col)))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with the given default (NaN is not filled)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def text_to_number(df: DataFrame, col: str, default: float = 0.0, out: str | None = None) -> DataFrame:
    """Convert decimal text in ``col`` to a double; null, empty and unreadable text give ``default``."""
    return df.withColumn(out or col, decimal_text(col, default))


def cast_or_default(df: DataFrame, col: str, to: str = "double", default=0.0) -> DataFrame:
    """Cast ``col`` to ``to`` with ``try_cast``; values that do not cast, and nulls, become ``default``.

    Never raises, whatever the session's ANSI setting; NaN also becomes
    ``default`` for floating-point targets.
    """
    value = F.col(col).try_cast(to)
    if to in ("double", "float"):
        value = F.when(~F.isnan(value), value)
    return df.withColumn(col, F.coalesce(value, F.lit(default).cast(to)))


def select_features(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Project ``keep`` then ``features`` in order, refusing any column listed in ``exclude``."""
    cols = list(keep) + list(features)
    leaked = [c for c in cols if c in set(exclude)]
    if leaked:
        raise ValueError(f"excluded columns requested: {leaked}")
    return df.select(*cols)
