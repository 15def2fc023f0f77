"""Order-preserving bucket numbers from sorted cut points.

Used to split a globally ordered computation (running sums over scores,
running maxima over arrival order) into balanced ranges that Spark can process
in parallel.  The cut points usually come from ``approxQuantile`` so every
bucket holds about the same number of rows even when values are skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_index(value: Column, cuts: Sequence[float]) -> Column:
    """Number of cut points <= ``value``: bucket 0 .. len(cuts), ascending with ``value``. Null gives null."""
    ordered = sorted(set(cuts))
    numbers = _numbers(ordered)
    return F.when(value.isNotNull(), _search(lambda k: F.get(numbers, k) <= value, len(ordered)))


def pair_bucket_index(first: Column, second: Column, cuts: Sequence[tuple[float, float]]) -> Column:
    """Like :func:`bucket_index` for pairs of numbers, compared by ``first``, then by ``second``, where null is lowest."""
    ordered = sorted(set(cuts))
    firsts, seconds = _numbers([a for a, _ in ordered]), _numbers([b for _, b in ordered])
    second = F.coalesce(second.cast("double"), F.lit(float("-inf")))
    return _search(
        lambda k: (F.get(firsts, k) < first) | ((F.get(firsts, k) == first) & (F.get(seconds, k) <= second)), len(ordered)
    )


def _numbers(values: Sequence[float]) -> Column:
    """A constant array of doubles, which the optimizer holds as one value however long it is."""
    if not values:
        return F.array().cast("array<double>")
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


def _search(reached: Callable[[Column], Column], n: int) -> Column:
    """Binary search: how many of ``n`` ascending cuts are ``reached``, a condition on a cut's position.

    The size of the expression doesn't depend on ``n``.  A step past the end
    reads null, compares as unknown and isn't taken.
    """
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(n.bit_length()))]).cast("array<int>")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(reached(at + step - 1), at + step).otherwise(at))
