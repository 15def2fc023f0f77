"""Row numbers and running totals within groups of any size.

A window over a whole group would put a hot group into one task.  Here the rows
of all groups are dealt over buckets by a hash, the buckets are summed up first,
and each row adds its place within its bucket to the total of the buckets before
it.  Both steps see about the square root of the number of rows at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(frame: DataFrame, group: str, order: list[str], value: Column, name: str, rows: int) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows before this one in its ``group``.

    Rows are ordered by a hash of the columns ``order``, which should tell rows
    apart; rows that agree in all of them are interchangeable.  ``rows`` is the
    number of rows, at least roughly.  Null is a group of its own.
    """
    buckets = max(1, math.isqrt(max(rows, 1)))
    place = F.xxhash64(*order)
    dealt = frame.withColumn("_place", place).withColumn("_bucket", F.pmod(F.col("_place"), F.lit(buckets)))
    dealt = dealt.withColumn("_value", value.cast("long"))
    sums = dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_of")).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0).cast("long"))).drop("_sum")
    # All rows of a bucket lie together, so the window below needs no further shuffle and no group gathers in one task.
    within = (
        Window.partitionBy("_bucket", group)
        .orderBy("_place", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dealt = dealt.repartition("_bucket").withColumn("_inside", F.coalesce(F.sum("_value").over(within), F.lit(0).cast("long")))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of"))
    return (
        dealt.join(sums, same)
        .withColumn(name, F.col("_base") + F.col("_inside"))
        .drop("_place", "_bucket", "_value", "_group", "_of", "_base", "_inside")
    )
