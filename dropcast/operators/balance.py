"""Inverse-frequency class weights for a rare binary outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _class_key(label: str, positive: int) -> Column:
    # Any label other than the positive class takes the negative class's weight.
    return F.when(F.col(label) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def class_totals(df: DataFrame, label: str, positive: int = 1, negative: int = 0) -> DataFrame:
    """One row ``(n_total, n_positive, n_negative)`` from a single global aggregate (partial per task)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col(label) == F.lit(positive)).alias("n_positive"),
        F.count_if(F.col(label) == F.lit(negative)).alias("n_negative"),
    )


def weights_from_totals(totals: DataFrame, positive: int = 1, negative: int = 0) -> DataFrame:
    """Two rows ``(label, n, weight)`` with weight = total / (2 * class count).

    A class without rows raises an error when the plan runs instead of
    producing an infinite weight.
    """
    rows = totals.select(
        F.col("n_total"),
        F.inline(
            F.array(
                F.struct(F.lit(negative).alias("label"), F.col("n_negative").alias("n")),
                F.struct(F.lit(positive).alias("label"), F.col("n_positive").alias("n")),
            )
        ),
    )
    weight = F.when(
        F.col("n") == 0,
        F.raise_error(F.lit("class weights need rows of both classes; one class has none")),
    ).otherwise(F.col("n_total").cast("double") / (F.lit(2.0) * F.col("n")))
    return rows.select(F.col("label").cast("int").alias("label"), F.col("n"), weight.cast("double").alias("weight"))


def class_weights(df: DataFrame, label: str, positive: int = 1, negative: int = 0) -> DataFrame:
    """``(label, weight)`` for both classes from all rows of ``df``."""
    return weights_from_totals(class_totals(df, label, positive, negative), positive, negative).select("label", "weight")


def attach_weights(
    df: DataFrame,
    label: str,
    weights: DataFrame | None = None,
    out: str = "classWeight",
    positive: int = 1,
    negative: int = 0,
) -> DataFrame:
    """Add each row's class weight as column ``out``.

    ``weights`` defaults to :func:`class_weights` over ``df`` itself.  The
    weight table holds exactly two rows, so it is broadcast and the join is a
    map-side hash join with no shuffle of ``df``.
    """
    w = weights if weights is not None else class_weights(df, label, positive, negative)
    lookup = w.select(
        F.when(F.col("label") == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).alias("_class"),
        F.col("weight").alias(out),
    )
    joined = df.withColumn("_class", _class_key(label, positive)).join(F.broadcast(lookup), "_class")
    return joined.select(*df.columns, out)


def weight_literal(label: str, weight_positive: float, weight_negative: float, positive: int = 1) -> Column:
    """Weight column from two already computed weights (no join)."""
    return F.when(F.col(label) == F.lit(positive), F.lit(float(weight_positive))).otherwise(
        F.lit(float(weight_negative))
    )
