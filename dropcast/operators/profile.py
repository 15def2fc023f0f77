"""Counts, breakdowns, correlations and histograms: the data behind the report charts.

Every operator is one or two aggregations with map-side partial aggregation,
so a hot group (one course holding a large share of rows) is combined inside
each task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropcast.functions.numeric import nan_to_null


def row_audit(df: DataFrame, keep: Column) -> DataFrame:
    """One row ``(n_loaded, n_clean)``: all rows and the rows ``keep`` accepts, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("n_loaded"), F.count_if(keep).alias("n_clean"))


def rule_audit(df: DataFrame, rules: Mapping[str, Column], keep: Column) -> DataFrame:
    """Per rule: rows it flags over all rows (``n_all``) and over rows ``keep`` accepts (``n_kept``).

    All rules are counted in a single aggregate pass, then unpivoted.
    """
    aggs = []
    for i, cond in enumerate(rules.values()):
        flagged = F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(flagged).alias(f"a{i}"))
        aggs.append(F.count_if(flagged & F.coalesce(keep, F.lit(False))).alias(f"k{i}"))
    wide = df.agg(*aggs)
    pairs = [
        F.struct(F.lit(name).alias("rule"), F.col(f"a{i}").alias("n_all"), F.col(f"k{i}").alias("n_kept"))
        for i, name in enumerate(rules)
    ]
    return wide.select(F.inline(F.array(*pairs)))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """``(label, n)``: rows per distinct label value, ascending by label."""
    return df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n")).orderBy("label")


def class_share(df: DataFrame, label: str) -> DataFrame:
    """``(label, n, pct)`` with pct = 100 * n / all rows.

    The window runs over the handful of aggregated class rows, not over data rows.
    """
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("label", "n", (F.lit(100.0) * F.col("n") / total).alias("pct")).orderBy("label")


def outcome_counts(df: DataFrame, by: str, label: str) -> DataFrame:
    """``(by, label, n)`` for every (group, label) pair that occurs; a null group is its own group."""
    return df.groupBy(F.col(by), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def outcome_pivot(df: DataFrame, by: str, label: str, negative: int = 0, positive: int = 1) -> DataFrame:
    """``(by, dropout, completed)``: both classes side by side, an absent class counted as 0."""
    return df.groupBy(F.col(by)).agg(
        F.count_if(F.col(label) == F.lit(negative)).alias("dropout"),
        F.count_if(F.col(label) == F.lit(positive)).alias("completed"),
    )


def completion_rates(df: DataFrame, by: str, label: str, positive: int = 1) -> DataFrame:
    """``(by, enrolled, completed, completion_rate, rank)``; rank 1 is the most enrolled group.

    The rank window orders the aggregated groups (one row per group), whose
    number is bounded by the catalogue of groups, not by the data volume.
    """
    per_group = df.groupBy(F.col(by)).agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.count_if(F.col(label) == F.lit(positive)).alias("completed"),
    )
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("enrolled").desc(), F.col(by).asc_nulls_first())
    return per_group.select(
        F.col(by),
        F.col("enrolled"),
        F.col("completed"),
        (F.col("completed") / F.col("enrolled")).alias("completion_rate"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, r)``: Pearson correlation for every ordered pair of ``cols``.

    Each pair uses the rows where both values are present and not NaN.  r is
    null with fewer than two such rows or a column that is constant over them;
    the diagonal is exactly 1.0 where defined.

    Plan (the distributed Gram-matrix method): one small aggregate gives each
    column's mean (k numbers to the driver), used to shift the values for
    numerical stability; then every task reduces its Arrow batches to one
    row of k x k matrices of pairwise-complete counts, sums, squares,
    products, minima and maxima (NumPy matrix products), and Spark adds up
    the k^2 cells across tasks.  Work per row is one pass over k columns; nothing proportional to
    the data size reaches one task or the driver.
    """
    cols = list(cols)
    k = len(cols)

    def pair_sums(batches):
        """All Arrow batches of one task -> one row of pairwise-complete sums as flattened k x k matrices.

        With m the presence mask and z the values (0 where absent), entry (i, j)
        of ``n`` counts rows where both columns are present, ``sx`` sums column
        i over those rows, ``sxx`` its squares and ``sxy`` the products; each is
        a matrix product per batch, added up over the task.  ``lo``/``hi`` hold
        column i's minimum and maximum over the same rows, so a constant column
        is recognised exactly rather than through a rounding-prone variance.
        """
        import numpy as np
        import pandas as pd

        n = sx = sxx = sxy = None
        lo = np.full((k, k), np.inf)
        hi = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            if x.shape[0] == 0:
                continue
            present = ~np.isnan(x)
            m = present.astype("float64")
            z = np.where(present, x, 0.0)
            parts = (m.T @ m, z.T @ m, (z * z).T @ m, z.T @ z)
            if n is None:
                n, sx, sxx, sxy = parts
            else:
                n, sx, sxx, sxy = n + parts[0], sx + parts[1], sxx + parts[2], sxy + parts[3]
            for j in range(k):
                rows = present & present[:, [j]]
                lo[:, j] = np.minimum(lo[:, j], np.where(rows, x, np.inf).min(axis=0))
                hi[:, j] = np.maximum(hi[:, j], np.where(rows, x, -np.inf).max(axis=0))
        if n is not None:
            # Transposes give cell (i, j) column j's sums over the same rows.
            yield pd.DataFrame(
                {
                    "n": [n.ravel()],
                    "sx": [sx.ravel()],
                    "sxx": [sxx.ravel()],
                    "sy": [sx.T.ravel()],
                    "syy": [sxx.T.ravel()],
                    "sxy": [sxy.ravel()],
                    "lo": [lo.ravel()],
                    "hi": [hi.ravel()],
                    "lo_y": [lo.T.ravel()],
                    "hi_y": [hi.T.ravel()],
                }
            )

    values = df.select(*[nan_to_null(c).alias(f"c{i}") for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(f"c{i}").alias(f"m{i}") for i in range(k)]).first()
    shift = [float(means[f"m{i}"]) if means[f"m{i}"] is not None else 0.0 for i in range(k)]
    centered = values.select(*[(F.col(f"c{i}") - F.lit(shift[i])).alias(f"c{i}") for i in range(k)])
    matrix = T.ArrayType(T.DoubleType())
    fields = ("n", "sx", "sxx", "sy", "syy", "sxy", "lo", "hi", "lo_y", "hi_y")
    schema = T.StructType([T.StructField(name, matrix) for name in fields])
    # pair_sums is a closure, so it travels to the Python workers by value.
    partial = centered.mapInPandas(pair_sums, schema)
    cells = partial.select(F.posexplode(F.arrays_zip(*fields)).alias("cell", "v"))
    sums = cells.groupBy("cell").agg(
        *[F.sum(f"v.{f}").alias(f) for f in ("n", "sx", "sxx", "sy", "syy", "sxy")],
        F.min("v.lo").alias("lo"),
        F.max("v.hi").alias("hi"),
        F.min("v.lo_y").alias("lo_y"),
        F.max("v.hi_y").alias("hi_y"),
    )
    # Every one of the k x k cells is reported, also when no row reached it.
    index = df.sparkSession.range(k * k).select(F.col("id").cast("int").alias("cell"))
    grid = index.join(sums, "cell", "left").select(
        (F.col("cell") / k).cast("int").alias("i"),
        (F.col("cell") % k).cast("int").alias("j"),
        F.coalesce(F.col("n"), F.lit(0.0)).alias("n"),
        "sx",
        "sxx",
        "sy",
        "syy",
        "sxy",
        "lo",
        "hi",
        "lo_y",
        "hi_y",
    )
    n = F.col("n")
    var_x = F.col("sxx") - F.col("sx") * F.col("sx") / n
    var_y = F.col("syy") - F.col("sy") * F.col("sy") / n
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    defined = (n >= 2) & (F.col("hi") > F.col("lo")) & (F.col("hi_y") > F.col("lo_y"))
    r = F.when(defined & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_x * var_y)))
    )
    # r comes from the upper triangle only and is mirrored, so r(a, b) = r(b, a) exactly.
    upper = grid.filter(F.col("i") <= F.col("j")).select("i", "j", r.alias("r"))
    ij = F.struct(F.col("i").alias("a"), F.col("j").alias("b"))
    ji = F.struct(F.col("j").alias("a"), F.col("i").alias("b"))
    mirrored = upper.select(
        F.explode(F.when(F.col("i") == F.col("j"), F.array(ij)).otherwise(F.array(ij, ji))).alias("ab"), "r"
    )
    names = F.array(*[F.lit(c) for c in cols])
    return mirrored.select(
        F.element_at(names, F.col("ab.a") + 1).alias("col_a"),
        F.element_at(names, F.col("ab.b") + 1).alias("col_b"),
        "r",
    )


def class_histogram(
    df: DataFrame,
    cols: Sequence[str],
    label: str,
    bins: int = 40,
    labels: Sequence[int] = (0, 1),
) -> DataFrame:
    """``(feature, label, bin, lo, hi, n, density)``: per (feature, class) equal-width histograms.

    Each (feature, class) pair gets its own ``bins`` bins over its own minimum
    and maximum (min - 0.5 .. max + 0.5 for a constant), the last bin holding
    the maximum; empty bins are emitted with n = 0 and
    density = n / (values of that class * bin width).

    Plan: unpivot -> one aggregate for ranges (a handful of rows, broadcast) ->
    bin each value -> one aggregate of counts -> per pair, its at most
    ``bins`` counts gathered into a map and expanded to every bin.
    """
    long = df.select(
        F.col(label).alias("label"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), nan_to_null(c).alias("x")) for c in cols])),
    ).filter(F.col("x").isNotNull() & F.col("label").isin(*labels))

    ranges = long.groupBy("feature", "label").agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.count(F.lit(1)).alias("n_class")
    )
    constant = F.col("x_max") == F.col("x_min")
    ranges = ranges.select(
        "feature",
        "label",
        "n_class",
        F.when(constant, F.col("x_min") - 0.5).otherwise(F.col("x_min")).alias("lo0"),
        F.when(constant, F.col("x_max") + 0.5).otherwise(F.col("x_max")).alias("hi0"),
    ).withColumn("width", (F.col("hi0") - F.col("lo0")) / F.lit(float(bins)))

    # First guess from the scaled position, then correct by one bin where
    # floating-point rounding put a value on the wrong side of an edge.
    x, lo0, hi0, w = F.col("x"), F.col("lo0"), F.col("hi0"), F.col("width")
    guess = F.least(F.floor(F.lit(float(bins)) * (x - lo0) / (hi0 - lo0)).cast("int"), F.lit(bins - 1))
    fixed = (
        F.when(x < lo0 + guess * w, guess - 1)
        .when((guess < bins - 1) & (x >= lo0 + (guess + 1) * w), guess + 1)
        .otherwise(guess)
    )
    # Range columns ride along as grouping keys (they are fixed per pair).  The
    # non-empty bins of each pair (at most ``bins`` rows) are then gathered into
    # one map per pair and expanded to every bin, so empty bins appear without
    # joining the counts back to a separately built grid.
    keys = ["feature", "label", "n_class", "lo0", "hi0", "width"]
    counts = (
        long.join(F.broadcast(ranges), ["feature", "label"])
        .select(*keys, fixed.alias("bin"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_pair = counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("bin_n"))
    expanded = per_pair.select(*keys, "bin_n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo = F.col("lo0") + F.col("bin") * F.col("width")
    hi = F.when(F.col("bin") == bins - 1, F.col("hi0")).otherwise(F.col("lo0") + (F.col("bin") + 1) * F.col("width"))
    n = F.coalesce(F.element_at("bin_n", F.col("bin")), F.lit(0)).cast("bigint")
    return expanded.select(
        "feature",
        F.col("label").cast("int").alias("label"),
        F.col("bin").cast("int").alias("bin"),
        lo.alias("lo"),
        hi.alias("hi"),
        n.alias("n"),
        "n_class",
    ).select(
        "feature",
        "label",
        "bin",
        "lo",
        "hi",
        "n",
        (F.col("n") / (F.col("n_class") * (F.col("hi") - F.col("lo")))).alias("density"),
    )
