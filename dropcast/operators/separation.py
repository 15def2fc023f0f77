"""How well each of many columns alone separates two classes.

The area under the ROC curve of every column comes from the same few passes,
however many columns there are.  Rows are first counted per column and value, so
a value that many rows share is one row from there on.  Running counts are then
taken within ranges of about equal size, and a small table with one row per
column and range adds up what lies above each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropcast.functions.buckets import bucket_index


def column_separation(
    rows: DataFrame, columns: Sequence[str], label: str, positive=1, negative=0, ranges: int | None = None
) -> DataFrame:
    """``(column_name, n, n_positive, roc_auc)`` for each of the numeric ``columns``, with its value as the score.

    ``roc_auc`` is the probability that a random positive row has a larger value
    than a random negative one, equal values counting one half; null if either
    class has no values.  Null and NaN are left out, for that column only.
    """
    spark = rows.sparkSession
    k = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    numbers = rows.select(F.col(label).alias("_label"), *(F.col(name).cast("double").alias(name) for name in columns))
    # At most k - 1 cut points per column reach the driver.
    cuts = numbers.approxQuantile(list(columns), [i / k for i in range(1, k)], 1 / (4 * k)) if k > 1 else [[]] * len(columns)
    values = F.array(
        *(
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), bucket_index(F.col(name), own).alias("range"))
            for name, own in zip(columns, cuts, strict=True)
        )
    )
    counts = (
        numbers.select("_label", F.inline(values))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("column_name", "range", "value")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("_label") == positive).alias("p"),
            F.count_if(F.col("_label") == negative).alias("q"),
        )
    )
    # Areas are sums of doubles: products of large counts leave a long.
    above = Window.partitionBy("column_name", "range").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("q") * (F.coalesce(F.sum("p").over(above), F.lit(0)) + F.col("p") / 2)
    per_range = counts.withColumn("wins", wins).groupBy("column_name", "range").agg(
        *(F.sum(name).alias(name) for name in ("n", "p", "q", "wins"))
    )
    higher = Window.partitionBy("column_name").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    across = F.col("q").cast("double") * F.coalesce(F.sum("p").over(higher), F.lit(0))
    areas = per_range.withColumn("wins", F.col("wins") + across).groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.sum("p").alias("n_positive"),
        F.try_divide(F.sum("wins"), F.sum("p").cast("double") * F.sum("q")).alias("roc_auc"),
    )
    named = spark.createDataFrame([(name,) for name in columns], "column_name string")
    return named.join(areas, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_positive", F.lit(0)).alias("n_positive"), "roc_auc"
    )
