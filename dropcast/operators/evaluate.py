"""Evaluation of a scored table ``(label, score, prediction)``.

Nothing here collects rows: every metric is an aggregate, and the ROC curve is
computed exactly without a single-partition window over all scores.

ROC plan:

1. group by score into positive and negative counts (ties form one step);
2. cut the distinct scores into balanced, order-preserving buckets at
   approximate quantiles;
3. take running sums in descending score order *within* each bucket (one
   shuffle on the bucket number, work spread over all buckets);
4. add the totals of all higher buckets, a table with one row per bucket that
   is broadcast back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropcast.functions.buckets import bucket_index

#: Score ranges per shuffle partition; several small ones even out the tasks they are dealt over.
BUCKETS_PER_PARTITION = 4


def _label_is(label: str, value) -> Column:
    return F.coalesce(F.col(label) == F.lit(value), F.lit(False))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``accuracy``: share of rows with prediction equal to the label; null without rows."""
    hit = F.when(F.col(label).cast("double") == F.col(prediction).cast("double"), F.lit(1.0)).otherwise(F.lit(0.0))
    return scored.agg(F.avg(hit).alias("accuracy"))


def confusion_matrix(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", classes=(0, 1)
) -> DataFrame:
    """``(actual, predicted, n)`` for every pair of ``classes``, empty cells included, in one pass."""
    aggs = []
    for a in classes:
        for p in classes:
            hit = (F.col(label).cast("double") == float(a)) & (F.col(prediction).cast("double") == float(p))
            aggs.append(F.count_if(F.coalesce(hit, F.lit(False))).alias(f"c_{a}_{p}"))
    wide = scored.agg(*aggs)
    cells = [
        F.struct(F.lit(a).cast("int").alias("actual"), F.lit(p).cast("int").alias("predicted"), F.col(f"c_{a}_{p}").alias("n"))
        for a in classes
        for p in classes
    ]
    return wide.select(F.inline(F.array(*cells)))


def outcome_cells(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(a, p, n)``: rows per (label, predicted class) as doubles; at most classes^2 rows."""
    return scored.groupBy(
        F.col(label).cast("double").alias("a"), F.col(prediction).cast("double").alias("p")
    ).agg(F.count(F.lit(1)).alias("n"))


def _in_cell(actual: float, predicted: float) -> Callable[[Column], Column]:
    return lambda cell: (cell["a"] == actual) & (cell["p"] == predicted)


def outcome_measures(scored: DataFrame, label: str = "label", prediction: str = "prediction", cells: bool = False) -> DataFrame:
    """``(metric, value)`` rows for accuracy and weighted F1, with ``cells`` also for tn, fp, fn and tp.

    All come from one pass over the rows and the few (label, prediction) counts
    it leaves.  Accuracy and F1 are null without rows.
    """
    counts = outcome_cells(scored, label, prediction).agg(F.collect_list(F.struct("a", "p", "n")).alias("cells"))

    def rows_where(condition: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("cells", condition), F.lit(0).cast("long"), lambda total, cell: total + cell["n"])

    def f1_share(total: Column, kind: Column) -> Column:
        labelled, predicted = rows_where(lambda c: c["a"].eqNullSafe(kind)), rows_where(lambda c: c["p"] == kind)
        hits = rows_where(lambda c: (c["a"] == kind) & (c["p"] == kind))
        return total + F.when(hits > 0, 2.0 * hits / (labelled + predicted) * labelled).otherwise(0.0)

    n = rows_where(lambda c: F.lit(True))
    kinds = F.array_distinct(F.transform("cells", lambda c: c["a"]))
    values = {
        "accuracy": F.try_divide(rows_where(lambda c: c["a"] == c["p"]), n),
        "weighted_f1": F.try_divide(F.aggregate(kinds, F.lit(0.0), f1_share), n),
    }
    if cells:
        for name, actual, predicted in (("tn", 0.0, 0.0), ("fp", 0.0, 1.0), ("fn", 1.0, 0.0), ("tp", 1.0, 1.0)):
            values[name] = rows_where(_in_cell(actual, predicted)).cast("double")
    return counts.select(F.inline(F.array(*(F.struct(F.lit(k).alias("metric"), v.alias("value")) for k, v in values.items()))))


def weighted_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``weighted_f1``: per-class F1 averaged by each class's share of true labels.

    F1_c = 2 tp_c / (rows labelled c + rows predicted c), 0 when tp_c = 0.
    Works on the (label, prediction) count table, which has at most
    classes^2 rows whatever the data size.
    """
    return outcome_measures(scored, label, prediction).where("metric = 'weighted_f1'").select(F.col("value").alias("weighted_f1"))


def _score_counts(scored: DataFrame, label: str, score: str, positive, negative) -> DataFrame:
    return scored.filter(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(_label_is(label, positive)).alias("p"), F.count_if(_label_is(label, negative)).alias("n")
    )


def _bucket_count(scored: DataFrame) -> int:
    return BUCKETS_PER_PARTITION * int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def roc_table(
    scored: DataFrame,
    label: str = "label",
    score: str = "score",
    positive=1,
    negative=0,
    buckets: int | None = None,
) -> DataFrame:
    """Per distinct score: ``threshold, p, n, tp, fp, total_p, total_n, is_first``.

    tp/fp count the rows scoring >= threshold; ``is_first`` marks the highest
    score.  The quantile cut points (at most ``buckets`` - 1 numbers) are the
    only values that reach the driver.
    """
    counts = _score_counts(scored, label, score, positive, negative)
    k = buckets or _bucket_count(scored)
    cuts = []
    if k > 1:
        # Cut points from the raw scores: a one-column scan, no shuffle.  A score
        # shared by many rows collapses to one per-score row, so its bucket only
        # gets smaller.
        probs = [i / k for i in range(1, k)]
        raw = scored.select(F.col(score).cast("double").alias("s")).filter(F.col("s").isNotNull())
        cuts = sorted({c for c in raw.approxQuantile("s", probs, 1.0 / (4 * k)) if c is not None})
    with_bucket = counts.withColumn("bucket", bucket_index(F.col("threshold"), cuts))
    # Bucket totals straight from the scored rows (a scan with a k-row partial
    # aggregate), so the per-score aggregate above runs only once.
    per_bucket = (
        scored.filter(F.col(score).isNotNull())
        .groupBy(bucket_index(F.col(score).cast("double"), cuts).alias("bucket"))
        .agg(
            F.count_if(_label_is(label, positive)).alias("bp"),
            F.count_if(_label_is(label, negative)).alias("bn"),
        )
    )
    higher = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("bp").over(higher), F.lit(0)).alias("p_above"),
        F.coalesce(F.sum("bn").over(higher), F.lit(0)).alias("n_above"),
        F.sum("bp").over(everything).alias("total_p"),
        F.sum("bn").over(everything).alias("total_n"),
        (F.col("bucket") == F.max("bucket").over(everything)).alias("top_bucket"),
    )
    in_bucket = Window.partitionBy("bucket").orderBy(F.col("threshold").desc())
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_bucket.join(F.broadcast(offsets), "bucket").select(
        "threshold",
        "p",
        "n",
        (F.col("p_above") + F.sum("p").over(running)).alias("tp"),
        (F.col("n_above") + F.sum("n").over(running)).alias("fp"),
        "total_p",
        "total_n",
        (F.col("top_bucket") & (F.row_number().over(in_bucket) == 1)).alias("is_first"),
    )


def roc_curve(
    scored: DataFrame, label: str = "label", score: str = "score", positive=1, negative=0, buckets: int | None = None
) -> DataFrame:
    """``(threshold, fpr, tpr)`` per distinct score plus the origin (null threshold); no rows if a class is absent.

    The origin is emitted next to the highest score, so the whole curve comes
    from one pass over the per-score counts.
    """
    table = roc_table(scored, label, score, positive, negative, buckets).filter(
        (F.col("total_p") > 0) & (F.col("total_n") > 0)
    )
    point = F.struct(
        F.col("threshold").alias("threshold"),
        (F.col("fp") / F.col("total_n")).alias("fpr"),
        (F.col("tp") / F.col("total_p")).alias("tpr"),
    )
    origin = F.struct(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    rows = F.when(F.col("is_first"), F.array(origin, point)).otherwise(F.array(point))
    return table.select(F.inline(rows))


def roc_auc(
    scored: DataFrame, label: str = "label", score: str = "score", positive=1, negative=0, buckets: int | None = None
) -> DataFrame:
    """One row ``roc_auc``: P(positive scores above negative), ties counting one half; null if a class is absent.

    Equals the trapezoid area under :func:`roc_curve`:
    sum over scores of n * (tp - p / 2) / (P * N).
    """
    return area_under_curve(roc_table(scored, label, score, positive, negative, buckets))


def area_under_curve(table: DataFrame) -> DataFrame:
    """One row ``roc_auc`` from the counts of :func:`roc_table`; in doubles, as products of large counts leave a long."""
    area = F.sum(F.col("n") * (F.col("tp") - F.col("p") / 2.0))
    total_p, total_n = F.max("total_p"), F.max("total_n")
    return table.agg(
        F.when((total_p > 0) & (total_n > 0), area / (total_p.cast("double") * total_n)).cast("double").alias("roc_auc")
    )


def calibration(scored: DataFrame, label: str = "label", score: str = "score", groups: int = 10) -> DataFrame:
    """Predicted against observed rate of the positive class, by groups of rising score.

    ``(decile, n, n_completed, mean_score, completion_rate)``.  A row's group is
    1 + floor(groups * b / N) with b the number of rows that score strictly
    lower, so equal scores share a group.  Rows with a null score or a label
    other than 0 and 1 are left out.
    """
    rows = F.col("p") + F.col("n")
    table = roc_table(scored, label, score).filter(rows > 0)
    group = F.expr(f"cast(1 + ({groups} * (total_p + total_n - tp - fp)) div (total_p + total_n) as int)")
    return (
        table.groupBy(group.alias("decile"))
        .agg(F.sum(rows).alias("n"), F.sum("p").alias("n_completed"), F.sum(F.col("threshold") * rows).alias("_scores"))
        .select(
            "decile",
            "n",
            "n_completed",
            (F.col("_scores") / F.col("n")).alias("mean_score"),
            (F.col("n_completed") / F.col("n")).alias("completion_rate"),
        )
    )


def group_metrics(scored: DataFrame, dimensions: Sequence[str], label: str = "label") -> DataFrame:
    """Recall and false-positive rate for every value of each of the text columns ``dimensions``.

    ``(dimension, group_value, n, n_completed, n_predicted, recall, false_positive_rate)``; null is a group of its
    own, and a rate without rows to take it from is null.
    """
    groups = [F.struct(F.lit(name).alias("dimension"), F.col(name).alias("group_value")) for name in dimensions]
    rows = scored.select(F.col(label).alias("_label"), (F.col("prediction") == 1.0).alias("_hit"), F.inline(F.array(*groups)))
    completed, dropped = F.col("_label") == 1, F.col("_label") == 0
    rate = lambda of: F.try_divide(F.count_if(of & F.col("_hit")), F.count_if(of))
    return rows.groupBy("dimension", "group_value").agg(
        F.count("*").alias("n"),
        F.count_if(completed).alias("n_completed"),
        F.count_if("_hit").alias("n_predicted"),
        rate(completed).alias("recall"),
        rate(dropped).alias("false_positive_rate"),
    )


def roc_auc_binned(
    scored: DataFrame, label: str = "label", score: str = "score", num_bins: int = 1000
) -> DataFrame:
    """One row ``roc_auc`` from MLlib's evaluator, which thins the curve to about ``num_bins`` thresholds.

    Null when a class is absent (the evaluator itself would report 0 or 1).
    """
    spark = scored.sparkSession
    data = scored.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("score"))
    classes = data.agg(
        F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("n")
    ).first()
    value = None
    if classes["p"] > 0 and classes["n"] > 0:
        evaluator = BinaryClassificationEvaluator(
            labelCol="label", rawPredictionCol="score", metricName="areaUnderROC", numBins=num_bins
        )
        value = float(evaluator.evaluate(data))
    return spark.createDataFrame([(value,)], "roc_auc double")


def metrics_summary(
    scored: DataFrame, label: str = "label", score: str = "score", prediction: str = "prediction", cells: bool = False
) -> DataFrame:
    """``(metric, value)`` rows for accuracy, weighted F1 and exact ROC AUC, with ``cells`` also for the confusion counts."""
    auc = roc_auc(scored, label, score).select(F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("value"))
    return outcome_measures(scored, label, prediction, cells).unionByName(auc)
