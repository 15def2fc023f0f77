"""Class-weighted logistic regression with MLlib.

The model is an MLlib ``Pipeline``: ``VectorAssembler`` (rows with a null or
NaN feature are skipped) -> ``StandardScaler`` (unweighted mean and sample
standard deviation of the training rows; a constant feature scales to 0) ->
``LogisticRegression`` with a weight column and an L2 penalty.

MLlib's solver standardizes the (already scaled) features once more with the
*weighted* deviation when it applies the penalty, so the objective is

    sum(w * logloss) / sum(w)  +  (reg / 2) * sum_j (beta_j * s_j)^2

with s_j the weighted standard deviation of scaled feature j.  Leave
``standardization`` on: turning it off changes that objective.

Gradients are computed by MLlib with tree aggregation over the cached training
partitions; only the coefficient vector travels to and from the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def assemble_features(df: DataFrame, features: Sequence[str], out: str = "features_raw") -> DataFrame:
    """Pack ``features`` into one vector column ``out``; rows with a null or NaN feature are skipped."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="skip").transform(df)


def positive_probability(probability: str = "probability") -> Column:
    """The probability of class 1 out of MLlib's probability vector column."""
    return vector_to_array(probability)[1]


def completion_pipeline(
    features: Sequence[str],
    label: str,
    weight: str,
    max_iter: int = 100,
    reg: float = 0.01,
    l1_ratio: float = 0.0,
    tol: float = 1e-6,
) -> Pipeline:
    """The unfitted assembler -> scaler -> weighted logistic regression pipeline."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_raw", handleInvalid="skip")
    scaler = StandardScaler(inputCol="features_raw", outputCol="features_scaled", withMean=True, withStd=True)
    lr = LogisticRegression(
        featuresCol="features_scaled",
        labelCol=label,
        weightCol=weight,
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=l1_ratio,
        tol=tol,
    )
    return Pipeline(stages=[assembler, scaler, lr])


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str,
    max_iter: int = 100,
    reg: float = 0.01,
    l1_ratio: float = 0.0,
    tol: float = 1e-6,
) -> PipelineModel:
    """Fit the pipeline on ``train``; raise if a class is missing from the model-ready training rows.

    The projected training rows are persisted (memory, spilling to disk) for
    the duration of the fit, so the class check, the scaler pass and the
    solver's iterations do not each recompute the upstream plan.
    """
    data = train.select(*features, F.col(label).cast("double").alias(label), F.col(weight).cast("double").alias(weight))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = data.agg(
            F.count_if(F.col(label) == 1.0).alias("pos"),
            F.count_if(F.col(label) == 0.0).alias("neg"),
            F.count_if(~F.col(label).isin(0.0, 1.0)).alias("other"),
        ).first()
        if counts["other"]:
            raise ValueError(f"labels must be 0 or 1; {counts['other']} training rows have another one")
        if counts["pos"] == 0 or counts["neg"] == 0:
            raise ValueError(
                f"training rows need both classes; got {counts['pos']} positive and {counts['neg']} negative rows"
            )
        return completion_pipeline(features, label, weight, max_iter, reg, l1_ratio, tol).fit(data)
    finally:
        data.unpersist()


def model_parameters(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """``(feature, position, mean, std, coefficient)`` per feature plus an ``(intercept)`` row at position -1."""
    scaler, lr = model.stages[1], model.stages[2]
    means, stds = scaler.mean.toArray().tolist(), scaler.std.toArray().tolist()
    coefs = lr.coefficients.toArray().tolist()
    rows = [(f, i, float(means[i]), float(stds[i]), float(coefs[i])) for i, f in enumerate(features)]
    rows.append(("(intercept)", -1, None, None, float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, position int, mean double, std double, coefficient double")


def standardize(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``scaled``: the training-fitted standardization as ``array<double>``."""
    assembled = model.stages[0].transform(df)
    scaled = model.stages[1].transform(assembled)
    return scaled.select(*keep, vector_to_array("features_scaled").alias("scaled"))


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``margin, p0, p1, prediction``; prediction is 1.0 only when p1 > 0.5."""
    out = model.transform(df)
    raw = vector_to_array("rawPrediction")
    prob = vector_to_array("probability")
    return out.select(
        *keep,
        raw[1].alias("margin"),
        prob[0].alias("p0"),
        positive_probability("probability").alias("p1"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def feature_importance(parameters: DataFrame) -> DataFrame:
    """``(feature, coefficient, importance, rank, is_top)`` from a :func:`model_parameters` table.

    importance = |coefficient|; rank 1..k ascending, ties kept in feature
    order; every feature equal to the largest importance is flagged.  The
    windows run over the k feature rows only.
    """
    feats = parameters.filter(F.col("position") >= 0).select(
        "feature", "position", "coefficient", F.abs("coefficient").alias("importance")
    )
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("importance").asc(), F.col("position").asc())
    top = F.max("importance").over(Window.partitionBy(F.lit(0)))
    return feats.select(
        "feature",
        "coefficient",
        "importance",
        F.row_number().over(order).cast("int").alias("rank"),
        (F.col("importance") == top).alias("is_top"),
    )
