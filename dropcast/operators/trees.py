"""Class-weighted tree models with MLlib: a random forest and gradient-boosted trees.

MLlib grows all trees of a level together from histograms that the tasks add up,
so no task and no driver ever holds the training rows.  Tree models need no
scaling, and :func:`dropcast.operators.model.predict` applies them like the logistic one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rare completions need leaves that hold a share of the weight, not a number of rows.
FOREST = {"numTrees": 60, "maxDepth": 8, "minWeightFractionPerNode": 0.002, "subsamplingRate": 0.7}
BOOSTED = {"maxIter": 30, "maxDepth": 4, "stepSize": 0.1, "minWeightFractionPerNode": 0.002, "subsamplingRate": 0.7}


def fit_trees(train: DataFrame, features: Sequence[str], label: str, weight: str, seed: int) -> dict[str, PipelineModel]:
    """Fit both models to all of ``train``: ``{'forest': ..., 'boosted': ...}``; raise if a class is missing.

    Rows with a null or NaN feature are skipped.  The trees' random choices
    follow ``seed`` and the order in which the rows are stored.
    """
    columns = {"featuresCol": "features_raw", "labelCol": label, "weightCol": weight, "seed": seed}
    learners = {"forest": RandomForestClassifier(**columns, **FOREST), "boosted": GBTClassifier(**columns, **BOOSTED)}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_raw", handleInvalid="skip")
    data = train.select(*features, F.col(label).cast("double").alias(label), weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        positive, negative = data.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
        if not positive or not negative:
            raise ValueError(f"training rows need both classes; got {positive} positive and {negative} negative rows")
        return {name: Pipeline(stages=[assembler, learner]).fit(data) for name, learner in learners.items()}
    finally:
        data.unpersist()
