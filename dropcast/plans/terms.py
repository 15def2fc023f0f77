"""The completion model and its features from one term to the next.

A course runs in a term, and terms follow each other by their earliest launch
date.  The backtest trains on all earlier terms and tests on the next one, which
is how the model is used.  Feature drift compares a term with the earlier ones by
mergeable quantile sketches: each term leaves a small stored summary per feature,
and no earlier row is read again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.operators.balance import weight_literal
from dropcast.operators.evaluate import metrics_summary
from dropcast.operators.model import predict
from dropcast.plans.catalog_activity import course_key
from dropcast.plans.completion_model import fit_prepared
from dropcast.plans.prepare import clean_enrollments, engagement_features, model_ready
from dropcast.session import job_dir
from dropcast.sources.sinks import read_report, report_sink
from dropcast.sources.tables import read_courses, read_enrollments, table_path

BACKTEST = "term string, n_train long, n_test long, n_test_completed long, accuracy double, weighted_f1 double, roc_auc double"
#: Size of a quantile sketch: ranks are off by 0.002 at most, in some 100 KB.
SKETCH_SIZE = 4096
#: Points of each distribution at which two terms are compared.
POINTS = 1000


def term_order(courses: DataFrame) -> list[str]:
    """The terms of the catalog by earliest launch date, then name."""
    first = courses.where("term is not null").groupBy("term").agg(F.min("launch_date").alias("first"))
    return [row["term"] for row in first.orderBy("first", "term").collect()]  # a few per year


def with_terms(rows: DataFrame, courses: DataFrame) -> DataFrame:
    """Add the ``term`` of each row's course; rows whose course isn't in the catalog go."""
    catalog = courses.groupBy(course_key("course_id").alias("_course")).agg(F.min_by("term", "course_id").alias("term"))
    return rows.join(catalog.where("term is not null"), course_key(R.COURSE_ID) == F.col("_course")).drop("_course")


def term_backtest(rows: DataFrame, terms: list[str]) -> DataFrame:
    """Train on the terms before each one but the first, test on it: (term, n_train, n_test, n_test_completed, metrics).

    ``rows`` are clean enrollments with features and ``term``.  The metrics are
    null if the training rows lack a class or nothing is left to test.
    """
    rows = rows.select("term", R.LABEL, *R.FEATURES, model_ready().alias("ready")).persist(StorageLevel.MEMORY_AND_DISK)
    completed = F.col(R.LABEL) == R.POSITIVE
    try:
        counted = rows.groupBy("term").agg(
            F.count("*").alias("n"),
            F.count_if(completed).alias("n_completed"),
            F.count_if("ready").alias("n_ready"),
            F.count_if(F.col("ready") & completed).alias("n_ready_completed"),
        )
        counts = {row["term"]: row[1:] for row in counted.collect()}
        out = []
        for k, term in enumerate(terms[1:], 1):
            n, done, train, train_done = map(sum, zip(*(counts.get(earlier, (0,) * 4) for earlier in terms[:k]), strict=True))
            *_, test, test_done = counts.get(term, (0,) * 4)
            metrics = {}
            if test and 0 < train_done < train:
                weight = weight_literal(R.LABEL, n / (2 * done), n / (2 * (n - done)), R.POSITIVE)
                earlier = rows.where(F.col("ready") & F.col("term").isin(terms[:k])).withColumn(R.WEIGHT, weight)
                scored = predict(fit_prepared(earlier), rows.where(F.col("ready") & (F.col("term") == term)), keep=[R.LABEL])
                metrics = dict(metrics_summary(scored, R.LABEL, "p1").collect())
            out.append((term, train, test, test_done, *map(metrics.get, ("accuracy", "weighted_f1", "roc_auc"))))
    finally:
        rows.unpersist()
    return rows.sparkSession.createDataFrame(out, BACKTEST)


def summarize_terms(rows: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per term and feature of ``rows``: the number of values and a quantile sketch of them (null without values)."""
    values = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in R.FEATURES))
    each = rows.select("term", F.inline(values)).withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
    each = each.groupBy("term", "feature").agg(F.count("value").alias("n"), F.kll_sketch_agg_double("value", size).alias("sketch"))
    return each.withColumn("sketch", F.when(F.col("n") > 0, F.col("sketch")))


def feature_drift(summaries: DataFrame, terms: list[str]) -> DataFrame:
    """Compare each term but the first with all earlier ones, from the ``summaries`` of :func:`summarize_terms` alone.

    ``(term, feature, n_earlier, n_term, drift, median_earlier, median_term)``:
    ``drift`` is the largest gap between the two shares of values up to a point.
    """
    spark = summaries.sparkSession
    pairs = [(term, before) for k, term in enumerate(terms) for before in terms[:k]]
    pairs = spark.createDataFrame(pairs, "later string, term string")
    features = spark.createDataFrame([(term, name) for term in terms[1:] for name in R.FEATURES], "term string, feature string")
    earlier = summaries.join(pairs, "term").groupBy(F.col("later").alias("term"), "feature").agg(
        F.sum("n").alias("n_earlier"), F.kll_merge_agg_double("sketch").alias("earlier")
    )
    both = features.join(summaries, ["term", "feature"], "left").join(earlier, ["term", "feature"], "left")
    both = both.withColumns({"n_earlier": F.coalesce("n_earlier", F.lit(0).cast("long")), "n_term": F.coalesce("n", F.lit(0).cast("long"))})
    median = lambda name: F.kll_sketch_get_quantile_double(name, F.lit(0.5))
    key = ["term", "feature"]
    result = both.select(
        *key,
        "n_earlier",
        "n_term",
        F.when(F.col("n_earlier") > 0, median("earlier")).alias("median_earlier"),
        F.when(F.col("n_term") > 0, median("sketch")).alias("median_term"),
    )
    # Values in order, each with the share of its own side up to there; the other side's is that of the value before.
    shares = [k / POINTS for k in range(POINTS + 1)]
    points = [
        both.where("n_earlier > 0 and n_term > 0")
        .select(*key, F.posexplode(F.kll_sketch_get_quantile_double(sketch, F.lit(shares))).alias("k", "value"))
        .select(*key, "value", *(F.when(F.lit(sketch == side), F.col("k") / POINTS).alias(side) for side in ("earlier", "sketch")))
        for sketch in ("earlier", "sketch")
    ]
    upto = Window.partitionBy(*key).orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    reached = [F.coalesce(F.max(side).over(upto), F.lit(0.0)) for side in ("earlier", "sketch")]
    gaps = points[0].unionByName(points[1]).withColumn("gap", F.abs(reached[0] - reached[1]))
    drift = gaps.groupBy(*key).agg(F.max("gap").alias("drift"))
    return result.join(drift, key, "left").select(*key, "n_earlier", "n_term", "drift", "median_earlier", "median_term")


def _rows_with_terms(spark: SparkSession, enrollments: str, courses: str) -> tuple[DataFrame, list[str]]:
    catalog = read_courses(spark, courses)
    rows = engagement_features(clean_enrollments(read_enrollments(spark, enrollments)))
    return with_terms(rows, catalog), term_order(catalog)


def term_backtest_job(spark: SparkSession, enrollments: str, courses: str, out_dir: str) -> DataFrame:
    """Backtest the model on the export at ``enrollments``; write and return the metrics per term."""
    rows, terms = _rows_with_terms(spark, enrollments, courses)
    return read_report(spark, report_sink(term_backtest(rows, terms), out_dir, "term_backtest"))


def feature_drift_job(spark: SparkSession, enrollments: str, courses: str, out_dir: str) -> DataFrame:
    """Write ``term_summaries``, one folder per term, and the drift table made from them; return the latter.

    Summaries that ``out_dir`` already holds are kept: only terms without one are read from the export.
    """
    rows, terms = _rows_with_terms(spark, enrollments, courses)
    path = f"{out_dir.rstrip('/')}/term_summaries"
    schema = "feature string, n long, sketch binary, term string"
    new = [term for term in terms if not _exists(spark, f"{path}/term={term}")]
    if new:
        summarize_terms(rows.where(F.col("term").isin(new))).write.mode("append").partitionBy("term").parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    return read_report(spark, report_sink(feature_drift(stored, terms), out_dir, "feature_drift"))


def _exists(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def term_backtest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`term_backtest_job` on the tables of ``data_dir`` into a fresh folder."""
    paths = [table_path(data_dir, name) for name in ("enrollments", "courses")]
    return term_backtest_job(spark, *paths, job_dir(spark, "term_backtest_job"))


def feature_drift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`feature_drift_job` on the tables of ``data_dir`` into a fresh folder."""
    paths = [table_path(data_dir, name) for name in ("enrollments", "courses")]
    return feature_drift_job(spark, *paths, job_dir(spark, "feature_drift_job"))
