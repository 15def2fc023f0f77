"""Which columns of the export give the outcome away.

A column that is written after the course has ended, such as the grade, separates
completions from dropouts almost perfectly on its own.  Such a column must not
enter the model, which is used while the course still runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast import recipe as R
from dropcast.operators.separation import column_separation
from dropcast.plans.prepare import PREPARED_SQL, load_features


def leakage_audit(rows: DataFrame) -> DataFrame:
    """``(column_name, in_model, n, n_completed, roc_auc)`` for the model's features and the columns it leaves out."""
    audited = column_separation(rows, [*R.FEATURES, *R.LEAKAGE], R.LABEL, R.POSITIVE, R.NEGATIVE)
    in_model = F.col("column_name").isin(*R.FEATURES).alias("in_model")
    return audited.select("column_name", in_model, "n", F.col("n_positive").alias("n_completed"), "roc_auc")


def leakage_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the clean rows of ``data_dir``'s export."""
    return leakage_audit(load_features(spark, data_dir))


def _column_sql(name: str) -> str:
    return (
        f"SELECT '{name}' AS column_name, {str(name in R.FEATURES).lower()} AS in_model, "
        f"Completed_or_Not AS label, CAST({name} AS DOUBLE) AS v FROM joined"
    )


# The same areas from average ranks (the Mann-Whitney statistic).
LEAKAGE_AUDIT_SQL = f"""
WITH own AS (SELECT enrollment_id, any_value(explored) AS explored, any_value(normalized_Pa) AS normalized_Pa
             FROM enrollments GROUP BY 1),
joined AS (SELECT p.*, own.explored, own.normalized_Pa FROM ({PREPARED_SQL}) p JOIN own USING (enrollment_id)),
long AS ({" UNION ALL ".join(map(_column_sql, (*R.FEATURES, *R.LEAKAGE)))}),
ranked AS (SELECT *, rank() OVER (PARTITION BY column_name ORDER BY v)
                     + (count(*) OVER (PARTITION BY column_name, v) - 1) / 2.0 AS place
           FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
sums AS (SELECT column_name, in_model, count(*) AS n, count(*) FILTER (label = 1) AS n_completed,
                sum(place) FILTER (label = 1) AS places
         FROM ranked GROUP BY ALL)
SELECT column_name, in_model, n, n_completed,
       (places - n_completed * (n_completed + 1) / 2.0) / (n_completed * (n - n_completed)) AS roc_auc
FROM sums
"""
