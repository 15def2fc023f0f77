"""Report sinks: every report is a table written under a named folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: How an export is spelled in CSV: a null as an empty field, empty text as a quoted one, quotes doubled, all else as it is.
EXPORT_CSV = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv_export(df: DataFrame, path: str) -> str:
    """Write ``df`` as a CSV export that :func:`dropcast.sources.read_enrollments` reads back without any loss.

    ``path`` becomes a folder of files, which are read in parallel; it should end in ``.csv``.
    """
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.options(**EXPORT_CSV, **spaces, emptyValue='""').csv(path)
    return path


def report_sink(df: DataFrame, out_dir: str, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``out_dir/name`` in ``fmt``, replacing earlier content; return the path.

    CSV output gets a header row and keeps leading and trailing white space,
    which Spark's CSV writer would otherwise trim.
    """
    path = f"{out_dir.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    writer.save(path)
    return path


def read_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`report_sink`."""
    return spark.read.format(fmt).load(path)
