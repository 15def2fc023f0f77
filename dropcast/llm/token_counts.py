"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes is counted once and stored as sums: +1 and its tokens for an
added text, -1 and minus its tokens for a deleted one; a revised text is a
deletion of the old and an addition of the new one.  The totals are the sums
over all batches, so no stored text is read again.

A batch is known by its id, and its first commit counts: committing it again
(after a failure, say) changes nothing.  Should two runs commit a batch at the same
time, both leave an attempt, and the totals take the one that started first.

Defined results for odd rows: a null or empty text counts as a document with no
tokens; null source or language is a group of its own; repeated rows count each
time; an empty batch changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from pathlib import PurePath
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropcast.llm.staging import table
from dropcast.llm.tokens import default_vocabulary, encoder
from dropcast.session import job_dir

KEYS = ("source", "lang", "tokenizer")
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_changes(changes: DataFrame, vocabulary: str) -> DataFrame:
    """Sum up ``changes`` (sign, source, lang, text) by source, language and tokenizer version."""
    version = PurePath(vocabulary).stem

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            sign = batch["sign"].cast(pa.int64())
            tokens = pa.array([len(ids) // 4 for ids in encode(batch["text"].to_pylist())], pa.int64())
            rows = pa.table([batch["source"], batch["lang"], sign, pc.multiply(sign, tokens)], ["source", "lang", "n", "t"])
            sums = rows.group_by(["source", "lang"]).aggregate([("n", "sum"), ("t", "sum")])
            names = pa.array([version] * len(sums), pa.string())
            columns = [sums["source"], sums["lang"], names, sums["n_sum"], sums["t_sum"]]
            yield from pa.table(columns, [*KEYS, "documents", "tokens"]).to_batches()

    counted = changes.select("sign", "source", "lang", "text").mapInArrow(count, SUMS)
    return counted.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit_batch(changes: DataFrame, store: str, batch: str, vocabulary: str) -> None:
    """Add the sums of ``changes`` to ``store`` as batch ``batch``, unless it was committed before."""
    spark, folder = changes.sparkSession, f"{store}/batch={quote(batch, safe='')}"
    finished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/attempt=*/_SUCCESS")
    if finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(finished):
        return
    attempt = f"{folder}/attempt={time.time_ns():020d}-{uuid.uuid4().hex}"
    count_changes(changes, vocabulary).coalesce(1).write.parquet(attempt)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """The current totals: one row per source, language and tokenizer version that has documents or tokens."""
    stored = spark.read.schema(f"{SUMS}, batch string, attempt string").parquet(store)
    first = stored.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    sums = stored.join(first, ["batch", "attempt"]).groupBy(*KEYS)
    return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents != 0 or tokens != 0"
    )


def token_totals_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after committing all documents as a batch."""
    store = job_dir(spark, "token_totals")
    added = table(spark, data_dir, "documents").withColumn("sign", F.lit(1))
    commit_batch(added, store, "documents", default_vocabulary())
    return totals(spark, store)
