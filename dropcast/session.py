"""Where jobs keep their outputs and checkpoints.

Jobs never invent a machine-local folder on a cluster: they write below the
shared folder that the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting (a laptop or a unit test) gets a fresh
temporary folder, which is then also registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints of this session."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="dropcast-")
        sc.setCheckpointDir(local)
        spark.conf.set(CHECKPOINT_CONF, local)
        return local
    raise RuntimeError(
        f"set {CHECKPOINT_CONF} to a folder shared by all executors; "
        "jobs write their outputs and checkpoints below it"
    )


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/dropcast/{job}/{uuid.uuid4().hex}"


def named_dir(spark: SparkSession, name: str) -> str:
    """A stable output folder ``name`` below the shared folder (reruns overwrite it)."""
    return f"{shared_dir(spark)}/dropcast/{name}"
