"""Where jobs keep the data they write.

Jobs that persist results (models, keyed tables, stream checkpoints, cut
lineage) write under the shared folder named by ``spark.checkpoint.dir``.
On a cluster that folder must be set by the deployment; only a local-mode
session without it gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job output, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    path = sc.getConf().get(_CONF, None)
    if not path:
        try:
            path = spark.conf.get(_CONF, None)
        except Exception:
            path = None
    if not path:
        current = sc.getCheckpointDir()
        if current:
            path = os.path.dirname(current.rstrip("/"))
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF} is not set; point it at a folder all executors share"
            )
        path = tempfile.mkdtemp(prefix="nutriseg-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/nutriseg/{job}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, job: str):
    """Write ``df`` under a new run folder and return it read back.

    Cuts the lineage (a lost executor does not recompute the job) and lets
    the caller release any cached inputs the result was computed from.
    """
    path = f"{run_dir(spark, job)}/result"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
