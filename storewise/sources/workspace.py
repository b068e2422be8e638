"""Where jobs keep intermediate and published tables.

Everything goes under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is a shared file system
that survives the loss of any executor.  A local session without that
setting gets a temporary folder; a cluster session without it is refused,
because a machine-local folder is not reachable from other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="storewise-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so checkpoints and job tables survive executor loss"
        )
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
