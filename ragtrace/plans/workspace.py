"""Where jobs keep the tables they write.

Jobs write their facts, marts and streaming checkpoints into a fresh folder under the
cluster's shared checkpoint directory (``spark.checkpoint.dir``), so every executor and
a restarted driver can read them. Each run gets its own folder; nothing is reused
between runs unless the caller passes the folder back in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach "
            "(for example an object-store or HDFS path)"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under the shared directory; the name is unique."""
    return f"{shared_dir(spark)}/ragtrace/{job}-{uuid.uuid4().hex[:12]}"
