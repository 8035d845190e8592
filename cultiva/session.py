"""Session settings and the shared work folder.

Jobs that cut lineage or stage output use the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster).  The
folder is read from the session and never invented by the library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at scale: adaptive execution with skew-join
# splitting and partition coalescing, and Arrow for any pandas exchange.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a shared file system path) "
            "or call sparkContext.setCheckpointDir before running this job"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint folder (not created)."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
