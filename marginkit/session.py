"""Where jobs keep the tables they store.

Jobs that persist results (materialised layers, streaming sinks, merged
dimension tables, checkpoints) write below one shared folder: the cluster's
``spark.checkpoint.dir``.  On a cluster that setting must name shared storage
(HDFS, S3, ...); only a local session without it gets a fresh folder of its
own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for stored tables, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage every executor shares"
        )
    root = tempfile.mkdtemp(prefix="marginkit-")
    sc.setCheckpointDir(root)
    return root


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the storage root for one run of a job."""
    return f"{storage_root(spark)}/marginkit/{label}-{uuid.uuid4().hex}"
