"""Session helpers: where jobs put the files they store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by the session's checkpoint directory.

    It is read from the running session (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); jobs never fall back to a local
    temporary folder, which executors on other machines could not see.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir for this session")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`shared_dir` for one run of job ``name``."""
    return f"{shared_dir(spark)}/carestat/{name}-{uuid.uuid4().hex}"
