"""Folders below the cluster's shared checkpoint directory for results, state and intermediate tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs that write results, keep state or cut "
                           "lineage need a shared folder for it, or an explicit output folder")
    return value.rstrip("/")


def job_path(spark: SparkSession, job: str, base: str) -> str:
    """The folder of a job over the tables in ``base``: a rerun finds it again, and
    other jobs and inputs have their own."""
    return f"{checkpoint_root(spark)}/{job}-{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"


def require_scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for one intermediate table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
