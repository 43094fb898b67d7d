"""Where jobs keep their outputs, state tables and stream checkpoints.

Everything a job writes goes under the folder the cluster names in
``spark.checkpoint.dir`` (a folder every executor can reach), in
``<checkpoint dir>/patronage/<job>/<input digest>``.  The digest ties the
folder to the input folder, so rerunning a job on the same input resumes its
own state, and a different input never mixes with it.  Callers that want
another place pass explicit paths to the job functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """``spark.checkpoint.dir`` is not set on the session."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a folder shared by the cluster before running jobs"
        )
    return root.rstrip("/")


def input_digest(tables_dir: str) -> str:
    """A short stable name for an input folder."""
    return hashlib.sha256(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The working folder of ``job`` run on ``tables_dir``."""
    return f"{shared_root(spark)}/patronage/{job}/{input_digest(tables_dir)}"
