"""Where jobs keep the files they write for themselves.

Jobs that land intermediate or output tables of their own (staging copies,
stream checkpoints, lineage cuts) put them under the shared folder that the
cluster names in `spark.checkpoint.dir`.  Only a local-mode session without
that setting gets a fresh temporary folder, so tests can run anywhere while a
cluster job never writes to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up locally if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that write their own tables"
        )
    local = tempfile.mkdtemp(prefix="portolan-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/portolan/{job}-{uuid.uuid4().hex}"


def join_path(root: str, *parts: str) -> str:
    """Join URI parts with single slashes (works for file:, s3a:, hdfs: and plain paths)."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out
