"""Where jobs put stores and checkpoints they create for themselves.

A cluster names a shared folder in ``spark.checkpoint.dir`` (or through
``SparkContext.setCheckpointDir``). Jobs that need a fresh store of their own
create a uniquely named folder under it. Only a local session without such a
setting gets a private temporary folder, which is then registered as the
session's checkpoint folder so later jobs share it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set to a temporary one only for local sessions)."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
