"""The folder that a job's tasks share for files they hand to each other."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path for `purpose` below the session's checkpoint folder (spark.checkpoint.dir).

    Every executor and the driver must see this folder, so a cluster has to
    configure it. Only a session that runs in a single process may do without;
    it gets a temporary folder of this machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = "file://" + tempfile.mkdtemp(prefix="tillbook-")
    return posixpath.join(root, purpose, uuid.uuid4().hex)
