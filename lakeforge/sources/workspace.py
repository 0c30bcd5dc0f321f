"""Where jobs put the tables they write when the caller gives no folder.

Intermediate and output tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees them and they outlive a lost executor. Only
a local session without that setting gets a private temporary folder; on a cluster a missing
setting is an error, because a machine-local folder is not visible to the other machines.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="lakeforge-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for the tables of one run of ``job``."""
    return os.path.join(shared_root(spark), "lakeforge", f"{job}-{uuid.uuid4().hex[:12]}")
