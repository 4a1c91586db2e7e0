"""Where jobs keep checkpoints, stream state and written tables.

Jobs that cut lineage, keep streaming state or write intermediate tables use
the shared folder named by the session's checkpoint setting
(``spark.checkpoint.dir``, or the context's checkpoint directory).  Only when
neither is set in a local run or a test is a fresh local folder created and
registered; on a cluster that is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering a fresh local one when none is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root (never reused by another run)."""
    return os.path.join(checkpoint_root(spark), "civitally", job, uuid.uuid4().hex)
