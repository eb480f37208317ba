"""Where the library keeps the tables and checkpoints it writes.

On a cluster the session names a shared folder in ``spark.checkpoint.dir``; every job
writes below it, so executors and a restarted driver see the same files.  Only a local
session may do without: it uses its warehouse folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_strata"
        spark.sparkContext.setCheckpointDir(root + "/_checkpoints")
    return root.rstrip("/")


def new_job_root(spark: SparkSession, name: str) -> str:
    """A folder of its own for one job run, below the session's storage root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage_root(spark)}/strata-jobs/{name}-{stamp}-{uuid.uuid4().hex[:12]}"
