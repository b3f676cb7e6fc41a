"""Where a job keeps the layers and checkpoints it writes.

Jobs that write layers (curated, flagged, scored, staging, alerts) or stream
checkpoints need a folder that every executor can reach.  The cluster names
such a folder in ``spark.checkpoint.dir``; when it is unset (a local session)
the SQL warehouse folder is used instead.  Every run gets its own sub-folder,
so runs never overwrite each other's output.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

RUNS_FOLDER = "claimsift-runs"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session: the checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of ``label`` under the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{RUNS_FOLDER}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
