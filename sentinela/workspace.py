"""Where jobs write snapshots, checkpoints and cut lineage.

All writes go under the cluster's shared checkpoint folder, read from the
session (`spark.checkpoint.dir`, or the SparkContext's checkpoint directory).
Only a local session may run without one: it then gets a private temporary
folder, registered as its checkpoint directory. A cluster session without a
shared folder is an error, since a machine-local folder would not survive the
loss of an executor or be visible to the others.

Each run writes to a fresh, uniquely named folder, so a retried or concurrent
run never overwrites a snapshot another reader may be using.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_PREFIX = "sentinela"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write snapshots and checkpoints there")
        root = tempfile.mkdtemp(prefix=f"{_PREFIX}-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh folder name for one run's output of `kind` (nothing is created yet)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{_PREFIX}/{kind}/{stamp}-{uuid.uuid4().hex[:12]}"
