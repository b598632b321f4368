"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write (loads, stream checkpoints) put their tables under the
folder the cluster names in ``spark.checkpoint.dir`` - a location every
executor can reach.  It is read from the session; a new one is set only when
the session has none and runs in local mode (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tierline", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the time zone pinned to UTC.

    Shuffles start with ``shuffle_partitions`` (set it to a few times the
    cluster's cores for large loads) and adaptive execution merges them
    towards 128 MB each, splits skewed join partitions, and picks broadcast
    joins from measured sizes; scans split files into 128 MB partitions."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "128m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as a plain path or URI."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tierline-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root[len("file:") :] if root.startswith("file:") and not root.startswith("file://") else root


def new_work_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return os.path.join(shared_root(spark), "tierline", kind, uuid.uuid4().hex)
