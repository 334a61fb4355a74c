"""Session settings and the shared work folder.

Jobs in this package compare epoch numbers and format times in UTC, and rely on
adaptive query execution to size shuffles, split skewed join partitions and
turn joins against small sides into broadcasts after measuring them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when a later step then needs a shuffle of its own. The
    # recommendation removes repeated edges right after joining them with their followed user's
    # role, on the join's partitioning; without this, the partition of a host followed from
    # everywhere is never split. The extra shuffle is paid only when skew is measured.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; call before building DataFrames."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Only a single-machine session (``local`` master) without the setting gets a
    fresh temporary folder, which is then set as its checkpoint folder; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs write their tables and stream "
                "progress under that shared folder"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="cofollow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
