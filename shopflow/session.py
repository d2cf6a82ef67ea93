"""Session settings and scratch locations.

The jobs rely on adaptive query execution for runtime re-planning: it turns
a sort-merge join into a broadcast join once the real size of a side is
known, splits skewed join partitions (one product may carry a tenth of all
order lines), and coalesces small shuffle partitions. Order lines and catalog
rows are short and compress well, so Spark's usual partition sizes hold many
millions of them. Smaller ones bound the memory that a task sorts or groups in,
and what it reads of a cached table. Shuffles start with many partitions, since
adaptive execution merges small ones but does not divide large ones.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects; applied by build_session and by ensure_settings
# on a session someone else built.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "8m",
    # Cached tables take as many partitions as their rows need, not one for each shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "shopflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_settings(spark)
    return spark


def ensure_settings(spark: SparkSession) -> None:
    """Apply the session-level SQL settings the jobs rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no checkpoint folder set, a fresh temporary folder
    is created and registered, since every task then shares one file system.
    On a cluster the setting must be given: a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="shopflow-checkpoint-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
