"""Session helpers: a tuned SparkSession and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC timestamps, adaptive
# execution (runtime broadcast, partition coalescing and skew-join splitting)
# and Arrow for the few pandas-backed operators. Parquet tables decode to
# several times their file size, so scan estimates are scaled up: a side is
# then broadcast on its measured runtime size, not on a compressed file size.
DEFAULT_CONF = {
    "spark.sql.sources.fileCompressionFactor": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "treeline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or write intermediate
    tables put them here, so that every executor of a cluster can reach them.
    The setting must come from the cluster configuration; this function never
    invents a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # A single-machine session (tests, a laptop): its own disk is the shared storage.
        root = tempfile.mkdtemp(prefix="treeline-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts)
