"""Session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``.  The library never picks
a machine-local folder on its own: callers (a deployment, or a test) set that
setting when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LIBRARY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Tuned for many leagues on a large cluster: start shuffles wide and let
# adaptive execution coalesce them to ~128 MB partitions, split skewed join
# partitions (one lobby league can hold a large share of purchases), and read
# Parquet in 128 MB splits.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rotolake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def find_library(spark: SparkSession) -> None:
    """Let Python workers import this library from where the driver has it.

    Where workers have it installed, or it was sent with ``--py-files``, the
    added path changes nothing.
    """
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if _LIBRARY not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, _LIBRARY]))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from the session (``spark.checkpoint.dir`` or a folder set on the
    context).  Only a local-mode session without one gets a fresh folder of
    its own; on a cluster an unset folder is an error, since a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="rotolake-checkpoints-")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write work tables")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rotolake/{job}/{uuid.uuid4().hex}"
