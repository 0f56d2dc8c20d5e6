"""Where jobs keep intermediate and scratch tables.

A cluster names a shared folder in ``spark.checkpoint.dir``; lineage cuts
(``DataFrame.checkpoint``) and scratch tables go under it. The library reads
that setting and only falls back to a fresh temporary folder when Spark runs
in local mode with nothing configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from starmart.sources.feeds import join_path


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="starmart-ckpt-")
    sc.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run."""
    base = checkpoint_root(spark)
    # getCheckpointDir returns a per-application subfolder; keep scratch beside it.
    return join_path(base, f"{name}-{uuid.uuid4().hex[:12]}")
