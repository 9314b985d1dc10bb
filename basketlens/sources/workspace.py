"""Where jobs write their tables.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
so every executor can read what another wrote, and so a written table can cut
a long lineage. The folder is read from the session; only a local-mode
session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be named by the session (a machine-local
    folder would be invisible to other executors), so a missing setting is
    an error. A local-mode session runs on one machine; there a fresh
    temporary folder is created and recorded in the session instead.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder all executors share"
            )
        path = tempfile.mkdtemp(prefix="basketlens-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder and return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/basketlens/{name}/{uuid.uuid4().hex}"
