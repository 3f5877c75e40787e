"""Where jobs keep the tables they write.

Jobs that materialise results (stored cubes, clean and quarantine tables,
snapshots, models, stream checkpoints) write below the shared folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be visible to
every executor (HDFS, S3, a shared mount), so written tables survive the loss
of any executor.  Each run gets a fresh sub-folder, so runs never collide and
nothing is ever deleted.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a ``local[...]`` session (one machine, so a
    local folder is shared by every task) gets a fresh temporary folder; on a
    cluster this raises ``ValueError``, because a machine-local folder would
    not be visible to the other executors.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cubestat-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.setCheckpointDir`` matches the shared folder,
    so ``DataFrame.checkpoint()`` writes there too."""
    root = storage_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job`` below the storage root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage_root(spark)}/cubestat/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
