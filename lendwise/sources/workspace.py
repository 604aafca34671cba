"""Where jobs write their outputs and cut lineage.

Jobs that write tables put them under a run folder inside the shared folder the
cluster names in ``spark.checkpoint.dir``; every executor can read it back, so a
lost executor never takes a written stage with it. Only a local session with no
checkpoint folder configured gets a private one (that is how tests run).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only for local runs."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="lendwise-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lendwise-runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a reader of what was written.

    Used where a value is random (salts), where two later stages read the same rows,
    or where an iterative job needs its lineage cut. The written copy lives in the
    shared folder, so recomputing a lost task never re-draws different values.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
