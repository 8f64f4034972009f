"""Where jobs put their own output when the caller names no location.

Jobs that write (stage outputs, quarantine tables, stream checkpoints) use a
fresh folder under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``, so every executor and the driver see the same files
and nothing depends on one machine's local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raise if the session names none."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/areapanel/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared root for ``DataFrame.checkpoint`` if the context has none yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used for small intermediates that several later steps read (area totals,
    the panel, a fitted line), so the raw tables are scanned once, and for a
    partitioning that later steps must see exactly as it was computed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
