"""Session settings the library depends on, and where it keeps its tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on for correct results: timestamps are
# shown in UTC, and ANSI mode makes bad casts and overflow fail loudly instead
# of silently becoming NULL.
SEMANTIC_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# Adaptive execution: coalesce small shuffle partitions, turn a sort-merge join
# into a broadcast join when one side is measured small at runtime, and split
# skewed partitions of hot keys.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the semantic and scale settings to a running session."""
    for key, value in {**SEMANTIC_CONF, **SCALE_CONF}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    When neither is set, a local session gets a fresh folder, registered so that
    later calls agree; on a cluster, whose nodes share no such folder, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc._jsc.isLocal():
        raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
    local = tempfile.mkdtemp(prefix="tallyboard-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tallyboard/{name}-{uuid.uuid4().hex[:12]}"
