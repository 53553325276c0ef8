"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Version of the layout of checkpoints, changelogs and state tables.
STATE_LAYOUT = 7

# Settings a job on a large cluster wants: adaptive execution re-plans joins
# and partition counts at run time and splits skewed shuffle partitions; the
# RocksDB state store keeps streaming state off the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A JSON object that repeats a field name is read with the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, changelog tables and tables written to cut lineage
    live under it, so every executor and a restarted driver see them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job_name: str, *inputs: str) -> str:
    """Folder owned by one named job over given inputs.

    The input paths and the library's state layout version enter the folder
    name, so the same job over other data, or a library whose checkpoints
    and state tables are laid out differently, never resumes from a foreign
    position.
    """
    tag = hashlib.sha1("\0".join(inputs).encode("utf-8")).hexdigest()[:12] if inputs else "default"
    return f"{shared_root(spark)}/topiclake/v{STATE_LAYOUT}/{job_name}-{tag}"
