"""Session settings and shared storage locations.

Jobs that persist results (published outputs, stored gold, streaming state)
write under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting. A local folder is created only when the
setting is absent, which is the case in local test sessions.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.teamlens.output.dir"
STATE_PARTITIONS = 16
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on (UTC time zone, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable job outputs.

    Uses the checkpoint folder the cluster names in ``spark.checkpoint.dir``, which
    later sessions find again (or else one set with ``setCheckpointDir``). When neither is set, a local
    session (as in tests) gets a fresh folder registered as the checkpoint
    folder; a cluster session raises instead.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_SETTING)
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a shared folder (or pass an output folder): "
                "outputs must not go to a machine-local folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="teamlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """``output_dir``, else the folder in ``spark.teamlens.output.dir``, else ``teamlens`` under the shared root."""
    output_dir = output_dir or spark.conf.get(OUTPUT_SETTING, None)
    if output_dir:
        return output_dir.rstrip("/")
    return os.path.join(shared_root(spark), "teamlens")


def new_run_id() -> str:
    """A sortable, unique identifier for one run's output version."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def start_with_state_partitions(spark: SparkSession, partitions: int, start):
    """Call ``start()`` (which starts a streaming query) with ``partitions`` state partitions on disk.

    A streaming query copies the session when it starts and records its shuffle
    partition count and state store in its checkpoint, so both are set only
    around ``start()`` and the caller's settings are restored at once. On a
    restart the values recorded in the checkpoint win.
    """
    wanted = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    }
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
