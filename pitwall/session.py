"""Spark session settings and the shared work folder.

Jobs that keep state between runs (increments, history, the lake, stream
checkpoints) write under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "pitwall",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for state and lineage cuts.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. A
    local session with neither gets a new temporary folder, set as its
    checkpoint folder; a cluster session without one is refused, because a
    machine-local folder would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    if not configured:
        try:
            context = spark.sparkContext
            configured = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        except Exception:  # a remote session has no local context to ask
            context = None
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stateful jobs")
    folder = tempfile.mkdtemp(prefix="pitwall-")
    if context is not None:
        context.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/pitwall/{purpose}-{uuid.uuid4().hex[:12]}"
