"""Spark session defaults and the shared work folder used for written tables.

Jobs that must survive lost executors or restarts write their intermediate and
final tables under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that setting must be present; only a local session without it gets
a fresh scratch folder, created once and remembered in the session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "prefspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session without
    it gets a new scratch folder (set once on the session and on its context); a
    cluster session without it is an error, because a machine-local folder would
    not be visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="prefspark-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input, so reruns find earlier output."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/prefspark/{job}/{digest}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    For large tables that several later steps read: they are computed once, and lie there
    packed by column.
    """
    path = f"{checkpoint_root(df.sparkSession)}/prefspark/{kind}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used for small per-file or per-election facts that several later joins read,
    so they are neither recomputed nor lost with an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
