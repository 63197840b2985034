"""Session helpers: a configured local session and the shared scratch root."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session with the settings the jobs assume (AQE on, UTC, no UI).

    ``checkpoint_dir`` is only applied when the session has none, so a
    cluster's shared ``spark.checkpoint.dir`` always wins.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("starmart")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Jobs that must materialize intermediate tables or write their own output
    folders put them here, never on a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared root for one run's output."""
    return f"{shared_root(spark)}/starmart/{purpose}-{uuid.uuid4().hex}"
