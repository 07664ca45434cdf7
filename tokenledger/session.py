"""Session construction and the shared folder used for checkpoints and work tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library's plans are tuned for; each can be overridden.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Label lookups read two narrow columns of the prompt pool; below this size no log row is shuffled for them.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tokenledger",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; existing settings win over none."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also set as the checkpoint dir.

    The setting must name storage that every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("start the session with spark.checkpoint.dir set to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of a job (never reused)."""
    return f"{shared_root(spark)}/{purpose}/{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:12]}"


def work_namespace(spark: SparkSession, name: str = "tokenledger_work") -> str:
    """Create (if absent) a namespace whose tables live under the shared root."""
    location = f"{shared_root(spark)}/tables/{spark.sparkContext.applicationId}/{name}.db"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS spark_catalog.{name} LOCATION '{location}'")
    return f"spark_catalog.{name}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain file APIs can use a local path."""
    return path[5:] if path.startswith("file:") else path




def run_namespace(spark: SparkSession, purpose: str) -> str:
    """A new namespace for one run of a job, with its tables under the shared root."""
    name = f"tl_{purpose}_{uuid.uuid4().hex[:10]}"
    return work_namespace(spark, name)
