"""Spark session helpers.

``shared_dir`` names the folder that jobs use for written intermediate
tables and versioned warehouse tables. On a cluster it must be the shared
folder set in ``spark.checkpoint.dir``; only a local session without that
setting falls back to a fresh private folder.
"""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "macroseries",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library relies on.

    The session time zone is pinned to UTC because every timestamp in the
    data model is a UTC wall-clock value without a zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for written tables that must survive the loss of an executor.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context). A local-mode session without one gets a new private folder,
    which is also registered as its checkpoint folder; any other session
    without the setting is an error, because a machine-local folder is not
    visible to the other nodes of a cluster.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "node of the cluster can read and write")
    folder = tempfile.mkdtemp(prefix="macroseries-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every node can read, so a lost
    executor never repeats the work behind them, and the planner knows the size.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
