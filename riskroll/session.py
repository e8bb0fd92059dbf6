"""Spark session settings and the shared working folders of a job.

Jobs that cut lineage or publish runs write below the folder the cluster
names in ``spark.checkpoint.dir``.  The run store can be placed elsewhere
with the ``spark.riskroll.store.dir`` setting.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "riskroll", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's executors (once per session)."""
    context = spark.sparkContext
    if getattr(context, "_riskroll_shipped", False):
        return
    root = Path(__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="riskroll-"), "riskroll-package.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as bundle:
        for path in sorted(root.rglob("*.py")):
            bundle.write(path, path.relative_to(root.parent).as_posix())
    context.addPyFile(archive)
    context._riskroll_shipped = True


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of df, written once below the checkpoint folder and read back.

    ``DataFrame.checkpoint`` computes them twice.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_dir(spark: SparkSession) -> str:
    """Root of the run store: ``spark.riskroll.store.dir`` or a folder beside the checkpoints."""
    explicit = spark.conf.get("spark.riskroll.store.dir", None)
    if explicit:
        return explicit
    base = checkpoint_dir(spark)
    # Spark adds a per-application folder below the configured checkpoint root.
    return os.path.join(os.path.dirname(base.rstrip("/")), "riskroll_store")
