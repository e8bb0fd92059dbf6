"""The run store: versioned training runs, published scoring configs and outputs.

Layout below the store root (any Hadoop-compatible path):

* ``runs/<run_id>/claimed``          empty file that reserves the id
* ``runs/<run_id>/pipeline``         fitted PipelineModel
* ``runs/<run_id>/state``            column roles, dropped columns, categories (JSON)
* ``datasets/<run_id>/fold=...``     features and labels of each fold
* ``history``                        one appended row per training run
* ``published/run_id=<run_id>``      scoring config, written last by a run
* ``predictions/run_id=<run_id>/origin=<origin>``  applicants scored in batch, or by a batch of a stream

A run id is the run's start time as ``YYYY_MM_DD_HH_MM_SS`` (UTC), so
the lexicographically greatest id is the newest.
"""

from __future__ import annotations

import json
import os
import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.session import store_dir


def source_name(path: str) -> str:
    """A folder's lasting name: a URI as it is, a local path from the root."""
    return path if "://" in path else os.path.abspath(path)


class RunStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or store_dir(spark)

    # ------------------------------------------------------------ paths
    def run_dir(self, run_id: str) -> str:
        return os.path.join(self.root, "runs", run_id)

    def pipeline_path(self, run_id: str) -> str:
        return os.path.join(self.run_dir(run_id), "pipeline")

    def dataset_path(self, run_id: str) -> str:
        return os.path.join(self.root, "datasets", run_id)

    @property
    def history_path(self) -> str:
        return os.path.join(self.root, "history")

    @property
    def published_path(self) -> str:
        return os.path.join(self.root, "published")

    @property
    def predictions_path(self) -> str:
        return os.path.join(self.root, "predictions")

    # -------------------------------------------------------- file system
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    @staticmethod
    def path_key(path: str) -> str:
        """A short stable key of a source folder, for per-source streams and caches."""
        import hashlib

        return hashlib.sha1(source_name(path).encode()).hexdigest()[:12]

    def exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def fingerprint(self, paths: list[str]) -> str:
        """A digest of the paths' sizes and modification times, to key derived tables."""
        import hashlib

        parts = []
        for p in paths:
            fs, hpath = self._fs(p)
            status = fs.getFileStatus(hpath)
            parts.append(f"{p}:{status.getLen()}:{status.getModificationTime()}")
        return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]

    def claim(self, path: str) -> bool:
        """Create an empty file at path; False if it is there already, also if another job made it just now."""
        fs, hpath = self._fs(path)
        try:
            fs.create(hpath, False).close()
        except Py4JJavaError as error:
            if fs.exists(hpath):
                return False
            raise error
        return True

    def new_run(self) -> str:
        """The id of a new run, which no other run has: its start time, a later second if that is taken."""
        while not self.claim(os.path.join(self.run_dir(run_id := time.strftime("%Y_%m_%d_%H_%M_%S", time.gmtime())), "claimed")):
            time.sleep(0.2)
        return run_id

    # ------------------------------------------------------------- JSON
    def write_json(self, path: str, obj: dict) -> None:
        """A small JSON document written through Spark, so any cluster file system works."""
        self.spark.createDataFrame([(json.dumps(obj, sort_keys=True),)], "value string") \
            .coalesce(1).write.mode("overwrite").text(path)

    def read_json(self, path: str) -> dict:
        return json.loads(self.spark.read.text(path).first()["value"])

    # ---------------------------------------------------------- configs
    def publish(self, run_id: str, threshold: float, **extra) -> None:
        """Publish a run's scoring config; done last, after every artefact is written."""
        doc = {"version": run_id, "probability_threshold": threshold, **extra}
        self.spark.createDataFrame([(json.dumps(doc, sort_keys=True), run_id)],
                                   "value string, run_id string") \
            .coalesce(1).write.mode("append").partitionBy("run_id").text(self.published_path)

    def published(self) -> DataFrame:
        return self.spark.read.text(self.published_path)

    def latest_config(self, source: str | None = None, build: str | None = None) -> dict:
        """The newest published config (optionally of one source and code build); none is an error."""
        try:
            docs = self.published()
        except Exception as exc:
            raise FileNotFoundError(f"no published scoring config under {self.published_path}") from exc
        rows = docs.select("value", "run_id").collect()
        configs = [json.loads(r["value"]) for r in rows]
        if source is not None:
            configs = [c for c in configs if c.get("source") == source]
        if build is not None:
            configs = [c for c in configs if c.get("build") == build]
        if not configs:
            raise FileNotFoundError(f"no published scoring config under {self.published_path}")
        return max(configs, key=lambda c: c["version"])

    def config_of(self, version: str | None = None) -> dict:
        """The published config of one run, by default the newest; an unknown run is an error."""
        if version is None:
            return self.latest_config()
        rows = self.published().filter(F.col("run_id") == version).select("value").collect()
        if not rows:
            raise FileNotFoundError(f"run {version} has no published scoring config")
        return json.loads(rows[-1]["value"])

    # ---------------------------------------------------------- history
    def append_history(self, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).write.mode("append").parquet(self.history_path)

    # ------------------------------------------------------ predictions
    def write_predictions(self, df: DataFrame, origin: str = "batch") -> None:
        """Replace only what this origin wrote for the run ids present in ``df``."""
        (df.withColumn("origin", F.lit(origin)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id", "origin").parquet(self.predictions_path))

    def predictions(self, run_id: str | None = None, origin: str = "batch") -> DataFrame:
        """Predictions of one run, by default the newest, from origins that start with ``origin``.

        Partition pruning reads only these.
        """
        df = self.spark.read.parquet(self.predictions_path)
        if run_id is None:
            run_id = df.agg(F.max("run_id")).first()[0]
        return df.filter((F.col("run_id") == run_id) & F.col("origin").startswith(origin))
