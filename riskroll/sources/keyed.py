"""A stored table with one row for each key, brought up to date by deliveries.

Rows lie in a fixed number of key buckets.  An update writes the buckets that it touches into a new
folder, and last the list that says which folder holds each bucket, so readers see the table before
or after an update, never between.  The list also names the deliveries that were applied: applying
one again changes nothing.

Layout below the root: ``data/<update>/bucket=<n>`` and ``state/<number>`` (JSON; the greatest
number is the present state).
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """The number of buckets is fixed by the first write; choose it so that one task can write a bucket."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark, self.root, self.key, self.buckets = spark, root, key, buckets

    def _state(self) -> tuple[int, dict]:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "state"))
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        numbers = [int(s.getPath().getName()) for s in files.listStatus(folder)
                   if files.exists(s.getPath().suffix("/_SUCCESS"))] if files.exists(folder) else []
        if not numbers:
            return 0, {"folders": {}, "deliveries": [], "buckets": self.buckets}
        path = os.path.join(self.root, "state", str(max(numbers)))
        return max(numbers), json.loads(self.spark.read.text(path).first()["value"])

    def deliveries(self) -> list[str]:
        """The deliveries that the table holds, oldest first."""
        return self._state()[1]["deliveries"]

    def _rows_of(self, folders: dict[str, str]) -> DataFrame | None:
        paths = [os.path.join(self.root, "data", folder, f"bucket={bucket}") for bucket, folder in sorted(folders.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, schema: str | None = None) -> DataFrame:
        """The present rows; before the first row an empty table of this schema, or an error without one."""
        rows = self._rows_of(self._state()[1]["folders"])
        if rows is None and schema is None:
            raise FileNotFoundError(f"no table under {self.root}")
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def upsert(self, rows: DataFrame, delivery: str) -> bool:
        """Put in rows, which hold each key once, in place of the stored rows of their keys.

        Only the buckets of these keys are written.  Returns False, and does nothing, if the delivery
        was applied before.  Of two updates at the same time one fails.
        """
        number, state = self._state()
        if delivery in state["deliveries"]:
            return False
        update, bucket = uuid.uuid4().hex, self._bucket(state["buckets"])
        placed = os.path.join(self.root, "data", f"{update}-rows")
        rows.withColumn("bucket", bucket).write.parquet(placed)  # computed once; rows may read this table
        new = self.spark.read.parquet(placed)
        touched = [str(r[0]) for r in new.select("bucket").distinct().collect()]
        old = self._rows_of({b: f for b, f in state["folders"].items() if b in touched})
        if old is not None:
            new = old.withColumn("bucket", bucket).join(new.select(self.key), self.key, "left_anti").unionByName(new)
        new.repartition("bucket").write.partitionBy("bucket").parquet(os.path.join(self.root, "data", update))
        state["folders"] |= dict.fromkeys(touched, update)
        state["deliveries"].append(delivery)
        (self.spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1)
         .write.mode("errorifexists").text(os.path.join(self.root, "state", str(number + 1))))
        return True

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
