"""Helpers shared by the corpus operators: written intermediates, size-checked broadcasts, row keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.session import checkpoint_dir

#: Rows of fixed-size columns that a broadcast side may have; about 10 MB on the wire.
BROADCAST_ROWS = 200_000


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of df, written to shared storage and read back: later failures do not recompute them."""
    spark = df.sparkSession
    path = work_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """df with a broadcast hint if it has few rows; otherwise unchanged, for a shuffled join.

    Only for rows of fixed-size columns, so that the row count bounds the bytes.
    """
    return F.broadcast(df) if df.count() <= most else df


def row_key(*columns: Column) -> Column:
    """A 64-bit key of a row's values, for rows whose ids may be null or repeated."""
    return F.xxhash64(*columns)


def unused(df: DataFrame, name: str) -> str:
    """name, lengthened until no column of df has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
