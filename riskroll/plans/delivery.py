"""CSV delivery of the source tables: write them with header lines, read them back, and build the features from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.plans import history
from riskroll.session import store_dir
from riskroll.sources.schemas import LABEL, SOURCE_TABLES
from riskroll.sources.store import RunStore
from riskroll.sources.tables import read_table


def write_csv_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write every source table as a folder of CSV files with header lines; null is an empty field."""
    for name in SOURCE_TABLES:
        (read_table(spark, data_dir, name).write.mode("overwrite")
         .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
         .csv(os.path.join(out_dir, f"{name}.csv")))


def table_digest(df: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for the same rows in any order.  An empty text counts as null."""
    values = [F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, T.StringType) else F.col(f.name)
              for f in df.schema.fields]
    row = F.xxhash64(*values, *[v.isNull() for v in values])  # hashing skips nulls, so their places count too
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first())


def csv_source_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The features of training and scoring applicants, built from CSV copies of the source tables.

    A copy that does not read back as its table is an error.
    """
    out_dir = out_dir or os.path.join(store_dir(spark), "csv", RunStore.path_key(data_dir))
    write_csv_tables(spark, data_dir, out_dir)
    for name in SOURCE_TABLES:
        if table_digest(read_table(spark, out_dir, name)) != table_digest(read_table(spark, data_dir, name)):
            raise ValueError(f"{name} does not read back from CSV as it was written")
    train = history.applicant_feature_table(spark, out_dir)
    test = history.scoring_feature_table(spark, out_dir).withColumn(LABEL, F.lit(None).cast("int"))
    return (train.select(F.lit("train").alias("sample"), *train.columns)
            .unionByName(test.select(F.lit("test").alias("sample"), *train.columns)))
