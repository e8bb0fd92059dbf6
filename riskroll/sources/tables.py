"""Reading, validating and curating the source tables.

``read_table`` is the single entry for every job: it checks the file's
schema against the declared one (a missing column or another type is an
error), selects the columns in declared order and turns NaN into null in
double columns, so that every later expression only has to handle null.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.functions.columns import nan_to_null
from riskroll.sources import delimited
from riskroll.sources.schemas import SOURCE_TABLES, table_schema


class SchemaMismatch(ValueError):
    """A source table does not have its declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def stored_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a table is stored: its Parquet file or folder, else its CSV file."""
    path, csv_path = table_path(data_dir, name), os.path.join(data_dir, f"{name}.csv")
    return csv_path if not _exists(spark, path) and _exists(spark, csv_path) else path


def _typed(raw: DataFrame, name: str) -> DataFrame:
    """The declared columns that a table of texts has, cast to their declared types; an empty text is null."""
    present = set(raw.columns)
    return raw.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).cast(f.dataType).alias(f.name)
                        for f in table_schema(name).fields if f.name in present])


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV table with a header row, its declared columns cast to their declared types.

    Columns are matched by header name, in any order; an empty field is
    null.  Every value is read as text first, so a header that lacks a
    declared column fails the schema check rather than shifting columns.
    Large files are read by several tasks, quoted line breaks included.
    """
    return _typed(delimited.read_records(spark, path), name)


def check_schema(df: DataFrame, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in table_schema(name).fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def normalise(df: DataFrame, name: str) -> DataFrame:
    """Declared column order, with NaN read as null in double columns."""
    cols = []
    for field in table_schema(name).fields:
        if isinstance(field.dataType, T.DoubleType):
            cols.append(nan_to_null(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The source table as stored (Parquet, else CSV), after the schema check."""
    path = stored_path(spark, data_dir, name)
    df = read_csv_table(spark, path, name) if path.endswith(".csv") else spark.read.parquet(path)
    check_schema(df, name)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A validated source table with NaN normalised to null."""
    return normalise(read_raw(spark, data_dir, name), name)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A source table as a stream of its files, NaN read as null.

    The table is a folder ``<name>.parquet`` of part files, or files in data_dir that start with
    its name; if neither is there, a CSV file or folder ``<name>.csv``, whose files all have the same
    header.  max_files bounds the files of one batch.
    """
    folder = table_path(data_dir, name)
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(context._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(table_schema(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    csv_path = stored_path(spark, data_dir, name)
    if csv_path.endswith(".csv"):
        # A file arrives whole, so one task reads it; another header than that of the first files is an error.
        texts = T.StructType([T.StructField(c, T.StringType()) for c in delimited.header_of(spark, csv_path)])
        reader = reader.schema(texts).options(**delimited.OPTIONS, multiLine=True, enforceSchema=False)
        single = files.getFileStatus(context._jvm.org.apache.hadoop.fs.Path(csv_path)).isFile()
        raw = reader.option("pathGlobFilter", f"{name}.csv").csv(data_dir) if single else reader.csv(csv_path)
        typed = _typed(raw, name)
        check_schema(typed, name)
        return normalise(typed, name)
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return normalise(reader.parquet(folder), name)
    return normalise(reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir), name)


def read_tables(spark: SparkSession, data_dir: str,
                names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def nan_cell_count(df: DataFrame) -> Column:
    """Expression counting NaN cells over all double columns of ``df``."""
    terms = [F.count_if(F.isnan(f.name)) for f in df.schema.fields
             if isinstance(f.dataType, T.DoubleType)]
    if not terms:
        return F.lit(0).cast("long")
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("long")

