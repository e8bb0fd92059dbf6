"""Source tables with a few rows, written out by hand; columns that a row leaves out are null."""

from __future__ import annotations

import os

from riskroll.sources.schemas import SOURCE_TABLES, table_schema


def frame(spark, name, rows):
    schema = table_schema(name)
    assert all(set(row) <= set(schema.names) for row in rows)
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def write_tables(spark, folder, **tables):
    """Every source table as Parquet in folder; tables that are not given are empty."""
    for name in SOURCE_TABLES:
        frame(spark, name, tables.get(name, [])).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
