"""Compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from riskroll.sources.schemas import SOURCE_TABLES


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits, absolute=False):
    if v is None:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if math.isnan(v):
            return None
        if absolute:
            return round(float(v), digits) + 0.0
        return float(f"{float(v):.{digits}g}") + 0.0
    return v


def canonical_rows(pdf: pd.DataFrame, digits: int = 11, absolute: bool = False) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
        rows.append(tuple(_norm(v, digits, absolute) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, type(x).__name__, x if x is not None else 0)
                                            for x in r))


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 11, absolute: bool = False) -> None:
    """Same columns and, after rounding (significant digits, or decimals if absolute), same rows."""
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = canonical_rows(got, digits, absolute), canonical_rows(want, digits, absolute)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
