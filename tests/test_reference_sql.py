"""Every job that has reference SQL returns the same rows as DuckDB does.

The jobs run on the smallest tables and on the odd copy (nulls, repeated
rows, repeated keys, orphan history rows).
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same
from riskroll.plans import evaluation, history, preparation, profiling
from riskroll.plans import sql as reference_sql

MODULES = [profiling, history, preparation, evaluation]
# Correlations are compared to fixed decimals: near-zero r differ in their last significant digits.
ABSOLUTE = {"pairwise_correlation"}


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


NAMES = sorted(reference_sql.all_reference_sql())


def test_every_reference_has_a_job():
    assert NAMES
    for name in NAMES:
        assert callable(job(name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = job(name)(spark, data_dir)
    sql = reference_sql.all_reference_sql()[name]
    if name in ABSOLUTE:
        assert_same(df, data_dir, sql, digits=9, absolute=True)
    else:
        assert_same(df, data_dir, sql)
