"""Profiling and preparation jobs on fifty applicants, with results worked out by hand."""

from __future__ import annotations

import os
import tempfile

import pytest
from small_tables import write_tables

from riskroll.plans import preparation, profiling
from riskroll.sources import schemas

NAN = float("nan")
N = 50


def applicant(k):
    return {
        "SK_ID_CURR": k, "TARGET": int(k % 5 == 0),
        "CODE_GENDER": "F" if k < 30 else "M" if k < 49 else None, "FLAG_OWN_CAR": "Y" if k == 7 else "N", "FLAG_OWN_REALTY": "NY"[k % 2],
        "NAME_CONTRACT_TYPE": f"kind {k}", "HOUSETYPE_MODE": "block", "FLAG_PHONE": int(k < 10), "REGION_RATING_CLIENT": 2,
        "AMT_CREDIT": float(k), "AMT_ANNUITY": 2.0 * k + 1, "AMT_INCOME_TOTAL": float(k * 17 % 23), "DAYS_EMPLOYED": 99999.0 if k % 2 else -float(k * 7 % 11),
        "OWN_CAR_AGE": None if k < 20 else NAN if k == 20 else float(k * 13 % 7), "EXT_SOURCE_1": None if k < 20 else float(k * 5 % 17)}


TABLES = {
    "application_train": [applicant(k) for k in range(N)],
    "application_test": [{"SK_ID_CURR": 100, "CODE_GENDER": "M", "FLAG_OWN_REALTY": "X", "AMT_CREDIT": 98.0},
                         {"SK_ID_CURR": 101, "CODE_GENDER": "m", "FLAG_OWN_REALTY": "Y", "AMT_CREDIT": NAN}],
    "bureau": [{"SK_ID_BUREAU": k, "SK_ID_CURR": 1, "CREDIT_ACTIVE": s, "DAYS_CREDIT_ENDDATE": d} for k, (s, d) in
               enumerate([("Active", -2.0), ("Active", 4.0), ("Active", None), ("Active", 1.0), ("active", 0.0), (None, NAN)])],
    "previous_application": [{"SK_ID_PREV": k, "SK_ID_CURR": 1, "DAYS_FIRST_DUE": d, "DAYS_TERMINATION": 99999.0} for k, d in enumerate([5.0, 0.0, -1.0, None, 5.0, NAN])],
    "installments_payments": [{"SK_ID_PREV": 1, "SK_ID_CURR": 1, "NUM_INSTALMENT_NUMBER": 1, "DAYS_INSTALMENT": a, "DAYS_ENTRY_PAYMENT": b, "AMT_INSTALMENT": c, "AMT_PAYMENT": d}
                              for a, b, c, d in [(-10.0, -15.0, 10.0, 10.0), (-10.0, -9.0, 10.0, 4.0), (-10.0, None, 10.0, 20.0), (0.0, 0.0, NAN, 1.0)]],
}


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="riskroll-small-", dir="/tmp"), **TABLES)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_curated_copies_hold_null_for_nan(spark, folder, scratch_dir):
    found = {r.table_name: tuple(r)[1:] for r in profiling.ingest_source_tables(spark, folder, scratch_dir).collect()}
    assert found == {"application_train": (50, 50, 1), "application_test": (2, 2, 1), "bureau": (6, 6, 1), "bureau_balance": (0, 0, 0),
                     "previous_application": (6, 6, 1), "pos_cash_balance": (0, 0, 0), "installments_payments": (4, 4, 1)}
    copy = spark.read.parquet(os.path.join(scratch_dir, "application_train"))
    assert copy.filter("OWN_CAR_AGE is null").count() == 21 and copy.filter("isnan(OWN_CAR_AGE)").isEmpty()


def test_table_sizes(spark, folder):
    found = {r.table_name: tuple(r)[1:] for r in profiling.table_profile(spark, folder).collect()}
    assert found["bureau"] == (6, 17, 15, 3) and found["pos_cash_balance"] == (0, 8, 0, 3)
    full = {"SK_ID_CURR", "TARGET", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_CONTRACT_TYPE", "HOUSETYPE_MODE", "FLAG_PHONE", "REGION_RATING_CLIENT",
            "AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "DAYS_EMPLOYED"}
    assert found["application_train"] == (50, 122, 122 - len(full), 4)


def test_values_and_default_rates_of_a_category(spark, folder):
    gender = profiling.default_rate_by_category(spark, folder).filter("column_name = 'CODE_GENDER'")
    assert rows(gender) == [("CODE_GENDER", "F", 30, 6, 0.2), ("CODE_GENDER", "M", 19, 4, pytest.approx(4 / 19)), ("CODE_GENDER", None, 1, 0, 0.0)]
    assert rows(profiling.nominal_profile(spark, folder).filter("column_name = 'CODE_GENDER'")) == [
        ("CODE_GENDER", "F", 30, 0.6, 2, 1), ("CODE_GENDER", "M", 19, 0.38, 2, 1), ("CODE_GENDER", None, 1, 0.02, 2, 1)]


def test_history_profiles(spark, folder):
    assert rows(profiling.credit_enddate_by_status(spark, folder)) == [
        ("Active", 4, 3, 1.0, 3.0, -2.0, -0.5, 1.0, 2.5, 4.0, 1, 2), ("active", 1, 1, 0.0, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 1), (None, 1, 0, *(None,) * 7, 0, 0)]
    assert rows(profiling.positive_day_offset_counts(spark, folder)) == [("DAYS_FIRST_DUE", 5.0, 2), ("DAYS_TERMINATION", 99999.0, 6)]
    gaps = {r[0]: r[1:] for r in rows(profiling.payment_gap_profile(spark, folder))}
    assert gaps == {"amount_gap": pytest.approx((2, -3.0, 18**0.5, -6.0, -4.5, -3.0, -1.5, 0.0, 1)),
                    "day_gap": pytest.approx((3, -4 / 3, (62 / 3 / 2) ** 0.5, -5.0, -2.5, 0.0, 0.5, 1.0, 1))}
    assert rows(profiling.missingness_by_family(spark, folder)) == [(70, 65, 46, 45)]


def test_each_column_is_dropped_or_kept_for_its_reason(spark, folder, scratch_dir):
    found = {r.column_name: tuple(r)[1:] for r in preparation.clean_applications(spark, folder, scratch_dir).collect()}
    assert len(found) == 120 and sum(action == "dropped_listed" for _, action, _ in found.values()) == 26
    assert {c: found[c] for c in ("CODE_GENDER", "FLAG_OWN_CAR", "NAME_CONTRACT_TYPE", "HOUSETYPE_MODE", "FLAG_PHONE", "REGION_RATING_CLIENT", "AMT_CREDIT")} == {
        "CODE_GENDER": ("nominal", "kept", 2), "FLAG_OWN_CAR": ("nominal", "dropped_near_constant", 1), "NAME_CONTRACT_TYPE": ("nominal", "kept", 0),
        "HOUSETYPE_MODE": ("nominal", "dropped_listed", None), "FLAG_PHONE": ("nominal", "kept", 2),
        "REGION_RATING_CLIENT": ("nominal", "dropped_near_constant", 1), "AMT_CREDIT": ("numeric", "kept", None)}
    clean = spark.read.parquet(os.path.join(scratch_dir, "applications"))
    assert "FLAG_OWN_CAR" not in clean.columns and clean.agg({"DAYS_EMPLOYED": "max"}).first()[0] == 0.0
    values = spark.read.parquet(os.path.join(scratch_dir, "frequent_values"))
    assert rows(values.filter("column_name in ('CODE_GENDER', 'FLAG_OWN_REALTY')")) == [
        ("CODE_GENDER", "F", 1), ("CODE_GENDER", "M", 2), ("FLAG_OWN_REALTY", "N", 1), ("FLAG_OWN_REALTY", "Y", 2)]


def test_one_hot_levels(spark, folder):
    assert rows(preparation.encoder_vocabulary(spark, folder)) == [("CODE_GENDER", "F", 1), ("CODE_GENDER", "M", 2), ("FLAG_OWN_REALTY", "Y", 1)]
    found = {}
    for r in preparation.one_hot_encoding(spark, folder).collect():
        found.setdefault((r.sample, r.SK_ID_CURR), {})[r.feature_name] = r.value
    assert len(found) == 52
    level = lambda f, m, y: {"CODE_GENDER_F": f, "CODE_GENDER_M": m, "FLAG_OWN_REALTY_Y": y}
    assert (found["train", 1], found["train", 49]) == (level(1, 0, 1), level(0, 0, 1))
    assert (found["test", 100], found["test", 101]) == (level(0, 1, 0), level(0, 0, 1))


def test_scaling_keeps_the_bounds_of_training_rows(spark, folder):
    found = {(r.SK_ID_CURR, r.column_name): r.value for r in preparation.min_max_scaling(spark, folder).collect()}
    assert (found[0, "AMT_CREDIT"], found[49, "AMT_CREDIT"], found[100, "AMT_CREDIT"], found[101, "AMT_CREDIT"]) == (0.0, 1.0, 2.0, None)


def test_sparse_and_correlated_columns_leave_the_matrix(spark, folder):
    sparse = {r.column_name: (r.n_null, r.is_removed) for r in preparation.sparse_column_pruning(spark, folder).collect()}
    assert (sparse["OWN_CAR_AGE"], sparse["EXT_SOURCE_1"]) == ((21, True), (20, False)) and "AMT_ANNUITY" not in sparse
    matrix = {(r.sample, r.SK_ID_CURR): dict(zip(r.names, r.features)) for r in preparation.model_matrix(spark, folder).collect()}
    assert len(matrix) == 52 and len({tuple(m) for m in matrix.values()}) == 1
    names = list(matrix["train", 0])
    assert names[-3:] == ["CODE_GENDER_F", "CODE_GENDER_M", "FLAG_OWN_REALTY_Y"]
    assert {"AMT_CREDIT", "EXT_SOURCE_1"} <= set(names) and not {"AMT_ANNUITY", "OWN_CAR_AGE", "FLAG_PHONE"} & set(names)
    assert matrix["train", 0]["EXT_SOURCE_1"] is None and matrix["test", 100]["AMT_CREDIT"] == 2.0


def test_folds_hold_every_applicant_once_with_exact_shares(spark, folder, scratch_dir):
    assert rows(preparation.write_split_dataset(spark, folder, scratch_dir)) == [
        ("test", 0, 4), ("test", 1, 1), ("train", 0, 32), ("train", 1, 8), ("valid", 0, 4), ("valid", 1, 1)]
    written = spark.read.parquet(scratch_dir)
    assert written.select("SK_ID_CURR").distinct().count() == N
    assert set(schemas.LISTED_DROPS).isdisjoint(written.columns) and "ratio_max_amt_credit" in written.columns
