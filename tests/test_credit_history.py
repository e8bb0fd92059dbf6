"""The credit history features on small tables, with expected rows worked out by hand."""

from __future__ import annotations

import tempfile

import pytest
from small_tables import frame, write_tables

from riskroll.operators import credit as credit_recipe
from riskroll.plans import history, profiling, refresh
from riskroll.sources.keyed import KeyedTable
from riskroll.sources.tables import read_tables

NAN = float("nan")


def applicant(key, target=0, credit=None):
    return {"SK_ID_CURR": key, "TARGET": target, "AMT_CREDIT": credit}


def months(credit, *pairs):
    return [{"SK_ID_BUREAU": credit, "MONTHS_BALANCE": m, "STATUS": s} for m, s in pairs]


def credit(key, applicant_key, status="Active", update=-10, currency="currency 1", overdue=None, end=None, ended=None, debt=None):
    return {"SK_ID_BUREAU": key, "SK_ID_CURR": applicant_key, "CREDIT_ACTIVE": status, "DAYS_CREDIT_UPDATE": update, "CREDIT_CURRENCY": currency,
            "CREDIT_DAY_OVERDUE": overdue, "DAYS_CREDIT_ENDDATE": end, "DAYS_ENDDATE_FACT": ended, "AMT_CREDIT_SUM_DEBT": debt}


def earlier(key, applicant_key, status="Approved", day=-300, amount=None, kind="Cash loans", last="Y", due=None, insured=None):
    return {"SK_ID_PREV": key, "SK_ID_CURR": applicant_key, "NAME_CONTRACT_STATUS": status, "DAYS_DECISION": day, "AMT_CREDIT": amount,
            "NAME_CONTRACT_TYPE": kind, "FLAG_LAST_APPL_PER_CONTRACT": last, "DAYS_LAST_DUE": due, "NFLAG_INSURED_ON_APPROVAL": insured}


def payment(applicant_key, due_day, paid_day, due, paid, version=1.0):
    return {"SK_ID_PREV": 1, "SK_ID_CURR": applicant_key, "NUM_INSTALMENT_VERSION": version, "NUM_INSTALMENT_NUMBER": 1, "DAYS_INSTALMENT": due_day,
            "DAYS_ENTRY_PAYMENT": paid_day, "AMT_INSTALMENT": due, "AMT_PAYMENT": paid}


TABLES = {
    "application_train": [applicant(1, 1, 500.0), applicant(2, 0, 100.0), applicant(3, 0, NAN), applicant(4, 1, 50.0)],
    "application_test": [{"SK_ID_CURR": 9, "AMT_CREDIT": 30.0}],
    "bureau_balance": [
        *months(10, (-1, "0"), (-1, "C"), (-5, "3"), (-5, "3"), (-72, "1")),  # two rows for the latest month, a repeat, one row too old
        *months(11, (-80, "C"), (-90, "1")),                                     # nothing inside the window
        *months(12, (-2, "X")), *months(13, (0, None), (-1, "C")), *months(14, (-3, "5"), (-3, "c")), *months(99, (-4, "C"))],
    "bureau": [
        credit(10, 1, "Active", -10, overdue=0, end=50.0, ended=-7.0, debt=5.0),    # its months say Closed, and two were late
        credit(11, 1, "Active", -2189, overdue=None, end=-3.0, ended=-900.0, debt=NAN),
        credit(12, 1, "Active", -1),                                              # its months say Unknown
        credit(13, 2, "Closed", 0, overdue=4, debt=-1.5),                        # its months say Active
        credit(20, 2, "Closed ", -1), credit(21, 2, "Active", -2190), credit(22, 2, "Active", 1), credit(23, 2, "Active", -1, "currency 2"),
        credit(24, 2, "Active", None), credit(25, 3, "Closed", -5, ended=-20.0), credit(26, 77, "Active", -5), credit(27, 9, "Active", -5)],
    "previous_application": [
        earlier(1, 1, "Approved", -100, 200.0, due=-40.0, insured=0.0), earlier(2, 1, "Refused", -269, 250.0, due=99999.0),
        earlier(3, 1, "Canceled", -270, 0.0, insured=1.0), earlier(4, 1, "Refused", -1, 900.0, last="N"), earlier(5, 1, "Refused", -1, 900.0, "cash loans"),
        earlier(6, 2, "Approved", -50, None, "Consumer loans", due=0.0), earlier(7, 3, "approved", 0, 0.0, "Revolving loans"),
        earlier(8, 4, "Approved", 0, 0.0), earlier(9, 77, "Approved", -1, 1.0)],
    "pos_cash_balance": [{"SK_ID_PREV": 1, "SK_ID_CURR": k, "MONTHS_BALANCE": m, "SK_DPD": d}
                         for k, m, d in [(1, -71, 3), (1, -71, 3), (1, -72, 9), (1, 0, 0), (1, -5, None), (2, -3, 0), (3, -72, 5), (77, 0, 1)]],
    "installments_payments": [
        payment(1, -100.0, -150.0, 100.0, 120.0), payment(1, -70.0, -60.0, 100.0, 99.9995), payment(1, -40.0, 0.0, 100.0, 50.0),
        payment(1, -40.0, None, 100.0, None), payment(2, -10.0, -8.0, 10.0, 10.0, None), payment(3, -10.0, -8.0, 10.0, NAN),
        payment(4, -10.0, -12.0, 10.0, 5.0), payment(4, -10.0, -10.0, 10.0, 5.0), payment(77, -1.0, -1.0, 1.0, 1.0)],
}


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="riskroll-small-", dir="/tmp"), **TABLES)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_months_of_a_credit(spark, folder):
    assert rows(history.bureau_month_status(spark, folder)) == [
        (10, -1, "Closed", 2), (12, -2, "Unknown", 0), (13, 0, "Active", 0), (14, -3, "Active", 1), (99, -4, "Closed", 0)]


def test_latest_status_needs_no_sort(spark):
    """The greatest status of the latest month is found in memory for one row per credit, not for all months."""
    table = frame(spark, "bureau_balance", [*months(1, (-1, "C"), (-1, "D")), *months(2, (-1, "Z"), (-1, "X")), *months(3, (-1, None), (-1, "C"), (-2, "X")),
                                            *months(4, (-8, "A"), (-8, "C")), *months(5, (-80, "C"), (-71, "X"), (-71, "5"))])
    found = credit_recipe.bureau_month_status(table)
    assert rows(found) == [(1, -1, "Active", 0), (2, -1, "Active", 0), (3, -1, "Closed", 0), (4, -8, "Closed", 0), (5, -71, "Unknown", 1)]
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()


def test_clean_credits(spark, folder):
    assert rows(history.bureau_credits_clean(spark, folder)) == [
        (10, 1, "Closed", 2, -10, 0, 50.0, -7.0, 5.0), (11, 1, "Active", None, -2189, None, -3.0, -900.0, None),
        (13, 2, "Active", 0, 0, 4, None, None, -1.5), (25, 3, "Closed", None, -5, None, None, -20.0, None)]


BUREAU = {1: (True, 1, -2189, 0, 1, 0, 50.0, -7.0, 5.0), 2: (True, 1, 0, 1, None, 4, None, None, -1.5),
          3: (True, 0, -5, None, 0, 0, None, -20.0, 0.0), 4: (False, 0) + (None,) * 7}
PREVIOUS = {1: (True, False, True, False, -100, 1.0, 250.0, -40.0, True), 2: (True, True, False, False, -50, 1.0, None, 0.0, False),
            3: (True, False, False, False, None, None, 0.0, None, False), 4: (True, True, False, False, 0, None, 0.0, None, False)}
LATE_MONTHS = {1: (2,), 2: (0,), 3: (None,), 4: (None,)}
PAYMENTS = {1: (10 / 3, 1 / 3), 2: (None, None), 3: (None, None), 4: (-1.0, 1.0)}
RATIO = {1: (2.0,), 2: (None,), 3: (None,), 4: (None,)}


@pytest.mark.parametrize("job, expected", [
    (history.bureau_features, BUREAU), (history.previous_application_features, PREVIOUS), (history.pos_cash_past_due, LATE_MONTHS),
    (history.installment_behaviour, PAYMENTS), (history.credit_to_previous_ratio, RATIO)])
def test_features_of_one_history(spark, folder, job, expected):
    found = {r[0]: r[1:] for r in rows(job(spark, folder))}
    assert found == {key: pytest.approx(values) for key, values in expected.items()}


def test_clean_earlier_applications(spark, folder):
    found = history.previous_applications_clean(spark, folder).select("SK_ID_PREV", "NAME_CONTRACT_STATUS", "DAYS_LAST_DUE")
    assert rows(found) == [(1, "Approved", -40.0), (2, "Refused", None), (3, "Canceled", None), (6, "Approved", 0.0), (7, "approved", None),
                           (8, "Approved", None), (9, "Approved", None)]


def test_feature_table_joins_all_histories(spark, folder):
    found = {r[0]: r[1:] for r in rows(history.applicant_feature_table(spark, folder))}
    labels = {1: 1, 2: 0, 3: 0, 4: 1}
    assert found == {k: pytest.approx((labels[k], *BUREAU[k], *PREVIOUS[k], *LATE_MONTHS[k], *PAYMENTS[k], *RATIO[k])) for k in labels}


def test_scoring_applicants_get_the_same_features(spark, folder):
    assert rows(history.scoring_feature_table(spark, folder)) == [
        (9, True, 1, -5, 0, None, 0, None, None, 0.0, *(False,) * 4, *(None,) * 4, False, *(None,) * 4)]


def test_safe_labels_and_their_collisions(spark, scratch_dir):
    values = ["Trade: type 1", "a / b", "a - b", "a _ b", "Self-employed ", "a–b", None, "Trade: type 1", "x___y"]
    write_tables(spark, scratch_dir, application_train=[{**applicant(k), "ORGANIZATION_TYPE": v} for k, v in enumerate(values)])
    found = profiling.category_label_clean(spark, scratch_dir).filter("column_name = 'ORGANIZATION_TYPE'")
    label = {"Trade: type 1": "Trade_type_1", "a / b": "a_b", "a - b": "a__b", "a _ b": "a__b", "Self-employed ": "Self_employed_", "a–b": "a–b",
             "x___y": "x__y"}
    assert rows(found) == sorted((("ORGANIZATION_TYPE", v, t, f"ORGANIZATION_TYPE_{t}", t == "a__b") for v, t in label.items()), key=repr)


def test_a_delivery_refreshes_the_applicants_it_touches(spark, folder, scratch_dir):
    new = {"bureau_balance": months(25, (0, "2")), "pos_cash_balance": [{"SK_ID_PREV": 1, "SK_ID_CURR": 2, "MONTHS_BALANCE": 0, "SK_DPD": 8}],
           "previous_application": [earlier(50, 77)]}
    old, delivered = read_tables(spark, folder), {name: frame(spark, name, r) for name, r in new.items()}
    tables = {name: t.unionByName(delivered[name]) if name in delivered else t for name, t in old.items()}
    table = KeyedTable(spark, scratch_dir, "SK_ID_CURR", buckets=3)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert refresh.store_features(table, old)
    before = {r[0]: r for r in table.read().collect()}
    assert refresh.refresh_features(table, tables, delivered, "may")
    after = {r[0]: r for r in table.read().collect()}
    assert {k for k, r in after.items() if r.delivery == "may"} == {2, 3}
    assert all(after[k] == before[k] for k in (1, 4)) and set(after) == {1, 2, 3, 4}
    assert after[2].cnt_mth_past_due == 1 and (after[3].cnt_active_loan, after[3].cnt_active_loan_past_due) == (1, 1)
    assert not refresh.refresh_features(table, tables, delivered, "may")
    assert {r[0]: r for r in table.read().collect()} == after and table.deliveries() == ["initial", "may"]
