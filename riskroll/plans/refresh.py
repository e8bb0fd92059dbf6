"""Keep the stored applicant feature table up to date without computing it anew.

A delivery brings new history rows.  Only the applicants to whom some of them belong are touched:
their histories are read again, old rows and new, and their rows replaced.  All others keep theirs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.operators import credit
from riskroll.sources.keyed import KeyedTable
from riskroll.sources.schemas import KEY

#: The delivery that put a row into its present state.
DELIVERY = "delivery"


def _features(tables: Mapping[str, DataFrame]) -> DataFrame:
    return credit.applicant_features(tables["application_train"], tables["bureau"], tables["bureau_balance"],
                                     tables["previous_application"], tables["pos_cash_balance"], tables["installments_payments"])


def store_features(table: KeyedTable, tables: Mapping[str, DataFrame], delivery: str = "initial") -> bool:
    """Compute the features of all applicants from the source tables and store them."""
    return table.upsert(_features(tables).withColumn(DELIVERY, F.lit(delivery)), delivery)


def touched_applicants(tables: Mapping[str, DataFrame], delivered: Mapping[str, DataFrame]) -> DataFrame:
    """The applicants of delivered history rows; months of a credit belong to the applicant of the credit."""
    keys = [rows.select(KEY) for name, rows in delivered.items() if name != "bureau_balance"]
    if "bureau_balance" in delivered:
        keys.append(tables["bureau"].join(delivered["bureau_balance"].select("SK_ID_BUREAU").distinct(), "SK_ID_BUREAU", "left_semi").select(KEY))
    touched = keys[0]
    for more in keys[1:]:
        touched = touched.unionByName(more)
    return tables["application_train"].select(KEY).join(touched.distinct(), KEY, "left_semi")


def refresh_features(table: KeyedTable, tables: Mapping[str, DataFrame], delivered: Mapping[str, DataFrame], delivery: str) -> bool:
    """Compute the features of touched applicants from tables, which hold the delivered rows too, and replace theirs.

    Returns False if this delivery was applied before.
    """
    if delivery in table.deliveries():
        return False
    touched = touched_applicants(tables, delivered).checkpoint()
    scoped = {name: rows.join(touched, KEY, "left_semi") for name, rows in tables.items() if name != "bureau_balance"}
    scoped["bureau_balance"] = tables["bureau_balance"].join(scoped["bureau"].select("SK_ID_BUREAU"), "SK_ID_BUREAU", "left_semi")
    return table.upsert(_features(scoped).withColumn(DELIVERY, F.lit(delivery)), delivery)
