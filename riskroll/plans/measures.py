"""Profiles of derived measures: any numeric expression over any subset of a source table's rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators.profile import check_numeric, numeric_profile
from riskroll.sources.tables import read_table


@dataclass(frozen=True)
class Measure:
    """A numeric SQL expression over the rows of a table that meet a condition."""

    name: str
    table: str
    expression: str
    condition: str = "true"


HISTORY_MEASURES = (
    Measure("update_day", "bureau", "DAYS_CREDIT_UPDATE"),
    Measure("days_overdue", "bureau", "CREDIT_DAY_OVERDUE"),
    Measure("end_day_overdue", "bureau", "DAYS_CREDIT_ENDDATE", "CREDIT_DAY_OVERDUE > 90"),
    Measure("actual_end_day", "bureau", "DAYS_ENDDATE_FACT"),
    Measure("active_amount_repaid", "bureau", "AMT_CREDIT_SUM - AMT_CREDIT_SUM_DEBT", "CREDIT_ACTIVE = 'Active'"),
    Measure("last_due_day", "previous_application", "DAYS_LAST_DUE"),
    Measure("days_past_due", "pos_cash_balance", "SK_DPD"),
)


def numeric_profile_of_expression(spark: SparkSession, data_dir: str,
                                  measures: Sequence[Measure] = HISTORY_MEASURES) -> DataFrame:
    """Row counts, moments and exact quartiles of each measure.

    Rows that miss the condition, or for which it is null, do not count.  A measure without rows
    has counts of 0.  An unknown column or an expression that is no number is an error.
    """
    parts = []
    for table in dict.fromkeys(m.table for m in measures):
        own = [m for m in measures if m.table == table]
        rows = read_table(spark, data_dir, table)
        check_numeric(rows.select(*[F.expr(m.expression).alias(m.name) for m in own]), [m.name for m in own], True)
        wide = rows.select(*[
            F.expr(f"IF({m.condition}, nullif(CAST({m.expression} AS double), double('NaN')), NULL)").alias(m.name) for m in own])
        counts = rows.agg(*[F.count_if(F.expr(m.condition)).alias(m.name) for m in own]).first().asDict()
        sizes = spark.createDataFrame(list(counts.items()), "measure string, n_rows bigint")
        found = numeric_profile(wide, [m.name for m in own]).withColumnRenamed("column_name", "measure")
        parts.append(sizes.join(found, "measure").select(
            "measure", "n_rows", "n_values", (F.col("n_rows") - F.col("n_values")).alias("n_null"),
            "mean", "std", "min", "q1", "median", "q3", "max"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
