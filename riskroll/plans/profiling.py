"""Profiling and data-quality jobs over the source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskroll.functions.columns import category_label
from riskroll.operators import profile
from riskroll.operators.quantiles import approx_quantiles
from riskroll.operators.rollup import Measure, aggregate, attach
from riskroll.session import store_dir
from riskroll.sources import schemas
from riskroll.sources.schemas import KEY, LABEL, NUMERICS, STRING_NOMINALS
from riskroll.sources.store import RunStore
from riskroll.sources.tables import (nan_cell_count, normalise, read_raw, read_table,
                                     read_tables, table_schema)

# Category columns of the history tables that exact-match filters rely on.
HISTORY_CATEGORY_COLUMNS = {
    "bureau": ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"],
    "bureau_balance": ["STATUS"],
    "previous_application": ["NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS",
                             "FLAG_LAST_APPL_PER_CONTRACT"],
    "pos_cash_balance": ["NAME_CONTRACT_STATUS"],
}

# Name prefixes of the external-score and building column family.
FAMILY_PATTERN = ("^(EXT_SOURCE_1|EXT_SOURCE_2|EXT_SOURCE_3|TOTALAREA_MODE|YEARS_BEGINEXPLUATATION_"
                  "|(APARTMENTS|BASEMENTAREA|YEARS_BUILD|COMMONAREA|ELEVATORS|ENTRANCES|FLOORSMAX"
                  "|FLOORSMIN|LANDAREA|LIVINGAPARTMENTS|LIVINGAREA|NONLIVINGAPARTMENTS|NONLIVINGAREA)"
                  "_(AVG|MODE|MEDI))")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, columns with missing values and distinct declared types per table."""
    tables = read_tables(spark, data_dir)
    return profile.table_profile(tables, {n: table_schema(n) for n in tables})


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or NaN) per column of every source table."""
    return profile.column_null_counts(read_tables(spark, data_dir))


def missingness_by_family(spark: SparkSession, data_dir: str, threshold: float = 0.4) -> DataFrame:
    """How many numeric application columns are mostly missing, overall and in the score family."""
    import re

    n, nulls = profile.null_counts(read_table(spark, data_dir, "application_train").select(*NUMERICS))
    family = [c for c in NUMERICS if re.match(FAMILY_PATTERN, c)]
    sparse = [c for c in NUMERICS if nulls[c] > threshold * n]
    row = (len(NUMERICS), len(sparse), len(family), len([c for c in family if c in sparse]))
    return spark.createDataFrame([row], "n_numeric bigint, n_sparse bigint, n_family bigint, "
                                        "n_family_sparse bigint")


def nominal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values and frequencies of every string nominal column, with null and distinct counts."""
    return profile.nominal_profile(read_table(spark, data_dir, "application_train"), STRING_NOMINALS)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles of every numeric application column."""
    return profile.numeric_profile(read_table(spark, data_dir, "application_train"), NUMERICS)


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric profile with approximate quartiles (rank error at most 1e-4 x n)."""
    return profile.numeric_profile(read_table(spark, data_dir, "application_train"), NUMERICS,
                                   exact=False)


def credit_enddate_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned end date of bureau credits profiled per reported status."""
    return profile.grouped_numeric_profile(read_table(spark, data_dir, "bureau"),
                                           "DAYS_CREDIT_ENDDATE", "CREDIT_ACTIVE")


def numeric_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of every numeric application column."""
    return profile.histograms(read_table(spark, data_dir, "application_train"), NUMERICS, bins)


def histogram_by_segment(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Planned end dates of active credits: credit cards against the rest, each on its own range."""
    bureau = read_table(spark, data_dir, "bureau").filter(
        (F.col("CREDIT_ACTIVE") == "Active") & F.col("DAYS_CREDIT_ENDDATE").isNotNull())
    seg = F.when(F.col("CREDIT_TYPE") == "Credit card", "Credit card").otherwise("Other")
    return profile.histograms(bureau.select(seg.alias("segment"), "DAYS_CREDIT_ENDDATE"),
                              ["DAYS_CREDIT_ENDDATE"], bins, by="segment")


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of every numeric application column."""
    return profile.box_statistics(read_table(spark, data_dir, "application_train"), NUMERICS)


def payment_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far payments fall short of instalments and how many days early or late they come."""
    pay = read_table(spark, data_dir, "installments_payments")
    gap = F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT")
    return profile.measure_profile(pay, {
        "amount_gap": F.when(gap < 0.001, gap),
        "day_gap": F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT"),
    })


def positive_day_offset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive day offsets of previous applications per value (99999 = not applicable)."""
    from riskroll.operators.credit import PREVIOUS_DAY_COLUMNS

    return profile.positive_value_counts(read_table(spark, data_dir, "previous_application"),
                                         PREVIOUS_DAY_COLUMNS)


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the default label."""
    counts = read_table(spark, data_dir, "application_train").groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n_rows"))
    # The grouped result has one row per class, so a global window over it is tiny.
    return counts.select(LABEL, "n_rows",
                         (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share"))


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of each value of the string nominal columns, null as its own value."""
    return profile.default_rate_by_category(read_table(spark, data_dir, "application_train"),
                                            STRING_NOMINALS, LABEL)


def history_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of the history tables' category columns, spelling variants kept apart."""
    return profile.category_shares({name: (read_table(spark, data_dir, name), cols)
                                    for name, cols in HISTORY_CATEGORY_COLUMNS.items()})


def repeated_credit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-months reported more than once, and whether their statuses disagree."""
    bb = read_table(spark, data_dir, "bureau_balance")
    return (bb.groupBy("SK_ID_BUREAU", "MONTHS_BALANCE")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("STATUS").alias("n_status"))
            .filter(F.col("n_rows") > 1)
            .select("SK_ID_BUREAU", "MONTHS_BALANCE", "n_rows", "n_status",
                    (F.col("n_status") > 1).alias("is_conflict")))


#: History tables whose key has two columns.
COMPOSITE_KEYS = {"bureau_balance": ("SK_ID_BUREAU", "MONTHS_BALANCE"), "pos_cash_balance": ("SK_ID_PREV", "MONTHS_BALANCE"),
                  "installments_payments": ("SK_ID_PREV", "NUM_INSTALMENT_NUMBER")}


def composite_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite keys of the history tables with more than one row, and how many of the rows differ.

    Equal rows are counted first, so the second count sees each different row once.
    """
    parts = []
    for name, (record, sequence) in COMPOSITE_KEYS.items():
        table = read_table(spark, data_dir, name)
        parts.append(
            table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(F.col(record).alias("record_id"), F.col(sequence).alias("sequence_no"))
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")).filter("n_rows > 1")
            .select(F.lit(name).alias("table_name"), "record_id", "sequence_no", "n_rows", "n_distinct_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def applicant_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per applicant in each history table, for coverage and skew checks."""
    spine = (read_table(spark, data_dir, "application_train").select(KEY, F.lit("train").alias("sample"))
             .unionByName(read_table(spark, data_dir, "application_test")
                          .select(KEY, F.lit("test").alias("sample"))))
    bureau = read_table(spark, data_dir, "bureau")
    per_credit = read_table(spark, data_dir, "bureau_balance").groupBy("SK_ID_BUREAU").agg(
        F.count(F.lit(1)).alias("_months"))
    credit_months = bureau.select("SK_ID_BUREAU", KEY).join(per_credit, "SK_ID_BUREAU")

    def counted(name):
        return [Measure(name, F.count(F.lit(1)), default=0, dtype="bigint")]

    blocks = [
        (aggregate(bureau, KEY, counted("n_bureau")), counted("n_bureau")),
        (credit_months.groupBy(KEY).agg(F.sum("_months").alias("n_bureau_balance")),
         counted("n_bureau_balance")),
        (aggregate(read_table(spark, data_dir, "previous_application"), KEY, counted("n_previous")),
         counted("n_previous")),
        (aggregate(read_table(spark, data_dir, "pos_cash_balance"), KEY, counted("n_pos")),
         counted("n_pos")),
        (aggregate(read_table(spark, data_dir, "installments_payments"), KEY,
                   counted("n_installments")), counted("n_installments")),
    ]
    return attach(spine, KEY, blocks)


def validate_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys, orphan keys, applicants without history and train/test overlap."""
    t = read_tables(spark, data_dir)
    parts = []

    def dup(name, key):
        df = t[name]
        return df.agg(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                      F.lit("duplicate_key").alias("check_name"),
                      F.count(F.lit(1)).alias("n_rows"),
                      (F.count(F.lit(1)) - F.count_distinct(key)).alias("n_bad"))

    def keyed(df, key):
        # Rows per key, combined map-side first: a key holding a third of a table
        # reaches the join as one row per partition, never as one huge task.
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))

    def counted(joined, name, key, check_name):
        # Rows whose key found no partner are the bad ones.
        return joined.agg(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                          F.lit(check_name).alias("check_name"),
                          F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_rows"),
                          F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_rows"))),
                                     F.lit(0)).alias("n_bad"))

    def orphan(name, key, parent_keys: DataFrame):
        found = parent_keys.select(key, F.lit(True).alias("_found"))
        return counted(keyed(t[name], key).join(found, key, "left"), name, key, "orphan_key")

    def no_history(name):
        seen = t[name].select(KEY).distinct().select(KEY, F.lit(True).alias("_found"))
        train = t["application_train"].select(KEY, F.lit(1).alias("_rows"))
        return counted(train.join(seen, KEY, "left"), name, KEY, "no_history")

    parts += [dup("application_train", KEY), dup("application_test", KEY),
              dup("bureau", "SK_ID_BUREAU"), dup("previous_application", "SK_ID_PREV")]
    credits = t["bureau"].select("SK_ID_BUREAU").distinct()
    loans = t["previous_application"].select("SK_ID_PREV").distinct()
    applicants = (t["application_train"].select(KEY)
                  .unionByName(t["application_test"].select(KEY)).distinct())
    parts += [orphan("bureau_balance", "SK_ID_BUREAU", credits),
              orphan("pos_cash_balance", "SK_ID_PREV", loans),
              orphan("installments_payments", "SK_ID_PREV", loans)]
    for name in ("bureau", "previous_application", "pos_cash_balance", "installments_payments"):
        parts += [orphan(name, KEY, applicants), no_history(name)]
    in_train = t["application_train"].select(KEY).distinct().select(KEY, F.lit(True).alias("_hit"))
    test = t["application_test"].select(KEY, F.lit(1).alias("_rows")).join(in_train, KEY, "left")
    parts.append(test.agg(F.lit("application_test").alias("table_name"), F.lit(KEY).alias("key_column"),
                          F.lit("train_test_overlap").alias("check_name"),
                          F.count(F.lit(1)).alias("n_rows"),
                          F.count_if(F.col("_hit").isNotNull()).alias("n_bad")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "key_column", "check_name",
                      F.col("n_rows").cast("bigint"), F.col("n_bad").cast("bigint"))


def ingest_source_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate each source schema, normalise NaN to null and write curated copies.

    The curated tables go to ``out_dir`` (default: ``curated/``, and a folder for each source, in the run store).
    """
    out_dir = out_dir or os.path.join(store_dir(spark), "curated", RunStore.path_key(data_dir))
    rows = []
    for name in schemas.SOURCE_TABLES:
        raw = read_raw(spark, data_dir, name)
        stats = raw.agg(F.count(F.lit(1)).alias("n"), nan_cell_count(raw).alias("nan")).collect()[0]
        target = os.path.join(out_dir, name)
        normalise(raw, name).write.mode("overwrite").parquet(target)
        written = spark.read.parquet(target).count()
        rows.append((name, stats["n"], written, stats["nan"]))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, "
                                       "nan_to_null bigint")


def category_label_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe labels and one-hot names of every string category value, with collision flags."""
    app = read_table(spark, data_dir, "application_train")
    values = (profile.value_counts(app, STRING_NOMINALS).filter(F.col("value").isNotNull())
              .select("column_name", "value"))
    labelled = values.withColumn("label", category_label("value"))
    # Values sharing a label within a column are few; the window groups only those.
    n_same = F.count(F.lit(1)).over(Window.partitionBy("column_name", "label"))
    return labelled.select("column_name", "value", "label",
                           F.concat_ws("_", "column_name", "label").alias("feature_name"),
                           (n_same > 1).alias("collides"))


def _fences(q1: float | None, q3: float | None) -> tuple[float | None, float | None]:
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - 1.5 * iqr, q3 + 1.5 * iqr


def iqr_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the outlier columns to 1.5 IQR fences from exact quartiles; every row kept."""
    from riskroll.operators.outliers import cap_columns

    app = read_table(spark, data_dir, "application_train")
    return app.select(KEY, *cap_columns(app, schemas.OUTLIER_CAP_COLUMNS))


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep applications whose income lies inside its 1.5 IQR fences, inclusive."""
    from riskroll.operators.outliers import inside_fences

    app = read_table(spark, data_dir, "application_train")
    return app.filter(inside_fences(app, "AMT_INCOME_TOTAL")).select(KEY, "AMT_INCOME_TOTAL")


def iqr_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and fences of the outlier columns, for very large inputs."""
    app = read_table(spark, data_dir, "application_train")
    cols = schemas.OUTLIER_FILTER_COLUMNS + schemas.OUTLIER_CAP_COLUMNS
    rows = []
    for c, (n, (q1, q3)) in approx_quantiles(app, cols, [0.25, 0.75]).items():
        lo, hi = _fences(q1, q3)
        rows.append((c, n, q1, q3, lo, hi))
    return spark.createDataFrame(rows, "column_name string, n_values bigint, q1 double, q3 double, "
                                       "lower double, upper double")

