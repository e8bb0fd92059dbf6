"""Reference SQL of the deterministic jobs, written for DuckDB over the source tables.

Each ``<job>.sql`` file states in plain SQL what the Spark job of the same
name returns; the test suite runs both and compares them.  The tables are
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def _feature_table(applicants: str, with_label: bool) -> str:
    blocks = ["bureau_features", "previous_application_features", "pos_cash_past_due",
              "installment_behaviour", "credit_to_previous_ratio"]
    joins = []
    for i, block in enumerate(blocks):
        body = load(block).replace("application_train", applicants)
        joins.append(f"LEFT JOIN (\n{body}\n) b{i} USING (SK_ID_CURR)")
    label = ", t.TARGET" if with_label else ""
    cols = ", ".join(f"b{i}.* EXCLUDE (SK_ID_CURR)" for i in range(len(blocks)))
    return f"SELECT t.SK_ID_CURR{label}, {cols}\nFROM {applicants} t\n" + "\n".join(joins)


# One row per training applicant: label and the 22 history features.
APPLICANT_FEATURE_TABLE_SQL = _feature_table("application_train", True)
# The same features for the scoring applicants, without a label.
SCORING_FEATURE_TABLE_SQL = _feature_table("application_test", False)


# ------------------------------------------------ per-column reference SQL
# Built from the declared column lists, so they stay in step with the schemas.

def _is_nan(c: str) -> str:
    # DuckDB folds isnan() on Parquet columns from statistics in some plans; text is reliable.
    return f"(CAST({c} AS VARCHAR) = 'nan')"


def _app_view(table: str = "application_train") -> str:
    """Application rows with NaN read as null in every double column."""
    from riskroll.sources.schemas import table_schema

    doubles = [f.name for f in table_schema(table).fields if f.dataType.simpleString() == "double"]
    repl = ", ".join(f"CASE WHEN {_is_nan(c)} THEN NULL ELSE {c} END AS {c}" for c in doubles)
    return f"(SELECT * REPLACE ({repl}) FROM {table})"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _column_null_counts() -> str:
    from riskroll.sources.schemas import SOURCE_TABLES, table_schema

    parts = []
    for t in SOURCE_TABLES:
        for f in table_schema(t).fields:
            miss = (f"{f.name} IS NULL OR {_is_nan(f.name)}" if f.dataType.simpleString() == "double"
                    else f"{f.name} IS NULL")
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
                         f"count(*) FILTER (WHERE {miss}) AS n_null, "
                         f"(count(*) FILTER (WHERE {miss})) / count(*) AS null_share FROM {t}")
    return _union(parts)


def _numeric_profile() -> str:
    from riskroll.sources.schemas import NUMERICS

    parts = [f"SELECT '{c}' AS column_name, count({c}) AS n_values, count(*) - count({c}) AS n_null, "
             f"avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
             f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
             f"quantile_cont({c}, 0.75) AS q3, max({c}) AS max FROM a" for c in NUMERICS]
    return f"WITH a AS {_app_view()}\n" + _union(parts)


def _box_statistics() -> str:
    from riskroll.sources.schemas import NUMERICS

    parts = []
    for c in NUMERICS:
        parts.append(
            f"SELECT '{c}' AS column_name, q.q1, q.median, q.q3, "
            f"(SELECT min({c}) FROM a WHERE {c} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low, "
            f"(SELECT max({c}) FROM a WHERE {c} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high, "
            f"(SELECT count(*) FROM a WHERE {c} < q.q1 - 1.5 * (q.q3 - q.q1) "
            f"OR {c} > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers "
            f"FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
            f"quantile_cont({c}, 0.75) AS q3 FROM a) q")
    return f"WITH a AS {_app_view()}\n" + _union(parts)


def _numeric_histogram(bins: int = 30) -> str:
    from riskroll.sources.schemas import NUMERICS

    parts = []
    for c in NUMERICS:
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(g.bin AS INTEGER) AS bin, "
            f"r.lo + g.bin * (r.hi - r.lo) / {bins} AS lower, "
            f"r.lo + (g.bin + 1) * (r.hi - r.lo) / {bins} AS upper, "
            f"(SELECT count(*) FROM a WHERE {c} >= r.lo + g.bin * (r.hi - r.lo) / {bins} AND "
            f"({c} < r.lo + (g.bin + 1) * (r.hi - r.lo) / {bins} OR g.bin = {bins - 1})) AS n_rows "
            f"FROM (SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo, "
            f"CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS hi FROM a "
            f"HAVING count({c}) > 0) r, (SELECT range AS bin FROM range({bins})) g")
    return f"WITH a AS {_app_view()}\n" + _union(parts)


def _nominal_profile() -> str:
    from riskroll.sources.schemas import STRING_NOMINALS

    parts = [f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_rows, "
             f"count(*) / (SELECT count(*) FROM application_train) AS share, "
             f"(SELECT count(DISTINCT {c}) FROM application_train) AS n_distinct, "
             f"(SELECT count(*) - count({c}) FROM application_train) AS n_null "
             f"FROM application_train GROUP BY {c}" for c in STRING_NOMINALS]
    return _union(parts)


def _default_rate_by_category() -> str:
    from riskroll.sources.schemas import STRING_NOMINALS

    parts = [f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_rows, "
             f"count(*) FILTER (WHERE TARGET = 1) AS n_default, "
             f"(count(*) FILTER (WHERE TARGET = 1)) / count(*) AS default_rate "
             f"FROM application_train GROUP BY {c}" for c in STRING_NOMINALS]
    return _union(parts)


def _category_label_clean() -> str:
    from riskroll.sources.schemas import STRING_NOMINALS

    values = _union([f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM application_train "
                     f"WHERE {c} IS NOT NULL" for c in STRING_NOMINALS])
    return ("WITH v AS (\n" + values + "\n), l AS (SELECT column_name, value, "
            "replace(translate(value, '- ,/:', '__'), '__', '_') AS label FROM v)\n"
            "SELECT column_name, value, label, column_name || '_' || label AS feature_name, "
            "count(*) OVER (PARTITION BY column_name, label) > 1 AS collides FROM l")


def _missingness_by_family() -> str:
    from riskroll.sources.schemas import NUMERICS

    import re

    pattern = ("^(EXT_SOURCE_1|EXT_SOURCE_2|EXT_SOURCE_3|TOTALAREA_MODE|YEARS_BEGINEXPLUATATION_"
               "|(APARTMENTS|BASEMENTAREA|YEARS_BUILD|COMMONAREA|ELEVATORS|ENTRANCES|FLOORSMAX"
               "|FLOORSMIN|LANDAREA|LIVINGAPARTMENTS|LIVINGAREA|NONLIVINGAPARTMENTS|NONLIVINGAREA)"
               "_(AVG|MODE|MEDI))")
    rows = _union([f"SELECT '{c}' AS c, {str(bool(re.match(pattern, c))).lower()} AS fam, "
                   f"(count(*) - count({c})) > 0.4 * count(*) AS sparse FROM a" for c in NUMERICS])
    return (f"WITH a AS {_app_view()}, s AS (\n{rows}\n)\n"
            "SELECT count(*) AS n_numeric, count(*) FILTER (WHERE sparse) AS n_sparse, "
            "count(*) FILTER (WHERE fam) AS n_family, count(*) FILTER (WHERE fam AND sparse) "
            "AS n_family_sparse FROM s")


def _iqr_cap() -> str:
    from riskroll.sources.schemas import OUTLIER_CAP_COLUMNS

    fences = ", ".join(f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - "
                       f"quantile_cont({c}, 0.25)) AS lo_{c}, quantile_cont({c}, 0.75) + 1.5 * "
                       f"(quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi_{c}"
                       for c in OUTLIER_CAP_COLUMNS)
    capped = ", ".join(f"CASE WHEN a.{c} < f.lo_{c} THEN f.lo_{c} WHEN a.{c} > f.hi_{c} THEN f.hi_{c} "
                       f"ELSE a.{c} END AS {c}" for c in OUTLIER_CAP_COLUMNS)
    return (f"WITH a AS {_app_view()}, f AS (SELECT {fences} FROM a)\n"
            f"SELECT a.SK_ID_CURR, {capped} FROM a, f")


# Missing values per column of every source table.
COLUMN_NULL_COUNTS_SQL = _column_null_counts()
# Exact-quartile profile of the numeric application columns.
NUMERIC_PROFILE_SQL = _numeric_profile()
# Box-plot numbers of the numeric application columns.
BOX_STATISTICS_SQL = _box_statistics()
# Thirty-bin histograms of the numeric application columns.
NUMERIC_HISTOGRAM_SQL = _numeric_histogram()
# Value frequencies of the string nominal columns.
NOMINAL_PROFILE_SQL = _nominal_profile()
# Default rate per value of the string nominal columns.
DEFAULT_RATE_BY_CATEGORY_SQL = _default_rate_by_category()
# Safe labels of the string category values.
CATEGORY_LABEL_CLEAN_SQL = _category_label_clean()
# Sparse numeric columns overall and in the score and building family.
MISSINGNESS_BY_FAMILY_SQL = _missingness_by_family()
# Outlier columns capped to their IQR fences.
IQR_CAP_SQL = _iqr_cap()
# Incomes inside their IQR fences.
IQR_FILTER_SQL = (f"WITH a AS {_app_view()}, f AS (SELECT quantile_cont(AMT_INCOME_TOTAL, 0.25) AS q1, "
                  "quantile_cont(AMT_INCOME_TOTAL, 0.75) AS q3 FROM a)\n"
                  "SELECT SK_ID_CURR, AMT_INCOME_TOTAL FROM a, f WHERE AMT_INCOME_TOTAL "
                  "BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)")

GENERATED = {
    "applicant_feature_table": APPLICANT_FEATURE_TABLE_SQL,
    "scoring_feature_table": SCORING_FEATURE_TABLE_SQL,
    "column_null_counts": COLUMN_NULL_COUNTS_SQL,
    "numeric_profile": NUMERIC_PROFILE_SQL,
    "box_statistics": BOX_STATISTICS_SQL,
    "numeric_histogram": NUMERIC_HISTOGRAM_SQL,
    "nominal_profile": NOMINAL_PROFILE_SQL,
    "default_rate_by_category": DEFAULT_RATE_BY_CATEGORY_SQL,
    "category_label_clean": CATEGORY_LABEL_CLEAN_SQL,
    "missingness_by_family": MISSINGNESS_BY_FAMILY_SQL,
    "iqr_cap": IQR_CAP_SQL,
    "iqr_filter": IQR_FILTER_SQL,
}


def reference(name: str) -> str | None:
    """The reference SQL of a job, from its file or its generated constant."""
    if name in GENERATED:
        return GENERATED[name]
    if name in available():
        return load(name)
    return None


def all_reference_sql() -> dict[str, str]:
    out = {name: load(name) for name in available()}
    out.update(GENERATED)
    return out


def _cleaned_app_view(table: str = "application_train") -> str:
    """Application rows, NaN read as null, employment days clamped to min(0, value)."""
    return (f"(SELECT * REPLACE (CASE WHEN DAYS_EMPLOYED > 0 THEN 0.0 ELSE DAYS_EMPLOYED END "
            f"AS DAYS_EMPLOYED) FROM {_app_view(table)})")


_FEATURE_NUMERICS = ["cnt_active_loan", "last_days_update", "cnt_active_loan_past_due",
                     "cnt_closed_loan_past_due", "total_credit_day_overdue",
                     "max_days_credit_enddate", "min_days_enddate_fact",
                     "total_amt_credit_sum_debt", "latest_loan_approval",
                     "ratio_last_appl_to_last_appr", "max_amt_credit", "min_days_last_due",
                     "cnt_mth_past_due", "mean_day_of_payment_bf_deadline", "ratio_payment_short"]


def _pairwise_correlation() -> str:
    from riskroll.sources.schemas import LISTED_DROPS, application_double_columns

    doubles = [c for c in application_double_columns() if c not in LISTED_DROPS]
    cols = doubles + _FEATURE_NUMERICS
    select = ", ".join([f"CAST(a.{c} AS DOUBLE) AS {c}" for c in doubles]
                       + [f"CAST(f.{c} AS DOUBLE) AS {c}" for c in _FEATURE_NUMERICS])
    names = ", ".join(f"('{c}')" for c in cols)
    return (f"WITH f AS (\n{APPLICANT_FEATURE_TABLE_SQL}\n), a AS {_cleaned_app_view()},\n"
            f"t AS (SELECT a.SK_ID_CURR, {select} FROM a JOIN f USING (SK_ID_CURR)),\n"
            f"l AS (UNPIVOT t ON {', '.join(cols)} INTO NAME col VALUE v),\n"
            f"names AS (SELECT * FROM (VALUES {names}) n(col)),\n"
            "agg AS (SELECT x.col AS col_a, y.col AS col_b, count(*) AS n,\n"
            "        var_pop(x.v) AS vx, var_pop(y.v) AS vy, corr(x.v, y.v) AS r\n"
            "        FROM l x JOIN l y USING (SK_ID_CURR) GROUP BY x.col, y.col)\n"
            "SELECT p.col AS col_a, q.col AS col_b,\n"
            "       CASE WHEN p.col = q.col THEN 1.0 WHEN coalesce(g.n, 0) < 2 OR g.vx = 0 OR g.vy = 0\n"
            "            THEN NULL ELSE g.r END AS r, coalesce(g.n, 0) AS n_pairs\n"
            "FROM names p, names q LEFT JOIN agg g ON g.col_a = p.col AND g.col_b = q.col")


def _encoder_vocabulary() -> str:
    from riskroll.sources.schemas import LISTED_DROPS, STRING_NOMINALS

    cols = [c for c in STRING_NOMINALS if c not in LISTED_DROPS]
    values = _union([f"SELECT '{c}' AS column_name, {c} AS value FROM application_train" for c in cols])
    return ("WITH v AS (\n" + values + "\n),\n"
            "c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),\n"
            "f AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM c\n"
            "      WHERE n > round_even((SELECT count(*) FROM application_train) * 0.02, 0)),\n"
            "nf AS (SELECT column_name, count(*) AS n_freq FROM f GROUP BY 1),\n"
            "nd AS (SELECT column_name, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END)"
            " AS n_distinct FROM v GROUP BY 1),\n"
            "keep AS (SELECT column_name FROM nf WHERE n_freq <> 1)\n"
            "SELECT f.column_name, f.value,\n"
            "       CAST(CASE WHEN nf.n_freq = nd.n_distinct THEN f.rk - 1 ELSE f.rk END AS INTEGER) AS position\n"
            "FROM f JOIN nf USING (column_name) JOIN nd USING (column_name) JOIN keep USING (column_name)\n"
            "WHERE NOT (nf.n_freq = nd.n_distinct AND f.rk = 1)")


def _min_max_scaling() -> str:
    from riskroll.sources.schemas import LISTED_DROPS, application_double_columns

    cols = [c for c in application_double_columns() if c not in LISTED_DROPS]
    bounds = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in cols)
    parts = [f"SELECT s.SK_ID_CURR, s.sample, '{c}' AS column_name, "
             f"CASE WHEN b.hi_{c} = b.lo_{c} THEN s.{c} - b.lo_{c} "
             f"ELSE (s.{c} - b.lo_{c}) / (b.hi_{c} - b.lo_{c}) END AS value FROM s, b" for c in cols]
    return (f"WITH tr AS {_cleaned_app_view()},\n"
            f"te AS {_cleaned_app_view('application_test')},\n"
            "s AS (SELECT * EXCLUDE (TARGET), 'train' AS sample FROM tr UNION ALL BY NAME "
            "SELECT *, 'test' AS sample FROM te),\n"
            f"b AS (SELECT {bounds} FROM tr)\n" + _union(parts))


# Pairwise-complete Pearson r of the 82 numeric training columns.
PAIRWISE_CORRELATION_SQL = _pairwise_correlation()
# One-hot vocabulary of the kept string columns.
ENCODER_VOCABULARY_SQL = _encoder_vocabulary()
# Training-bound min-max scaling of train and test rows.
MIN_MAX_SCALING_SQL = _min_max_scaling()

GENERATED.update({
    "pairwise_correlation": PAIRWISE_CORRELATION_SQL,
    "encoder_vocabulary": ENCODER_VOCABULARY_SQL,
    "min_max_scaling": MIN_MAX_SCALING_SQL,
})
