"""Jobs that prepare the model inputs: cleaning, pruning, encoding, scaling and splitting.

The fitted choices are made once by ``prepared_columns`` (cleaning over
all training applicants, then correlated and sparse pruning) and shared
by every job that needs the final column lists.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.columns import category_label
from riskroll.operators import credit, prep, sampling
from riskroll.operators.matrix import ModelMatrix, ModelMatrixModel
from riskroll.operators.outliers import IqrCapper, IqrCapperModel
from riskroll.session import checkpoint_dir, store_dir
from riskroll.sources import schemas
from riskroll.sources.schemas import KEY, LABEL, LONG_NOMINALS, STRING_NOMINALS
from riskroll.sources.store import RunStore
from riskroll.sources.tables import read_table

FEATURE_NUMERICS = [f for f in credit.NUMERIC_FEATURES if f != "ratio_max_amt_credit"]


def feature_frame(spark: SparkSession, data_dir: str, applicants: str = "application_train",
                  include_ratio: bool = True) -> DataFrame:
    """Application columns plus the engineered history features, one row per applicant."""
    t = {n: read_table(spark, data_dir, n) for n in schemas.HISTORY_TABLES}
    return credit.applicant_features(
        read_table(spark, data_dir, applicants), t["bureau"], t["bureau_balance"],
        t["previous_application"], t["pos_cash_balance"], t["installments_payments"],
        with_label=applicants == "application_train", include_ratio=include_ratio,
        keep_application_columns=True)


def fit_cleaner(app: DataFrame) -> prep.ApplicationCleanerModel:
    nominal = [c for c in schemas.NOMINALS if c in app.columns]
    return prep.ApplicationCleaner(listedDrops=schemas.LISTED_DROPS, nominalCols=nominal,
                                   threshold=0.02).fit(app)


def fit_capper(app: DataFrame) -> IqrCapperModel:
    """Outlier fences over all rows of the training applications."""
    return IqrCapper(inputCols=schemas.OUTLIER_CAP_COLUMNS, rowCols=schemas.OUTLIER_FILTER_COLUMNS).fit(app)


@dataclass
class PreparedColumns:
    """The column choices made on the training applicants."""

    cleaner: prep.ApplicationCleanerModel
    correlation_candidates: list[str]       # the numeric columns checked for correlation
    correlated: list[tuple[str, str, int]]  # (removed, removed_by, step)
    sparse: list[tuple[str, int, bool]]     # (column, nulls, removed)
    capper: IqrCapperModel | None = None    # the outlier fences, if outliers are handled

    def dropped(self) -> list[str]:
        return ([c for c, _, _ in self.correlated] + [c for c, _, gone in self.sparse if gone])

    def kept(self, columns: list[str]) -> list[str]:
        gone = set(self.dropped())
        return [c for c in columns if c not in gone]

    def numeric(self) -> list[str]:
        return self.kept(self.correlation_candidates)

    def strings(self) -> list[str]:
        kept = set(self.cleaner_kept())
        return self.kept([c for c in STRING_NOMINALS if c in kept])

    def flags(self) -> list[str]:
        kept = set(self.cleaner_kept())
        return self.kept([c for c in LONG_NOMINALS if c in kept] + credit.BOOLEAN_FEATURES)

    def cleaner_kept(self) -> list[str]:
        dropped = set(self.cleaner.dropped())
        return [f.name for f in schemas.table_schema("application_train").fields
                if f.name not in (KEY, LABEL) and f.name not in dropped]


def prepared_columns(table: DataFrame, cleaner: prep.ApplicationCleanerModel,
                     corr_threshold: float = 0.8, sparse_threshold: float = 0.4) -> PreparedColumns:
    """Correlated pruning over the 82 numeric columns, then sparse pruning, on ``table``."""
    cleaned = cleaner.transform(table)
    kept_doubles = [c for c in schemas.application_double_columns() if c in cleaned.columns]
    candidates = kept_doubles + FEATURE_NUMERICS
    r = {(row["col_a"], row["col_b"]): row["r"]
         for row in prep.pairwise_correlation(cleaned, candidates).collect()}
    correlated = prep.correlated_removals(candidates, r, corr_threshold)
    gone = {c for c, _, _ in correlated}
    examined = [KEY, LABEL] + [c for c in _cleaned_columns(cleaner) if c not in gone]
    examined += [f for f in credit.HISTORY_FEATURES if f != "ratio_max_amt_credit" and f not in gone]
    sparse = prep.sparse_removals(cleaned, examined, sparse_threshold)
    return PreparedColumns(cleaner, candidates, correlated, sparse)


def _cleaned_columns(cleaner: prep.ApplicationCleanerModel) -> list[str]:
    dropped = set(cleaner.dropped())
    return [f.name for f in schemas.table_schema("application_train").fields
            if f.name not in (KEY, LABEL) and f.name not in dropped]


def training_choices(spark: SparkSession, data_dir: str,
                     handle_outliers: bool = False) -> tuple[DataFrame, PreparedColumns]:
    """The training feature frame and the column choices made on it.

    With handle_outliers, rows with an outlying income are left out and the other outlier columns
    are capped before any choice is made.

    The frame is checkpointed to the shared checkpoint folder: the fitting
    passes read it several times, and a lost executor then re-reads written
    rows instead of recomputing every history roll-up.
    """
    checkpoint_dir(spark)
    table = feature_frame(spark, data_dir, include_ratio=False).checkpoint(eager=True)
    capper = fit_capper(table) if handle_outliers else None
    if capper:
        table = capper.transform(capper.training_rows(table))
    choices = prepared_columns(table, fit_cleaner(table))
    choices.capper = capper
    return table, choices


# -------------------------------------------------------------- jobs

def frequent_categories(spark: SparkSession, data_dir: str, threshold: float | int = 0.03) -> DataFrame:
    """Frequent values of each string nominal column, most frequent first."""
    return prep.frequent_categories(read_table(spark, data_dir, "application_train"),
                                    STRING_NOMINALS, threshold)


def outlier_treated_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring applications with outliers handled by fences of the training rows.

    Training rows with an outlying or missing income are left out; every scoring row stays.
    """
    train = read_table(spark, data_dir, "application_train")
    capper = fit_capper(train)
    columns = [KEY, *schemas.OUTLIER_FILTER_COLUMNS, *schemas.OUTLIER_CAP_COLUMNS]
    test = read_table(spark, data_dir, "application_test")
    return (capper.transform(capper.training_rows(train)).select(F.lit("train").alias("sample"), *columns)
            .unionByName(capper.transform(test).select(F.lit("test").alias("sample"), *columns)))


def clean_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       handle_outliers: bool = False) -> DataFrame:
    """Clean the training applications and report each column's fate.

    Writes the cleaned table and the frequent values of each kept nominal
    column below ``out_dir`` (default: ``clean_applications/``, and a
    folder for each source, in the run store).
    """
    app = read_table(spark, data_dir, "application_train")
    if handle_outliers:
        capper = fit_capper(app)
        app = capper.transform(capper.training_rows(app))
    model = fit_cleaner(app)
    out_dir = out_dir or os.path.join(store_dir(spark), "clean_applications", RunStore.path_key(data_dir))
    model.transform(app).write.mode("overwrite").parquet(os.path.join(out_dir, "applications"))
    freq = model.getOrDefault("frequentValues")
    freq_rows = [(c, v, i + 1) for c, vals in freq.items() for i, v in enumerate(vals)]
    spark.createDataFrame(freq_rows, "column_name string, value string, rank int").write.mode(
        "overwrite").parquet(os.path.join(out_dir, "frequent_values"))
    listed, near = set(schemas.LISTED_DROPS), set(model.getOrDefault("nearConstant"))
    rows = []
    for f in schemas.table_schema("application_train").fields:
        c = f.name
        if c in (KEY, LABEL):
            continue
        role = "nominal" if c in schemas.NOMINALS else "numeric"
        action = "dropped_listed" if c in listed else "dropped_near_constant" if c in near else "kept"
        n_freq = None
        if role == "nominal" and c not in listed:
            n_freq = 1 if c in near else len(freq.get(c, []))
        rows.append((c, role, action, n_freq))
    return spark.createDataFrame(rows, "column_name string, role string, action string, "
                                       "n_frequent bigint")


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r between the 82 numeric columns of the training features."""
    checkpoint_dir(spark)
    table = feature_frame(spark, data_dir, include_ratio=False).checkpoint(eager=True)
    cleaned = fit_cleaner(table).transform(table)
    cols = [c for c in schemas.application_double_columns() if c in cleaned.columns] + FEATURE_NUMERICS
    return prep.pairwise_correlation(cleaned, cols)


def correlated_column_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns removed because an earlier kept column correlates above 0.8."""
    _, choices = training_choices(spark, data_dir)
    return spark.createDataFrame(choices.correlated, "column_name string, removed_by string, step int")


def sparse_column_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the training features removed because more than 40 % are missing."""
    _, choices = training_choices(spark, data_dir)
    return spark.createDataFrame(choices.sparse, "column_name string, n_null bigint, is_removed boolean")


def encoder_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed one-hot vocabulary of each kept string column."""
    app = read_table(spark, data_dir, "application_train")
    kept = set(_cleaned_columns(fit_cleaner(app)))
    cols = [c for c in STRING_NOMINALS if c in kept]
    vocab = prep.encoder_vocabulary(app, cols, 0.02)
    rows = [(c, v, i + 1) for c in cols for i, v in enumerate(vocab[c])]
    return spark.createDataFrame(rows, "column_name string, value string, position int")


def _both_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "application_train").drop(LABEL)
    test = read_table(spark, data_dir, "application_test")
    return (train.withColumn("sample", F.lit("train"))
            .unionByName(test.withColumn("sample", F.lit("test"))))


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per applicant (train and test) and vocabulary level, with its 0/1 value."""
    app = read_table(spark, data_dir, "application_train")
    kept = set(_cleaned_columns(fit_cleaner(app)))
    cols = [c for c in STRING_NOMINALS if c in kept]
    vocab = prep.encoder_vocabulary(app, cols, 0.02)
    levels = [F.struct(F.lit(c).alias("column_name"),
                       F.concat_ws("_", F.lit(c), category_label(F.lit(v))).alias("feature_name"),
                       F.col(c).eqNullSafe(F.lit(v)).cast("int").alias("value"))
              for c in cols for v in vocab[c]]
    rows = _both_samples(spark, data_dir)
    return (rows.select(KEY, "sample", F.explode(F.array(*levels)).alias("h"))
            .select(KEY, "sample", "h.column_name", "h.feature_name", "h.value"))


def min_max_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric application columns of train and test rows scaled with training bounds."""
    app = read_table(spark, data_dir, "application_train")
    cleaner = fit_cleaner(app)
    cols = [c for c in schemas.application_double_columns() if c in _cleaned_columns(cleaner)]
    model = ModelMatrix(numericCols=cols).fit(cleaner.transform(app))
    rows = cleaner.transform(_both_samples(spark, data_dir))
    vals = [F.struct(F.lit(c).alias("column_name"), model.scaled(c).alias("value")) for c in cols]
    return (rows.select(KEY, "sample", F.explode(F.array(*vals)).alias("h"))
            .select(KEY, "sample", "h.column_name", "h.value"))


def fit_matrix(table: DataFrame, choices: PreparedColumns, passthrough_flags: bool = False,
               extra_numeric: list[str] | None = None) -> ModelMatrixModel:
    numeric = choices.numeric() + list(extra_numeric or [])
    flags = choices.flags() if passthrough_flags else []
    return ModelMatrix(numericCols=numeric, stringCols=choices.strings(), flagCols=flags).fit(
        choices.cleaner.transform(table))


def model_matrix(spark: SparkSession, data_dir: str, passthrough_flags: bool = False) -> DataFrame:
    """Each applicant's ordered model input names and values (null where an input is missing)."""
    table, choices = training_choices(spark, data_dir)
    matrix = fit_matrix(table, choices, passthrough_flags)
    names = F.array(*[F.lit(n) for n in matrix.feature_names()])
    test = feature_frame(spark, data_dir, "application_test", include_ratio=False)
    rows = (choices.cleaner.transform(table).drop(LABEL).withColumn("sample", F.lit("train"))
            .unionByName(choices.cleaner.transform(test).withColumn("sample", F.lit("test"))))
    return rows.select(KEY, "sample", names.alias("names"),
                       F.array(*matrix.raw_values()).alias("features"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weight of each default class."""
    return sampling.class_weights(read_table(spark, data_dir, "application_train"), LABEL)


def stratified_split(spark: SparkSession, data_dir: str, share: float = 0.9, seed: int = 99) -> DataFrame:
    """Every training applicant with its fold: 'train' (exact class quotas) or 'eval'."""
    app = read_table(spark, data_dir, "application_train").select(KEY, LABEL)
    return sampling.stratified_split(app, KEY, LABEL, share, seed).select(KEY, "fold")


def class_sample(spark: SparkSession, data_dir: str, n_0: int = 2000, n_1: int = 2000, seed: int = 99) -> DataFrame:
    """Exactly n_0 non-defaulters and n_1 defaulters, seeded and without replacement.

    A size larger than its class is an error.
    """
    app = read_table(spark, data_dir, "application_train").select(KEY, LABEL)
    return sampling.class_sample(app, KEY, LABEL, {0: n_0, 1: n_1}, seed)


def experiment_folds(spark: SparkSession, data_dir: str, seed: int = 99) -> DataFrame:
    """The feature table with fold = train / valid / test (80/10/10, stratified)."""
    checkpoint_dir(spark)
    table = feature_frame(spark, data_dir, include_ratio=True).checkpoint(eager=True)
    return sampling.three_way_split(table, KEY, LABEL, seed)


def write_split_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        seed: int = 99) -> DataFrame:
    """Write the labelled feature table as one table partitioned by fold; count each fold and class."""
    out_dir = out_dir or os.path.join(store_dir(spark), "split_dataset", RunStore.path_key(data_dir))
    folds = experiment_folds(spark, data_dir, seed)
    cleaner = fit_cleaner(read_table(spark, data_dir, "application_train"))
    cleaner.transform(folds).write.mode("overwrite").partitionBy("fold").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return written.groupBy("fold", LABEL).agg(F.count(F.lit(1)).alias("n_rows"))
