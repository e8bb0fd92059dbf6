"""Declared schemas and column roles of the credit tables.

Every table is read against these declarations: a missing column or a
different type is an error, never a silent cast.  The role lists decide
which application columns are nominal, numeric, dropped up front or
treated for outliers.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# The 16 string nominal columns of the application tables, in table order.
STRING_NOMINALS = [
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
    "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "WEEKDAY_APPR_PROCESS_START", "ORGANIZATION_TYPE",
    "FONDKAPREMONT_MODE", "HOUSETYPE_MODE", "WALLSMATERIAL_MODE", "EMERGENCYSTATE_MODE",
]

# The 34 integer-coded nominal columns (0/1 flags and 1-3 ratings).
LONG_NOMINALS = [
    "FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE", "FLAG_PHONE",
    "FLAG_EMAIL", "REGION_RATING_CLIENT", "REGION_RATING_CLIENT_W_CITY",
    "REG_REGION_NOT_LIVE_REGION", "REG_REGION_NOT_WORK_REGION", "LIVE_REGION_NOT_WORK_REGION",
    "REG_CITY_NOT_LIVE_CITY", "REG_CITY_NOT_WORK_CITY", "LIVE_CITY_NOT_WORK_CITY",
] + [f"FLAG_DOCUMENT_{k}" for k in range(2, 22)]

NOMINALS = STRING_NOMINALS + LONG_NOMINALS

# Building measures; each comes as _AVG, _MODE and _MEDI, in that block order.
BUILDING_MEASURES = [
    "APARTMENTS", "BASEMENTAREA", "YEARS_BEGINEXPLUATATION", "YEARS_BUILD", "COMMONAREA",
    "ELEVATORS", "ENTRANCES", "FLOORSMAX", "FLOORSMIN", "LANDAREA", "LIVINGAPARTMENTS",
    "LIVINGAREA", "NONLIVINGAPARTMENTS", "NONLIVINGAREA",
]

# The 70 double numeric columns, in table order.
NUMERICS = [
    "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
    "REGION_POPULATION_RELATIVE", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION",
    "DAYS_ID_PUBLISH", "OWN_CAR_AGE", "CNT_FAM_MEMBERS", "HOUR_APPR_PROCESS_START",
    "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
] + [f"{m}_{s}" for s in ("AVG", "MODE", "MEDI") for m in BUILDING_MEASURES] + [
    "TOTALAREA_MODE", "OBS_30_CNT_SOCIAL_CIRCLE", "DEF_30_CNT_SOCIAL_CIRCLE",
    "OBS_60_CNT_SOCIAL_CIRCLE", "DEF_60_CNT_SOCIAL_CIRCLE", "DAYS_LAST_PHONE_CHANGE",
    "AMT_REQ_CREDIT_BUREAU_HOUR", "AMT_REQ_CREDIT_BUREAU_DAY", "AMT_REQ_CREDIT_BUREAU_WEEK",
    "AMT_REQ_CREDIT_BUREAU_MON", "AMT_REQ_CREDIT_BUREAU_QRT", "AMT_REQ_CREDIT_BUREAU_YEAR",
]

# The 26 columns dropped before anything is fitted.
LISTED_DROPS = [
    "HOUSETYPE_MODE", "WALLSMATERIAL_MODE", "FONDKAPREMONT_MODE", "EMERGENCYSTATE_MODE",
    "FLAG_MOBIL", "FLAG_CONT_MOBILE", "FLAG_DOCUMENT_2", "FLAG_DOCUMENT_4", "FLAG_DOCUMENT_5",
    "FLAG_DOCUMENT_7", "FLAG_DOCUMENT_9", "FLAG_DOCUMENT_10", "FLAG_DOCUMENT_11",
    "FLAG_DOCUMENT_12", "FLAG_DOCUMENT_13", "FLAG_DOCUMENT_14", "FLAG_DOCUMENT_15",
    "FLAG_DOCUMENT_16", "FLAG_DOCUMENT_17", "FLAG_DOCUMENT_18", "FLAG_DOCUMENT_19",
    "FLAG_DOCUMENT_20", "FLAG_DOCUMENT_21", "AMT_REQ_CREDIT_BUREAU_HOUR",
    "AMT_REQ_CREDIT_BUREAU_DAY", "AMT_REQ_CREDIT_BUREAU_WEEK",
]

# Columns with outliers: income is filtered, the other eight are capped.
OUTLIER_FILTER_COLUMNS = ["AMT_INCOME_TOTAL"]
OUTLIER_CAP_COLUMNS = [
    "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "YEARS_BEGINEXPLUATATION_AVG",
    "ENTRANCES_AVG", "YEARS_BUILD_MODE", "OBS_60_CNT_SOCIAL_CIRCLE", "OBS_30_CNT_SOCIAL_CIRCLE",
]

# Physical column order of the application tables.
_APPLICATION_ORDER = (
    ["SK_ID_CURR", "TARGET", "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR",
     "FLAG_OWN_REALTY", "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY",
     "AMT_GOODS_PRICE", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
     "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "REGION_POPULATION_RELATIVE", "DAYS_BIRTH",
     "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "OWN_CAR_AGE", "FLAG_MOBIL",
     "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE", "FLAG_PHONE", "FLAG_EMAIL",
     "OCCUPATION_TYPE", "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT", "REGION_RATING_CLIENT_W_CITY",
     "WEEKDAY_APPR_PROCESS_START", "HOUR_APPR_PROCESS_START", "REG_REGION_NOT_LIVE_REGION",
     "REG_REGION_NOT_WORK_REGION", "LIVE_REGION_NOT_WORK_REGION", "REG_CITY_NOT_LIVE_CITY",
     "REG_CITY_NOT_WORK_CITY", "LIVE_CITY_NOT_WORK_CITY", "ORGANIZATION_TYPE",
     "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
    + [f"{m}_{s}" for s in ("AVG", "MODE", "MEDI") for m in BUILDING_MEASURES]
    + ["FONDKAPREMONT_MODE", "HOUSETYPE_MODE", "TOTALAREA_MODE", "WALLSMATERIAL_MODE",
       "EMERGENCYSTATE_MODE", "OBS_30_CNT_SOCIAL_CIRCLE", "DEF_30_CNT_SOCIAL_CIRCLE",
       "OBS_60_CNT_SOCIAL_CIRCLE", "DEF_60_CNT_SOCIAL_CIRCLE", "DAYS_LAST_PHONE_CHANGE"]
    + [f"FLAG_DOCUMENT_{k}" for k in range(2, 22)]
    + [f"AMT_REQ_CREDIT_BUREAU_{p}" for p in ("HOUR", "DAY", "WEEK", "MON", "QRT", "YEAR")]
)


def _application_ddl(with_label: bool) -> str:
    parts = []
    for name in _APPLICATION_ORDER:
        if name == LABEL:
            if with_label:
                parts.append(f"{name} int")
        elif name == KEY or name in LONG_NOMINALS:
            parts.append(f"{name} long")
        elif name in STRING_NOMINALS:
            parts.append(f"{name} string")
        else:
            parts.append(f"{name} double")
    return ", ".join(parts)


TABLE_DDL = {
    "application_train": _application_ddl(True),
    "application_test": _application_ddl(False),
    "bureau": (
        "SK_ID_BUREAU long, SK_ID_CURR long, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT long, CREDIT_DAY_OVERDUE long, DAYS_CREDIT_ENDDATE double, "
        "DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG long, "
        "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, "
        "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE long, "
        "AMT_ANNUITY double"
    ),
    "bureau_balance": "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string",
    "previous_application": (
        "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, "
        "AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string, "
        "HOUR_APPR_PROCESS_START long, FLAG_LAST_APPL_PER_CONTRACT string, "
        "NFLAG_LAST_APPL_IN_DAY long, NAME_CASH_LOAN_PURPOSE string, "
        "NAME_CONTRACT_STATUS string, DAYS_DECISION long, NAME_PAYMENT_TYPE string, "
        "CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, CHANNEL_TYPE string, "
        "CNT_PAYMENT double, NAME_YIELD_GROUP string, DAYS_FIRST_DRAWING double, "
        "DAYS_FIRST_DUE double, DAYS_LAST_DUE_1ST_VERSION double, DAYS_LAST_DUE double, "
        "DAYS_TERMINATION double, NFLAG_INSURED_ON_APPROVAL double"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD long, "
        "SK_DPD_DEF long"
    ),
    "installments_payments": (
        "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, "
        "NUM_INSTALMENT_NUMBER long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
        "AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
}

SOURCE_TABLES = list(TABLE_DDL)
HISTORY_TABLES = ["bureau", "bureau_balance", "previous_application", "pos_cash_balance",
                  "installments_payments"]

# Short type names used in reports, as the tables are documented.
_TYPE_NAMES = {T.LongType(): "long", T.IntegerType(): "int", T.DoubleType(): "double",
               T.StringType(): "string"}


_DDL_TYPES = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
              "string": T.StringType()}


def table_schema(name: str) -> T.StructType:
    """The declared Spark schema of a source table (no session needed)."""
    fields = []
    for part in TABLE_DDL[name].split(","):
        col, kind = part.split()
        fields.append(T.StructField(col, _DDL_TYPES[kind], True))
    return T.StructType(fields)


def type_name(data_type: T.DataType) -> str:
    return _TYPE_NAMES.get(data_type, data_type.simpleString())


def application_double_columns(with_label: bool = True) -> list[str]:
    """Double columns of the application table, in table order."""
    return [f.name for f in table_schema("application_train" if with_label else "application_test")
            if isinstance(f.dataType, T.DoubleType)]
