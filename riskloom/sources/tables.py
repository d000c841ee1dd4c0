"""Typed readers for the credit tables.

Each table lives in a folder as ``<name>.parquet`` (a file or a directory
of part files).  The fixed-layout tables are read with an explicit schema
so a changed delivery fails loudly instead of silently re-typing a column.
The clean feature table is wide and its feature list can change between
deliveries, so its schema is built from the delivered column names with
every feature typed as double.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _B, _TS = (T.LongType(), T.IntegerType(), T.DoubleType(),
                           T.StringType(), T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "applications": _schema(
        ("SK_ID_CURR", _L), ("TARGET", _I), ("NAME_CONTRACT_TYPE", _S),
        ("CODE_GENDER", _S), ("FLAG_OWN_CAR", _S), ("FLAG_OWN_REALTY", _S),
        ("CNT_CHILDREN", _I), ("AMT_INCOME_TOTAL", _D), ("AMT_CREDIT", _D),
        ("AMT_ANNUITY", _D), ("AMT_GOODS_PRICE", _D), ("NAME_TYPE_SUITE", _S),
        ("NAME_INCOME_TYPE", _S), ("NAME_EDUCATION_TYPE", _S),
        ("NAME_FAMILY_STATUS", _S), ("NAME_HOUSING_TYPE", _S),
        ("REGION_POPULATION_RELATIVE", _D), ("DAYS_BIRTH", _D),
        ("DAYS_EMPLOYED", _D), ("DAYS_REGISTRATION", _D),
        ("DAYS_ID_PUBLISH", _L), ("OWN_CAR_AGE", _D), ("FLAG_MOBIL", _I),
        ("FLAG_EMAIL", _I), ("OCCUPATION_TYPE", _S), ("CNT_FAM_MEMBERS", _D),
        ("REGION_RATING_CLIENT", _I), ("WEEKDAY_APPR_PROCESS_START", _S),
        ("HOUR_APPR_PROCESS_START", _I), ("ORGANIZATION_TYPE", _S),
        ("EXT_SOURCE_1", _D), ("EXT_SOURCE_2", _D), ("EXT_SOURCE_3", _D),
        ("DAYS_LAST_PHONE_CHANGE", _D), ("FLAG_DOCUMENT_3", _I),
        ("AMT_REQ_CREDIT_BUREAU_YEAR", _D)),
    "bureau": _schema(
        ("SK_ID_BUREAU", _L), ("SK_ID_CURR", _L), ("CREDIT_ACTIVE", _S),
        ("CREDIT_CURRENCY", _S), ("DAYS_CREDIT", _L),
        ("CREDIT_DAY_OVERDUE", _L), ("DAYS_CREDIT_ENDDATE", _D),
        ("DAYS_ENDDATE_FACT", _D), ("AMT_CREDIT_MAX_OVERDUE", _D),
        ("CNT_CREDIT_PROLONG", _L), ("AMT_CREDIT_SUM", _D),
        ("AMT_CREDIT_SUM_DEBT", _D), ("AMT_CREDIT_SUM_LIMIT", _D),
        ("AMT_CREDIT_SUM_OVERDUE", _D), ("CREDIT_TYPE", _S),
        ("DAYS_CREDIT_UPDATE", _L), ("AMT_ANNUITY", _D)),
    "bureau_balance": _schema(
        ("SK_ID_BUREAU", _L), ("MONTHS_BALANCE", _I), ("STATUS", _S)),
    "previous_applications": _schema(
        ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NAME_CONTRACT_TYPE", _S),
        ("AMT_ANNUITY", _D), ("AMT_APPLICATION", _D), ("AMT_CREDIT", _D),
        ("AMT_DOWN_PAYMENT", _D), ("AMT_GOODS_PRICE", _D),
        ("WEEKDAY_APPR_PROCESS_START", _S), ("HOUR_APPR_PROCESS_START", _I),
        ("NAME_CONTRACT_STATUS", _S), ("DAYS_DECISION", _L),
        ("NAME_PAYMENT_TYPE", _S), ("CODE_REJECT_REASON", _S),
        ("NAME_CLIENT_TYPE", _S), ("NAME_GOODS_CATEGORY", _S),
        ("CHANNEL_TYPE", _S), ("NAME_YIELD_GROUP", _S), ("CNT_PAYMENT", _D),
        ("DAYS_FIRST_DUE", _D), ("DAYS_TERMINATION", _D),
        ("NFLAG_INSURED_ON_APPROVAL", _D)),
    "pos_cash_balance": _schema(
        ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("MONTHS_BALANCE", _I),
        ("CNT_INSTALMENT", _D), ("CNT_INSTALMENT_FUTURE", _D),
        ("NAME_CONTRACT_STATUS", _S), ("SK_DPD", _L), ("SK_DPD_DEF", _L)),
    "installments": _schema(
        ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NUM_INSTALMENT_VERSION", _D),
        ("NUM_INSTALMENT_NUMBER", _I), ("DAYS_INSTALMENT", _D),
        ("DAYS_ENTRY_PAYMENT", _D), ("AMT_INSTALMENT", _D),
        ("AMT_PAYMENT", _D)),
    "model_nodes": _schema(
        ("tree", _I), ("node", _I), ("feature", _S), ("threshold", _D),
        ("left", _I), ("right", _I), ("missing_left", _B), ("value", _D),
        ("cover", _D)),
    "score_requests": _schema(
        ("request_id", _L), ("sent_at", _TS), ("received_at", _TS),
        ("source", _S), ("payload", _S)),
    "score_responses": _schema(
        ("request_id", _L), ("responded_at", _TS), ("status", _I),
        ("body", _S)),
    **{run: _schema(("SK_ID_CURR", _L), ("scored_at", _TS), ("proba_classe_1", _D))
       for run in ("scores_previous_run", "scores_latest_run")},
}

# The five history tables cleaned by the ingestion job.
HISTORY_TABLES = ("bureau", "bureau_balance", "previous_applications",
                  "pos_cash_balance", "installments")


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``source``."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one fixed-layout table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def client_features_schema(spark: SparkSession, source: str) -> T.StructType:
    """Explicit schema for the wide clean table: key and features double,
    ``index`` long.  Only the column names are taken from the delivery."""
    names = spark.read.parquet(table_path(source, "client_features")).columns
    return T.StructType([
        T.StructField(n, _L if n == "index" else _D, True) for n in names])


def read_client_features(spark: SparkSession, source: str) -> DataFrame:
    """Read the clean feature table with every feature typed as double."""
    schema = client_features_schema(spark, source)
    return spark.read.schema(schema).parquet(table_path(source, "client_features"))


def read_request_stream(spark: SparkSession, source: str,
                        name: str = "score_requests",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a request or response log as a file stream with a fixed schema.

    ``source`` is the folder holding ``<name>.parquet``; later files named
    ``<name>*.parquet`` landing in the same folder are picked up as they
    arrive, each once.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{name}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source.rstrip("/"))


def stored(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path does not exist.

    Any other failure to read it is raised: damaged state is not empty state.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
