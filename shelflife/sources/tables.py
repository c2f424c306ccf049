"""Raw source tables and their typed forms.

The raw tables hold dates as text and carry dirty rows: a repeated header,
exact copies, junk dates. Every loader here declares its schema (no inference)
and types the rows with Spark built-ins:

* ``screen_*`` keeps the rows that type cleanly, before exact repeats are
  removed. Aggregations that are insensitive to repeats read these directly
  and save a shuffle.
* ``typed_*`` removes exact repeats: one row per distinct typed row.
* ``rejected_rows`` lists the rows that fail typing, with the reason, for a
  quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflife.functions.columns import date_text_is_invalid, parse_mdy

PRODUCTS = "products"
RETURNS = "product_returns"
STATUSES = "return_statuses"
STATUS_UPDATES = "status_updates"
CALENDAR = "calendar_days"

RAW_SCHEMAS: dict[str, T.StructType] = {
    PRODUCTS: T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
    ]),
    RETURNS: T.StructType([
        T.StructField("return_id", T.LongType()),
        T.StructField("return_date", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    STATUSES: T.StructType([
        T.StructField("return_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("completion_date", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    STATUS_UPDATES: T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("return_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("completion_date", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    CALENDAR: T.StructType([
        T.StructField("cal_day", T.DateType()),
        T.StructField("is_holiday", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
    ]),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


def empty(spark: SparkSession, name: str) -> DataFrame:
    """A raw table without rows."""
    return spark.createDataFrame([], RAW_SCHEMAS[name])


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of the analysis, read lazily from one folder."""

    products: DataFrame
    returns: DataFrame
    statuses: DataFrame
    calendar: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "RawTables":
        return cls(
            products=read_raw(spark, source_dir, PRODUCTS),
            returns=read_raw(spark, source_dir, RETURNS),
            statuses=read_raw(spark, source_dir, STATUSES),
            calendar=read_raw(spark, source_dir, CALENDAR),
        )


# ---------------------------------------------------------------- returns

def _returns_rejected(raw: DataFrame):
    return F.col("return_id").isNull() | date_text_is_invalid("return_date")


def screen_returns(raw: DataFrame) -> DataFrame:
    """Return rows that type cleanly, repeats still present."""
    return raw.filter(~_returns_rejected(raw)).select(
        "return_id",
        parse_mdy("return_date").alias("return_date"),
        "product_id",
        "state",
        "abbreviation",
        "ingested_at",
    )


def typed_returns(raw: DataFrame) -> DataFrame:
    """Typed returns: M/d/yyyy dates parsed, blanks null, one copy of exact repeats."""
    return screen_returns(raw).distinct()


# ---------------------------------------------------------------- statuses

def _statuses_rejected(raw: DataFrame):
    return F.col("return_id").isNull() | date_text_is_invalid("completion_date")


def screen_statuses(raw: DataFrame) -> DataFrame:
    """Status rows that type cleanly, repeats still present."""
    return raw.filter(~_statuses_rejected(raw)).select(
        "return_id",
        "status",
        parse_mdy("completion_date").alias("completion_date"),
        "updated_at",
    )


def typed_statuses(raw: DataFrame) -> DataFrame:
    """Typed status snapshot; rows of one return that differ are all kept."""
    return screen_statuses(raw).distinct()


# ---------------------------------------------------------------- products

def typed_products(raw: DataFrame) -> DataFrame:
    """Products with exact repeats removed; conflicting versions all kept, text as stored."""
    return raw.select("product_id", "category", "sub_category").distinct()


# ---------------------------------------------------------------- status feed

def screen_status_updates(raw: DataFrame) -> DataFrame:
    """Feed messages whose completion date is blank or a valid M/d/yyyy day, typed."""
    return raw.filter(~date_text_is_invalid("completion_date")).select(
        "update_id",
        "return_id",
        "status",
        parse_mdy("completion_date").alias("completion_date"),
        "updated_at",
        "ingested_at",
    )


def rejected_status_updates(raw: DataFrame) -> DataFrame:
    return raw.filter(date_text_is_invalid("completion_date"))


# ---------------------------------------------------------------- quarantine

REJECTED_SCHEMA = "source_table string, reason string, return_id bigint, raw_date string"


def _rejected(raw: DataFrame, table: str, date_col: str, rejected) -> DataFrame:
    return raw.filter(rejected).select(
        F.lit(table).alias("source_table"),
        F.when(F.col("return_id").isNull(), F.lit("null_key")).otherwise(F.lit("bad_date")).alias("reason"),
        F.col("return_id"),
        F.col(date_col).alias("raw_date"),
    )


def rejected_returns(raw: DataFrame) -> DataFrame:
    return _rejected(raw, RETURNS, "return_date", _returns_rejected(raw))


def rejected_statuses(raw: DataFrame) -> DataFrame:
    return _rejected(raw, STATUSES, "completion_date", _statuses_rejected(raw))


def rejected_rows(raw_returns: DataFrame, raw_statuses: DataFrame) -> DataFrame:
    """Every raw return and status row that fails typing, repeats included, with its reason."""
    return rejected_returns(raw_returns).unionByName(rejected_statuses(raw_statuses))
