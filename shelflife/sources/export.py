"""CSV files in and out: raw tables delivered as CSV, and finished reports.

Raw CSV files are read with every field as text and matched by the names in their
header, then cast with ``try_cast``, so a second header line or a junk key becomes a
null that the typed loaders reject, never a failed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflife.sources.tables import RAW_SCHEMAS

#: Header names in delivered files that differ from the column's name.
HEADER_NAMES = {"productid": "product_id", "subcategory": "sub_category", "c5": "abbreviation"}


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw table from CSV: columns by header name, in any order and case.

    Empty fields and columns that the file lacks are null. Fields may hold commas, quotes
    and line breaks inside quotes.
    """
    text = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True)
    held = {HEADER_NAMES.get(name.strip().lower(), name.strip().lower()): name for name in text.columns}
    return text.select(*(
        (F.nullif(F.col(f"`{held[f.name]}`"), F.lit("")) if f.name in held else F.lit(None)).try_cast(f.dataType).alias(f.name)
        for f in RAW_SCHEMAS[table].fields))


def write_report(report: DataFrame, path: str, *order: str) -> None:
    """Write a report as one CSV file with a header, rows sorted by the columns ``order``.

    Reports are aggregated tables (one row per age or bin and group), so one
    task sorts and writes them. Doubles
    are written in their shortest exact form, infinities as ``Infinity``,
    nulls as empty fields. Fails if ``path`` exists.
    """
    report.repartition(1).sortWithinPartitions(*order).write.option("header", True).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_report`` back with its schema."""
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
