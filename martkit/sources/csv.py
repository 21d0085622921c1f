"""Lossless CSV I/O that preserves nulls, empty strings, whitespace, quotes and line breaks."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import BooleanType, NumericType, StructType

# RFC 4180 quoting. An explicit line separator prevents normalization of embedded line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so limit the number of rows in each file.
ROWS_PER_FILE = 500_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with a header. Nulls become empty fields and empty strings are quoted."""
    writer = rows.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat=_TIMESTAMP_FORMAT,
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    writer.csv(path, mode="overwrite")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, treating every column as a string."""
    return _create_reader(spark).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read CSV files with schema inference and cast the columns, by name, to ``schema_ddl``.

    Inferred types are used only for numeric and boolean columns. Elsewhere, inference would strip
    leading zeros from IDs such as ``007`` and convert timestamps to the session time zone. A column
    that is missing or cannot be cast to its declared type raises an error.
    """
    declared_schema = StructType.fromDDL(schema_ddl)
    field_overrides = {
        field.name: field
        for field in declared_schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    }
    inferred_schema = _create_reader(spark).csv(path, inferSchema=True).schema
    read_schema = StructType(
        [field_overrides.get(field.name, field) for field in inferred_schema]
    )
    casts = [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in declared_schema
    ]
    return _create_reader(spark).csv(path, read_schema).selectExpr(*casts)


def _create_reader(spark: SparkSession) -> DataFrameReader:
    # Unquoted empty fields are always null. Setting nullValue to a random sentinel prevents quoted
    # empty strings from also being read as null.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
