"""Helpers for building small test inputs."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.sources.raw import RAW_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def january(day: int) -> date:
    return date(2023, 1, day)


def make_hit(
    user_id: str | None, day: int, time: str = "12:00:00", **overrides
) -> dict:
    """Build a valid ``web_events`` row for a day in January 2023, loaded on the same day."""
    return {
        "user_id": user_id,
        "device_id": "d1",
        "host": "shop.example",
        "url": "/",
        "event_time": f"{january(day)} {time}",
        "load_date": january(day),
        **overrides,
    }


def create_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file with the named raw table's schema. Omitted columns are null."""
    columns = [column.split() for column in RAW_COLUMNS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every raw table to ``data_dir``. Tables that are not provided are written empty."""
    for name in RAW_COLUMNS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
