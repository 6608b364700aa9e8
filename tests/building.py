"""Helpers for building small input tables from dictionaries. Missing columns default to null."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhall.sources.tables import SCHEMAS, table_path
from tallyhall.vocabulary import AUDIT_KEYS, EVENT_KEYS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def march_datetime(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a datetime in March 2024."""
    return datetime(2024, 3, day, hour, minute)


def transaction(transaction_id: str | None, **changes) -> dict:
    """Build a valid ten-dollar top-up, overriding any fields given in `changes`."""
    return {
        "transaction_id": transaction_id,
        "account_id": "A",
        "customer_id": "CA",
        "transaction_type": "TOPUP",
        "amount": Decimal("10.00"),
        "direction": "CREDIT",
        "transaction_at": march_datetime(1, 9),
        "loaded_at": march_datetime(1, 23),
        **changes,
    }


def to_payload(row: Mapping) -> str:
    """Serialize a transaction to the JSON payload a producer would send."""

    def to_json(value) -> str:
        if isinstance(value, Decimal):
            return str(value)
        return json.dumps(
            f"{value.isoformat()}Z" if isinstance(value, datetime) else value,
            ensure_ascii=False,
        )

    fields = [
        f'"{key}":{to_json(row[column])}'
        for column, key in (EVENT_KEYS | AUDIT_KEYS).items()
        if column in row
    ]
    return "{" + ",".join(fields) + "}"


def numbered(rows: Sequence[Mapping], column: str = "id", start: int = 1) -> list[dict]:
    """Return the rows with a sequential id column added."""
    return [{column: row_id, **row} for row_id, row in enumerate(rows, start)]


def to_raw_rows(rows: Sequence[Mapping], start: int = 1) -> list[dict]:
    """Convert transactions to rows of the raw table."""
    records = [
        {
            "file_name": "feed.json",
            "raw_payload": to_payload(row),
            "loaded_at": row["loaded_at"],
        }
        for row in rows
    ]
    return numbered(records, start=start)


def make_arrow_table(schema: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or the name of an input table."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame using `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    """Write text files, keyed by path relative to `base_dir`, and return the directory."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content.encode())
    return str(base_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
