"""Test helpers for building small source tables and comparing results with their SQL definitions."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from remitlake import sql_definitions
from remitlake.sources.schemas import TABLE_SCHEMAS, LOADED_AT

EARLY = datetime(2024, 2, 1)
LATE = datetime(2025, 5, 1)

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def line(claim_id, loaded_at=EARLY, **fields) -> dict:
    defaults = {
        "claim_line_id": "1",
        "submission_date": date(2024, 1, 1),
        "billed_amount": Decimal(100),
    }
    return {"claim_id": claim_id, LOADED_AT: loaded_at, **defaults, **fields}


def make_payment(payment_id, claim_id, loaded_at=EARLY, **fields) -> dict:
    defaults = {
        "payment_date": date(2024, 1, 20),
        "paid_amount": Decimal(40),
        "allowed_amount": Decimal(50),
    }
    return {
        "payment_id": payment_id,
        "claim_id": claim_id,
        LOADED_AT: loaded_at,
        **defaults,
        **fields,
    }


def make_denial(denial_id, claim_id, loaded_at=EARLY, **fields) -> dict:
    defaults = {
        "denial_date": date(2024, 1, 20),
        "denial_reason_code": "16",
        "denied_amount": Decimal(30),
    }
    return {
        "denial_id": denial_id,
        "claim_id": claim_id,
        LOADED_AT: loaded_at,
        **defaults,
        **fields,
    }


def write_rows(path: Path, table: str, rows) -> None:
    """Write dict rows to a Parquet file using the raw table's schema. Omitted columns are null."""
    schema = pa.schema(
        (name, ARROW_TYPES[data_type])
        for name, data_type in TABLE_SCHEMAS[table].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(source_dir: Path, **rows_by_table) -> str:
    """Write every source table to a directory and return its path. Unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        write_rows(source_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(source_dir)


def run_duckdb_query(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, source_dir: str) -> pa.Table:
    """Run the named SQL definition against the source tables in DuckDB."""
    return run_duckdb_query(sql_definitions.build_standalone_query(name), source_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values(), strict=True))
        for table in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"unexpected {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
