"""Test helpers for writing small source tables and comparing Spark results with reference SQL."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.definitions import build_standalone_sql
from daybook.sources.schemas import ACCOUNT_SOURCES, COLUMNS, declared_columns
from daybook.storage.tables import Table, TableVersion

DEFAULT_LOADED_AT = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_sources(folder: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each raw table in ``folder``. Rows may omit ``loaded_at``."""
    for name in COLUMNS:
        columns = declared_columns(name)
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [
            dict(zip(columns, (*row, DEFAULT_LOADED_AT)))
            for row in tables.get(name, [])
        ]
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"{uuid4().hex}.parquet"
        )
    return str(folder)


def write_source_rows(
    folder: Path, rows: duckdb.DuckDBPyRelation, **replaced: str
) -> str:
    """Write ``source_rows`` output as raw tables. ``replaced`` maps columns to SQL overrides."""
    tables = {
        name: rows.filter(f"source_name = '{name}'")
        .project(
            ", ".join(replaced.get(column, column) for column in declared_columns(name))
        )
        .fetchall()
        for name in ACCOUNT_SOURCES
    }
    return write_sources(folder, **tables)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows. Naive datetimes are treated as UTC."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def connect_duckdb(folder: str, where: str = "true") -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB with a view per raw table, filtering account sources by ``where``."""
    connection = duckdb.connect()
    for name in COLUMNS:
        path = Path(folder) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        condition = where if name in ACCOUNT_SOURCES else "true"
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}' WHERE {condition}"
        )
    return connection


def run_reference_sql(folder: str, name: str, where: str = "true") -> list[tuple]:
    """Run the named reference SQL in DuckDB and return its rows, sorted like ``collect_sorted``."""
    return sort_rows(
        connect_duckdb(folder, where).sql(build_standalone_sql(name)).fetchall()
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = df.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in columns), strict=True))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, comparing floats with a small relative tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{actual_row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as text, one operator per line with the root first."""
    return df._jdf.queryExecution().executedPlan().toString()


def at(text: str) -> datetime:
    """Parse an ISO string into a naive UTC datetime, as returned by ``collect_sorted``."""
    return datetime.fromisoformat(text)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException so that retry loops do not catch it."""


@contextmanager
def failing_publish(
    table_name: str, error: type[BaseException] = SimulatedCrash, times: int = 1
):
    """Inject a failure after a table's data is written but before its version is published."""
    original_publish = Table._publish
    remaining_errors = [error] * times

    def publish_or_fail(table: Table, version: TableVersion) -> None:
        if table.path.endswith(f"/{table_name}") and remaining_errors:
            raise remaining_errors.pop()("made to fail by the test")
        original_publish(table, version)

    with mock.patch.object(Table, "_publish", publish_or_fail):
        yield
