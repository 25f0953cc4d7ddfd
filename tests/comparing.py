"""Comparing query results with those of DuckDB."""

from datetime import UTC, datetime
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_in_duckdb(sql: str, data_dir: str) -> pa.Table:
    """The result of a statement over views of all tables in a folder."""
    with duckdb.connect() as database:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            database.read_parquet(str(files)).create_view(path.stem)
        return database.sql(sql).to_arrow_table()


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Same columns, types and rows in any order. Only doubles may differ, by rounding noise."""
    table = actual.toArrow()
    assert _columns(table) == _columns(expected)
    assert table.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(table), _sorted_rows(expected), strict=True):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def kind(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {kind(arrow_type.value_type)}"
        return str(arrow_type).partition(", tz=")[0]

    return [(field.name, kind(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def plain(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def exact_values_first(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return exact, [value for value in row if isinstance(value, float)]

    columns = [list(map(plain, column.to_pylist())) for column in table.columns]
    return sorted(zip(*columns, strict=True), key=exact_values_first)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
