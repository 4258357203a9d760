"""Shared test helpers for locating data, running DuckDB queries and comparing results."""

import json
import math
import os
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tickloom.plans import catalog
from tickloom.sources.storage import Storage
from tickloom.sources.tables import SCHEMAS, table_path

JOBS = catalog()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}


def data_dir(name: str) -> str:
    assert (
        "TEST_DATA_DIR" in os.environ
    ), "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def crashing_move(monkeypatch: pytest.MonkeyPatch, moves_before: int) -> Iterator[None]:
    """Temporarily patch `Storage.move` to raise `OSError` after the first `moves_before` calls."""
    original_move = Storage.move
    call_counter = count()

    def move_or_crash(storage: Storage, source: str, destination: str) -> None:
        if next(call_counter) >= moves_before:
            raise OSError("crash made up for the test")
        original_move(storage, source, destination)

    with monkeypatch.context() as patch:
        patch.setattr(Storage, "move", move_or_crash)
        yield


def run_sql(statement: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(input_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, converting timestamp columns to epoch microseconds and date columns to epoch days."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if not isinstance(result, pa.Table):
        return [tuple(row) for row in result]
    return list(
        zip(*[_normalize_column(column).to_pylist() for column in result.columns])
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same rows in any order, comparing floats with relative `tolerance`."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, statement: str, input_dir: str, may_be_empty: bool = False
) -> None:
    actual = _normalize_json_payload(result.toArrow())
    expected = _normalize_json_payload(run_sql(statement, input_dir))
    assert may_be_empty or expected.num_rows, "the data gives this job nothing to do"
    assert actual.column_names == expected.column_names
    assert [_normalize_column(c).type for c in actual.columns] == [
        _normalize_column(c).type for c in expected.columns
    ]
    assert_same_rows(actual, expected)


def _normalize_json_payload(table: pa.Table) -> pa.Table:
    """Canonicalize the JSON in `payload` so comparisons ignore whitespace, escaping and key order."""
    if "payload" not in table.column_names:
        return table
    payloads = [
        json.dumps(json.loads(text), sort_keys=True)
        for text in table["payload"].to_pylist()
    ]
    return table.set_column(
        table.column_names.index("payload"), "payload", pa.array(payloads, pa.string())
    )


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64())
    return column.cast(pa.int32()) if pa.types.is_date(column.type) else column


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b
