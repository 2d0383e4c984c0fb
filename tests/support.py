"""Helpers for building small inputs and comparing results."""

import datetime
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas

NAN = float("nan")

Rows = DataFrame | pa.Table


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(number: int) -> datetime.date:
    """Return the date ``number`` days after Monday, 1 January 2024."""
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=int(number))


def create_series_df(spark: SparkSession, **values_by_art) -> DataFrame:
    """Create daily demand series from ``day(0)``, each in a category named after its product."""
    rows = [
        (art, day(offset), None if value is None else float(value), f"of {art}")
        for art, values in values_by_art.items()
        for offset, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.ORDERS)


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in df.orderBy(*(order_by or ["date"])).collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, for comparison with ``sorted(..., key=repr)``."""
    return sorted(map(tuple, df.collect()), key=repr)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def stop_after(calls: int, owner: object, name: str) -> Iterator[None]:
    """Patch a function to run normally ``calls`` times and then raise ``InterruptedError``."""
    original_func = getattr(owner, name)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= calls:
            raise InterruptedError(f"stopped at {name}")
        return original_func(*args, **kwargs)

    with mock.patch.object(owner, name, wrapper):
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with zeros so that any job reading them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    try:
        for file, content in original_contents.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(parquet_glob)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values may differ by ``tolerance``.
    """
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].num_rows == tables[1].num_rows

    sort_fields = [
        field for field in tables[0].schema if not pa.types.is_list(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    tables = [
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in tables
    ]
    for name in tables[0].column_names:
        actual_col, expected_col = (table[name] for table in tables)
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col) == pc.list_value_length(
                expected_col
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col == expected_col, f"values differ in {name}"
