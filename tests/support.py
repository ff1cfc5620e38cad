"""Shared test helpers for data directories, DuckDB queries and row comparisons."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from flowsieve.schema import TABLES, table_schema
from flowsieve.sinks.batches import AppendTable


def sample_data_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the schema of table ``name``."""
    schema = to_arrow_schema(DataType.fromDDL(table_schema(name)))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table directly into pandas, bypassing Spark."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_part_lines(directory: str | Path) -> list[list[str]]:
    """Return the lines of each Spark part file in ``directory``, ordered by file name."""
    return [
        part.read_text().splitlines() for part in sorted(Path(directory).glob("part-*"))
    ]


def read_json_lines(directory: str | Path) -> list[dict]:
    """Parse the records from the JSON Lines part files in ``directory``."""
    return [json.loads(line) for part in read_part_lines(directory) for line in part]


def read_csv_parts(directory: str | Path) -> pd.DataFrame:
    """Concatenate the CSV part files in ``directory``, ordered by file name."""
    parts = [pd.read_csv(part) for part in sorted(Path(directory).glob("part-*"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of (attack, benign) pairs where the attack scores higher; ties count as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1) / 2
    )


def assert_stratified_split(rows: pd.DataFrame) -> None:
    """Assert that test holds 20% of rows and validation 25% of the rest, stratified by label to within one row."""
    for split_name, divisor in (("test", 5), ("validation", 4)):
        in_split = rows.split_name == split_name
        assert in_split.sum() == math.ceil(len(rows) / divisor)
        deviation = (
            in_split.groupby(rows.label).sum()
            - rows.label.value_counts() * in_split.mean()
        )
        assert deviation.abs().max() < 1
        rows = rows[~in_split]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def inject_write_failure(
    monkeypatch: pytest.MonkeyPatch, table_name: str, after_writing: bool = False
) -> None:
    """Make a table's next batch fail, either before or immediately after it is written."""
    original_write = AppendTable.write

    def failing_write(table: AppendTable, rows: DataFrame, batch_id: int) -> DataFrame:
        if not table.path.endswith(table_name):
            return original_write(table, rows, batch_id)
        if after_writing:
            original_write(table, rows, batch_id)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(AppendTable, "write", failing_write)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert (
        tables[0].num_rows == tables[1].num_rows
    ), f"{tables[0].num_rows} rows instead of {tables[1].num_rows}"
    sort_keys = [
        field.name for field in tables[0].schema if not _is_floating_type(field.type)
    ]
    actual_rows, expected_rows = (
        sorted(
            table.to_pylist(), key=lambda row: [str(row[name]) for name in sort_keys]
        )
        for table in tables
    )
    for field in tables[0].schema:
        tolerance = 2e-7 if "float" in str(field.type) else 1e-9
        for row, expected_row in zip(actual_rows, expected_rows, strict=True):
            assert _is_close(
                row[field.name], expected_row[field.name], tolerance
            ), f"{field.name} is {row[field.name]} instead of {expected_row[field.name]} in {[row[name] for name in sort_keys]}"


def _is_floating_type(dtype: pa.DataType) -> bool:
    return (
        _is_floating_type(dtype.value_type)
        if pa.types.is_list(dtype)
        else pa.types.is_floating(dtype)
    )


def _is_close(value: object, other: object, tolerance: float) -> bool:
    if value == other:
        return True
    if isinstance(value, list) and isinstance(other, list):
        return len(value) == len(other) and all(
            _is_close(*pair, tolerance) for pair in zip(value, other, strict=True)
        )
    both_floats = isinstance(value, float) and isinstance(other, float)
    return both_floats and math.isclose(value, other, rel_tol=tolerance, abs_tol=1e-11)
