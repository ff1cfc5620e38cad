"""Read tables from a data directory.

Each table is stored at ``NAME.parquet``. Tables of text file contents may instead be a directory of raw files:
``captures``, ``uploads``, ``requests`` or ``runs``. A job's output directory is also a valid data directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowsieve.schema import TABLES
from flowsieve.sinks.outputs import get_latest_published_path
from flowsieve.sources.folders import (
    read_line_folder,
    read_request_folder,
    read_run_folder,
)
from flowsieve.storage import exists

_FOLDER_SOURCES = {
    "capture_lines": ("captures", read_line_folder),
    "upload_lines": ("uploads", partial(read_line_folder, recursive=False)),
    "score_requests": ("requests", read_request_folder),
    "run_files": ("runs", read_run_folder),
}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, falling back to the latest committed version."""
    direct_path = f"{data_dir}/{name}.parquet"
    return (
        direct_path
        if exists(spark, direct_path)
        else f"{get_latest_published_path(spark, data_dir) or data_dir}/{name}.parquet"
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, source_dir: str | None = None
) -> DataFrame:
    """Read a table, failing fast on missing columns. ``source_dir`` reads its raw files from another directory."""
    path = resolve_table_path(spark, data_dir, name)
    if name in _FOLDER_SOURCES and (source_dir or not exists(spark, path)):
        default_subdir, read_folder = _FOLDER_SOURCES[name]
        return read_folder(spark, source_dir or f"{data_dir}/{default_subdir}")
    df = spark.read.parquet(path)
    missing_cols = [column for column in TABLES[name] if column not in df.columns]
    if missing_cols:
        raise ValueError(f"Table {name} lacks the column(s) {', '.join(missing_cols)}.")
    return df


def read_splits(spark: SparkSession, data_dir: str, *split_names: str) -> DataFrame:
    """Read the prepared rows for the given splits."""
    return read_table(spark, data_dir, "training_rows").filter(
        col("split_name").isin(*split_names)
    )
