"""Read labelled capture CSV files at any directory depth, matching columns by trimmed header name."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count_if,
    element_at,
    lit,
    lower,
    posexplode,
    size,
    struct,
    when,
)

from flowsieve.frames import collect_bounded
from flowsieve.functions.arrays import with_pushdown_barrier
from flowsieve.functions.cells import (
    MISSING,
    NUMERIC,
    TEXT,
    cell_at,
    classify_cells,
    numbers_at,
)
from flowsieve.functions.text import strip
from flowsieve.schema import FEATURE_HEADERS, LABEL_HEADER, MISSING_LABEL
from flowsieve.settings import MAX_MODEL_ROWS
from flowsieve.sources.csv_lines import CsvFiles, HeaderRule

CAPTURE_HEADER_RULE = HeaderRule(stripped=True)
CELL_COUNTS = {"numeric_cells": NUMERIC, "missing_cells": MISSING, "text_cells": TEXT}


def select_capture_files(
    lines_df: DataFrame, feature_headers: Sequence[str] = FEATURE_HEADERS
) -> CsvFiles:
    """Select ``.csv`` files (case-insensitive) and resolve their feature columns, followed by the label column."""
    csv_lines_df = lines_df.filter(lower("file_path").endswith(".csv"))
    return CsvFiles(csv_lines_df, CAPTURE_HEADER_RULE, [*feature_headers, LABEL_HEADER])


def require_files(files: CsvFiles) -> CsvFiles:
    """Return ``files``, or raise if there are none, which usually indicates a wrong input directory."""
    if not files.file_count:
        raise ValueError("The captures hold no CSV file.")
    return files


class CaptureColumns(NamedTuple):
    """Column names from the capture headers, excluding the label, in order of first appearance."""

    features: tuple[str, ...]
    dropped: tuple[str, ...]


def count_cell_types(files: CsvFiles) -> DataFrame:
    """Compute ``CELL_COUNTS`` per file and ``cell_no``, excluding lines with extra cells and repeated headers."""
    lines_df = files.data_lines().filter((col("surplus") <= 0) & ~col("repeats_header"))
    cell_types = concat(
        classify_cells(col("cells")), array_repeat(lit(MISSING), -col("surplus"))
    )
    return (
        lines_df.select("file_path", with_pushdown_barrier(cell_types).alias("kinds"))
        .select("file_path", posexplode("kinds").alias("cell_no", "kind"))
        .groupBy("file_path", "cell_no")
        .agg(
            *[
                count_if(col("kind") == cell_type).alias(name)
                for name, cell_type in CELL_COUNTS.items()
            ]
        )
    )


def discover_columns(lines_df: DataFrame) -> CaptureColumns:
    """Classify columns as features or text. A feature has more numeric cells than text cells across all files."""
    files = require_files(select_capture_files(lines_df, ()))
    names_df = files.headers.select(
        "file_path", posexplode("names").alias("cell_no", "name")
    )
    columns_df = (
        names_df.filter(col("name") != LABEL_HEADER)
        .join(count_cell_types(files), ["file_path", "cell_no"], "left")
        .groupBy("name")
        .agg(
            F.min(struct("file_path", "cell_no")).alias("first"),
            (F.sum("numeric_cells") > F.sum("text_cells")).alias("is_feature"),
        )
    )
    columns = sorted(
        collect_bounded(columns_df, MAX_MODEL_ROWS, "columns"),
        key=lambda column: column.first,
    )
    if not any(column.is_feature for column in columns):
        raise ValueError("The captures hold no numeric feature.")
    return CaptureColumns(
        *(
            tuple(
                column.name
                for column in columns
                if bool(column.is_feature) == is_feature
            )
            for is_feature in (True, False)
        )
    )


def read_captures(
    lines_df: DataFrame, feature_headers: Sequence[str] = FEATURE_HEADERS
) -> tuple[DataFrame, DataFrame]:
    """Return the merged rows (file_path, line_no, features, label) and the lines rejected for extra cells."""
    parsed_df, rejected_df = parse_captures(
        select_capture_files(lines_df, feature_headers)
    )
    return parsed_df.select("file_path", "line_no", "features", "label"), rejected_df


def parse_captures(files: CsvFiles) -> tuple[DataFrame, DataFrame]:
    """Parse the files returned by ``select_capture_files``.

    Return the data lines with their ``features`` and ``label``, and the lines rejected for extra cells.
    """
    label_position = element_at("positions", -1)
    if require_files(files).headers.filter(label_position.isNotNull()).isEmpty():
        raise ValueError(f"No capture file has a {LABEL_HEADER} column.")
    data_lines_df = files.data_lines()
    cells = col("cells")
    label = strip(cell_at(cells, label_position))
    parsed_df = data_lines_df.filter(col("surplus") <= 0).select(
        "*",
        with_pushdown_barrier(numbers_at(cells, feature_positions())).alias("features"),
        when(label != "", label).otherwise(MISSING_LABEL).alias("label"),
    )
    return parsed_df, data_lines_df.filter(col("surplus") > 0).select(
        "file_path", "line_no", "line_text"
    )


def feature_positions() -> Column:
    """Return each feature's cell position in a data line, with null for features missing from its file."""
    return F.slice("positions", 1, size("positions") - 1)
