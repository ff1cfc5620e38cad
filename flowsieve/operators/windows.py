"""Sliding and tumbling row windows over groups numbered by a contiguous ``row_no``.

Each group is split into fixed-size chunks, and each chunk gets a copy of the preceding rows that its
first windows need. A task holds at most one chunk at a time, regardless of group size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, collect_list, explode, expr, sequence, size

from flowsieve.frames import get_shuffle_partitions
from flowsieve.functions.arrays import collect_in_order
from flowsieve.settings import WindowShape

CHUNK_ROWS = 256


def ends_window(shape: WindowShape) -> Column:
    """Return a predicate that is true for the last row of each complete window."""
    window_start = col("row_no") - (shape.length - 1)
    return (window_start >= 0) & (window_start % shape.stride == 0)


def assign_overlapping_chunks(
    numbered_df: DataFrame, length: int, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add a chunk ID (``stretch``) and copy overlap rows into the next chunk, flagged as ``borrowed``."""
    chunk_size = max(chunk_rows, length)
    chunk_id = expr(f"row_no div {chunk_size}")
    last_chunk_id = expr(f"(row_no + {length - 1}) div {chunk_size}")
    chunked_df = numbered_df.withColumn(
        "stretch", explode(sequence(chunk_id, last_chunk_id))
    )
    return chunked_df.withColumn("borrowed", col("stretch") != chunk_id)


def with_lookback_columns(
    numbered_df: DataFrame,
    group_cols: Sequence[str],
    length: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add columns from window expressions that look back at most ``length`` - 1 rows."""
    chunk_window = Window.partitionBy(*group_cols, "stretch").orderBy("row_no")
    # Windowing expands the data, so fix the partition count to stop AQE from coalescing small input partitions.
    chunked_df = assign_overlapping_chunks(numbered_df, length).repartition(
        get_shuffle_partitions(numbered_df.sparkSession), *group_cols, "stretch"
    )
    return (
        chunked_df.withColumns(dict(build_columns(chunk_window)))
        .filter(~col("borrowed"))
        .drop("stretch", "borrowed")
    )


def sliding_windows(
    numbered_df: DataFrame,
    group_cols: Sequence[str],
    shape: WindowShape,
    **collect_cols: str,
) -> DataFrame:
    """Return one row per complete window, with the columns of its last row plus ``window_no`` and ``steps``.

    ``steps`` holds the window's ``features``, oldest first. ``collect_cols`` maps output names to additional
    columns to collect.
    """

    def build_list_columns(window_spec: WindowSpec) -> dict[str, Column]:
        frame = window_spec.rowsBetween(1 - shape.length, 0)
        sources = {"steps": "features", **collect_cols}
        return {
            name: collect_list(source).over(frame) for name, source in sources.items()
        }

    return (
        with_lookback_columns(numbered_df, group_cols, shape.length, build_list_columns)
        .filter(ends_window(shape))
        .withColumn(
            "window_no", expr(f"(row_no - {shape.length - 1}) div {shape.stride}")
        )
    )


def tumbling_windows(
    numbered_df: DataFrame, group_cols: Sequence[str], length: int, *aggregates: Column
) -> DataFrame:
    """Return one row (``window_no``, ``steps``) per ``length`` consecutive rows, dropping incomplete windows."""
    windows = numbered_df.groupBy(
        *group_cols, expr(f"row_no div {length}").alias("window_no")
    )
    steps = collect_in_order("features", "row_no").alias("steps")
    return windows.agg(steps, *aggregates).filter(size("steps") == length)
