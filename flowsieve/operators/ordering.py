"""Consecutive row numbering within groups of any size.

A plain ``row_number()`` sorts an entire group in one task. This module splits each group into ordered blocks,
such as id ranges. Rows are numbered within their block and offset by the row count of the preceding blocks,
so only block counts are gathered in one task. Each numbering function adds a zero-based ``row_no`` column.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    substring,
)

from flowsieve.frames import collect_bounded, get_shuffle_partitions
from flowsieve.functions.arrays import array_literal
from flowsieve.functions.draws import seeded_hash, uniform
from flowsieve.functions.numeric import null_to_zero
from flowsieve.storage import materialize

LINE_BLOCK_BITS = 12

_ID_BLOCK_BITS = 16
_SUPERBLOCK_BITS = 24


def number_by_id(df: DataFrame, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Number each group's rows by an integer id that is unique within the group."""
    block = _leading_bits(id_col, _ID_BLOCK_BITS)
    return _number_in_blocks(
        df, group_cols, [id_col], block, run=shiftright(block, _SUPERBLOCK_BITS)
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Number the remaining lines of each file in ``line_no`` order."""
    return _number_in_blocks(
        lines_df, ["file_path"], ["line_no"], _leading_bits("line_no", LINE_BLOCK_BITS)
    )


def number_by_time(
    df: DataFrame,
    group_cols: Sequence[str],
    time_micros: Column,
    id_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Number each group's rows by microsecond timestamp, then id. Equal timestamps are split by id to avoid skew.

    A row with ``weight`` w counts as w rows and is assigned the last of their row numbers.
    """
    block = struct(
        time_micros.alias("time"), _leading_bits(id_col, _ID_BLOCK_BITS).alias("ids")
    )
    return _number_in_blocks(
        df,
        group_cols,
        [id_col],
        block,
        _leading_bits(time_micros, _SUPERBLOCK_BITS),
        weight,
    )


def number_by_text(df: DataFrame, text_col: str) -> DataFrame:
    """Number rows by a unique string column in code-point order, using string prefixes as blocks."""
    return _number_in_blocks(
        df, [], [text_col], substring(text_col, 1, 6), run=substring(text_col, 1, 3)
    )


def number_at_random(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    seed: int,
    weight: Column | None = None,
) -> DataFrame:
    """Number each group's rows in a pseudorandom order determined only by ``seed`` and the unique ``key_cols``.

    A row with ``weight`` w counts as w rows and is assigned the last of their row numbers.
    """
    sort_key = seeded_hash(seed, "order", *key_cols)
    # The leading bits of the hash give evenly sized blocks, several per shuffle partition.
    block_bits = math.ceil(math.log2(16 * get_shuffle_partitions(df.sparkSession)))
    return _number_in_blocks(
        df,
        group_cols,
        [sort_key, *key_cols],
        shiftright(sort_key, 64 - block_bits),
        weight=weight,
    )


def number_by_sorting(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Number all rows by any unique sort key, using sorted range partitions as blocks."""
    return number_presorted_rows(
        sort_for_write(df, *order_cols), [], spark_partition_id()
    )


def number_presorted_rows(
    df: DataFrame, group_cols: Sequence[str], block: Column
) -> DataFrame:
    """Number rows that are already contiguous and sorted within each ``block``, without repartitioning them.

    Row positions are materialized before counting so that a task retry cannot change them.
    """
    block_keys = [*group_cols, "_block"]
    indexed_df = materialize(
        df.withColumns({"_block": block, "_place": monotonically_increasing_id()})
    )
    counts_df = indexed_df.groupBy(block_keys).agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    offsets_df = materialize(
        with_row_offsets(counts_df, group_cols, "_block").selectExpr(
            *block_keys, "_before - _first AS _shift"
        )
    )
    return indexed_df.join(offsets_df, block_keys).select(
        *df.columns, (col("_place") + col("_shift")).alias("row_no")
    )


def shuffle_rows(df: DataFrame, key_cols: Sequence[str], seed: int) -> DataFrame:
    """Number all rows in random order and lay them out as ``sort_for_write`` would, using one shuffle."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sort_key = uniform(seed, "shuffle", *key_cols)
    blocked_df = df.withColumn("_block", (sort_key * num_partitions).cast("int"))
    block_sizes = dict(
        collect_bounded(blocked_df.groupBy("_block").count(), num_partitions, "blocks")
    )
    offsets = array_literal(
        accumulate(
            (block_sizes.get(block, 0) for block in range(num_partitions)), initial=0
        ),
        "bigint",
    )
    row_no = (
        offsets[col("_block")]
        + row_number().over(Window.partitionBy("_block").orderBy(sort_key, *key_cols))
        - 1
    )
    return (
        blocked_df.repartitionById(num_partitions, "_block")
        .withColumn("row_no", row_no)
        .drop("_block")
    )


def sort_for_write(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition and sort rows so that the part files, read in name order, are sorted by ``order_cols``."""
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_cols
    ).sortWithinPartitions(*order_cols)


def with_row_offsets(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``_before``, the running total of ``_rows`` within each group, excluding the current row."""
    running_total = F.sum("_rows").over(
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts_df.withColumn("_before", running_total - col("_rows"))


def _leading_bits(value: Column | str, dropped_bits: int) -> Column:
    # A non-nullable result stops Spark from inferring null filters, so block counts are computed only once.
    return null_to_zero(shiftright(value, dropped_bits))


def _number_in_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    block: Column,
    run: Column | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Number each group's rows by ``block``, then by ``order_cols``. The ``group_cols`` must not contain nulls.

    If a group may have too many blocks for one task, pass ``run``, a coarser superblock key to aggregate by first.
    """
    block_keys = [*group_cols, "_block"]
    blocked_df = df.withColumn("_block", block)
    block_size = (count("*") if weight is None else F.sum(weight)).alias("_rows")
    if run is None:
        offsets_df = with_row_offsets(
            blocked_df.groupBy(block_keys).agg(block_size), group_cols, "_block"
        )
    else:
        offsets_df = _offsets_by_superblock(
            blocked_df.groupBy(*block_keys, run.alias("_run")).agg(block_size),
            group_cols,
        )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked_df.withColumn(
            "row_no",
            (row_number() if weight is None else F.sum(weight)).over(block_window),
        )
        .join(offsets_df.select(*block_keys, "_before"), block_keys)
        .withColumn("row_no", col("_before") + col("row_no") - 1)
        .drop("_block", "_before")
    )


def _offsets_by_superblock(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    superblock_keys = [*group_cols, "_run"]
    superblocks_df = with_row_offsets(
        counts_df.groupBy(superblock_keys).agg(F.sum("_rows").alias("_rows")),
        group_cols,
        "_run",
    )
    return (
        with_row_offsets(counts_df, superblock_keys, "_block")
        .join(
            superblocks_df.select(
                *superblock_keys, col("_before").alias("_before_run")
            ),
            superblock_keys,
        )
        .withColumn("_before", col("_before") + col("_before_run"))
    )
