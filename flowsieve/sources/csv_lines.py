"""Parse CSV files with per-file headers from rows of (file_path, line_no, line_text).

Spark's CSV reader maps cells by position, so files with reordered or missing columns would be silently
misaligned. This module resolves each file's header to cell positions once, then parses the lines
in parallel, so no file has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    octet_length,
    reverse,
    sha2,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from flowsieve.frames import spread
from flowsieve.functions.arrays import bind, with_pushdown_barrier, array_literal
from flowsieve.functions.cells import cell_count, normalize_csv_line
from flowsieve.functions.text import is_blank, deduplicate_names, split_cells, strip
from flowsieve.operators.joins import broadcast_or_salted_join
from flowsieve.operators.ordering import LINE_BLOCK_BITS
from flowsieve.storage import materialize


@dataclass(frozen=True)
class HeaderRule:
    """Header parsing options. Duplicate names are renamed to ``NAME.1`` unless ``last_repeat_wins`` is set."""

    stripped: bool
    last_repeat_wins: bool = False

    def names(self, header_text: Column) -> Column:
        """Parse a header line into an ordered array of column names."""
        cells = split_cells(header_text)
        cells = transform(cells, lambda cell: strip(cell)) if self.stripped else cells
        return cells if self.last_repeat_wins else deduplicate_names(cells)

    def positions(self, names: Column, wanted: Sequence[str]) -> Column:
        """Return the 0-based cell position of each ``wanted`` column, or null if it is missing from the header."""
        search_names = reverse(names) if self.last_repeat_wins else names

        def find_positions(header: Column) -> Column:
            ordinals = transform(
                array_literal(wanted, "string"),
                lambda name: array_position(header, name).cast("int"),
            )
            if self.last_repeat_wins:
                return transform(
                    ordinals, lambda ordinal: when(ordinal > 0, size(header) - ordinal)
                )
            return transform(ordinals, lambda ordinal: when(ordinal > 0, ordinal - 1))

        return bind(search_names, find_positions)


class CsvFiles:
    """The CSV files in a table of lines, with their headers resolved to column positions.

    ``headers`` has one row per file: file_path, blank_lines, header_no, header_text, header_cells,
    ``names`` and ``positions``, the cell position of each ``wanted`` column. ``header_text`` is null
    for files that contain only blank lines.
    """

    def __init__(
        self, lines_df: DataFrame, rule: HeaderRule, wanted: Sequence[str]
    ) -> None:
        self.lines = lines_df
        is_blank_line = is_blank("line_text")
        first_lines_df = lines_df.groupBy("file_path").agg(
            count_if(is_blank_line).alias("blank_lines"),
            F.min(when(~is_blank_line, struct("line_no", "line_text"))).alias("header"),
        )
        names = coalesce(
            rule.names(col("header.line_text")), array_literal([], "string")
        )
        self.headers = materialize(
            first_lines_df.withColumn("names", names).select(
                "file_path",
                "blank_lines",
                col("header.line_no").alias("header_no"),
                col("header.line_text").alias("header_text"),
                size("names").alias("header_cells"),
                "names",
                rule.positions(col("names"), wanted).alias("positions"),
            )
        )
        row_bytes = octet_length("file_path") + 4 * len(wanted) + 100
        self.file_count, header_bytes = self.headers.agg(
            count("*"), F.sum(row_bytes)
        ).first()
        self._header_bytes = header_bytes or 0

    def data_lines(self) -> DataFrame:
        """Return each data line with its file's ``positions``, its normalized ``cells`` and its ``surplus``.

        ``surplus`` is the line's cell count minus the header's, so it is negative for short lines.
        ``repeats_header`` flags lines that are identical to the header.
        """
        lines_df = spread(
            self.lines.filter(~is_blank("line_text")), "file_path", "line_no"
        )
        salt = shiftright("line_no", LINE_BLOCK_BITS)
        digest = sha2("header_text", 256).alias("header_digest")
        headers_df = self.headers.select(
            "file_path", "header_no", "header_cells", "positions", digest
        )
        joined_df = broadcast_or_salted_join(
            lines_df, headers_df, ["file_path"], salt, self._header_bytes
        )
        return (
            joined_df.filter(col("line_no") > col("header_no"))
            .withColumn(
                "cells", with_pushdown_barrier(normalize_csv_line(col("line_text")))
            )
            .withColumn(
                "surplus",
                with_pushdown_barrier(cell_count(col("cells")) - col("header_cells")),
            )
            .withColumn(
                "repeats_header", sha2("line_text", 256) == col("header_digest")
            )
        )


def split_overlong_lines(
    data_lines_df: DataFrame, columns: Sequence[str], should_materialize: bool
) -> tuple[DataFrame, DataFrame]:
    """Return ``columns`` for lines without extra cells and raw text for the rest, both keyed by file and line.

    With ``should_materialize``, the lines are parsed once and both results share one table that is cheap to reread.
    """
    key_cols = ["file_path", "line_no"]
    line_text = col("line_text")
    parsed_df = data_lines_df.select(
        *key_cols,
        *columns,
        "surplus",
        when(col("surplus") > 0, line_text).alias("line_text")
    )
    parsed_df = materialize(parsed_df) if should_materialize else parsed_df
    return parsed_df.filter("surplus <= 0").select(
        *key_cols, *columns
    ), parsed_df.filter("surplus > 0").select(*key_cols, line_text)
