"""Vectorized parsing of numeric CSV cells.

Parsing dominates the cost of loading captures. Arrow's string kernels parse a batch of lines several
times faster than a cell-by-cell ``transform``, and accept the same formats as ``to_number``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    call_function,
    concat,
    lit,
    octet_length,
    replace,
    substring_index,
    transform,
    when,
)

from flowsieve.functions.matrices import to_matrix
from flowsieve.functions.text import DECIMAL, NUMBER, WHITE_SPACE, split_cells

NUMERIC, MISSING, TEXT = range(3)

# Cells never contain a newline, so it is a safe placeholder for embedded commas.
_ESCAPED_COMMA = "\n"
_PADDING = WHITE_SPACE.replace(_ESCAPED_COMMA, "")
_MISSING_VALUES = ("", "NaN")
# Keep batches small: parsing makes several copies of each cell, and workers retain their peak memory.
_LINES_PER_BATCH = 512


def normalize_csv_line(line: Column) -> Column:
    """Unquote a CSV line and escape embedded commas. The other functions take the result as ``cells``."""
    escaped = transform(
        split_cells(line), lambda cell: replace(cell, lit(","), lit(_ESCAPED_COMMA))
    )
    return when(line.contains('"'), array_join(escaped, ",")).otherwise(line)


def cell_count(cells: Column) -> Column:
    """Count the cells in a normalized line."""
    return octet_length(cells) - octet_length(replace(cells, lit(","))) + 1


def cell_at(cells: Column, position: Column) -> Column:
    """Return the cell at a 0-based position: empty if the line is too short, null if the position is null."""
    prefix = call_function(
        "substring_index", concat(cells, lit(",")), lit(","), position + 1
    )
    return replace(substring_index(prefix, ",", -1), lit(_ESCAPED_COMMA), lit(","))


def numbers_at(cells: Column, positions: Column, infinities: bool = True) -> Column:
    """Parse the cells at ``positions`` as doubles. Null positions and missing or non-numeric cells yield null."""
    pattern = NUMBER if infinities else DECIMAL

    def parse_chunk(lines: pa.Array, cell_positions: pa.Array) -> pa.Array:
        split = pc.split_pattern(lines, ",")
        offsets = split.offsets.to_numpy()
        indices = offsets[:-1, None] + to_matrix(cell_positions)
        is_missing = ~(indices < offsets[1:, None]).ravel()
        selected = split.values.take(
            pa.array(np.nan_to_num(indices).astype(np.int64).ravel(), mask=is_missing)
        )
        trimmed = pc.utf8_trim(selected, _PADDING)
        values = pc.if_else(_matches(trimmed, pattern), trimmed, None).cast(
            pa.float64()
        )
        return pa.FixedSizeListArray.from_arrays(values, indices.shape[1]).cast(
            pa.list_(pa.float64())
        )

    @arrow_udf("array<double>")
    def parse(lines: pa.Array, cell_positions: pa.Array) -> pa.Array:
        chunks = [
            slice(start, start + _LINES_PER_BATCH)
            for start in range(0, len(lines), _LINES_PER_BATCH)
        ]
        return pa.concat_arrays(
            [parse_chunk(lines[chunk], cell_positions[chunk]) for chunk in chunks]
        )

    return parse(cells, positions)


def classify_cells(cells: Column) -> Column:
    """Classify each cell as ``NUMERIC``, ``MISSING`` or ``TEXT``."""

    @arrow_udf("array<tinyint>")
    def classify(lines: pa.Array) -> pa.Array:
        split = pc.split_pattern(lines, ",")
        trimmed = pc.utf8_trim(split.values, _PADDING)
        is_missing = np.asarray(pc.is_in(trimmed, pa.array(_MISSING_VALUES)))
        cell_types = np.select(
            [_matches(trimmed, NUMBER), is_missing], [NUMERIC, MISSING], TEXT
        )
        return pa.ListArray.from_arrays(split.offsets, cell_types.astype(np.int8))

    return classify(cells)


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a mask of the strings matching a numeric pattern. Most are plain digits and skip the regex."""
    matches = np.array(pc.ascii_is_decimal(strings).fill_null(False))
    unmatched_idx = np.flatnonzero(~matches)
    matches[unmatched_idx] = pc.match_substring_regex(
        strings.take(unmatched_idx), pattern
    ).fill_null(False)
    return matches
