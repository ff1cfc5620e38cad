"""Whitespace trimming, strict number parsing and CSV cell splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    concat,
    concat_ws,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from flowsieve.functions.arrays import bind

# Every character with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# A cast alone would also accept Java-specific literals such as 1.0d and 0x1p3.
_DIGITS = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL = rf"\A[+-]?{_DIGITS}\z"
NUMBER = rf"\A[+-]?(?:{_DIGITS}|(?i:inf|infinity))\z"

_CELL_AFTER_COMMA = r',((?:[^,"]++|"[^"]*+"?+)*+)'
_QUOTED_CELL = r'(?s)\A\s*+"(.*)"\s*+\z'


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return ltrim(text, lit(WHITE_SPACE)) == ""


def to_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace. Return null if invalid."""
    return _parse_number(text, DECIMAL)


def to_number(text: Column) -> Column:
    """Parse a decimal or infinity string as a double, ignoring surrounding whitespace. Return null if invalid."""
    return _parse_number(text, NUMBER)


def _parse_number(text: Column, pattern: str) -> Column:
    """Cast strings matching ``pattern`` to double. Most are unpadded, so trim and retry only on a mismatch."""
    fallback = bind(
        strip(text),
        lambda trimmed: when(trimmed.rlike(pattern), trimmed.try_cast("double")),
    )
    return when(text.rlike(pattern), text.try_cast("double")).otherwise(fallback)


def to_count(text: Column) -> Column:
    """Parse a string of digits as a non-negative integer. Return null if invalid."""
    return bind(
        strip(text),
        lambda trimmed: when(trimmed.rlike(r"\A[0-9]+\z"), trimmed.try_cast("bigint")),
    )


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells. ``from_csv`` would need the column count in advance."""

    def unquote(cell: Column) -> Column:
        unquoted = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
        return when(cell.contains('"') & cell.rlike(_QUOTED_CELL), unquoted).otherwise(
            cell
        )

    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA), 1)
    return when(line.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(line, ",")
    )


def deduplicate_names(names: Column) -> Column:
    """Rename the second occurrence of a name to ``NAME.1``, the third to ``NAME.2`` and so on."""

    def rename_all(header: Column) -> Column:
        def rename(name: Column, position: Column) -> Column:
            prior_count = position - size(
                array_remove(F.slice(header, 1, position), name)
            )
            is_first = array_position(header, name) == position + 1
            return when(is_first, name).otherwise(concat_ws(".", name, prior_count))

        return transform(header, rename)

    return bind(names, rename_all)
