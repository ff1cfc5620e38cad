"""Strict JSON parsing on top of ``from_json``.

``from_json`` stops after the first value and ignores trailing content. Each input is therefore parsed
as the first element of a two-element array whose second element is a sentinel hashed from the input.
The sentinel appears in that position only if the input is exactly one JSON value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    concat,
    forall,
    format_string,
    from_json,
    get,
    lit,
    ltrim,
    map_keys,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from flowsieve.functions.arrays import bind
from flowsieve.functions.numeric import finite_or_null
from flowsieve.functions.text import to_number

_SENTINEL = "__seal__"
_SENTINEL_OBJECT = '{"' + _SENTINEL + '":"%d"}'


def _parse_strict(
    text: Column,
    schema: DataType,
    sentinel_format: str,
    get_sentinel: Callable[[Column], Column],
    bare_non_finite: bool = False,
) -> Column:
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, format_string(f",{sentinel_format}]", sentinel))
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(bare_non_finite).lower(),
    }

    def unwrap(pair: Column) -> Column:
        is_valid = (size(pair) == 2) & (
            get_sentinel(get(pair, 1)) == sentinel.cast("string")
        )
        return when(is_valid, get(pair, 0))

    return bind(from_json(wrapped, ArrayType(schema), options), unwrap)


def _struct_with_sentinel(names: Sequence[str], field_type: DataType) -> StructType:
    return StructType([StructField(name, field_type) for name in (*names, _SENTINEL)])


def _parse_objects(text: Column, schema: DataType) -> Column:
    is_array = ltrim(text, lit(" \t\r\n")).startswith("[")
    array_text = when(is_array, text).otherwise(concat(lit("["), text, lit("]")))

    def parse(json_array: Column) -> Column:
        return _parse_strict(
            json_array,
            ArrayType(schema),
            f"[{_SENTINEL_OBJECT}]",
            lambda x: get(x, 0)[_SENTINEL],
        )

    def validate(items: Column) -> Column:
        has_valid_size = (size(items) == 1) | (is_array & (size(items) > 1))
        return when(
            has_valid_size & forall(items, lambda item: item.isNotNull()), items
        )

    return bind(bind(array_text, parse), validate)


def is_json_value(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type."""
    array_text = concat(lit("["), text, lit("]"))
    items = _parse_strict(
        array_text, ArrayType(StringType()), '["%d"]', lambda x: get(x, 0)
    )
    return coalesce(size(items) == 1, lit(False))


def member_names(text: Column) -> Column:
    """Return each object's keys, or null unless ``text`` is an object or a non-empty array of objects."""
    return transform(
        _parse_objects(text, MapType(StringType(), StringType())), map_keys
    )


def member_texts(text: Column, names: Sequence[str]) -> Column:
    """Extract ``names`` from each object as strings. The last duplicate key wins; null as in ``member_names``."""
    objects = _parse_objects(text, _struct_with_sentinel(names, StringType()))
    return transform(objects, lambda item: array(*[item[name] for name in names]))


def member_number(member_text: Column) -> Column:
    """Parse a number, decimal string or infinity string from ``member_texts``; return null otherwise."""
    # The JSON reader renders a number that overflows a double as a quoted "Infinity" or "-Infinity".
    overflowed = member_text.isin('"Infinity"', '"-Infinity"')
    infinity = btrim(member_text, lit('"')).try_cast("double")
    return coalesce(to_number(member_text), when(overflowed, infinity))


def parse_json_object(text: Column, names: Sequence[str]) -> Column:
    """Extract ``names`` as variants, or null unless ``text`` is one object. Accepts unquoted NaN and Infinity."""
    schema = _struct_with_sentinel(names, VariantType())
    return _parse_strict(
        text,
        schema,
        _SENTINEL_OBJECT,
        lambda x: as_text(x[_SENTINEL]),
        bare_non_finite=True,
    )


def as_text(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def as_number(variant: Column, data_type: str = "double") -> Column:
    """Return the variant's value if it is a finite JSON number, otherwise null."""
    is_numeric = schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_numeric, finite_or_null(variant.try_cast(data_type)))


def list_length(variant: Column) -> Column:
    """Return the variant's length if it is a JSON array, otherwise null."""
    return array_size(try_variant_get(variant, "$", "array<variant>"))
