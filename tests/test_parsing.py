"""Compare number, CSV and JSON parsing with Python's built-in parsers. The malformed inputs are synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.sql.functions import array, lit, struct

from flowsieve.frames import create_local_dataframe
from flowsieve.functions.cells import (
    cell_at,
    cell_count,
    numbers_at,
    normalize_csv_line,
)
from flowsieve.functions.json_text import member_names
from flowsieve.functions.text import deduplicate_names, split_cells, to_number
from flowsieve.sources.requests import parse_requests, request_status


def apply(spark, texts, *column_funcs):
    """Return one row per input string, holding the string and the result of each column function."""
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return df.select("text", *[func(df.text) for func in column_funcs]).collect()


def reference_parse_number(text):
    stripped = text.strip()
    try:
        return (
            float(stripped)
            if stripped.isascii()
            and "_" not in stripped
            and "nan" not in stripped.lower()
            else None
        )
    except ValueError:
        return None


def test_scalar_and_array_number_parsers_match_python(spark):
    tokens = [
        "1",
        "07",
        ".",
        "e",
        "E",
        "+",
        "-",
        " ",
        "\xa0",
        "d",
        "f",
        "inf",
        "Infinity",
        "NaN",
        "0x",
        "_",
        "٣",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(4000)]
    texts += [
        "1e999",
        "-1e999",
        "1e-999",
        "9" * 400,
        "0." + "3" * 400,
        "+1.e+2",
        "4.9e-324",
    ]
    for text, scalar_result, array_result in apply(
        spark, texts, to_number, lambda cells: numbers_at(cells, array(lit(0)))
    ):
        assert [scalar_result] == array_result == [reference_parse_number(text)], repr(
            text
        )


def test_csv_round_trip_preserves_cells(spark):
    rng = random.Random(2)
    cells_by_line = {}
    for _ in range(500):
        cells = [
            "".join(rng.choices('a1 ,"é', k=rng.randrange(4)))
            for _ in range(rng.randint(2, 5))
        ]
        line = io.StringIO()
        csv.writer(line, lineterminator="").writerow(cells)
        cells_by_line[line.getvalue()] = cells
    cells_by_line['1,"' + 'x, ""y""' * 20_000 + '",3'] = ["1", 'x, "y"' * 20_000, "3"]

    def get_count_and_third_cell(text):
        return struct(
            cell_count(normalize_csv_line(text)),
            cell_at(normalize_csv_line(text), lit(2)),
        )

    for line, cells, (count, third_cell) in apply(
        spark, cells_by_line, split_cells, get_count_and_third_cell
    ):
        assert (cells, count, third_cell) == (
            cells_by_line[line],
            len(cells_by_line[line]),
            (cells_by_line[line] + [""])[2],
        )


def test_duplicate_names_get_numeric_suffixes(spark):
    ((_, names),) = apply(
        spark, ["a,b,a,,a,"], lambda text: deduplicate_names(split_cells(text))
    )
    assert names == ["a", "b", "a.1", "", "a.2", ".1"]


def reference_request_status(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "unreadable"
    items = value if isinstance(value, list) else [value]
    return (
        "ok"
        if items and all(isinstance(item, dict) for item in items)
        else "wrong_shape"
    )


@pytest.fixture(scope="module")
def bodies():
    tokens = [
        "{}",
        '{"a": 1}',
        '{"a": {"b": [2]}}',
        *"[][],,{} ",
        '""',
        "1",
        "null",
        "NaN",
    ]
    rng = random.Random(3)
    fragments = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2500)]
    return sorted({*fragments, *(f"[{text}]" for text in fragments)})


def test_request_validation_matches_python(spark, bodies):
    for body, status in apply(
        spark, bodies, lambda text: request_status(text, member_names(text))
    ):
        assert status == reference_request_status(body), body


def test_request_parsing_status_matches_python(spark, bodies):
    requests_df = create_local_dataframe(
        spark, [(body, body) for body in bodies], "text string, body string"
    )
    for body, status, _ in parse_requests(requests_df, ["a"]).collect():
        assert status == reference_request_status(body), body


def test_float32_overflow_becomes_infinity(spark):
    body = '{"a": 1e999, "b": -1e39, "c": 123456789012345678901234567890, "d": "1e-60"}'
    parsed = parse_requests(
        create_local_dataframe(spark, [(body,)], "body string"), list("abcd")
    ).first()
    assert parsed.vectors[0] == pytest.approx(
        [float("inf"), float("-inf"), 1.2345679e29, 0.0]
    )
