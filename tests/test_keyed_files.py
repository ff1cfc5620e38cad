"""Tests that compare one-file-per-key reports with Spark's built-in writer on synthetic edge-case keys and values."""

import pytest

from flowsieve.frames import create_local_dataframe
from flowsieve.sinks.keyed_files import write_keyed_files
from flowsieve.sinks.outputs import publish

KEY_COLUMNS = ["run_id", "result"]


@pytest.fixture
def rows(spark):
    texts = [
        "plain",
        "../up",
        'a "b", c',
        "50% = ½: [x]{y}#^*?'\\",
        " padded ",
        "two\nlines",
        None,
    ]
    values = [
        (run_id, text, step, text, step * 1e-7 or None)
        for run_id in (-1, None)
        for text in texts
        for step in (1, 0)
    ]
    return create_local_dataframe(
        spark,
        values,
        "run_id bigint, result string, step int, `a, b.c` string, rate double",
    )


def contents(directory):
    return sorted(
        (part.parent.relative_to(directory), part.read_bytes())
        for part in directory.rglob("part-*")
    )


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_writes_one_file_per_key_identical_to_spark_output(spark, rows, tmp_path, kind):
    with publish(spark, f"{tmp_path}/10% of runs") as output:
        output.report(rows, f"report.{kind}", ["step"], KEY_COLUMNS)
        output.export(
            rows.repartition(1).sortWithinPartitions(*KEY_COLUMNS, "step"),
            f"expected.{kind}",
            KEY_COLUMNS,
        )
    report_dir, expected_dir = (
        tmp_path / "10% of runs" / "v0001" / f"{name}.{kind}"
        for name in ("report", "expected")
    )
    assert contents(report_dir) == contents(expected_dir)
    assert len(list(report_dir.glob("*/*/*"))) == 14


def test_write_retry_is_idempotent(rows, tmp_path):
    sorted_df = rows.repartition(2, *KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS, "step"
    )
    write_keyed_files(sorted_df, f"{tmp_path}/report", "json", KEY_COLUMNS, {})
    initial_contents = contents(tmp_path)
    (tmp_path / "report" / "_SUCCESS").unlink()
    write_keyed_files(sorted_df, f"{tmp_path}/report", "json", KEY_COLUMNS, {})
    assert contents(tmp_path) == initial_contents
