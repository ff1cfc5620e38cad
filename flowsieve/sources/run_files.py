"""Parse the small result files of training runs, stored as rows of (run_id, file_name, written_at, file_text)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    left,
    length,
    lit,
    max_by,
    split,
    struct,
    transform,
    when,
)

from flowsieve.functions.arrays import bind, array_literal
from flowsieve.functions.json_text import as_number, parse_json_object
from flowsieve.functions.text import is_blank, split_cells
from flowsieve.schema import METRICS

METRICS_SUFFIX = "_metrics.json"
CONFUSION_SUFFIX = "_confusion_matrix.csv"
HISTORY_SUFFIX = "_training_history.csv"
SUMMARY_FILE = "metrics_summary.csv"
FEEDBACK_FILE = "attacker_feedback.csv"
ATTACKER_STATE_FILE = "attacker_state.json"
MANIFEST_FILE = "training_manifest.json"


def get_latest_versions(run_files: DataFrame, predicate: Column) -> DataFrame:
    """Return the latest (run_id, file_name, file_text) of each matching file, even if its text is null."""
    latest_text = max_by("file_text", "written_at").alias("file_text")
    return run_files.filter(predicate).groupBy("run_id", "file_name").agg(latest_text)


def pivot_latest_texts(run_files: DataFrame, **file_names: str) -> DataFrame:
    """Pivot to one row per run, with a column for each named file's latest text (null if the file is missing)."""
    file_name_col = col("file_name")
    pruned_df = run_files.withColumn(
        "file_text", when(file_name_col.isin(*file_names.values()), col("file_text"))
    )
    agg_exprs = [
        max_by("file_text", when(file_name_col == file_name, col("written_at"))).alias(
            column
        )
        for column, file_name in file_names.items()
    ]
    return pruned_df.groupBy("run_id").agg(*agg_exprs)


def strip_file_suffix(suffix: str) -> Column:
    """Remove ``suffix`` from ``file_name``, which is assumed to end with it."""
    return left("file_name", length("file_name") - len(suffix))


def parse_csv_rows(text: Column) -> Column:
    """Split CSV text into an array of cells per non-blank line, header first. Null input yields no rows."""
    lines = split(coalesce(text, lit("")), r"\r?\n")
    return transform(F.filter(lines, lambda line: ~is_blank(line)), split_cells)


def drop_first(items: Column) -> Column:
    """Return the array without its first element."""
    return F.filter(items, lambda _, position: position > 0)


def parse_csv_records(text: Column, column_names: Sequence[str]) -> Column:
    """Parse CSV text into one struct of ``column_names`` per data line, with null for missing cells."""

    def build_records(rows: Column) -> Column:
        def find_position(name: Column) -> Column:
            return (array_position(get(rows, 0), name) - 1).cast("int")

        def build_record(cells: Column, positions: Column) -> Column:
            return struct(
                *[
                    get(cells, positions[index]).alias(name)
                    for index, name in enumerate(column_names)
                ]
            )

        return bind(
            transform(array_literal(column_names, "string"), find_position),
            lambda positions: transform(
                drop_first(rows), lambda cells: build_record(cells, positions)
            ),
        )

    return bind(parse_csv_rows(text), build_records)


def parse_metrics_json(text: Column) -> Column:
    """Parse the fields of a metrics file, returning null unless the text is a single complete JSON object."""
    return parse_json_object(text, ["stage", "split", *METRICS])


def extract_metric_values(fields: Column) -> list[Column]:
    """Extract the seven metrics from a ``parse_metrics_json`` result. Anything but a finite number becomes null."""
    return [as_number(fields[metric]).alias(metric) for metric in METRICS]
