"""Read unlabelled CSV files uploaded for scoring and align them to a model's feature list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, size, transform

from flowsieve.functions.cells import numbers_at
from flowsieve.functions.numeric import null_to_zero
from flowsieve.sources.csv_lines import CsvFiles, HeaderRule, split_overlong_lines


def read_upload_folder(
    lines_df: DataFrame, feature_headers: Sequence[str], stored: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the aligned rows of all ``.csv`` files and the lines rejected for extra cells.

    Header names must match exactly. Infinities are preserved. Invalid or missing cells default to 0 and
    are counted in ``absent_features`` if the header lacks the feature, or in ``defaulted_cells`` otherwise.
    With ``stored``, the parsed lines are materialized so that reading the results does not parse them again.
    """
    csv_lines_df = lines_df.filter(col("file_path").endswith(".csv"))
    data_lines_df = CsvFiles(
        csv_lines_df, HeaderRule(stripped=False), feature_headers
    ).data_lines()
    present_count = size(array_compact("positions"))
    output_cols = {
        "features": fill_missing_with_zero(col("values")),
        "absent_features": len(feature_headers) - present_count,
        "defaulted_cells": present_count - size(array_compact("values")),
    }
    parsed_df = data_lines_df.withColumn(
        "values", numbers_at(col("cells"), col("positions"))
    ).withColumns(output_cols)
    return split_overlong_lines(parsed_df, list(output_cols), stored)


def read_selected_files(
    lines_df: DataFrame, feature_headers: Sequence[str]
) -> DataFrame:
    """Return the aligned rows (file_path, line_no, features) of user-selected files, regardless of extension.

    Header names are trimmed, and duplicate names resolve to the last occurrence. Lines whose cell count
    differs from the header's are skipped, and non-decimal values default to 0.
    """
    files = CsvFiles(
        lines_df, HeaderRule(stripped=True, last_repeat_wins=True), feature_headers
    )
    features = fill_missing_with_zero(
        numbers_at(col("cells"), col("positions"), infinities=False)
    )
    valid_df = files.data_lines().filter(col("surplus") == 0)
    return valid_df.select("file_path", "line_no", features.alias("features"))


def fill_missing_with_zero(values: Column) -> Column:
    """Build a detector's feature vector by replacing nulls with 0 and casting to 32-bit floats."""
    return transform(values, lambda value: null_to_zero(value).cast("float"))
