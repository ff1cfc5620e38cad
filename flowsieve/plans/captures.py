"""Jobs that profile and merge capture files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    posexplode,
    size,
)

from flowsieve.functions.arrays import as_columns, array_literal, to_float32, quoted
from flowsieve.functions.numeric import is_finite, null_to_zero
from flowsieve.functions.text import split_cells, strip
from flowsieve.operators.cleaning import deduplicate_by_content, pack_features
from flowsieve.operators.joins import Lookup, compute_salt
from flowsieve.operators.ordering import number_by_sorting
from flowsieve.schema import FEATURE_COLUMNS, FEATURE_HEADERS, LABEL_HEADER
from flowsieve.sinks.datasets import write_names
from flowsieve.sinks.outputs import publish
from flowsieve.sources.captures import (
    CELL_COUNTS,
    select_capture_files,
    count_cell_types,
    discover_columns,
    feature_positions,
    parse_captures,
    read_captures,
    require_files,
)
from flowsieve.sources.tables import read_table
from flowsieve.storage import materialize


def inventory_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each capture file's header and per-line cell counts before loading.

    Returns one row per CSV file with its line counts, the number of lines with too few or too many cells,
    the features missing from its header and the extra columns that loading would ignore.
    """
    files = require_files(
        select_capture_files(read_table(spark, data_dir, "capture_lines"))
    )
    line_counts_df = (
        files.data_lines()
        .groupBy("file_path")
        .agg(
            count("*").alias("data_lines"),
            count_if(col("surplus") < 0).alias("short_lines"),
            count_if(col("surplus") > 0).alias("long_lines"),
        )
    )
    expected_headers = array_literal([*FEATURE_HEADERS, LABEL_HEADER], "string")
    return files.headers.join(line_counts_df, "file_path", "left").select(
        "file_path",
        "header_cells",
        *[
            null_to_zero(name).alias(name)
            for name in ("data_lines", "short_lines", "long_lines")
        ],
        "blank_lines",
        array_contains("names", LABEL_HEADER).alias("has_label"),
        array_except(array_literal(FEATURE_HEADERS, "string"), "names").alias(
            "missing_features"
        ),
        F.filter("names", lambda name: ~array_contains(expected_headers, name)).alias(
            "extra_columns"
        ),
    )


def find_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the columns of each capture file as numeric or text.

    Returns one row per header cell with the column's numeric, missing and text cell counts. A single text
    cell disqualifies a column as a feature. Lines with too many cells and repeated headers are skipped.
    """
    files = select_capture_files(read_table(spark, data_dir, "capture_lines"))
    counts_df = count_cell_types(files)
    header_cells = posexplode(split_cells(col("header_text"))).alias("cell_no", "cell")
    return (
        files.headers.select("file_path", header_cells)
        .join(counts_df, ["file_path", "cell_no"], "left")
        .select(
            "file_path",
            "cell_no",
            strip("cell").alias("column_name"),
            *[null_to_zero(name).alias(name) for name in CELL_COUNTS],
            ((null_to_zero("text_cells") == 0) & (strip("cell") != LABEL_HEADER)).alias(
                "is_numeric"
            ),
        )
    )


def discover_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a clean feature matrix from captures with an unknown schema.

    Columns with more numeric than text values become features, sorted by name. The others are dropped, and each
    row lists the columns dropped from its file. A row is valid if every feature in its file has a finite value;
    features missing from the file are null. Rows are deduplicated on features and label, keeping the first.

    Writes ``feature_matrix`` with one column per feature, ``feature_names``, and a ``discovery_report`` with the
    dropped columns and the number of removed rows. Lines with too many cells go to ``quarantine``.
    """
    lines_df = read_table(spark, data_dir, "capture_lines")
    feature_names, dropped_names = map(sorted, discover_columns(lines_df))
    files = select_capture_files(lines_df, feature_names)
    parsed_df, quarantine_df = parse_captures(files)
    finite_count = size(F.filter("features", lambda value: is_finite(value)))
    is_valid = (finite_count == size(array_compact(feature_positions()))).alias("stays")
    key_cols = ["file_path", "line_no", "label"]
    rows_df = materialize(
        parsed_df.filter(~col("repeats_header")).select(*key_cols, "features", is_valid)
    )
    deduplicated_df = deduplicate_by_content(
        rows_df.filter("stays"), "file_path", "line_no"
    )
    clean_df = deduplicated_df.withColumn("features", to_float32("features"))

    feature_cols = _make_unique_column_names(feature_names, key_cols)
    with publish(spark, output_dir) as output:
        output.export(quarantine_df, "quarantine.parquet")
        write_names(output, feature_names)
        matrix_df = output.table(
            clean_df.select(*key_cols, *as_columns("features", feature_cols)),
            "feature_matrix",
        )
        report_df = matrix_df.agg(
            count("*").alias("kept_rows"),
            (rows_df.count() - count("*")).alias("removed_rows"),
        )
        output.export(
            report_df.withColumn(
                "dropped_columns", array_literal(dropped_names, "string")
            ),
            "discovery_report.json",
        )

    dropped_in_file = F.filter(
        "names",
        lambda name: array_contains(array_literal(dropped_names, "string"), name),
    )
    dropped_lookup = Lookup.of(
        files.headers.select("file_path", dropped_in_file.alias("dropped_columns"))
    )
    vectors_df = matrix_df.select(
        *key_cols, array(*map(quoted, feature_cols)).alias("features")
    )
    return dropped_lookup.attach(vectors_df, "file_path", compute_salt("line_no"))


def _make_unique_column_names(
    names: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Make ``names`` unique by appending ``_`` to any that are empty or already in use (case-insensitive)."""
    used_names, columns = {"", *reserved}, []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(name)
    return columns


def merge_capture_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge capture files into one typed table, matching their columns by name.

    Each row keeps its source file and line number. Non-numeric feature values become null; no cleaning is applied.
    Writes ``merged_captures`` with one column per feature. Lines with too many cells go to ``quarantine``.
    """
    parsed_df, quarantine_df = read_captures(
        read_table(spark, data_dir, "capture_lines")
    )
    with publish(spark, output_dir) as output:
        output.export(quarantine_df, "quarantine.parquet")
        wide_df = parsed_df.select(
            "file_path", "line_no", *as_columns("features", FEATURE_COLUMNS), "label"
        )
        merged_df = output.table(wide_df, "merged_captures")
    return pack_features(merged_df).select("file_path", "line_no", "features", "label")


def load_capture_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the captures into a ``flows`` table, so the output can serve as ``data_dir`` for any flow job.

    Flow ids are assigned in file and line order, and the result maps each flow to its source. Captures have no host
    or start time, and ``received_at`` is set to the current time. Lines with too many cells go to ``quarantine``.
    """
    parsed_df, quarantine_df = read_captures(
        read_table(spark, data_dir, "capture_lines")
    )
    flows_df = number_by_sorting(materialize(parsed_df), "file_path", "line_no").select(
        col("row_no").alias("flow_id"),
        lit(None).cast("bigint").alias("host_id"),
        lit(None).cast("timestamp").alias("started_at"),
        current_timestamp().alias("received_at"),
        *as_columns("features", FEATURE_COLUMNS),
        "label",
        "file_path",
        "line_no",
    )
    with publish(spark, output_dir) as output:
        output.export(quarantine_df, "quarantine.parquet")
        return output.table(flows_df, "flows").select(
            "flow_id", "file_path", "line_no", "label"
        )
