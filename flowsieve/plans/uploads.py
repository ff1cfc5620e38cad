"""Jobs that score user-uploaded CSV files.

Feature values are assumed to be scaled already. Set ``raw_values`` to apply the model's scaler.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit, lower

from flowsieve.frames import cached
from flowsieve.functions.arrays import as_columns
from flowsieve.functions.numeric import percent
from flowsieve.functions.verdicts import (
    confidence_text,
    is_flagged,
    safe_sigmoid,
    threat_level,
    verdict,
)
from flowsieve.models.detectors import SCORE_COLUMNS, Detector, with_logits
from flowsieve.models.saved import load_scaler, load_serving_model
from flowsieve.operators.ordering import sort_for_write, number_lines
from flowsieve.schema import HEADS
from flowsieve.sinks.outputs import publish
from flowsieve.sources.tables import read_table
from flowsieve.sources.uploads import read_selected_files, read_upload_folder
from flowsieve.storage import materialize

_ROW_KEY = ("file_path", "row_no")


def align_upload_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Align uploaded rows to the model's feature order, and count the missing values filled with 0."""
    headers = load_scaler(spark, model_dir or data_dir).headers
    return read_upload_folder(read_table(spark, data_dir, "upload_lines"), headers)[0]


def score_upload_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    upload_dir: str | None = None,
    raw_values: bool = False,
) -> DataFrame:
    """Score each row of the uploaded ``.csv`` files, and its trailing window, with the robust detectors.

    Writes ``scored_rows`` and ``scored_windows`` as CSV partitioned by input file, and lines with too many
    fields to ``quarantine``. Each run publishes a complete new version that replaces the previous results.
    """
    headers, detector = _load_model(spark, model_dir or data_dir, raw_values)
    valid_df, malformed_df = read_upload_folder(
        read_table(spark, data_dir, "upload_lines", upload_dir), headers, stored=True
    )
    scored_df = detector.score(
        number_lines(valid_df.select("file_path", "line_no", "features")), ["file_path"]
    )
    with cached(sort_for_write(scored_df, *_ROW_KEY)) as cached_df, publish(
        spark, output_dir
    ) as output:
        output.export(malformed_df, "quarantine.parquet")
        scores = output.table(cached_df.drop("features"), "scores")
        # Make the cached sort order explicit, or the writer would re-sort by file_path alone.
        sorted_df = cached_df.sortWithinPartitions(*_ROW_KEY)
        scored_rows = sorted_df.select(
            "file_path",
            *as_columns("features", headers),
            "predicted_binary_label",
            "attack_probability"
        )
        scored_windows = sorted_df.dropna(subset="window_label").selectExpr(
            "file_path",
            "row_no AS window_end_row",
            "window_label AS predicted_binary_label",
            "window_probability AS attack_probability",
        )
        output.export(scored_rows, "scored_rows.csv", ["file_path"])
        output.export(scored_windows, "scored_windows.csv", ["file_path"])
    return scores.select(*_ROW_KEY, *SCORE_COLUMNS)


def export_upload_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    raw_values: bool = False,
) -> DataFrame:
    """Export a human-readable verdict and confidence for each row of the user-selected files.

    Writes ``verdicts`` as CSV partitioned by input file, and lists files with no valid rows in ``unusable_files``.
    Values that overflow float32 saturate the probability at 0 or 1. If their logit contributions have opposite
    signs, the row is not flagged, has a null confidence, and is listed in ``undecided_rows``.
    """
    headers, detector = _load_model(spark, model_dir or data_dir, raw_values)
    lines = read_table(spark, data_dir, "upload_lines")
    scored_df = read_selected_files(lines, headers).withColumn(
        "logit", detector.row.logit("features")
    )
    probability = safe_sigmoid(col("logit"))
    verdicts = number_lines(materialize(scored_df.drop("features"))).select(
        "file_path",
        (col("row_no") + 1).alias("row_no"),
        verdict(probability).alias("prediction"),
        confidence_text(probability).alias("confidence"),
        lower(verdict(probability)).alias("status"),
    )
    with publish(spark, output_dir) as output:
        written_df = output.table(verdicts, "verdicts")
        csv_df = sort_for_write(written_df, *_ROW_KEY).toDF(
            "file_path", "Row", "Prediction", "Confidence", "Status"
        )
        output.export(csv_df, "verdicts.csv", ["file_path"])
        output.export(
            written_df.filter("confidence IS NULL").select("file_path", "row_no"),
            "undecided_rows.csv",
        )
        usable_files = written_df.filter(col("row_no") == 1)
        output.export(
            lines.select("file_path")
            .distinct()
            .join(usable_files, "file_path", "anti"),
            "unusable_files.csv",
        )
    return written_df


def upload_threat_summary(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    raw_values: bool = False,
) -> DataFrame:
    """Summarize each user-selected file: benign and attack row counts, flagged windows and threat level.

    Rows are classified exactly as in ``export_upload_verdicts``.
    """
    headers, detector = _load_model(spark, model_dir or data_dir, raw_values)
    numbered_df = _number_upload_rows(
        read_selected_files(read_table(spark, data_dir, "upload_lines"), headers)
    )
    attack_count, flagged_window_count = (
        count_if(is_flagged(safe_sigmoid(col(head)))) for head in HEADS
    )
    summary = (
        with_logits(numbered_df, ["file_path"], detector.heads)
        .groupBy("file_path")
        .agg(
            (count("*") - attack_count).alias("benign_rows"),
            attack_count.alias("attack_rows"),
            greatest(lit(0), count("*") - (detector.window.length - 1)).alias(
                "windows"
            ),
            flagged_window_count.alias("flagged_windows"),
            percent(attack_count, count("*")).alias("attack_percent"),
        )
    )
    return summary.withColumn("threat_level", threat_level(col("attack_percent")))


def _load_model(
    spark: SparkSession, model_dir: str, raw_values: bool
) -> tuple[list[str], Detector]:
    scaler, detector = load_serving_model(spark, model_dir)
    return scaler.headers, detector.for_raw_values(scaler) if raw_values else detector


def _number_upload_rows(df: DataFrame) -> DataFrame:
    # Row numbering scans its input twice, so materialize it to avoid parsing twice.
    return number_lines(materialize(df.select("file_path", "line_no", "features")))
