"""The common schema for training and evaluating detectors on both rows and windows.

Each row belongs to a ``series`` and has a consecutive ``row_no``, ``features``, ``label_binary`` and two flags:
``is_row`` marks a single-row example, and ``ends_window`` marks the last row of a window example.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from flowsieve.models.detectors import Detector, with_logits
from flowsieve.operators.windows import ends_window
from flowsieve.schema import SEQUENCE, TABULAR
from flowsieve.settings import WindowShape

# Maps each head to the flag column that marks its examples.
EXAMPLE_FLAGS = {TABULAR: "is_row", SEQUENCE: "ends_window"}


def real_examples(
    numbered_df: DataFrame, shape: WindowShape, series_col: str = "split_name"
) -> DataFrame:
    """Convert labelled rows, already numbered within ``series_col``, to the example schema."""
    return numbered_df.select(
        col(series_col).alias("series"),
        "row_no",
        "features",
        "label_binary",
        lit(True).alias("is_row"),
        ends_window(shape).alias("ends_window"),
    )


def synthetic_examples(
    series: str, rows_df: DataFrame, row_count: int, steps_df: DataFrame, length: int
) -> DataFrame:
    """Combine an attacker's samples into one series of examples.

    Single-row examples from ``rows_df`` come first, followed by tumbling windows of ``length`` rows from ``steps_df``.
    """
    sample_no = col("sample_no")
    tabular_df = rows_df.withColumns(
        {"row_no": sample_no - 1, "is_row": lit(True), "ends_window": lit(False)}
    )
    sequence_df = steps_df.withColumns(
        {
            "row_no": row_count + sample_no - 1,
            "is_row": lit(False),
            "ends_window": sample_no % length == 0,
        }
    )
    return (
        tabular_df.unionByName(sequence_df)
        .withColumn("series", lit(series))
        .drop("sample_no", "label_id")
    )


def example_logits(
    examples_df: DataFrame, detectors: Mapping[str, Detector]
) -> DataFrame:
    """Score every example with each stage's detector.

    Returns (series, row_no, label_binary, stage, head, logit), where ``head`` is ``tabular`` for single rows
    and ``sequence`` for windows.
    """
    models, logit_structs = {}, []
    for stage, detector in detectors.items():
        for head, model in detector.heads.items():
            logit_col = f"logit_{len(models)}"
            models[logit_col] = model
            logit = when(col(EXAMPLE_FLAGS[head]), col(logit_col)).alias("logit")
            logit_structs.append(
                struct(lit(stage).alias("stage"), lit(head).alias("head"), logit)
            )
    scored_df = with_logits(examples_df, ["series"], models)
    logits_df = scored_df.select(
        "series", "row_no", "label_binary", inline(array(*logit_structs))
    )
    return logits_df.filter(col("logit").isNotNull())
