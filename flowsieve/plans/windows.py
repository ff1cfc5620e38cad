"""Jobs that build sliding windows of rows as input for sequence models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, when

from flowsieve.functions.arrays import to_float32
from flowsieve.operators.cleaning import complete_flows
from flowsieve.operators.labels import binary_label
from flowsieve.operators.ordering import (
    sort_for_write,
    number_presorted_rows,
    number_by_id,
)
from flowsieve.operators.scaling import Scaler
from flowsieve.operators.statistics import Moments
from flowsieve.operators.windows import sliding_windows
from flowsieve.schema import TRAIN
from flowsieve.settings import MINMAX, WindowShape
from flowsieve.sinks.outputs import Output, publish, publish_table
from flowsieve.sources.tables import read_splits, read_table

GENERATOR_WINDOW = WindowShape(length=20)


def split_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: WindowShape = WindowShape(),
) -> DataFrame:
    """Build each split's sliding windows, labelled by their last row. Writes ``windows``, partitioned by split."""
    numbered_df = number_by_id(
        read_table(spark, data_dir, "training_rows"), ["split_name"], "row_id"
    )
    return publish_table(
        windows_by_split(numbered_df, window), output_dir, "windows", ["split_name"]
    )


def windows_by_split(numbered_df: DataFrame, window: WindowShape) -> DataFrame:
    """Build labelled windows from prepared rows that are already numbered within each split."""
    return sliding_windows(numbered_df, ["split_name"], window).select(
        "split_name",
        "window_no",
        col("row_id").alias("last_row_id"),
        "label_id",
        "label_binary",
        "steps",
    )


def strided_host_windows(
    spark: SparkSession, data_dir: str, window: WindowShape = WindowShape(stride=5)
) -> DataFrame:
    """Build overlapping windows over each host's complete flows, ordered by start time.

    A window's last flow provides its label, and that flow's start time is the window's end time.
    Flows with a null host or start time are dropped.
    """
    valid_df = read_table(spark, data_dir, "flows").filter(
        "host_id IS NOT NULL AND started_at IS NOT NULL"
    )
    flows = complete_flows(valid_df).withColumn("features", to_float32("features"))
    # Range partitioning limits skew: it splits a high-volume host by time, and same-timestamp bursts by flow_id.
    sorted_df = sort_for_write(
        flows.drop("received_at"), "host_id", "started_at", "flow_id"
    )
    numbered_df = number_presorted_rows(sorted_df, ["host_id"], spark_partition_id())
    return sliding_windows(numbered_df, ["host_id"], window, flow_ids="flow_id").select(
        "host_id",
        "window_no",
        col("started_at").alias("ended_at"),
        binary_label(col("label")).alias("label_binary"),
        "flow_ids",
        "steps",
    )


def class_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build 20-row windows of the min-max scaled train split, as input for sequence generators.

    Writes ``class_windows``, partitioned into attack and benign windows, and ``class_window_labels``.
    """
    train_df = read_splits(spark, data_dir, TRAIN)
    moments = Moments.of(train_df)
    scaler = Scaler.fit(
        MINMAX, moments, [str(index) for index in range(len(moments.mean))]
    )
    with publish(spark, output_dir) as output:
        return write_class_windows(
            output,
            train_df.withColumn("features", scaler.scale("features")),
            moments.rows,
        )


def write_class_windows(
    output: Output, scaled_df: DataFrame, row_count: int
) -> DataFrame:
    """Build and write the generator windows over ``row_count`` rows ordered by ``row_id``.

    The last row is excluded so that every window has a next row as its prediction target.
    """
    numbered_df = number_by_id(
        scaled_df.withColumn("features", to_float32("features")), [], "row_id"
    )
    windows = sliding_windows(
        numbered_df.filter(col("row_no") < row_count - 1), [], GENERATOR_WINDOW
    ).select(
        "window_no",
        col("row_id").alias("last_row_id"),
        "label_binary",
        when(col("label_binary") == 1, "attack").otherwise("benign").alias("kind"),
        "steps",
    )
    written_df = output.table(windows, "class_windows", ["kind"])
    output.export(
        written_df.select("window_no", "label_binary"), "class_window_labels.parquet"
    )
    return written_df
