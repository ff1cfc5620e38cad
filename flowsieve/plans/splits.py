"""Jobs that create, summarize and write the train, validation and test splits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flowsieve.frames import spread
from flowsieve.functions.numeric import null_to_zero
from flowsieve.models.saved import load_label_names, load_scaler
from flowsieve.operators.census import Census
from flowsieve.operators.cleaning import complete_flows
from flowsieve.operators.labels import Classes, decode
from flowsieve.operators.ordering import number_by_id
from flowsieve.operators.splitting import split_train_validation_test
from flowsieve.operators.windows import ends_window
from flowsieve.schema import SPLITS
from flowsieve.settings import PrepareOptions, TrainOptions
from flowsieve.sinks.datasets import read_written_splits, write_manifest, write_splits
from flowsieve.sinks.outputs import publish
from flowsieve.sources.tables import read_table
from flowsieve.storage import materialize


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: PrepareOptions = PrepareOptions(),
) -> DataFrame:
    """Randomly split the complete flows 60/20/20, stratified by label to within one row.

    A split falls back to unstratified sampling if a label has too few rows; ``stratified`` indicates whether
    the test split was stratified. Writes ``split_flows``, partitioned by split, and ``split_sizes``.
    """
    flows = complete_flows(read_table(spark, data_dir, "flows"))
    keys = materialize(flows.select("flow_id", "label"))
    split = split_train_validation_test(keys, ["flow_id"], Classes.of(keys), options)
    with publish(spark, output_dir) as output:
        output.report(
            split.assign(keys).groupBy("split_name").count(),
            "split_sizes.csv",
            ["split_name"],
        )
        written_df = output.table(
            split.assign(spread(flows)), "split_flows", ["split_name"]
        )
    return written_df.select(
        "flow_id", "label", "split_name", lit(split.stratified).alias("stratified")
    )


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution across splits. A class missing from a split has a count of 0."""
    class_counts = (
        read_table(spark, data_dir, "training_rows")
        .groupBy("label_id")
        .pivot("split_name", SPLITS)
        .count()
    )
    class_rows = col("class_rows")
    distribution = (
        class_counts.unpivot("label_id", list(SPLITS), "split_name", "class_rows")
        .withColumn("class_rows", null_to_zero(class_rows))
        .withColumn(
            "split_rows", F.sum(class_rows).over(Window.partitionBy("split_name"))
        )
        .withColumn(
            "share_of_class",
            class_rows / F.sum(class_rows).over(Window.partitionBy("label_id")),
        )
        .filter(col("split_rows") > 0)
        .withColumn("share_of_split", class_rows / col("split_rows"))
    )
    return decode(distribution, load_label_names(spark, data_dir)).select(
        "split_name",
        "label_id",
        "label",
        "class_rows",
        "split_rows",
        "share_of_split",
        "share_of_class",
    )


def write_split_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prepared rows to feature and label files per split, then read them back and return them.

    Also writes all rows to the ``training_dataset`` table, and five test rows to ``upload_template``.
    """
    headers = load_scaler(spark, data_dir).headers
    numbered_df = number_by_id(
        read_table(spark, data_dir, "training_rows"), ["split_name"], "row_id"
    )
    with publish(spark, output_dir) as output:
        write_splits(
            output,
            output.table(numbered_df, "training_dataset", ["split_name"]),
            headers,
        )
    return read_written_splits(spark, output.path, headers)


def training_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainOptions = TrainOptions(),
) -> DataFrame:
    """Write the run manifest for the prepared rows: dataset sizes, attack weight and synthetic sample counts."""
    numbered_df = number_by_id(
        read_table(spark, data_dir, "training_rows"), ["split_name"], "row_id"
    )
    split_counts = Census.of(numbered_df, ends_window(options.window))
    feature_count = len(load_scaler(spark, data_dir).headers)
    with publish(spark, output_dir) as output:
        return write_manifest(
            output,
            split_counts,
            feature_count,
            load_label_names(spark, data_dir),
            options,
        )
