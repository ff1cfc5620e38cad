"""Jobs that clean the flow table and encode its labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from flowsieve.operators.cleaning import (
    audit_cleaning,
    clean_rows,
    complete_flows,
    estimate_duplicates,
    labelled_flows,
)
from flowsieve.operators.labels import Classes, clean_label, encode, build_label_lookup
from flowsieve.operators.ordering import number_by_id
from flowsieve.sinks.outputs import publish, publish_table
from flowsieve.sources.tables import read_table


def clean_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_unlabelled: bool = False,
) -> DataFrame:
    """Drop incomplete and duplicate flows, cast the features to float32 and assign row numbers.

    Flows are deduplicated on features and label, keeping the lowest id. Unlabelled flows are assigned to the
    class ``nan`` unless ``drop_unlabelled`` is set. Writes ``clean_flows`` and ``cleaning_report``.
    """
    flows_df = read_table(spark, data_dir, "flows")
    filtered_df = flows_df.dropna(subset="label") if drop_unlabelled else flows_df
    numbered_df = number_by_id(
        clean_rows(labelled_flows(filtered_df), "flow_id"), [], "flow_id"
    )
    with publish(spark, output_dir) as output:
        clean_df = output.table(
            numbered_df.select("flow_id", "row_no", "label", "features"), "clean_flows"
        )
        raw_count = lit(flows_df.count())
        clean_count = count("*")
        report_df = clean_df.agg(
            raw_count.alias("raw_rows"),
            clean_count.alias("clean_rows"),
            (raw_count - clean_count).alias("removed_rows"),
        )
        output.export(report_df, "cleaning_report.json")
    return clean_df


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows that cleaning removes per label, by reason: missing values, infinite values or duplicates.

    Also counts the clean flows that become duplicates when cast to float32, and the size of the largest
    duplicate group.
    """
    return audit_cleaning(labelled_flows(read_table(spark, data_dir, "flows")))


def approx_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate count per label among complete flows, in a single scan without shuffling flow rows."""
    return estimate_duplicates(complete_flows(read_table(spark, data_dir, "flows")))


def encode_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each flow a class id and a binary attack label. Writes the lookup table as ``label_names``."""
    flows_df = read_table(spark, data_dir, "flows").select(
        "flow_id", clean_label().alias("label")
    )
    label_lookup = build_label_lookup(Classes.of(flows_df))
    publish_table(label_lookup.table, output_dir, "label_names")
    encoded_df = encode(flows_df, ["flow_id"], label_lookup)
    return encoded_df.select(
        "flow_id", "label", col("label_id").cast("int"), "label_binary"
    )
