"""Incremental loading of the clean flow table, with a daily load log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, when

from flowsieve.frames import create_local_dataframe
from flowsieve.functions.arrays import all_finite, to_float32
from flowsieve.functions.numeric import null_to_zero
from flowsieve.functions.times import utc_day
from flowsieve.operators.cleaning import fingerprint, labelled_flows
from flowsieve.sinks.outputs import publish, iter_published_versions
from flowsieve.sources.tables import read_table
from flowsieve.storage import new_unique_path, materialize, scratch_scope

_SCHEMAS = {
    "clean_flows": (
        "load_day date, flow_id bigint, label string, features array<float>, "
        "fingerprint struct<high: bigint, low: bigint>"
    ),
    "loaded_flows": "load_day date, flow_id bigint, received_at timestamp",
    "load_counts": "load_day date, received bigint, rejected bigint, known bigint, repeated bigint, inserted bigint",
}


def merge_daily_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming flows by UTC day into a clean table deduplicated on flow content.

    Returns the load log: daily counts of flows received, rejected as incomplete, known from earlier days,
    otherwise duplicated, and inserted, plus the table's cumulative row count.

    Each run loads only the flows, keyed by ``flow_id`` and ``received_at``, not yet loaded into ``output_dir``, so
    a day can arrive in several batches and an interrupted run is safe to retry. The run publishes one version
    containing the new ``clean_flows`` rows; use ``read_merged`` to read the full table.
    """
    output_dir = output_dir or new_unique_path(spark, "output")
    flows_df = labelled_flows(read_table(spark, data_dir, "flows")).withColumn(
        "load_day", utc_day("received_at")
    )
    with scratch_scope(spark):
        _merge_new_flows(flows_df, output_dir)
    return _build_load_log(read_merged(spark, output_dir, "load_counts"))


def read_merged(
    spark: SparkSession, output_dir: str, name: str = "clean_flows"
) -> DataFrame:
    """Read a table as the union of all versions published to ``output_dir``."""
    paths = [
        f"{version}/{name}.parquet"
        for version in iter_published_versions(spark, output_dir)
    ]
    return (
        spark.read.schema(_SCHEMAS[name]).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], _SCHEMAS[name])
    )


def _merge_new_flows(flows_df: DataFrame, output_dir: str) -> None:
    spark = flows_df.sparkSession
    incoming_df = materialize(
        _get_unloaded_flows(flows_df, read_merged(spark, output_dir, "loaded_flows"))
    )
    if incoming_df.isEmpty():
        return
    classified_df = materialize(
        _classify_daily_fingerprints(incoming_df, read_merged(spark, output_dir))
    )
    insert_keys_df = classified_df.filter("is_inserted").select(
        "flow_id", "fingerprint"
    )
    candidates_df = flows_df.select(
        "load_day", "flow_id", "label", to_float32("features").alias("features")
    )
    with publish(spark, output_dir) as output:
        output.export(incoming_df.drop("fingerprint"), "loaded_flows.parquet")
        output.export(_compute_load_counts(classified_df), "load_counts.parquet")
        output.export(
            candidates_df.join(insert_keys_df, "flow_id").sortWithinPartitions(
                "load_day"
            ),
            "clean_flows.parquet",
        )


def _get_unloaded_flows(flows_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return the keys and content fingerprints of flows not yet loaded. Incomplete flows get a null fingerprint."""
    first_day, last_day = flows_df.agg(F.min("load_day"), F.max("load_day")).first()
    incoming_df = flows_df.select(
        "load_day",
        "flow_id",
        col("received_at").cast("timestamp"),
        when(all_finite("features"), fingerprint()).alias("fingerprint"),
    )
    return incoming_df.join(
        loaded_df.filter(col("load_day").between(first_day, last_day)),
        loaded_df.columns,
        "anti",
    )


def _classify_daily_fingerprints(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the lowest flow id, the row count (``copies``) and the merge status per day and fingerprint.

    The existing fingerprints are scanned only once.
    """
    daily_df = incoming_df.groupBy("fingerprint", "load_day").agg(
        F.min("flow_id").alias("flow_id"), count("*").alias("copies")
    )
    day = col("load_day")
    stored_day = col("stored_day")
    first_day = coalesce(stored_day, F.min(day).over(Window.partitionBy("fingerprint")))
    is_complete = col("fingerprint").isNotNull()
    return daily_df.join(
        existing_df.select("fingerprint", day.alias("stored_day")),
        "fingerprint",
        "left",
    ).withColumns(
        {
            "is_known": is_complete & (first_day < day),
            "is_inserted": is_complete & stored_day.isNull() & (first_day == day),
        }
    )


def _compute_load_counts(classified_df: DataFrame) -> DataFrame:
    def count_flows(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("copies"))))

    counts_df = classified_df.groupBy("load_day").agg(
        F.sum("copies").alias("received"),
        count_flows(col("fingerprint").isNull()).alias("rejected"),
        count_flows(col("is_known")).alias("known"),
        count_if("is_inserted").alias("inserted"),
    )
    return counts_df.withColumn(
        "repeated", expr("received - rejected - known - inserted")
    )


def _build_load_log(counts_df: DataFrame) -> DataFrame:
    daily_df = counts_df.groupBy("load_day").agg(
        *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
    )
    # The unpartitioned window is safe because there is only one row per day.
    return daily_df.withColumn(
        "table_rows", F.sum("inserted").over(Window.orderBy("load_day"))
    )
