"""Streaming jobs for flow cleaning and alert monitoring."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    desc_nulls_last,
    lit,
    struct,
    unix_micros,
)

from flowsieve.functions.arrays import to_float32
from flowsieve.functions.times import period_start
from flowsieve.functions.verdicts import is_flagged, shown
from flowsieve.models.saved import load_serving_model
from flowsieve.operators.cleaning import complete_flows, fingerprint
from flowsieve.operators.labels import binary_label
from flowsieve.schema import table_schema
from flowsieve.streaming.runner import Sink, Stream, StreamOptions

ALERT_WINDOW_SECONDS = 600
WATERMARK_DELAY_SECONDS = 600

_CLEAN_SCHEMA = "flow_id bigint, received_at timestamp, label string, label_binary int, features array<float>"
_COUNT_SCHEMA = "host_id bigint, window_start timestamp, flow_count bigint, alerts bigint, max_probability double"


def stream_clean_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Deduplicate complete flows by content across all batches, appending first occurrences to ``clean_flows``.

    The state holds a fingerprint and first arrival for each distinct flow. Using an aggregation combines
    duplicates within a batch before the shuffle.
    """
    stream = Stream(spark, data_dir, output_dir, options)
    clean_table = stream.append_table("clean_flows", _CLEAN_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A flow is new if this batch also contains a first-arrival marker with the same arrival key.
        marked_df = batch_df.withColumn(
            "is_first", F.max("is_first").over(Window.partitionBy("arrival"))
        )
        row_number = F.row_number().over(
            Window.partitionBy("arrival").orderBy(desc_nulls_last("label"))
        )
        new_df = marked_df.withColumn("place", row_number).filter(
            "is_first AND place = 1 AND label IS NOT NULL"
        )
        clean_table.write(
            new_df.select(
                "*", "arrival.*", binary_label(col("label")).alias("label_binary")
            ),
            batch_id,
        )

    def build_sinks(source_df: DataFrame) -> list[Sink]:
        # Order by batch time first so that an out-of-order file cannot emit the same content twice.
        arrival = struct(
            current_timestamp().alias("batch_time"), "received_at", "flow_id"
        )
        flows_df = complete_flows(source_df).withColumn("arrival", arrival)
        first_arrivals_df = flows_df.groupBy(fingerprint()).agg(
            F.min("arrival").alias("arrival")
        )
        combined_df = flows_df.select(
            "arrival", "label", to_float32("features").alias("features")
        ).unionByName(
            first_arrivals_df.select("arrival", lit(True).alias("is_first")),
            allowMissingColumns=True,
        )
        return [Sink(clean_table, combined_df, "update", write_batch)]

    stream.run("flows", "received_at", build_sinks)
    return clean_table.read()


def stream_alert_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count total and flagged flows per host in ten-minute event-time windows.

    Flows received more than ten minutes after they start are routed to ``late_flows`` instead. Each batch appends
    partial counts to ``alert_counts``, which are summed on read. The query is stateless and has no watermark, so
    files can arrive arbitrarily late without data loss.
    """
    scaler, detector = load_serving_model(spark, model_dir or data_dir)
    stream = Stream(spark, data_dir, output_dir, options)
    counts_table = stream.append_table("alert_counts", _COUNT_SCHEMA)
    late_table = stream.append_table("late_flows", table_schema("flows"))
    is_late = (
        unix_micros("received_at") - unix_micros("started_at")
        > WATERMARK_DELAY_SECONDS * 1_000_000
    )

    def write_batch(flows_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            detector.row.score_flows(
                flows_df.filter(~is_late & col("host_id").isNotNull()), scaler, "chance"
            )
            .filter(col("chance").isNotNull())
            .groupBy(
                "host_id",
                period_start("started_at", ALERT_WINDOW_SECONDS).alias("window_start"),
            )
            .agg(
                count("*").alias("flow_count"),
                count_if(is_flagged(col("chance"))).alias("alerts"),
                F.max("chance").alias("max_probability"),
            )
        )
        # Cached flows are several times larger than their source files, so rescan the files for each write.
        late_table.write(flows_df.filter(is_late), batch_id)
        counts_table.write(counts_df, batch_id)

    stream.run(
        "flows",
        "received_at",
        lambda flows_df: [Sink(counts_table, flows_df, store=write_batch)],
    )
    return (
        counts_table.read()
        .groupBy("host_id", "window_start")
        .agg(
            F.sum("flow_count").alias("flow_count"),
            F.sum("alerts").alias("alerts"),
            shown(F.max("max_probability")).alias("max_probability"),
        )
    )
