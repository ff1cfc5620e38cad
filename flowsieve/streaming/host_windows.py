"""Sliding-window scoring of each host's flows across micro-batches.

Keyed state would send all new flows for a high-volume host to one task. Instead, each host's latest flows are
stored in a table and prepended to its new flows, then processed by the batch operators, which split skewed hosts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    posexplode,
    row_number,
    struct,
    unix_micros,
    when,
)

from flowsieve.frames import cached
from flowsieve.functions.arrays import collect_in_order
from flowsieve.functions.verdicts import predicted_label, probability, shown
from flowsieve.models.detectors import trailing_logit
from flowsieve.models.heads import Head
from flowsieve.models.saved import load_serving_model
from flowsieve.operators.cleaning import drop_incomplete, pack_features
from flowsieve.operators.ordering import number_by_time
from flowsieve.operators.windows import with_lookback_columns
from flowsieve.streaming.runner import Sink, Stream, StreamOptions

_SCORE_SCHEMA = (
    "flow_id bigint, host_id bigint, window_end_row bigint, first_flow_id bigint, "
    "attack_probability double, predicted_binary_label int"
)
_RECENT_FLOWS_SCHEMA = "host_id bigint, flows array<struct<row_no: bigint, flow_id: bigint, terms: array<double>>>"
_MIN_ARRIVAL_SENTINEL = -(2**62)


def stream_host_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Score a host's last ten scorable flows with the robust window detector whenever a new one arrives.

    ``window_end_row`` is counted from the host's first flow. Scores are appended to ``window_scores``;
    ``recent_flows`` persists the lookback rows for later windows, including across restarts.
    """
    scaler, detector = load_serving_model(spark, model_dir or data_dir)
    model = detector.window
    stream = Stream(spark, data_dir, output_dir, options)
    scores_table = stream.append_table("window_scores", _SCORE_SCHEMA)
    recent_table = stream.upsert_table(
        "recent_flows", _RECENT_FLOWS_SCHEMA, ["host_id"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            _assign_row_numbers(recent_table.read(before=batch_id), batch_df)
        ) as numbered_df:
            recent_table.write(_get_latest_flows(numbered_df, model.length), batch_id)
            scores_table.write(_score_new_windows(numbered_df, model), batch_id)

    def build_sinks(source_df: DataFrame) -> list[Sink]:
        flows_df = drop_incomplete(
            pack_features(source_df.filter(col("host_id").isNotNull()), scaler.columns)
        )
        terms = model.step_terms(scaler.scale("features")).alias("terms")
        arrival = unix_micros("received_at").alias("arrival")
        return [
            Sink(
                scores_table,
                flows_df.select("host_id", "flow_id", arrival, terms),
                store=write_batch,
            )
        ]

    stream.run("flows", "received_at", build_sinks)
    return scores_table.read()


def _assign_row_numbers(recent_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Continue each host's row numbering for new flows, including its recent flows with ``is_new`` set to false."""
    active_hosts_df = recent_df.join(batch_df.select("host_id").distinct(), "host_id")
    position = col("place")
    lookback_df = active_hosts_df.select(
        "host_id", posexplode("flows").alias("place", "flow")
    ).select(
        "host_id",
        "flow.flow_id",
        "flow.terms",
        (_MIN_ARRIVAL_SENTINEL + position).alias("arrival"),
        # Weight the oldest lookback row to account for all preceding flows.
        when(position == 0, col("flow.row_no") + 1).otherwise(1).alias("weight"),
        lit(False).alias("is_new"),
    )
    flows_df = batch_df.withColumns(
        {"weight": lit(1), "is_new": lit(True)}
    ).unionByName(lookback_df)
    return number_by_time(
        flows_df, ["host_id"], col("arrival"), "flow_id", col("weight")
    ).drop("arrival", "weight")


def _score_new_windows(numbered_df: DataFrame, model: Head) -> DataFrame:
    def build_window_columns(window_spec: WindowSpec) -> dict[str, Column]:
        first_flow_id = lag("flow_id", model.length - 1).over(window_spec)
        return {
            "logit": trailing_logit(model, "terms", window_spec),
            "first_flow_id": first_flow_id,
        }

    attack_prob = probability(col("logit"))
    return (
        with_lookback_columns(
            numbered_df, ["host_id"], model.length, build_window_columns
        )
        .filter(col("is_new") & col("first_flow_id").isNotNull())
        .withColumns(
            {
                "attack_probability": shown(attack_prob),
                "predicted_binary_label": predicted_label(attack_prob),
            }
        )
        .withColumnRenamed("row_no", "window_end_row")
    )


def _get_latest_flows(numbered_df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` flows for each host. Spark also applies the rank limit before the shuffle."""
    recency_rank = row_number().over(
        Window.partitionBy("host_id").orderBy(desc("row_no"))
    )
    latest_df = numbered_df.withColumn("age", recency_rank).filter(col("age") <= limit)
    flows = collect_in_order(struct("row_no", "flow_id", "terms"), "row_no")
    return latest_df.groupBy("host_id").agg(flows.alias("flows"))
