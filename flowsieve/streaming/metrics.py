"""Streaming jobs that update evaluation tables from predictions and result files arriving in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from flowsieve.operators.evaluation import (
    COUNTS,
    EXAMPLE_KEY,
    GROUP_KEY,
    confusion_count_aggregates,
    is_valid_prediction,
    with_rates,
)
from flowsieve.schema import ERROR_RATES, METRICS
from flowsieve.sources.run_files import (
    METRICS_SUFFIX,
    extract_metric_values,
    parse_metrics_json,
)
from flowsieve.streaming.runner import Sink, Stream, StreamOptions, deduplicate_stream

_RUNNING_METRICS_SCHEMA = ", ".join(
    [
        "run_id bigint, stage string, eval_set string",
        *(f"{count} bigint" for count in COUNTS),
        *(f"{rate} double" for rate in ("accuracy", *ERROR_RATES)),
        "last_scored_at timestamp",
    ]
)
_METRICS_FILE_SCHEMA = ", ".join(
    [
        "run_id bigint, file_name string, written_at timestamp, versions bigint, readable boolean",
        *(f"{metric} double" for metric in METRICS),
    ]
)


def stream_running_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert confusion counts and error rates per run, stage and evaluation set into ``running_metrics``.

    Redelivered predictions are counted only once, and late predictions are never dropped.
    """
    stream = Stream(spark, data_dir, output_dir, options)
    table = stream.upsert_table("running_metrics", _RUNNING_METRICS_SCHEMA, GROUP_KEY)

    def build_sinks(predictions_df: DataFrame) -> list[Sink]:
        deduped_df = deduplicate_stream(
            predictions_df.filter(is_valid_prediction()), EXAMPLE_KEY
        )
        counts_df = deduped_df.groupBy(*GROUP_KEY).agg(
            *confusion_count_aggregates(), F.max("scored_at").alias("last_scored_at")
        )
        return [Sink(table, with_rates(counts_df), "update")]

    stream.run("predictions", "scored_at", build_sinks)
    return table.read()


def stream_upsert_run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the latest version of each metrics file into ``run_metrics``, even if versions arrive out of order.

    An unreadable latest version still replaces the previous one and sets all metrics to null.
    """
    stream = Stream(spark, data_dir, output_dir, options)
    table = stream.upsert_table(
        "run_metrics", _METRICS_FILE_SCHEMA, ["run_id", "file_name"]
    )

    def build_sinks(files_df: DataFrame) -> list[Sink]:
        parsed_json = col("members")
        # Parse before aggregating so that the state holds numeric values rather than raw text.
        version = struct(
            "written_at",
            parsed_json.isNotNull().alias("readable"),
            *extract_metric_values(parsed_json),
        )
        latest_df = (
            files_df.filter(col("file_name").endswith(METRICS_SUFFIX))
            .withColumn("members", parse_metrics_json(col("file_text")))
            .groupBy(*table.key)
            .agg(
                max_by(version, "written_at").alias("latest"),
                F.count("*").alias("versions"),
            )
        )
        return [
            Sink(table, latest_df.select(*table.key, "versions", "latest.*"), "update")
        ]

    stream.run("run_files", "written_at", build_sinks)
    return table.read()
