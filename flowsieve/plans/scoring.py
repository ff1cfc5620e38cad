"""Score raw flows and prepared rows with saved detectors."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, when

from flowsieve.frames import create_local_dataframe
from flowsieve.functions.numeric import null_to_zero, percent, softplus
from flowsieve.functions.times import HOUR, period_start
from flowsieve.functions.verdicts import (
    is_flagged,
    predicted_label,
    shown,
    sigmoid,
    threat_level,
)
from flowsieve.models.examples import example_logits, real_examples
from flowsieve.models.heads import NetworkHead
from flowsieve.models.saved import (
    load_detectors,
    load_label_names,
    load_network,
    load_scaler,
    load_serving_model,
)
from flowsieve.operators.census import Census
from flowsieve.operators.labels import decode
from flowsieve.operators.ordering import number_by_id
from flowsieve.schema import HEADS, ROBUST, SPLITS, STAGES, TEST, TRAIN, VALIDATION
from flowsieve.settings import WindowShape
from flowsieve.sinks.outputs import publish_table
from flowsieve.sources.tables import read_splits, read_table


def score_raw_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Scale raw flows with the saved scaler and score them with both row detectors. Writes ``scored_flows``.

    A flow is ``scorable`` if all of the model's features are finite. The robust detector predicts the label.
    """
    scaler = load_scaler(spark, model_dir or data_dir)
    flows = read_table(spark, data_dir, "flows")
    for stage, detector in load_detectors(
        spark, model_dir or data_dir, *STAGES
    ).items():
        flows = detector.row.score_flows(flows, scaler, stage)
    is_scorable = col(ROBUST).isNotNull()
    scored = flows.select(
        "flow_id",
        is_scorable.alias("scorable"),
        *[shown(stage).alias(f"{stage}_probability") for stage in STAGES],
        when(is_scorable, predicted_label(col(ROBUST))).alias("predicted_binary_label"),
    )
    return publish_table(scored, output_dir, "scored_flows")


def hourly_threat_level(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rate each UTC hour from LOW to CRITICAL by the percentage of flows flagged by the robust detector."""
    scaler, detector = load_serving_model(spark, model_dir or data_dir)
    timestamped_flows = read_table(spark, data_dir, "flows").filter(
        col("started_at").isNotNull()
    )
    scored = detector.row.score_flows(timestamped_flows, scaler, "chance").filter(
        col("chance").isNotNull()
    )
    flagged = is_flagged(col("chance"))
    return (
        scored.groupBy(period_start("started_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("flow_count"),
            count_if(flagged).alias("flagged"),
            count_distinct(when(flagged, col("host_id"))).alias("flagged_hosts"),
        )
        .withColumn("attack_percent", percent(col("flagged"), col("flow_count")))
        .withColumn("threat_level", threat_level(col("attack_percent")))
    )


def score_with_network(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every prepared row with the saved neural row detector."""
    logit = NetworkHead(load_network(spark, model_dir or data_dir)).logit("features")
    return (
        read_table(spark, data_dir, "training_rows")
        .select("row_id", "split_name", sigmoid(logit).alias("attack_probability"))
        .withColumn(
            "predicted_binary_label", predicted_label(col("attack_probability"))
        )
    )


def detection_by_class(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count the rows flagged by each row detector, per held-out split and class.

    The rate is the recall for attack classes and the false positive rate for the benign class.
    """
    detectors = load_detectors(spark, model_dir or data_dir, *STAGES)
    flagged_counts = [
        count_if(is_flagged(detector.row.probability("features"))).alias(
            f"{stage}_flagged"
        )
        for stage, detector in detectors.items()
    ]
    held_out = read_splits(spark, data_dir, VALIDATION, TEST)
    counts = held_out.groupBy("split_name", "label_id").agg(
        count("*").alias("class_rows"), *flagged_counts
    )
    return decode(counts, load_label_names(spark, data_dir)).select(
        "split_name",
        "label_id",
        "label",
        "class_rows",
        *[f"{stage}_flagged" for stage in STAGES],
        *[
            (col(f"{stage}_flagged") / col("class_rows")).alias(f"{stage}_rate")
            for stage in STAGES
        ],
    )


def weighted_log_loss(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the class-weighted log loss of every saved detector on the rows and windows of each split.

    Uses the same attack class weight as training. The loss is averaged over examples, and is 0 for an empty set.
    """
    rows = read_table(spark, data_dir, "training_rows")
    detectors = load_detectors(spark, model_dir or data_dir)
    attack_weight = Census.of(rows).rows[TRAIN].attack_weight
    # Treat every row as a candidate window end: a detector emits no logit when its own window is incomplete.
    examples = real_examples(
        number_by_id(rows, ["split_name"], "row_id"), WindowShape(length=1)
    )
    logit = col("logit")
    example_loss = when(
        col("label_binary") == 1, attack_weight * softplus(-logit)
    ).otherwise(softplus(logit))
    losses = (
        example_logits(examples, detectors)
        .groupBy("stage", "head", col("series").alias("split_name"))
        .agg(count("*").alias("examples"), avg(example_loss).alias("loss"))
    )
    combinations = product(detectors, HEADS, SPLITS)
    grid = create_local_dataframe(
        spark, combinations, "stage string, head string, split_name string"
    )
    return grid.join(losses, grid.columns, "left").select(
        *grid.columns,
        null_to_zero("examples").alias("examples"),
        lit(attack_weight).alias("attack_weight"),
        null_to_zero("loss").alias("loss"),
    )
