"""Feedback rounds in which an attacker adapts to a frozen detector."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from flowsieve.frames import create_local_dataframe
from flowsieve.functions.verdicts import predicted_label
from flowsieve.models.attacker import Attacker
from flowsieve.models.heads import Head
from flowsieve.models.stealth import next_weight
from flowsieve.operators.census import Census
from flowsieve.schema import VALIDATION
from flowsieve.settings import TrainOptions
from flowsieve.storage import materialize


@dataclass(frozen=True)
class FeedbackRound:
    """Scored samples and metrics for one round. ``attacker`` holds the updated stealth weight."""

    round_id: int
    samples: DataFrame
    detection_rate: float
    loss: float
    attacker: Attacker


def run_feedback_rounds(
    spark: SparkSession,
    attacker: Attacker,
    detector: Head,
    split_counts: Census,
    options: TrainOptions,
) -> list[FeedbackRound]:
    """Adapt the attacker to a frozen detector, generating and scoring new samples in each round.

    Samples follow the attack class distribution of the validation split.
    """
    validation_counts = split_counts.rows[VALIDATION]
    class_counts = validation_counts.attack_classes
    num_samples = validation_counts.synthetic_rows()
    seed = options.seed

    def materialize_samples(purpose: str) -> DataFrame:
        # Materialize first: a task that both generated and scored samples would hold two Python workers at once.
        return materialize(
            attacker.sample(spark, num_samples, seed, purpose, class_counts)
        )

    rounds = []
    for round_id in range(1, options.feedback_rounds + 1):
        attacker = attacker.adapted_to(
            detector, materialize_samples(f"probe {round_id}")
        )
        scored_df = materialize_samples(f"feedback {round_id}").select(
            lit(round_id).alias("round_id"),
            "*",
            detector.probability("features").alias("attack_probability"),
        )
        samples_df = materialize(scored_df)
        attack_prob = col("attack_probability")
        detection_rate, mean_prob = samples_df.agg(
            avg(predicted_label(attack_prob)), avg(attack_prob)
        ).first()
        loss = attacker.loss(mean_prob)
        attacker = replace(
            attacker,
            stealth_weight=next_weight(attacker.stealth_weight, detection_rate),
        )
        rounds.append(
            FeedbackRound(round_id, samples_df, detection_rate, loss, attacker)
        )
    return rounds


def feedback_log(spark: SparkSession, rounds: Sequence[FeedbackRound]) -> DataFrame:
    """Build a DataFrame with one row of metrics per feedback round."""
    rows = [
        (
            result.round_id,
            result.detection_rate,
            result.attacker.stealth_weight,
            result.loss,
        )
        for result in rounds
    ]
    return create_local_dataframe(
        spark,
        rows,
        "round_id int, detection_rate double, stealth_weight double, attacker_loss double",
    )
