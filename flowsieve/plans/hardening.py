"""End-to-end adversarial training: baseline detectors, an adaptive attacker, and robust detectors."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, current_timestamp, lit

from flowsieve.frames import run_concurrently
from flowsieve.functions.verdicts import sigmoid
from flowsieve.models.attacker import Attacker
from flowsieve.models.attacker_networks import train_attacker
from flowsieve.models.detector_training import train_heads
from flowsieve.models.detectors import Detector
from flowsieve.models.examples import example_logits, real_examples, synthetic_examples
from flowsieve.models.feedback import run_feedback_rounds
from flowsieve.models.saved import load_label_names, load_scaler, save_detectors
from flowsieve.operators.census import Census, ExampleCounts
from flowsieve.operators.evaluation import evaluate
from flowsieve.operators.ordering import number_by_id
from flowsieve.operators.windows import ends_window
from flowsieve.plans.attacks import write_feedback
from flowsieve.schema import BASELINE, METRICS, ROBUST, TEST, TRAIN, VALIDATION
from flowsieve.settings import TrainOptions
from flowsieve.sinks.datasets import write_manifest
from flowsieve.sinks.outputs import Output, StageResult, run_once
from flowsieve.sinks.results import write_evaluation
from flowsieve.sources.run_files import HISTORY_SUFFIX
from flowsieve.sources.tables import read_table, resolve_table_path
from flowsieve.storage import materialize

# Offset the seed so the robust detectors train on a different example order than the baseline.
_ROBUST_SEED_OFFSET = 9


def train_and_harden_detectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainOptions = TrainOptions(),
    rerun: bool = False,
) -> DataFrame:
    """Train baseline detectors, adapt an attacker to them, retrain on its samples, and evaluate both stages.

    Returns the metrics per stage on the validation and test rows and windows, and on newly generated synthetic
    attacks. Writes the models, training histories, samples, predictions and all result files, so the output
    can be used by the scoring, evasion and evaluation jobs. A complete result in ``output_dir`` is reused
    unless ``rerun`` is set.
    """
    result = run_hardening_stage(spark, data_dir, output_dir, options, rerun)
    return spark.read.parquet(
        resolve_table_path(spark, result.path, "metrics")
    ).selectExpr(
        "stage",
        "eval_set",
        "tn + fp + fn + tp AS examples",
        "fn + tp AS attacks",
        "tp",
        "fp",
        *METRICS,
    )


def run_hardening_stage(
    spark: SparkSession,
    prepared_dir: str,
    output_dir: str | None,
    options: TrainOptions,
    rerun: bool = False,
    on_saved: Callable[[str], None] = lambda stage: None,
) -> StageResult:
    """Run or skip training and return the stage result. ``on_saved`` is called with each saved stage's name."""
    return run_once(
        spark,
        output_dir,
        lambda output: _TrainingRun(prepared_dir, output, options, on_saved).harden(),
        rerun,
    )


class _TrainingRun:
    """Holds the prepared data and runs the steps of a single training run."""

    def __init__(
        self,
        prepared_dir: str,
        output: Output,
        options: TrainOptions,
        on_saved: Callable[[str], None],
    ) -> None:
        self.spark = spark = output.spark
        self.output = output
        self.options = options
        self.on_saved = on_saved
        prepared_df = read_table(spark, prepared_dir, "training_rows")
        self.train = prepared_df.filter(col("split_name") == TRAIN)
        self.attacker, numbered_df, scaler, label_names = run_concurrently(
            spark,
            lambda: train_attacker(self.train, options),
            lambda: materialize(
                number_by_id(prepared_df, ["split_name"], "row_id"), ["split_name"]
            ),
            lambda: load_scaler(spark, prepared_dir),
            lambda: load_label_names(spark, prepared_dir),
        )
        self.census = Census.of(numbered_df, ends_window(options.window))
        self.examples = real_examples(numbered_df, options.window)
        self.width = len(scaler.headers)
        write_manifest(output, self.census, self.width, label_names, options)
        output.state(scaler.to_frame(spark), "model_features")
        output.state(read_table(spark, prepared_dir, "label_names"), "label_names")

    def harden(self) -> None:
        """Train the baseline, generate adversarial examples, retrain, and evaluate both stages."""
        train_val_examples = self._real(TRAIN, VALIDATION)
        baseline = self._train(BASELINE, train_val_examples, self.options)
        feedback_rounds = run_feedback_rounds(
            self.spark, self.attacker, baseline.row, self.census, self.options
        )
        self.output.alongside(
            lambda: write_feedback(
                self.output, feedback_rounds, self.train, self.options
            )
        )

        attacker = feedback_rounds[-1].attacker
        adversarial_train, adversarial_test = run_concurrently(
            self.spark,
            lambda: self._attack(attacker, TRAIN, self.options.synthetic_ratio),
            lambda: self._attack(attacker, TEST, 1.0),
        )
        robust_options = replace(
            self.options, seed=self.options.seed + _ROBUST_SEED_OFFSET
        )
        detectors = {
            BASELINE: baseline,
            ROBUST: self._train(
                ROBUST,
                train_val_examples.unionByName(adversarial_train),
                robust_options,
            ),
        }
        save_detectors(self.output, detectors)
        self._judge(
            detectors, self._real(VALIDATION, TEST).unionByName(adversarial_test)
        )

    def _real(self, *splits: str) -> DataFrame:
        return self.examples.filter(col("series").isin(*splits))

    def _train(
        self, stage: str, examples: DataFrame, options: TrainOptions
    ) -> Detector:
        """Train and save one stage. Both stages derive their class weights from the real training rows."""
        result = train_heads(examples, self.census.rows[TRAIN], self.width, options)
        self.output.report(
            result.history(self.spark), f"{stage}{HISTORY_SUFFIX}", ["epoch"]
        )
        save_detectors(self.output, {stage: result.detector}, prefix=f"{stage}_")
        self.output.wait()
        self.on_saved(stage)
        return result.detector

    def _attack(
        self, attacker: Attacker, split: str, synthetic_ratio: float
    ) -> DataFrame:
        """Write synthetic rows and windows in proportion to a split's attack count, and return them as examples."""
        series = f"{split}_adversarial"
        window_length = self.options.window.length
        row_counts = self.census.rows[split]
        window_counts = self.census.windows[split]

        def sample_and_write(
            name: str, count: int, real_counts: ExampleCounts
        ) -> DataFrame:
            samples = attacker.sample(
                self.spark, count, self.options.seed, name, real_counts.attack_classes
            )
            return self.output.table(samples, name)

        num_synthetic_rows = row_counts.synthetic_rows(synthetic_ratio)
        row_samples = sample_and_write(f"{series}_rows", num_synthetic_rows, row_counts)
        window_steps = sample_and_write(
            f"{series}_window_steps",
            window_length * window_counts.synthetic_windows(synthetic_ratio),
            window_counts,
        )
        return synthetic_examples(
            series, row_samples, num_synthetic_rows, window_steps, window_length
        )

    def _judge(self, detectors: Mapping[str, Detector], examples: DataFrame) -> None:
        """Write all scores to ``predictions``, using the output version as the run ID, and evaluate them."""
        scores = example_logits(examples, detectors).select(
            lit(self.output.version).cast("bigint").alias("run_id"),
            "stage",
            concat_ws("_", "series", "head").alias("eval_set"),
            col("row_no").alias("example_id"),
            "label_binary",
            sigmoid(col("logit")).alias("attack_probability"),
            current_timestamp().alias("scored_at"),
        )
        write_evaluation(
            self.output,
            evaluate(self.output.table(scores, "predictions"), ["stage", "eval_set"]),
        )
