"""A detector that scores numbered rows with a row head and a window head."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lag, lit, when

from flowsieve.functions.verdicts import predicted_label, probability, shown
from flowsieve.models.heads import Head
from flowsieve.operators.scaling import Scaler
from flowsieve.operators.windows import with_lookback_columns
from flowsieve.schema import HEADS

SCORE_COLUMNS = (
    "attack_probability",
    "predicted_binary_label",
    "window_probability",
    "window_label",
)


def with_logits(
    numbered_df: DataFrame, group_cols: Sequence[str], models: Mapping[str, Head]
) -> DataFrame:
    """Add one column per model with the logit of the input window ending at each row of a group.

    The logit is null when there are too few preceding rows to fill the window.
    """
    terms_df = numbered_df.withColumns(
        {name: model.step_terms("features") for name, model in models.items()}
    )

    def build_logits(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            name: trailing_logit(model, name, window_spec)
            for name, model in models.items()
        }

    return with_lookback_columns(
        terms_df,
        group_cols,
        max(model.length for model in models.values()),
        build_logits,
    )


def trailing_logit(model: Head, terms_col: str, window_spec: WindowSpec) -> Column:
    """Compute the logit of the window ending at the current row by summing its step terms and the model bias."""
    lagged = [
        lag(col(terms_col)[step], model.length - 1 - step).over(window_spec)
        for step in range(model.length)
    ]
    return sum(lagged, lit(model.bias))


@dataclass(frozen=True)
class Detector:
    """The row and window models from one training stage."""

    row: Head
    window: Head

    @property
    def heads(self) -> dict[str, Head]:
        """Both models, keyed by head name."""
        return dict(zip(HEADS, (self.row, self.window), strict=True))

    def for_raw_values(self, scaler: Scaler) -> "Detector":
        """Return an equivalent detector that accepts unscaled inputs."""
        return Detector(
            self.row.for_raw_values(scaler), self.window.for_raw_values(scaler)
        )

    def score(self, numbered_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Add ``SCORE_COLUMNS``: the probability and predicted label for each row and its trailing window, by group."""
        logits_df = with_logits(
            numbered_df,
            group_cols,
            {"row_logit": self.row, "window_logit": self.window},
        )
        row_prob = probability(col("row_logit"))
        window_prob = probability(col("window_logit"))
        window_label = when(
            col("row_no") >= self.window.length - 1, predicted_label(window_prob)
        )
        scores = (
            shown(row_prob),
            predicted_label(row_prob),
            shown(window_prob),
            window_label,
        )
        return logits_df.withColumns(
            dict(zip(SCORE_COLUMNS, scores, strict=True))
        ).drop("row_logit", "window_logit")
