"""Feature selection and scaling.

Spark ML's scalers are unsuitable here: StandardScaler uses the sample standard deviation, and MinMaxScaler maps
constant features to 0.5. These scalers use the population standard deviation and map constant features to 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import transform

from flowsieve.frames import create_local_dataframe
from flowsieve.functions.arrays import bind, array_literal
from flowsieve.operators.statistics import CoMoments, Moments
from flowsieve.schema import column_name, table_schema
from flowsieve.settings import MINMAX, STANDARD


@dataclass(frozen=True)
class Scaler:
    """Scaling parameters for an ordered list of features, applied as (raw - center) / spread."""

    headers: list[str]
    columns: list[str]
    center: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls,
        scaler_type: str,
        moments: Moments,
        headers: Sequence[str],
        positions: Sequence[int] | None = None,
    ) -> "Scaler":
        """Fit a standard or min-max scaler to the features at ``positions`` (all features by default)."""
        if scaler_type == STANDARD:
            center = moments.mean
            spread = np.sqrt(moments.variance)
        elif scaler_type == MINMAX:
            center = moments.low
            spread = moments.high - moments.low
        else:
            raise ValueError(
                f"Unknown scaler {scaler_type!r}; choose {STANDARD!r} or {MINMAX!r}."
            )
        selected = list(range(len(center)) if positions is None else positions)
        feature_names = [headers[position] for position in selected]
        return cls(
            feature_names,
            [*map(column_name, feature_names)],
            center[selected],
            np.where(spread > 0, spread, 1.0)[selected],
        )

    def scale(self, features: Column | str) -> Column:
        """Scale raw values in double precision. The input must follow the scaler's feature order."""
        center = array_literal(self.center)
        spread = array_literal(self.spread)
        return transform(
            features,
            lambda value, position: (value - center[position]) / spread[position],
        )

    def unscale(self, features: Column | str) -> Column:
        """Convert scaled values back to their original units."""
        center = array_literal(self.center)
        spread = array_literal(self.spread)
        return transform(
            features,
            lambda value, position: value * spread[position] + center[position],
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaling parameters as a DataFrame with the ``model_features`` schema."""
        rows = zip(
            range(len(self.headers)),
            self.headers,
            self.columns,
            self.center,
            self.spread,
            strict=True,
        )
        return create_local_dataframe(spark, rows, table_schema("model_features"))


def find_features_above_variance(moments: Moments, threshold: float = 0.0) -> list[int]:
    """Return the positions of features with variance above ``threshold``. Raise if non-empty data has none."""
    selected = moments.varying(threshold).tolist()
    if moments.rows and not selected:
        raise ValueError(f"No feature has a variance above {threshold}.")
    return selected


def select_features(features: Column | str, positions: Sequence[int]) -> Column:
    """Select the elements of ``features`` at ``positions``."""
    positions_array = array_literal(positions, "int")
    return bind(
        features,
        lambda values: transform(positions_array, lambda position: values[position]),
    )


def find_correlated_features(
    moments: CoMoments, threshold: float
) -> list[tuple[int, float | None, int | None]]:
    """Return each non-constant feature's position, its maximum absolute correlation with any earlier feature,
    and the first earlier feature whose absolute correlation with it exceeds ``threshold``.
    """
    non_constant = moments.varying().tolist()
    abs_correlations = np.abs(moments.correlations())
    results = []
    for index, position in enumerate(non_constant):
        earlier_correlations = {
            other: float(abs_correlations[position, other])
            for other in non_constant[:index]
        }
        first_match = next(
            (
                other
                for other, value in earlier_correlations.items()
                if value > threshold
            ),
            None,
        )
        results.append(
            (position, max(earlier_correlations.values(), default=None), first_match)
        )
    return results
