"""Two-step stratified split into train, validation and test sets."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from flowsieve.operators.labels import Classes
from flowsieve.operators.ordering import number_at_random
from flowsieve.operators.sampling import Lottery
from flowsieve.schema import TEST, TRAIN, VALIDATION
from flowsieve.settings import PrepareOptions


class Split(NamedTuple):
    """The test and validation samplers, and whether the test split is stratified."""

    test: Lottery
    validation: Lottery
    stratified: bool

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``split_name`` column, determined by each row's key and label."""
        flagged_df = self.validation.mark(
            self.test.mark(df, "_is_test"), "_is_validation"
        )
        split_name = (
            when(col("_is_test"), TEST)
            .when(col("_is_validation"), VALIDATION)
            .otherwise(TRAIN)
        )
        return flagged_df.withColumn("split_name", split_name).drop(
            "_is_test", "_is_validation"
        )


def split_train_validation_test(
    df: DataFrame, key_cols: Sequence[str], classes: Classes, options: PrepareOptions
) -> Split:
    """Sample the test set from ``df``, then the validation set from the remaining rows.

    Each step preserves class proportions to within one row, unless there are too few rows per class to stratify.
    """
    test_sampler, quotas_df = _build_split_sampler(
        df, key_cols, classes, options.test_size, options.seed, TEST
    )
    remaining_df = test_sampler.mark(df, "_is_test").filter(~col("_is_test"))
    if quotas_df is None:
        remaining_classes = Classes.of(remaining_df, classes.column)
    else:
        sizes_df = quotas_df.selectExpr(
            classes.column, "row_count - places AS row_count"
        )
        remaining_classes = Classes.with_sizes(sizes_df.filter("row_count > 0"))
    validation_sampler, _ = _build_split_sampler(
        remaining_df,
        key_cols,
        remaining_classes,
        options.validation_size,
        options.seed,
        VALIDATION,
    )
    return Split(test_sampler, validation_sampler, quotas_df is not None)


def _build_split_sampler(
    df: DataFrame,
    key_cols: Sequence[str],
    classes: Classes,
    fraction: float,
    seed: int,
    split_name: str,
) -> tuple[Lottery, DataFrame | None]:
    """Return a sampler for ``fraction`` of the rows, along with its per-class quotas (None if unstratified)."""
    sample_size = math.ceil(Fraction(str(fraction)) * classes.rows)
    if classes.smallest == 1 or classes.count > min(
        sample_size, classes.rows - sample_size
    ):
        return (
            Lottery.among_all(
                df, key_cols, classes.rows, sample_size, seed, split_name
            ),
            None,
        )
    quotas_df = _allocate_class_quotas(classes, sample_size, seed)
    return (
        Lottery.by_class(
            df, key_cols, col(classes.column), quotas_df, seed, split_name
        ),
        quotas_df,
    )


def _allocate_class_quotas(classes: Classes, sample_size: int, seed: int) -> DataFrame:
    """Allocate ``sample_size`` in proportion to class size by rounding cumulative quotas in random class order."""
    cumulative_df = number_at_random(
        classes.sizes, [], [classes.column], seed, weight=col("row_count")
    )
    quota_end, quota_start = (
        expr(
            f"CAST({offset_expr} AS DECIMAL(19)) * {sample_size} div {max(classes.rows, 1)}"
        )
        for offset_expr in ("row_no + 1", "row_no + 1 - row_count")
    )
    return cumulative_df.select(
        classes.column, "row_count", (quota_end - quota_start).alias("places")
    )
