"""Exact-size stratified random sampling without a full sort or shuffle.

Each row gets a random priority derived from its key, and a sample of size k is the k rows with the lowest values.
Priorities are uniform, so the k-th lowest falls within narrow bounds that are known in advance (Meng, ICML 2013).
Rows below the lower bound are only counted, and the roughly sqrt(k) rows within the bounds are ranked. Once the
cutoff priority is known, sampling reduces to a lookup and a filter.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, sqrt, struct, when

from flowsieve.frames import create_local_dataframe
from flowsieve.functions.arrays import bind, array_literal, quoted
from flowsieve.functions.draws import below, uniform
from flowsieve.operators.joins import Lookup, compute_salt
from flowsieve.operators.labels import Classes
from flowsieve.storage import materialize

# With bounds this wide, the probability that the cutoff falls outside them is below 1e-14.
_BAND_DEVIATIONS = 8
_MIN_NEW_ROWS_PER_TASK = 500
_MAX_NEW_ROWS_PER_TASK = 500_000


class Lottery(NamedTuple):
    """A sampler defined by each row's stratum and priority (``ticket``) and per-stratum cutoffs (``last_winners``)."""

    stratum: Column
    ticket: Column
    last_winners: Lookup

    @classmethod
    def by_class(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        stratum: Column,
        quotas_df: DataFrame,
        seed: int,
        purpose: str,
    ) -> "Lottery":
        """Build a sampler that meets ``quotas_df`` (class, row count, sample size) exactly, capped at the class size.

        ``key_cols`` must be a unique key and ``stratum``, the class, must be non-null. No other columns are read.
        """
        priority = struct(uniform(seed, purpose, *key_cols).alias("_chance"), *key_cols)
        stratum_size = col("_size")
        sample_size = least("_places", "_size")
        margin = _BAND_DEVIATIONS * (sqrt(sample_size) + _BAND_DEVIATIONS)
        bound_cols = {
            "_places": sample_size,
            "_low": (sample_size - margin) / stratum_size,
            "_high": (sample_size + margin) / stratum_size,
        }
        bounds = Lookup.of(
            quotas_df.toDF("_stratum", "_size", "_places")
            .filter(sample_size > 0)
            .withColumns(bound_cols)
        )

        random_value = col("_last._chance")
        priorities_df = bounds.attach(
            df.select(stratum, priority).toDF("_stratum", "_last"),
            "_stratum",
            compute_salt(random_value),
        )
        # Rows below the lower bound are aggregated into one group with a null priority, which sorts first.
        candidate_priority = when(random_value >= col("_low"), col("_last")).alias(
            "_last"
        )
        counts_df = (
            priorities_df.filter(random_value <= col("_high"))
            .groupBy("_stratum", "_places", candidate_priority)
            .count()
        )
        ranked_df = counts_df.withColumn(
            "place",
            F.sum("count").over(Window.partitionBy("_stratum").orderBy("_last")),
        )
        cutoffs = Lookup.of(
            ranked_df.filter("place = _places AND _last IS NOT NULL").select(
                "_stratum", "_last"
            )
        )
        if cutoffs.rows < bounds.rows:
            raise ValueError(
                "The rows do not match their stated class sizes, or their keys repeat."
            )
        return cls(stratum, priority, cutoffs)

    @classmethod
    def among_all(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        population: int,
        sample_size: int,
        seed: int,
        purpose: str,
    ) -> "Lottery":
        """Build an unstratified sampler for exactly ``sample_size`` rows, capped at ``population``."""
        quota_df = create_local_dataframe(
            df.sparkSession,
            [(0, population, sample_size)],
            "class int, row_count bigint, places bigint",
        )
        return cls.by_class(df, key_cols, lit(0), quota_df, seed, purpose)

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Flag sampled rows in ``output_col``. Works on any DataFrame with the same keys and classes."""
        with_stratum_df = df.withColumn("_stratum", self.stratum)
        joined_df = self.last_winners.attach(
            with_stratum_df, "_stratum", compute_salt(self.ticket), "left"
        )
        is_sampled = coalesce(self.ticket <= col("_last"), lit(False))
        return joined_df.select(*map(quoted, df.columns), is_sampled.alias(output_col))

    def winners(self, df: DataFrame) -> DataFrame:
        """Return the sampled rows."""
        return self.mark(df, "_has_won").filter("_has_won").drop("_has_won")


def sample_rows(
    df: DataFrame, key_cols: Sequence[str], population: int, size: int, seed: int
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` of the ``population`` rows, or all rows if there are fewer."""
    return Lottery.among_all(df, key_cols, population, size, seed, "sample").winners(df)


def sample_and_count(
    df: DataFrame, key_cols: Sequence[str], size: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the ``sample_rows`` sample and the total row count, for uncounted input that is expensive to read."""
    keys_df = materialize(df.select(*key_cols))
    population = keys_df.count()
    return (
        Lottery.among_all(keys_df, key_cols, population, size, seed, "sample").winners(
            df
        ),
        population,
    )


def build_undersampler(
    df: DataFrame, key_cols: Sequence[str], classes: Classes, seed: int
) -> Lottery:
    """Build a sampler that randomly undersamples every class to the size of the smallest."""
    quotas_df = classes.sizes.withColumn("places", lit(classes.smallest))
    return Lottery.by_class(
        df, key_cols, col(classes.column), quotas_df, seed, "undersample"
    )


def sample_labels(
    spark: SparkSession,
    class_counts: Mapping[int, int],
    count: int,
    seed: int,
    purpose: str,
) -> DataFrame:
    """Return ``count`` independent label draws as (draw_no, label_id), weighted by class size."""
    label_ids = sorted(class_counts)
    cumulative_counts = list(
        accumulate(class_counts[label_id] for label_id in label_ids)
    )

    def get_label_id(row_index: Column) -> Column:
        class_index = F.size(
            F.filter(
                array_literal(cumulative_counts, "bigint"), lambda end: end <= row_index
            )
        )
        return array_literal(label_ids, "bigint")[class_index]

    sampled_index = below(
        max(cumulative_counts, default=1), seed, f"{purpose} labels", "draw_no"
    )
    draws_df = spark.range(
        1,
        (count if cumulative_counts else 0) + 1,
        numPartitions=partition_count_for_new_rows(spark, count),
    )
    return draws_df.toDF("draw_no").withColumn(
        "label_id", bind(sampled_index, get_label_id)
    )


def partition_count_for_new_rows(spark: SparkSession, count: int) -> int:
    """Choose the partition count for generating ``count`` rows, which Spark cannot infer from the input size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _MIN_NEW_ROWS_PER_TASK + 1
    )
    return max(parallelism, count // _MAX_NEW_ROWS_PER_TASK)
