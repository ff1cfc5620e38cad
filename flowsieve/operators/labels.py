"""Cleaning, counting, encoding and decoding class labels."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from flowsieve.frames import collect_bounded, create_local_dataframe
from flowsieve.functions.text import strip
from flowsieve.operators.joins import Lookup, compute_salt
from flowsieve.operators.ordering import number_by_text
from flowsieve.schema import BENIGN, MISSING_LABEL
from flowsieve.settings import MAX_CLASSES


def clean_label(label: Column | str = "label") -> Column:
    """Trim the label and replace nulls with ``MISSING_LABEL`` so that unlabelled rows are kept."""
    return coalesce(strip(label), lit(MISSING_LABEL))


def binary_label(label: Column) -> Column:
    """Return 0 if the cleaned label exactly matches ``BENIGN``, otherwise 1."""
    return (label != BENIGN).cast("int")


def label_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """(label, row_count) for every label."""
    return df.groupBy(label_col).agg(F.count("*").alias("row_count"))


def label_frequency_order() -> list[Column]:
    """Return the sort order for label counts: row count descending, then label."""
    return [desc("row_count"), col("label")]


@dataclass(frozen=True)
class Classes:
    """A class distribution: a ``sizes`` DataFrame of (class, row_count) and its summary statistics.

    A capture with a misaligned label column can have one label per line, so the counts stay in a DataFrame.
    """

    sizes: DataFrame
    count: int
    rows: int
    smallest: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str = "label") -> "Classes":
        """Compute the class distribution of ``label_col``, which must not contain nulls."""
        return cls.with_sizes(label_counts(df, label_col))

    @classmethod
    def with_sizes(cls, counts_df: DataFrame) -> "Classes":
        """Build the distribution from a DataFrame of (class, row_count)."""
        counts_df = Lookup.of(counts_df).table
        stats = counts_df.agg(
            *[agg_fn("row_count") for agg_fn in (F.count, F.sum, F.min, F.max)]
        ).first()
        return cls(counts_df, *[stat or 0 for stat in stats])

    @property
    def column(self) -> str:
        """The name of the class column."""
        return self.sizes.columns[0]

    def resized(self, rows_per_class: int) -> "Classes":
        """Return a distribution of the same classes with every count set to ``rows_per_class``."""
        counts_df = self.sizes.withColumn(
            "row_count", lit(rows_per_class).cast("bigint")
        )
        return Classes(
            counts_df,
            self.count,
            self.count * rows_per_class,
            rows_per_class,
            rows_per_class,
        )


def collect_class_counts(df: DataFrame, label_col: str) -> dict[Hashable, int]:
    """Collect row counts sorted by class, for models whose per-class parameters require low cardinality."""
    return dict(
        sorted(collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES, "classes"))
    )


def build_label_lookup(classes: Classes) -> Lookup:
    """(label_id, label, row_count, label_binary), with ids from 0 in code-point order of the labels."""
    numbered_df = number_by_text(classes.sizes, "label").withColumn(
        "label_binary", binary_label(col("label"))
    )
    return Lookup.of(
        numbered_df.select(
            col("row_no").alias("label_id"), "label", "row_count", "label_binary"
        )
    )


def encode(df: DataFrame, key_cols: Sequence[str], label_lookup: Lookup) -> DataFrame:
    """Add ``label_id`` and ``label_binary`` from a ``build_label_lookup`` result, salting by unique ``key_cols``."""
    return label_lookup.attach(df, "label", compute_salt(*key_cols)).drop("row_count")


def decode(
    df: DataFrame, id_to_label: Mapping[int, str], prefix: str = ""
) -> DataFrame:
    """Add the ``label`` for each ``label_id``, or null if it is unmapped. ``prefix`` applies to both column names."""
    lookup_df = create_local_dataframe(
        df.sparkSession,
        id_to_label.items(),
        f"{prefix}label_id bigint, {prefix}label string",
    )
    return df.join(broadcast(lookup_df), f"{prefix}label_id", "left")


def top_labels_with_other(counts_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` labels from ``label_counts`` with percentages, aggregating the rest into one row."""
    # The unpartitioned windows are safe here because they process at most top_n + 1 rows.
    rank = (
        row_number().over(Window.orderBy(*label_frequency_order())).alias("label_rank")
    )
    top_labels_df = (
        counts_df.orderBy(*label_frequency_order()).limit(top_n).select("label", rank)
    )
    summary_df = (
        counts_df.join(broadcast(top_labels_df), "label", "left")
        .fillna({"label_rank": top_n + 1})
        .groupBy("label_rank")
        .agg(
            F.min(when(col("label_rank") <= top_n, col("label"))).alias("label"),
            F.count("*").cast("int").alias("classes"),
            F.sum("row_count").alias("flow_count"),
            F.sum(col("row_count") * binary_label(col("label"))).alias("attack_flows"),
        )
        .withColumn("total", F.sum("flow_count").over(Window.partitionBy()))
    )
    # Use integer arithmetic to guarantee half-up rounding.
    per_mille = expr("(2000 * flow_count + total) div (2 * total)")
    return summary_df.select(
        "label_rank",
        "label",
        "classes",
        "flow_count",
        (per_mille / 10).alias("percent"),
        "attack_flows",
    )
