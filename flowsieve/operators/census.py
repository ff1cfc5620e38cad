"""Class counts for a prepared data set, and the training parameters derived from them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, lit, size

from flowsieve.frames import collect_bounded
from flowsieve.schema import SPLITS
from flowsieve.settings import MAX_CLASSES

MIN_SYNTHETIC_ROWS = 4
MIN_SYNTHETIC_WINDOWS = 2


@dataclass(frozen=True)
class ExampleCounts:
    """Example counts for benign traffic and for each attack class."""

    benign: int
    attack_classes: Mapping[int, int]

    @property
    def attacks(self) -> int:
        """The number of attack examples across all classes."""
        return sum(self.attack_classes.values())

    @property
    def total(self) -> int:
        """The total number of examples."""
        return self.benign + self.attacks

    @property
    def attack_weight(self) -> float:
        """The loss weight for attacks: the benign-to-attack ratio, with a minimum of 1."""
        return max(1.0, self.benign / max(self.attacks, 1))

    def synthetic_rows(self, per_attack: float = 1.0) -> int:
        """Return the number of synthetic rows to generate for this attack count."""
        return max(MIN_SYNTHETIC_ROWS, int(per_attack * self.attacks))

    def synthetic_windows(self, per_attack: float = 1.0) -> int:
        """Return the number of synthetic windows to generate for this attack count."""
        return max(MIN_SYNTHETIC_WINDOWS, int(per_attack * self.attacks))


@dataclass(frozen=True)
class Census:
    """Row and window example counts per split. Missing splits have zero counts."""

    rows: Mapping[str, ExampleCounts]
    windows: Mapping[str, ExampleCounts]

    @classmethod
    def of(cls, prepared_df: DataFrame, ends_window: Column | None = None) -> "Census":
        """Compute all counts in a single pass. Each row where ``ends_window`` is true counts as one window."""
        window_count = count_if(lit(False) if ends_window is None else ends_window)
        counts_df = prepared_df.groupBy("split_name", "label_id", "label_binary").agg(
            count("*").alias("rows"), window_count.alias("windows")
        )
        class_counts = sorted(
            collect_bounded(
                counts_df, len(SPLITS) * MAX_CLASSES, "classes in all splits"
            )
        )

        def count_examples(split: str, field: str) -> ExampleCounts:
            split_rows = [
                row for row in class_counts if row.split_name == split and row[field]
            ]
            num_benign = sum(row[field] for row in split_rows if row.label_binary == 0)
            return ExampleCounts(
                num_benign,
                {
                    row.label_id: row[field]
                    for row in split_rows
                    if row.label_binary == 1
                },
            )

        return cls(
            *(
                {split: count_examples(split, field) for split in SPLITS}
                for field in ("rows", "windows")
            )
        )


def feature_count(prepared_df: DataFrame) -> int:
    """Return the feature vector length, read from a single row."""
    first_row = prepared_df.select(size("features")).first()
    if first_row is None:
        raise ValueError("There is no row to learn from.")
    return first_row[0]
