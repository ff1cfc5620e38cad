"""Broadcast and salted lookup joins for skewed join keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from flowsieve.storage import materialize

BROADCAST_BYTES = 64 << 20
LOCAL_ROWS = 10_000

_SALTS = 1024


class Lookup(NamedTuple):
    """A precomputed lookup table of any size (e.g. one row per class), with its row count and size in bytes."""

    computed: DataFrame
    rows: int
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Compute ``table`` for reuse. Inline it in the plan up to ``LOCAL_ROWS`` rows; otherwise materialize it."""
        head = table.limit(LOCAL_ROWS + 1).toArrow()
        if head.num_rows <= LOCAL_ROWS:
            return cls(
                table.sparkSession.createDataFrame(head, table.schema),
                head.num_rows,
                head.nbytes,
            )
        materialized_df = materialize(table)
        return cls(
            materialized_df,
            *materialized_df.agg(
                count("*"), F.sum(octet_length(to_json(struct("*"))))
            ).first(),
        )

    @property
    def table(self) -> DataFrame:
        """The lookup table, coalesced to one partition when small to avoid downstream shuffles."""
        return self.computed.coalesce(1) if self.rows <= LOCAL_ROWS else self.computed

    def attach(
        self, rows: DataFrame, key: str, salt: Column, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup table on ``key``, which must be unique in the lookup table."""
        return broadcast_or_salted_join(
            rows, self.computed, [key], salt, self.size, how
        )


def compute_salt(*columns: Column | str) -> Column:
    """Compute a deterministic salt from columns that distinguish rows with the same join key."""
    return pmod(xxhash64(*columns), _SALTS)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a ``table`` that is unique on ``join_keys``, using ``salt`` to spread hot keys across partitions.

    Lookup rows are replicated only for the salts that occur with their key, so cold keys add no overhead.
    """
    salted_df = rows.withColumn("_salt", salt)
    replicated_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(table, join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    salt: Column,
    table_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``table_bytes`` is at most ``BROADCAST_BYTES``, otherwise a salted shuffle join."""
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), join_keys, how)
    return salted_join(rows, table, join_keys, salt, how)
