"""Tests for row numbering and windowing over groups that span many blocks and ranges."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, flatten, when

from flowsieve.frames import create_local_dataframe
from flowsieve.operators.joins import (
    BROADCAST_BYTES,
    broadcast_or_salted_join,
    compute_salt,
)
from flowsieve.operators.ordering import number_at_random, number_by_id, number_by_time
from flowsieve.operators.windows import sliding_windows, tumbling_windows
from flowsieve.settings import WindowShape


def test_number_by_id_is_contiguous_for_any_id_range(spark):
    rng = random.Random(1)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(65_000, 66_000),
        *(rng.randrange(-(2**45), 2**45) for _ in range(1000)),
    }
    df = create_local_dataframe(
        spark,
        [("hot" if row_id % 5 else "cold", row_id) for row_id in ids],
        "kind string, id bigint",
    )
    groups = defaultdict(list)
    for kind, row_id, row_no in number_by_id(df, ["kind"], "id").collect():
        groups[kind].append((row_id, row_no))
    assert sum(map(len, groups.values())) == len(ids)
    for group_rows in groups.values():
        assert [row_no for _, row_no in sorted(group_rows)] == list(
            range(len(group_rows))
        )


def test_number_by_time_breaks_ties_by_id(spark):
    rng = random.Random(2)
    timestamps = [5] * 700 + [rng.randrange(-(10**9), 10**9) for _ in range(300)]
    events = list(zip(timestamps, rng.sample(range(10**7), 1000), strict=True))
    numbered_df = number_by_time(
        create_local_dataframe(spark, events, "time bigint, id bigint"),
        [],
        col("time"),
        "id",
    )
    assert [
        (row.time, row.id) for row in numbered_df.orderBy("row_no").collect()
    ] == sorted(events)
    assert numbered_df.agg(F.max("row_no")).first()[0] == 999


def test_number_at_random_depends_only_on_seed(spark):
    def get_row_numbers(num_partitions, seed):
        return dict(
            number_at_random(
                spark.range(500, numPartitions=num_partitions), [], ["id"], seed
            ).collect()
        )

    assert sorted(get_row_numbers(1, 5).values()) == list(range(500))
    assert get_row_numbers(1, 5) == get_row_numbers(7, 5) != get_row_numbers(7, 6)


def series(spark, sizes):
    rows = [(size, row_no, [row_no]) for size in sizes for row_no in range(size)]
    return create_local_dataframe(
        spark, rows, "size int, row_no bigint, features array<int>"
    )


@pytest.mark.parametrize(
    "shape", [WindowShape(1), WindowShape(10), WindowShape(10, 2), WindowShape(300, 7)]
)
def test_sliding_windows_match_slicing(spark, shape):
    sizes = (9, 10, 13, 700)
    windows_df = sliding_windows(series(spark, sizes), ["size"], shape).select(
        "size", "window_no", flatten("steps")
    )
    expected = [
        (size, window_no, list(range(start, start + shape.length)))
        for size in sizes
        for window_no, start in enumerate(
            range(0, size - shape.length + 1, shape.stride)
        )
    ]
    assert sorted(map(tuple, windows_df.collect())) == expected
    assert len(expected) == sum(map(shape.count, sizes))


def test_tumbling_windows_drop_incomplete_last_window(spark):
    windows_df = tumbling_windows(series(spark, (2, 7)), ["size"], 3).select(
        "size", "window_no", flatten("steps")
    )
    assert sorted(map(tuple, windows_df.collect())) == [
        (7, 0, [0, 1, 2]),
        (7, 1, [3, 4, 5]),
    ]


@pytest.mark.parametrize(
    "table_bytes", [0, BROADCAST_BYTES + 1], ids=["broadcast", "salted"]
)
def test_lookup_join_preserves_all_rows_of_skewed_key(spark, table_bytes):
    df = spark.range(3000).withColumn(
        "key", when(col("id") < 2000, 1).otherwise(col("id"))
    )
    lookup_df = create_local_dataframe(
        spark, [(1, "hot"), (2500, "cold"), (5, "unused")], "key bigint, name string"
    )
    joined_df = broadcast_or_salted_join(
        df, lookup_df, ["key"], compute_salt("id"), table_bytes
    )
    assert dict(joined_df.groupBy("name").count().collect()) == {"hot": 2000, "cold": 1}
