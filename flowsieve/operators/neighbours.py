"""k-nearest neighbours within each class. See ``pivots`` and ``projection_trees`` for the search implementations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    dense_rank,
    lit,
    posexplode,
    row_number,
    size,
    xxhash64,
)

from flowsieve.operators.joins import broadcast_or_salted_join, compute_salt
from flowsieve.storage import materialize

NEIGHBOURS = 5
CANDIDATE_SCHEMA = (
    "row_id bigint, group bigint, neighbour_row_id bigint, distance double"
)

# Takes materialized points (row_id, group, features, wanted) and k, and returns the
# ``select_nearest_candidates`` result for the query rows (those where ``wanted`` is true).
type Search = Callable[[DataFrame, int], DataFrame]


def nearest_neighbours(
    df: DataFrame,
    group_col: str,
    search_fn: Search,
    k: int = NEIGHBOURS,
    wanted: Column | None = None,
) -> DataFrame:
    """Return (row_id, neighbour_rank, group, neighbour_row_id, distance) for rows matching ``wanted`` (default: all).

    Candidates are the other rows with the same integer ``group_col``, with ties broken by lowest ``row_id``.
    Among duplicate vectors only the lowest ``k + 1`` ids can be neighbours, so the rest are excluded from the search.
    """
    points_df = df.select(
        "row_id",
        col(group_col).cast("bigint").alias("group"),
        "features",
        (lit(True) if wanted is None else wanted).alias("wanted"),
    )
    search_df = materialize(_limit_duplicate_vectors(points_df, k + 1))
    neighbours_df = search_fn(search_df.drop("copy_ids"), k)
    frequent_vectors_df = search_df.filter(size("copy_ids") > k).select(
        "group", "features", "copy_ids"
    )
    if estimated_bytes := frequent_vectors_df.agg(
        F.sum(4 * size("features") + 8 * k + 100)
    ).first()[0]:
        duplicates_df = broadcast_or_salted_join(
            points_df.filter("wanted"),
            frequent_vectors_df,
            ["group", "features"],
            compute_salt("row_id"),
            estimated_bytes,
        )
        neighbours_df = neighbours_df.unionByName(
            _duplicate_neighbours(duplicates_df, k)
        )
    group_type = df.schema[group_col].dataType
    return neighbours_df.select(
        "row_id",
        "neighbour_rank",
        col("group").cast(group_type).alias(group_col),
        "neighbour_row_id",
        "distance",
    )


def select_nearest_candidates(candidates_df: DataFrame, k: int) -> DataFrame:
    """Return each row's ``k`` nearest distinct candidates with their ``neighbour_rank``."""
    rank = dense_rank().over(
        Window.partitionBy("row_id").orderBy("distance", "neighbour_row_id")
    )
    return (
        candidates_df.withColumn("neighbour_rank", rank)
        .filter(col("neighbour_rank") <= k)
        .distinct()
    )


def _limit_duplicate_vectors(points_df: DataFrame, max_per_vector: int) -> DataFrame:
    """Keep each vector's ``max_per_vector`` lowest ids, with ``copy_ids`` listing its ids up to the current row.

    Spark also applies the rank limit before the shuffle, so a very frequent vector does not cause skew.
    """
    vector_window = Window.partitionBy("hash", "group", "features").orderBy("row_id")
    ranked_df = points_df.withColumn("hash", xxhash64("features")).withColumn(
        "copy_no", row_number().over(vector_window)
    )
    limited_df = ranked_df.filter(col("copy_no") <= max_per_vector)
    return limited_df.withColumn(
        "copy_ids", collect_list("row_id").over(vector_window)
    ).drop("hash", "copy_no")


def _duplicate_neighbours(duplicates_df: DataFrame, k: int) -> DataFrame:
    """Return neighbours for duplicates excluded from the search: the ``k`` lowest ids with the same vector."""
    return (
        duplicates_df.filter(col("row_id") > array_max("copy_ids"))
        .select(
            "row_id",
            "group",
            posexplode(F.slice("copy_ids", 1, k)).alias("index", "neighbour_row_id"),
        )
        .withColumns({"neighbour_rank": col("index") + 1, "distance": lit(0.0)})
        .drop("index")
    )
