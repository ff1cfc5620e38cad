"""Oversampling by interpolation between nearest neighbours (SMOTE; Chawla et al., 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    zip_with,
)

from flowsieve.functions.arrays import collect_in_order
from flowsieve.functions.draws import below, uniform
from flowsieve.operators.joins import Lookup, compute_salt
from flowsieve.operators.labels import Classes
from flowsieve.operators.neighbours import nearest_neighbours
from flowsieve.operators.ordering import number_at_random
from flowsieve.operators.projection_trees import forest_search
from flowsieve.operators.sampling import sample_rows, partition_count_for_new_rows
from flowsieve.storage import materialize

_PASSES_PER_CHUNK = 1024


def interpolate_rows(
    df: DataFrame, classes: Classes, target_size: int, seed: int
) -> DataFrame:
    """Generate the synthetic rows that bring each class up to ``target_size``. No class may already exceed it.

    Each synthetic row copies its base row, interpolates ``features``, and adds ``sample_no`` (1-based within the
    class), ``neighbour_row_id`` and ``gap``. Base rows are assigned round-robin in a random order, so synthetic
    rows are exploded from their base row and never need a join, however rare the class.
    """
    class_col = classes.column
    deficits_df = classes.sizes.selectExpr(
        class_col, "row_count AS _size", f"{target_size} - row_count AS _needed"
    )
    minority_df = Lookup.of(deficits_df.filter("_needed > 0")).attach(
        df, class_col, compute_salt("row_id")
    )
    shuffled_df = number_at_random(minority_df, [class_col], ["row_id"], seed)
    candidates_df = materialize(
        shuffled_df.withColumns(
            {"_turn": col("row_no"), "_is_base": expr("row_no < _needed")}
        )
    )

    self_neighbour = array(struct("row_id", "features"))
    last_pass = expr("(_needed - _turn - 1) div _size")
    chunk_passes = sequence(
        "_chunk", least(col("_chunk") + _PASSES_PER_CHUNK - 1, last_pass)
    )
    num_partitions = partition_count_for_new_rows(
        df.sparkSession, classes.count * target_size - classes.rows
    )
    exploded_df = (
        candidates_df.filter("_is_base")
        .join(_partners(candidates_df, class_col), "row_id", "left")
        .withColumn("_partners", coalesce("_partners", self_neighbour))
        .withColumn(
            "_chunk", explode(sequence(lit(0), last_pass, lit(_PASSES_PER_CHUNK)))
        )
        .repartition(num_partitions, "row_id", "_chunk")
        .withColumn("_lap", explode(chunk_passes))
        .withColumn("sample_no", col("_lap") * col("_size") + col("_turn") + 1)
    )
    neighbour = col("_partners")[
        below(size("_partners"), seed, "partner", class_col, "sample_no").cast("int")
    ]
    sampled_df = exploded_df.withColumns(
        {"_partner": neighbour, "gap": uniform(seed, "gap", class_col, "sample_no")}
    )
    interpolated_features = zip_with(
        "features",
        "_partner.features",
        lambda base, other: (base + col("gap") * (other.cast("double") - base)).cast(
            "float"
        ),
    )
    return sampled_df.withColumn("features", interpolated_features).select(
        *df.columns,
        "sample_no",
        col("_partner.row_id").alias("neighbour_row_id"),
        "gap",
    )


def oversample(df: DataFrame, seed: int) -> DataFrame:
    """Oversample every ``label_id`` class to the size of the majority class. Original rows have ``sample_no`` 0."""
    classes = Classes.of(df, "label_id")
    synthetic_df = interpolate_rows(df, classes, classes.largest, seed)
    return synthetic_df.unionByName(
        df.withColumn("sample_no", lit(0)), allowMissingColumns=True
    )


def rebalance_binary(
    df: DataFrame, seed: int, oversampled_ratio: float = 0.5, final_ratio: float = 0.8
) -> DataFrame:
    """Oversample attacks to ``oversampled_ratio`` of the benign count, then undersample benign rows to ``final_ratio``.

    Returns the balanced data set with an ``origin`` column: benign, attack or synthetic.
    """
    is_attack = col("label_binary") == 1
    attacks = Classes.of(df.filter(is_attack), "label_binary")
    benign_count = df.filter(~is_attack).count()
    target_size = (
        max(attacks.rows, int(benign_count * oversampled_ratio))
        if attacks.rows > 1
        else attacks.rows
    )
    benign_df = sample_rows(
        df.filter(~is_attack),
        ["row_id"],
        benign_count,
        int(target_size * (1 / final_ratio)),
        seed,
    )
    synthetic_df = interpolate_rows(df, attacks, target_size, seed)
    real_df = df.filter(is_attack).unionByName(benign_df)
    return synthetic_df.withColumn("origin", lit("synthetic")).unionByName(
        real_df.withColumn("origin", when(is_attack, "attack").otherwise("benign")),
        allowMissingColumns=True,
    )


def _partners(candidates_df: DataFrame, class_col: str) -> DataFrame:
    """Return the ids and feature vectors of each base row's nearest neighbours."""
    neighbours_df = nearest_neighbours(
        candidates_df, class_col, forest_search, wanted=col("_is_base")
    )
    # Duplicates all share the same few neighbours, so use the base row's own vector at distance 0 to avoid join skew.
    join_key = when(col("distance") == 0, col("row_id")).otherwise(
        col("neighbour_row_id")
    )
    vectors_df = candidates_df.select(col("row_id").alias("holder"), "features")
    neighbour = struct(col("neighbour_row_id").alias("row_id"), "features")
    return (
        neighbours_df.withColumn("holder", join_key)
        .join(vectors_df, "holder")
        .groupBy("row_id")
        .agg(collect_in_order(neighbour, "neighbour_rank").alias("_partners"))
    )
