"""Tests for sampling, shuffling and splitting: exact sizes, unbiased draws and reproducibility for a given seed."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, expr

from flowsieve.frames import create_local_dataframe
from flowsieve.operators.labels import Classes, encode, build_label_lookup
from flowsieve.operators.sampling import (
    Lottery,
    sample_and_count,
    sample_rows,
    build_undersampler,
)
from flowsieve.operators.splitting import split_train_validation_test
from flowsieve.plans.sampling import (
    resample_attack_labels,
    sample_flows,
    shuffle_flows,
    undersample_classes,
)
from flowsieve.plans.shared_sql import COMPLETE_FLOWS
from flowsieve.plans.splits import stratified_split
from flowsieve.settings import PrepareOptions
from tests.made_up import flow
from tests.support import (
    assert_stratified_split,
    run_sql,
    read_pandas_table,
    write_tables,
)


@pytest.fixture(scope="module")
def complete(sample_dir):
    return (
        run_sql(f"WITH {COMPLETE_FLOWS} FROM complete", sample_dir)
        .to_pandas()
        .set_index("flow_id")
    )


def test_stratified_sampling_fills_each_quota_exactly(spark):
    df = spark.range(60_000).withColumn(
        "kind", expr("CASE WHEN id < 5 THEN id WHEN id < 100 THEN 5 ELSE 6 END")
    )
    quota_rows = [(0, 1, 1), (1, 1, 0), (2, 1, 9), (5, 95, 94), (6, 59_900, 20_000)]
    quotas_df = create_local_dataframe(
        spark, quota_rows, "kind bigint, row_count bigint, places bigint"
    )
    sample_df = Lottery.by_class(df, ["id"], col("kind"), quotas_df, 1, "test").winners(
        df
    )
    assert dict(sample_df.groupBy("kind").count().collect()) == {
        0: 1,
        2: 1,
        5: 94,
        6: 20_000,
    }
    assert sample_df.agg(avg("id")).first()[0] == pytest.approx(30_000, abs=600)


def test_sample_rows_rejects_incorrect_population_size(spark):
    with pytest.raises(ValueError, match="class sizes"):
        sample_rows(spark.range(100), ["id"], population=10**6, size=500, seed=1)


def test_sample_is_independent_of_partitioning(spark):
    df = spark.range(20_000)
    sample_df, population = sample_and_count(df.repartition(5), ["id"], 1500, 3)
    assert population == 20_000
    assert sorted(sample_df.collect()) == sorted(
        sample_rows(df, ["id"], 20_000, 1500, 3).collect()
    )


def test_sample_size_can_exceed_one_million_rows(spark):
    assert (
        sample_and_count(spark.range(1_500_000), ["id"], 1_200_000, 3)[0].count()
        == 1_200_000
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_high_cardinality_labels_are_encoded_split_and_balanced(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("flowsieve.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(180_000).withColumn(
        "label", expr("if(id < 120000, string(id % 20000), 'BENIGN')")
    )
    classes = Classes.of(df)
    split = split_train_validation_test(df, ["id"], classes, PrepareOptions())
    result_pdf = split.assign(
        encode(df, ["id"], build_label_lookup(classes))
    ).toPandas()
    assert split.stratified and list(result_pdf.label_id) == list(
        pd.factorize(result_pdf.label, sort=True)[0]
    )
    assert_stratified_split(result_pdf)
    assert build_undersampler(df, ["id"], classes, 1).winners(df).count() == 6 * 20_001


def test_sample_flows(spark, sample_dir, complete):
    sample_pdf, other_seed_pdf = (
        sample_flows(spark, sample_dir, 1000, seed).toPandas().set_index("flow_id")
        for seed in (42, 43)
    )
    assert (
        sorted(sample_pdf.sample_no) == list(range(1, 1001))
        and sample_pdf.index.is_unique
    )
    assert set(sample_pdf.population) == {len(complete)}
    assert np.array_equal(
        np.stack(sample_pdf.features), np.stack(complete.features[sample_pdf.index])
    )
    assert 150 < len(sample_pdf.index.intersection(other_seed_pdf.index)) < 400
    assert sample_flows(spark, sample_dir).count() == min(len(complete), 5000)


def test_shuffle_flows_writes_rows_in_shuffled_order(spark, sample_dir, tmp_path):
    result_pdf = shuffle_flows(spark, sample_dir, str(tmp_path)).toPandas()
    assert sorted(result_pdf.flow_id) == sorted(
        read_pandas_table(sample_dir, "flows").flow_id
    )
    assert abs(
        np.corrcoef(result_pdf.flow_id.rank(), result_pdf.row_no)[0, 1]
    ) < 5 / math.sqrt(len(result_pdf))
    assert list(read_pandas_table(tmp_path / "v0001", "shuffled_flows").row_no) == list(
        range(len(result_pdf))
    )


def test_undersample_classes(spark, sample_dir, complete):
    result_pdf = undersample_classes(spark, sample_dir).toPandas().sort_values("row_no")
    minority_count = complete.label.value_counts().min()
    assert Counter(result_pdf.label) == dict.fromkeys(
        complete.label, minority_count
    ) and set(result_pdf.class_rows) == {minority_count}
    assert (
        list(result_pdf.row_no) == list(range(len(result_pdf)))
        and result_pdf.flow_id.is_unique
    )
    assert list(result_pdf.label) == list(complete.label[result_pdf.flow_id])
    assert (result_pdf.label != result_pdf.label.shift()).mean() > 0.7


def test_undersampling_single_class_preserves_rows_and_order(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        flows=[flow(9), flow(2), flow(5, label=" BENIGN"), flow(3, idle_min=None)],
    )
    positions_df = undersample_classes(spark, data_dir).select("row_no", "flow_id")
    assert sorted(positions_df.collect()) == [(0, 2), (1, 5), (2, 9)]


def test_stratified_split(spark, sample_dir, complete):
    result_pdf = stratified_split(spark, sample_dir).toPandas()
    assert (
        sorted(result_pdf.flow_id) == sorted(complete.index)
        and result_pdf.stratified.all()
    )
    assert_stratified_split(result_pdf)


@pytest.mark.parametrize(
    ("sizes", "stratified", "expected"),
    [
        (dict.fromkeys("abcdefghijklmno", 11), True, (99, 33, 33)),
        ({"a": 30, "b": 1}, False, (18, 6, 7)),
        (dict.fromkeys("abcde", 2), False, (6, 2, 2)),
        ({"a": 1}, False, (0, 0, 1)),
    ],
)
def test_split_sizes_and_fallback(spark, sizes, stratified, expected):
    df = create_local_dataframe(
        spark, enumerate(Counter(sizes).elements()), "id bigint, label string"
    )
    classes = Classes.of(df)
    split, repartitioned_split = (
        split_train_validation_test(input_df, ["id"], classes, PrepareOptions())
        for input_df in (df, df.repartition(5))
    )
    counts = Counter(row.split_name for row in split.assign(df).collect())
    assert (
        split.stratified,
        (counts["train"], counts["validation"], counts["test"]),
    ) == (stratified, expected)
    assert sorted(split.assign(df).collect()) == sorted(
        repartitioned_split.assign(df).collect()
    )


def test_resampled_labels_match_attack_class_distribution(spark, sample_dir):
    draws_pdf = resample_attack_labels(spark, sample_dir).toPandas()
    for split_name, attacks_pdf in (
        read_pandas_table(sample_dir, "training_rows")
        .query("label_binary == 1")
        .groupby("split_name")
    ):
        split_draws_pdf = draws_pdf[draws_pdf.split_name == split_name]
        draw_count = (
            3 * len(attacks_pdf) // 4 if split_name == "train" else len(attacks_pdf)
        )
        assert sorted(split_draws_pdf.draw_no) == list(
            range(1, draw_count + 1)
        ) and set(split_draws_pdf.label_id) <= set(attacks_pdf.label_id)
        for label_id, proportion in attacks_pdf.label_id.value_counts(
            normalize=True
        ).items():
            error = (
                split_draws_pdf.label_id == label_id
            ).sum() - draw_count * proportion
            assert (
                abs(error)
                <= 5 * math.sqrt(draw_count * proportion * (1 - proportion)) + 3
            )


@pytest.mark.parametrize(
    ("attacked", "expected"),
    [("train", {"train": 4, "validation": 4, "test": 4}), ("test", {"test": 4})],
)
def test_split_without_attacks_falls_back_to_train_distribution(
    spark, tmp_path, attacked, expected
):
    data_dir = write_tables(
        tmp_path, training_rows=[(1, "train", 3, 0, [0.0]), (2, attacked, 0, 1, [1.0])]
    )
    draws_pdf = resample_attack_labels(spark, data_dir).toPandas()
    assert Counter(draws_pdf.split_name) == expected and set(draws_pdf.label_id) == {0}
