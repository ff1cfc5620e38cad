"""Compare quantiles, moments and estimates with NumPy results and exact counts."""

import numpy as np
import pytest

from flowsieve.frames import collect_bounded, create_local_dataframe
from flowsieve.models.saved import load_scaler
from flowsieve.operators.cleaning import estimate_duplicates
from flowsieve.operators.folding import FAN_IN
from flowsieve.operators.quantiles import (
    QUARTILES,
    approximate_summary,
    exact_quantiles,
)
from flowsieve.operators.statistics import CoMoments, rank_descending
from flowsieve.plans import cleaning_sql
from flowsieve.plans.cleaning import approx_duplicate_counts
from flowsieve.plans.features import standard_scale_flows, variance_filter
from flowsieve.plans.profiling import approx_feature_summary, sampled_variance_ranking
from flowsieve.plans.sampling import sample_flows
from flowsieve.schema import FEATURE_COLUMNS
from tests.made_up import content, flow
from tests.support import run_sql, read_pandas_table, write_tables


def make_edge_case_columns(row_count: int) -> np.ndarray:
    """Build a matrix with one column per edge case: heavy tails, ties, a constant, a large offset and sorted values."""
    rng = np.random.default_rng(row_count)
    columns = [
        rng.standard_cauchy(row_count) ** 3,
        rng.choice([-0.0, 0.0, 1.0], row_count),
        np.full(row_count, 0.1),
        1e9 + rng.normal(size=row_count),
        np.arange(row_count, dtype=float),
    ]
    return np.column_stack(columns)


def make_features_df(spark, values: np.ndarray, element_type: str = "double"):
    return create_local_dataframe(
        spark, [(row,) for row in values], f"features array<{element_type}>"
    )


@pytest.mark.parametrize("count", [1, 2, 1002])
def test_exact_quantiles(spark, count):
    values = make_edge_case_columns(count).astype(np.float32)
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    quantiles = exact_quantiles(
        make_features_df(spark, values, "float"), count, values.shape[1], probabilities
    )
    assert quantiles == pytest.approx(
        np.quantile(values.astype(float), probabilities, axis=0).T, rel=1e-12
    )


def assert_summary_matches(summary_df, feature_names, values: np.ndarray) -> None:
    rows_by_feature = {row.feature: row for row in summary_df.collect()}
    assert sorted(rows_by_feature) == sorted(feature_names)
    for name, column in zip(feature_names, values.T, strict=True):
        row, count = rows_by_feature[name], len(column)
        assert (row.value_count, row["min"], row["max"]) == (
            count,
            column.min(),
            column.max(),
        )
        assert row.mean == pytest.approx(column.mean())
        assert row.std == (pytest.approx(column.std(ddof=1)) if np.ptp(column) else 0)
        for quartile, probability in QUARTILES.items():
            assert (column < row[quartile]).sum() <= (probability + 0.001) * count + 1
            assert (column <= row[quartile]).sum() >= (probability - 0.001) * count - 1


def test_approximate_quartiles_stay_within_rank_error_bound(spark):
    values = make_edge_case_columns(50_000)
    assert_summary_matches(
        approximate_summary(make_features_df(spark, values), "abcde"), "abcde", values
    )


def test_approximate_quartiles_on_large_sorted_input(spark):
    df = spark.range(250_000, numPartitions=1).selectExpr(
        "array(double(id * id)) AS features"
    )
    assert_summary_matches(
        approximate_summary(df, "a"), "a", np.square(np.arange(250_000.0))[:, None]
    )


def test_approx_feature_summary(spark, sample_dir):
    values = read_pandas_table(sample_dir, "flows")[list(FEATURE_COLUMNS)].to_numpy()
    finite_rows = values[np.isfinite(values).all(axis=1)]
    assert_summary_matches(
        approx_feature_summary(spark, sample_dir), FEATURE_COLUMNS, finite_rows
    )


def test_comoments_tree_aggregation_matches_numpy(spark):
    values = make_edge_case_columns(500)
    moments = CoMoments.of(make_features_df(spark, values).repartition(FAN_IN + 5))
    non_constant_indices = moments.varying()
    assert (
        moments.rows == 500
        and non_constant_indices.tolist() == [0, 1, 3, 4]
        and moments.variance[2] == 0
    )
    expected = np.corrcoef(values[:, non_constant_indices].T)
    assert moments.correlations()[
        np.ix_(non_constant_indices, non_constant_indices)
    ] == pytest.approx(expected, abs=1e-6)


def test_ranking_ignores_floating_point_noise():
    assert rank_descending(np.array([1.0, 5.0, np.nan, 5.0 + 1e-12, 7.0]), 3) == [
        4,
        1,
        3,
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_duplicate_estimates_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    audit_pdf = (
        run_sql(cleaning_sql.CLEANING_AUDIT, data_dir)
        .to_pandas()
        .query("clean_rows > 0")
        .set_index("label")
    )
    estimates = approx_duplicate_counts(spark, data_dir).collect()
    assert sorted(row.label for row in estimates) == sorted(audit_pdf.index)
    for label, flow_count, distinct_count, duplicate_count in estimates:
        exact = audit_pdf.loc[label]
        assert (
            flow_count
            == exact.clean_rows + exact.duplicate_rows
            == distinct_count + duplicate_count
        )
        assert abs(distinct_count - exact.clean_rows) <= max(2, 0.05 * exact.clean_rows)


def test_duplicate_estimates_are_independent_of_row_order(spark):
    id_dfs = [
        spark.range(30_000, numPartitions=1),
        spark.range(29_999, -1, -1, 1),
        spark.range(30_000),
    ]
    input_dfs = [
        id_df.selectExpr("'BENIGN' AS label", "array(double(id % 20000)) AS features")
        for id_df in id_dfs
    ]
    assert len({estimate_duplicates(df).first() for df in input_dfs}) == 1


def test_sampled_ranking_matches_sample_variances(spark, sample_dir):
    variances = np.var(
        [row.features for row in sample_flows(spark, sample_dir, 500).collect()],
        axis=0,
        ddof=1,
    )
    ranking = sorted(sampled_variance_ranking(spark, sample_dir, size=500).collect())
    assert [row.variance for row in ranking] == pytest.approx(
        sorted(variances, reverse=True)[:15]
    )
    assert {row.sample_rows for row in ranking} == {500}


def test_saved_scaler_restores_original_features(spark, tmp_path):
    data_dir = write_tables(tmp_path, flows=[flow(i) for i in range(5)])
    scaled_df = standard_scale_flows(spark, data_dir, f"{tmp_path}/out")
    scaler = load_scaler(spark, f"{tmp_path}/out/v0001")
    for flow_id, restored in scaled_df.select(
        "flow_id", scaler.unscale("features")
    ).collect():
        assert restored == pytest.approx(content(flow_id), abs=1e-5)


def test_variance_filter_raises_when_all_features_are_constant(spark, tmp_path):
    with pytest.raises(ValueError, match="No feature"):
        variance_filter(spark, write_tables(tmp_path, flows=[flow(1, 0), flow(2, 0)]))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 classes"):
        collect_bounded(spark.range(4), 3, "classes")
