"""Compare each deterministic job with its reference SQL statement, on sample traffic and edge-case rows."""

import importlib
import importlib.util

import pytest

from flowsieve.jobs import all_jobs
from tests import made_up
from tests.support import assert_same_rows, run_sql, write_tables

JOBS = all_jobs()


def _find_sql_statement(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job_name.upper(), None
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if _find_sql_statement(name)])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(_find_sql_statement(name), data_dir)
    assert expected.num_rows
    assert_same_rows(JOBS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", ["merge_capture_files", "align_upload_features"])
def test_job_matches_reference_sql_when_headers_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr("flowsieve.operators.joins.BROADCAST_BYTES", 0)
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_sql(_find_sql_statement(name), awkward_dir)
    )


@pytest.mark.parametrize("flows", [[], [made_up.flow(1)]], ids=["no flow", "one flow"])
@pytest.mark.parametrize(
    "name",
    [
        "profile_clean_flows",
        "missing_values",
        "top_feature_correlations",
        "correlation_filter",
        "standard_scale_flows",
    ],
)
def test_statistics_on_empty_and_single_row_input(spark, tmp_path, name, flows):
    data_dir = write_tables(tmp_path, flows=flows)
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(_find_sql_statement(name), data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "attack_nearest_neighbours",
        "check_train_fitted_scaling",
        "class_windows",
        "label_correlations",
        "synthetic_drift",
        "training_manifest",
    ],
)
def test_jobs_without_train_split(spark, tmp_path, name):
    tables = made_up.make_edge_case_tables()
    tables["training_rows"] = [
        row for row in tables["training_rows"] if row[1] != "train"
    ]
    data_dir = write_tables(tmp_path, **tables)
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(_find_sql_statement(name), data_dir)
    )
