"""Tests for the physical plan properties that determine how jobs scale to large datasets."""

import re

import pytest

from flowsieve.jobs import all_jobs
from flowsieve.operators.sampling import sample_rows
from flowsieve.plans.daily_merge import merge_daily_flows
from flowsieve.plans.features import standard_scale_flows
from flowsieve.plans.scoring import detection_by_class, hourly_threat_level
from flowsieve.plans.splits import write_split_files
from flowsieve.sinks.buckets import BucketedRows
from tests.made_up import flow
from tests.support import write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "strided_host_windows",
        "upload_threat_summary",
        "attack_nearest_neighbours",
        "top_feature_shifts",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(all_jobs()[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_sampling_and_scaling_do_not_shuffle(spark, awkward_dir, plan_of):
    for df in (
        sample_rows(spark.range(100), ["id"], 100, 10, 1),
        standard_scale_flows(spark, awkward_dir),
    ):
        assert not re.search(r"\bExchange", plan_of(df))


def test_scoring_prunes_unused_columns_and_avoids_python_udfs(
    spark, awkward_dir, plan_of
):
    plan = plan_of(hourly_threat_level(spark, awkward_dir))
    assert "flow_duration" in plan and "idle_min" not in plan and "Python" not in plan


def test_split_filters_are_pushed_down_to_scans(spark, awkward_dir, plan_of):
    assert "PushedFilters: [In(split_name" in plan_of(
        detection_by_class(spark, awkward_dir)
    )
    plan = plan_of(write_split_files(spark, awkward_dir).filter("split_name = 'test'"))
    partition_filters = re.findall(r"PartitionFilters: .*", plan)
    assert len(partition_filters) >= 2 and all(
        "= test" in line for line in partition_filters
    )


@pytest.mark.parametrize(
    ("name", "shuffles", "scans"),
    [
        ("strided_host_windows", 1, 2),
        ("answer_score_requests", 0, 1),
        ("approx_feature_summary", 1, 1),
    ],
)
def test_plan_has_expected_shuffle_and_scan_counts(
    spark, awkward_dir, plan_of, name, shuffles, scans
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(all_jobs()[name](spark, awkward_dir)), re.MULTILINE
    )
    assert (operators.count("Exchange"), operators.count("Scan")) == (shuffles, scans)
    assert not re.search("Python|Arrow", " ".join(operators))


def test_backfill_runs_same_number_of_spark_jobs_as_single_day(spark, tmp_path):
    def count_merge_jobs(days: int) -> int:
        data_dir = write_tables(
            tmp_path / str(days),
            flows=[flow(day, received=86_400 * day) for day in range(days)],
        )
        spark.sparkContext.setJobGroup(f"merge of {days} days", "")
        assert merge_daily_flows(spark, data_dir).count() == days
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"merge of {days} days"
            )
        )

    assert count_merge_jobs(30) == count_merge_jobs(1)


def test_lookup_prunes_unneeded_buckets(spark, tmp_path, monkeypatch, plan_of):
    monkeypatch.setattr("flowsieve.sinks.buckets._BUCKET_ROWS", 100)
    bucketed_rows = BucketedRows(
        spark.range(2000).selectExpr("id AS row_id", "array(float(id)) AS features"),
        str(tmp_path),
    )
    fetched_df = bucketed_rows.around(spark.range(7, 9).toDF("row_id"))
    row_ids = {row.row_id for row in fetched_df.collect()}
    assert {7, 8} <= row_ids and len(row_ids) < 300
    assert re.search("PartitionFilters: .*array_contains", plan_of(fetched_df))
