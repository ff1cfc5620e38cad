"""Tests for file-source streams: redelivery, out-of-order data, and mid-batch failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from flowsieve.sinks.batches import AppendTable
from flowsieve.streaming import flows_sql, host_windows_sql, metrics_sql, requests_sql
from flowsieve.streaming.flows import stream_alert_counts, stream_clean_flows
from flowsieve.streaming.host_windows import stream_host_windows
from flowsieve.streaming.metrics import (
    stream_running_metrics,
    stream_upsert_run_metrics,
)
from flowsieve.streaming.requests import stream_evasion_shifts, stream_score_requests
from flowsieve.streaming.runner import StreamOptions
from tests import made_up
from tests.made_up import flow
from tests.support import assert_same_rows, inject_write_failure, run_sql, write_table

# Each case is (streaming job, input table, target table for the injected failure, SQL for the expected result).
STREAM_CASES = [
    (stream_clean_flows, "flows", "clean_flows", flows_sql.STREAM_CLEAN_FLOWS),
    (stream_alert_counts, "flows", "alert_counts", flows_sql.STREAM_ALERT_COUNTS),
    (
        stream_host_windows,
        "flows",
        "recent_flows",
        host_windows_sql.STREAM_HOST_WINDOWS,
    ),
    (
        stream_score_requests,
        "score_requests",
        "rejected_requests",
        requests_sql.STREAM_SCORE_REQUESTS,
    ),
    (
        stream_evasion_shifts,
        "synthetic_attacks",
        "explanations",
        requests_sql.STREAM_EVASION_SHIFTS,
    ),
    (
        stream_running_metrics,
        "predictions",
        "running_metrics",
        metrics_sql.STREAM_RUNNING_METRICS,
    ),
    (
        stream_upsert_run_metrics,
        "run_files",
        "run_metrics",
        metrics_sql.STREAM_UPSERT_RUN_METRICS,
    ),
]


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a helper that writes rows to a new inbox file and runs a stream until they are processed."""
    inbox = tmp_path / "inbox"

    def run_stream(job, table, rows):
        if rows:
            write_table(inbox / f"{len(list(inbox.glob('*')))}.parquet", table, rows)
        return job(
            spark,
            awkward_dir,
            f"{tmp_path}/out",
            options=StreamOptions(inbox=str(inbox)),
        )

    return run_stream


@pytest.mark.parametrize(
    ("job", "table", "target", "statement"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_failure_after_write_does_not_drop_or_duplicate_rows(
    deliver, awkward_dir, monkeypatch, job, table, target, statement
):
    rows = made_up.make_edge_case_tables()[table]
    if table == "flows":
        rows.sort(key=lambda row: (row[3], row[0]))
    else:
        random.Random(1).shuffle(rows)
    batch_size = len(rows) // 3
    deliver(job, table, rows[:batch_size])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        inject_write_failure(patch, target, after_writing=True)
        deliver(job, table, rows[batch_size : 2 * batch_size])
    redelivered = (
        rows[:batch_size] if table in ("score_requests", "predictions") else []
    )
    assert_same_rows(
        deliver(job, table, rows[2 * batch_size :] + redelivered),
        run_sql(statement, awkward_dir),
    )


def test_deduplicates_redelivered_and_out_of_order_flows_by_content(deliver):
    deliver(
        stream_clean_flows, "flows", [flow(5, 1, received=50), flow(5, 1, received=50)]
    )
    clean_df = deliver(
        stream_clean_flows,
        "flows",
        [flow(5, 1, received=50), flow(4, 1, received=10), flow(6, 2)],
    )
    assert sorted(row.flow_id for row in clean_df.collect()) == [5, 6]


def test_upsert_does_not_overwrite_newer_version(deliver):
    deliver(
        stream_upsert_run_metrics,
        "run_files",
        [(1, "a_metrics.json", made_up.at(9), '{"f1": 0.9}')],
    )
    metrics_df = deliver(
        stream_upsert_run_metrics,
        "run_files",
        [(1, "a_metrics.json", made_up.at(1), '{"f1": 0.1}')],
    )
    assert metrics_df.select("versions", "f1").collect() == [(2, 0.9)]


def test_future_dated_flow_closes_no_window_and_late_flow_is_quarantined(
    spark, deliver, tmp_path
):
    deliver(
        stream_alert_counts,
        "flows",
        [flow(1, started=9000, received=100), flow(2, started=100, received=100)],
    )
    deliver(
        stream_alert_counts,
        "flows",
        [flow(3, started=110, received=700), flow(4, started=0, received=700)],
    )
    counts_df = deliver(
        stream_alert_counts, "flows", [flow(5, started=9001, received=9002)]
    )
    assert [row.flow_count for row in counts_df.orderBy("window_start").collect()] == [
        2,
        2,
    ]
    assert AppendTable(
        spark, f"{tmp_path}/out/late_flows", "flow_id bigint"
    ).read().collect() == [(4,)]


def test_alert_counts_include_flows_from_delayed_files(deliver):
    for flow_id, event_time in ((1, 100), (2, 90_000), (3, 180_000), (4, 110)):
        counts_df = deliver(
            stream_alert_counts,
            "flows",
            [flow(flow_id, started=event_time, received=event_time)],
        )
    assert [row.flow_count for row in counts_df.orderBy("window_start").collect()] == [
        2,
        1,
        1,
    ]


def test_replay_into_same_output_dir_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        metrics_df = stream_running_metrics(
            spark, awkward_dir, str(tmp_path), StreamOptions(replay_batches=2)
        )
    assert_same_rows(
        metrics_df, run_sql(metrics_sql.STREAM_RUNNING_METRICS, awkward_dir)
    )


def test_processing_time_trigger_ingests_files_as_they_arrive(
    spark, awkward_dir, tmp_path
):
    def add_inbox_file(run_id):
        write_table(
            tmp_path / "new.parquet",
            "run_files",
            [(run_id, "a_metrics.json", made_up.START, "{}")],
        )
        (tmp_path / "new.parquet").rename(tmp_path / "inbox" / f"{run_id}.parquet")

    (tmp_path / "inbox").mkdir()
    options = StreamOptions(
        inbox=f"{tmp_path}/inbox", trigger_seconds=1, files_per_batch=1
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_upsert_run_metrics, spark, awkward_dir, f"{tmp_path}/out", options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for run_id in range(3):
                add_inbox_file(run_id)
                while (
                    query.isActive
                    and sum(batch.numInputRows for batch in query.recentProgress)
                    <= run_id
                ):
                    time.sleep(0.1)
        finally:
            query.stop()
    assert sorted(row.run_id for row in future.result().collect()) == [0, 1, 2]


def test_alert_counts_do_not_cache_micro_batch(deliver, monkeypatch, capsys):
    original_write = AppendTable.write

    def explain_and_write(table, df, batch_id):
        df.explain()
        return original_write(table, df, batch_id)

    monkeypatch.setattr(AppendTable, "write", explain_and_write)
    assert deliver(
        stream_alert_counts, "flows", made_up.make_edge_case_tables()["flows"]
    ).count()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "InMemory" not in plans
