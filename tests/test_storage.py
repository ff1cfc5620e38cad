"""Tests for reading input directories and keeping outputs consistent across failures and reruns."""

import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from flowsieve.frames import run_concurrently, create_local_dataframe
from flowsieve.models.saved import load_label_names
from flowsieve.plans import daily_merge_sql, splits_sql
from flowsieve.plans.captures import inventory_capture_files, merge_capture_files
from flowsieve.plans.cleaning import clean_flows
from flowsieve.plans.daily_merge import merge_daily_flows, read_merged
from flowsieve.plans.requests import answer_score_requests, explain_evasion_requests
from flowsieve.plans.run_reports import collect_run_metrics
from flowsieve.plans.splits import write_split_files
from flowsieve.plans.uploads import export_upload_verdicts, score_upload_folder
from flowsieve.schema import table_schema
from flowsieve.sinks.batches import AppendTable, UpsertTable
from flowsieve.sinks.outputs import (
    Output,
    publish_table,
    get_latest_published_path,
    run_once,
)
from flowsieve.sources.tables import read_table
from flowsieve.storage import materialize, scratch_scope, shared_folder
from tests import made_up
from tests.support import (
    assert_same_rows,
    read_part_lines,
    run_sql,
    session_setting,
    write_tables,
)


def test_large_file_preserves_line_order_across_splits(spark, tmp_path):
    files = {
        "day 1/a+b%20.csv": [f"line {n}" if n % 7 else "" for n in range(1, 3000)],
        "é.CSV": ["x"],
    }
    for name, lines in files.items():
        path = tmp_path / "my data" / "captures" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\r\n".join(lines), encoding="utf-8-sig", newline="")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        actual = read_table(spark, f"{tmp_path}/my data", "capture_lines").collect()
    assert sorted(map(tuple, actual)) == made_up.make_line_rows(files)


def test_hidden_and_empty_files_are_not_skipped(spark, tmp_path):
    names = (
        "a.csv",
        "_b.csv",
        ".c.CSV",
        "_old/d e.csv",
        "_temporary/unfinished.csv",
        "_notes.txt",
    )
    contents = {
        name: f"Flow Duration,Label\r\n{index},x\r\n"
        for index, name in enumerate(names)
    }
    for name, text in (contents | {"empty.csv": "", "_empty.csv": ""}).items():
        (tmp_path / "captures" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "captures" / name).write_bytes(
            text.encode("utf-8-sig") if text else b""
        )
    inventory = inventory_capture_files(spark, str(tmp_path)).collect()
    actual = {
        row.file_path: (row.header_cells, row.data_lines, row.blank_lines)
        for row in inventory
    }
    assert actual == dict.fromkeys(names[:4], (2, 1, 0)) | dict.fromkeys(
        ["empty.csv", "_empty.csv"], (0, 0, 0)
    )
    merged = merge_capture_files(spark, str(tmp_path)).collect()
    assert sorted((row.features[1], row.file_path) for row in merged) == list(
        enumerate(names[:4])
    )


def test_run_metrics_ignore_incomplete_versions(spark, tmp_path):
    for run in ("v0001", "7"):
        (tmp_path / "runs" / run).mkdir(parents=True)
        (tmp_path / "runs" / run / "a_metrics.json").write_text("{}")
    assert [
        row.run_id for row in collect_run_metrics(spark, str(tmp_path)).collect()
    ] == [7]


def test_split_files_have_expected_headers_and_align_across_blocks(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("flowsieve.sinks.datasets._BLOCK_ROWS", 16)
    splits_df = write_split_files(spark, awkward_dir, str(tmp_path))
    assert_same_rows(splits_df, run_sql(splits_sql.WRITE_SPLIT_FILES, awkward_dir))
    for name, header in (
        ("features.csv", made_up.HEADERS),
        ("labels.csv", ["label_id", "label_binary"]),
    ):
        (lines,) = read_part_lines(
            tmp_path / "v0001" / name / "split_name=train" / "block=2"
        )
        assert lines[0].split(",") == header and len(lines) == 17


def test_request_files_produce_json_responses(spark, model_dir, tmp_path):
    (tmp_path / "requests").mkdir()
    for name, body in {
        "7.json": json.dumps([{}] * 11, indent=1),
        "8.json": "[]",
        "notes.json": "{}",
    }.items():
        (tmp_path / "requests" / name).write_text(body)
    answer_score_requests(spark, str(tmp_path), f"{tmp_path}/out", model_dir)
    (response,), rejected = (
        [
            json.loads(line)
            for part in read_part_lines(tmp_path / "out" / "v0001" / name)
            for line in part
        ]
        for name in ("responses.json", "rejected_requests.json")
    )
    assert [row["row_no"] for row in response["row_predictions"]] == list(range(11))
    assert [window["window_end_row"] for window in response["window_predictions"]] == [
        9,
        10,
    ]
    assert rejected == [{"request_id": 8, "reason": "wrong_shape"}]


def test_verdict_files_are_in_row_order(spark, model_dir, tmp_path):
    files = {
        name: ["Flow Duration", *map(str, range(-size, size))]
        for name, size in (("big.csv", 400), ("a b", 2))
    }
    data_dir = write_tables(
        tmp_path,
        upload_lines=reversed(made_up.make_line_rows({**files, "empty.csv": ["x"]})),
    )
    export_upload_verdicts(spark, data_dir, f"{tmp_path}/out", model_dir)
    parts = read_part_lines(
        tmp_path / "out" / "v0001" / "verdicts.csv" / "file_path=big.csv"
    )
    assert {part[0] for part in parts} == {"Row,Prediction,Confidence,Status"}
    assert [int(line.split(",")[0]) for part in parts for line in part[1:]] == list(
        range(1, 801)
    )
    assert ["file_path", "empty.csv"] in read_part_lines(
        tmp_path / "out" / "v0001" / "unusable_files.csv"
    )


def test_raw_and_scaled_uploads_produce_same_scores(spark, model_dir, tmp_path):
    def score_upload(values, raw_values):
        lines = [",".join(made_up.HEADERS), *[",".join(map(str, values))] * 10]
        data_dir = write_tables(
            tmp_path / str(raw_values),
            upload_lines=made_up.make_line_rows({"a.csv": lines}),
        )
        return score_upload_folder(
            spark, data_dir, model_dir=model_dir, raw_values=raw_values
        )

    raw = [
        center + 0.5 * spread
        for *_, center, spread in sorted(made_up.make_model_tables()["model_features"])
    ]
    assert_same_rows(
        score_upload(raw, True), score_upload([0.5] * made_up.NUM_FEATURES, False)
    )


def test_upload_template_contains_first_test_rows(spark, awkward_dir, tmp_path):
    test_df = (
        write_split_files(spark, awkward_dir, str(tmp_path))
        .where("split_name = 'test'")
        .orderBy("row_no")
    )
    ((header, *lines),) = read_part_lines(tmp_path / "v0001" / "upload_template.csv")
    assert header.split(",") == made_up.HEADERS
    for line, row in zip(lines, test_df.take(5), strict=True):
        assert list(map(float, line.split(","))) == pytest.approx(row.features)


def test_error_messages_identify_missing_inputs(spark, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/flows.parquet").drop("label").write.parquet(
        f"{tmp_path}/flows.parquet"
    )
    tables = made_up.make_model_tables()
    write_tables(
        tmp_path,
        **tables | {"detectors": tables["detectors"][:1], "synthetic_attacks": []},
    )
    failures = {
        clean_flows: "label",
        score_upload_folder: "robust",
        explain_evasion_requests: "no synthetic attack",
    }
    for job, message in failures.items():
        with pytest.raises(ValueError, match=message):
            job(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def materialize_files() -> list[Path]:
        return [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]

    existing_files = materialize_files()
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(spark, materialize_files)
    assert all(map(Path.exists, existing_files + materialize_files())) and not any(
        map(Path.exists, scoped_files)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_reads_latest_complete_output_version(spark, tmp_path):
    output_dir = f"{tmp_path}/my output"
    for label in ("old", "new"):
        publish_table(
            create_local_dataframe(spark, [(0, label)], table_schema("label_names")),
            output_dir,
            "label_names",
        )
    write_tables(tmp_path / "my output" / "v0003", label_names=[(0, "unfinished")])
    assert load_label_names(spark, output_dir) == {0: "new"}


def test_stage_is_skipped_only_when_output_is_complete(spark, tmp_path):
    output_dir = str(tmp_path)

    def run_stage(output):
        output.table(spark.range(2), "first")
        output.export(spark.range(2), "second.csv")

    def run_failing_stage(output):
        output.table(spark.range(2), "first")
        output.export(spark.range(2).selectExpr("1 div 0 AS id"), "second.csv")

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_once(spark, output_dir, run_failing_stage)
    assert get_latest_published_path(spark, output_dir) is None
    assert run_once(spark, output_dir, run_stage) == (f"{output_dir}/v0002", False)
    assert run_once(spark, output_dir, run_stage) == (f"{output_dir}/v0002", True)
    assert run_once(spark, output_dir, run_stage, rerun=True) == (
        f"{output_dir}/v0003",
        False,
    )
    shutil.rmtree(tmp_path / "v0003" / "second.csv")
    assert run_once(spark, output_dir, run_stage) == (f"{output_dir}/v0004", False)


def test_append_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    uncommitted_dir = tmp_path / "batch-00000001" / "stopped"
    uncommitted_dir.mkdir(parents=True)
    spark.range(100).toPandas().to_parquet(uncommitted_dir / "part-0.parquet")
    for batch_id, row_count in ((0, 2), (1, 3), (1, 50)):
        AppendTable(spark, str(tmp_path), "id bigint").write(
            spark.range(row_count), batch_id
        )
    assert AppendTable(spark, str(tmp_path), "id bigint").read().count() == 5


def test_batch_compaction_does_not_drop_or_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(AppendTable, "merge_spans", (100, 10))

    def open_table() -> AppendTable:
        return AppendTable(spark, str(tmp_path), "id bigint")

    uncommitted_dir = tmp_path / "_merged" / "00000000-00000009" / "stopped"
    uncommitted_dir.mkdir(parents=True)
    spark.range(100).toPandas().to_parquet(uncommitted_dir / "part-0.parquet")
    batch_ids = [0, 1, 9, 10, 57, 99, 100, 109, 110, 111]
    for count, batch_id in enumerate(batch_ids, start=1):
        assert open_table().write(
            spark.range(batch_id, batch_id + 1), batch_id
        ).collect() == [(batch_id,)]
        assert (
            sorted(row.id for row in open_table().read().collect()) == batch_ids[:count]
        )
    open_table().write(spark.range(50), 57)
    assert open_table().read().count() == len(batch_ids) and not open_table().has(112)
    scanned_dirs = {path.split("/")[-3] for path in open_table().read().inputFiles()}
    assert scanned_dirs == {
        "00000000-00000099",
        "00000100-00000109",
        "batch-00000110",
        "batch-00000111",
    }


def test_upserts_apply_across_snapshots(spark, tmp_path):
    schema, history = "key int, value int", [{}]
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    for batch_id in range(19):
        changes = {batch_id % 7: batch_id, 100 + batch_id: None}
        table.write(create_local_dataframe(spark, changes.items(), schema), batch_id)
        history.append(history[-1] | changes)
    assert dict(table.read().collect()) == history[-1]
    for before_batch_id in (0, 16, 17):
        assert dict(table.read(before_batch_id).collect()) == history[before_batch_id]


def test_daily_merge_resumes_after_failure(spark, tmp_path, monkeypatch):
    def fail_before_commit(output):
        output.wait()
        raise RuntimeError("made-up crash")

    flows = made_up.make_edge_case_tables()["flows"]
    data_dir = write_tables(tmp_path / "all", flows=flows)
    output_dir = f"{tmp_path}/table"
    first_day = [row for row in flows if row[3] < made_up.at(86_400)]
    merge_daily_flows(
        spark, write_tables(tmp_path / "first", flows=first_day), output_dir
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(Output, "complete", fail_before_commit)
        merge_daily_flows(spark, data_dir, output_dir)
    for _ in range(2):
        log_df = merge_daily_flows(spark, data_dir, output_dir)
        assert_same_rows(log_df, run_sql(daily_merge_sql.MERGE_DAILY_FLOWS, data_dir))
    assert read_merged(spark, output_dir).count() == max(
        row.table_rows for row in log_df.collect()
    )


def test_daily_merge_completes_partially_loaded_day(spark, tmp_path):
    morning = [made_up.flow(1, 1, received=10)]
    afternoon = [
        made_up.flow(2, 1, received=50_000),
        made_up.flow(3, 2, received=50_001),
    ]
    # Flow IDs restart with each new load of captures.
    evening = [made_up.flow(1, 3, received=80_000), made_up.flow(2, 2, received=90_000)]
    for name, flows in (("a", morning), ("b", morning + afternoon), ("c", evening)):
        log_df = merge_daily_flows(
            spark, write_tables(tmp_path / name, flows=flows), f"{tmp_path}/table"
        )
    assert [row[1:] for row in sorted(log_df.collect())] == [
        (4, 0, 0, 1, 3, 3),
        (1, 0, 1, 0, 0, 3),
    ]
    assert read_merged(spark, f"{tmp_path}/table").count() == 3
