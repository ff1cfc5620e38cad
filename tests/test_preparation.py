"""Compare the prepared datasets with a pandas reference implementation."""

import math

import numpy as np
import pandas as pd
import pytest

from flowsieve.plans import captures_sql
from flowsieve.plans.captures import discover_feature_matrix
from flowsieve.plans.preparation import prepare_train_fitted_set, prepare_training_set
from flowsieve.schema import FEATURE_COLUMNS, FEATURE_HEADERS
from flowsieve.settings import PrepareOptions, WindowShape
from tests.made_up import CAPTURE_HEADER, make_capture_line, make_line_rows
from tests.support import (
    assert_stratified_split,
    assert_same_rows,
    read_json_lines,
    read_part_lines,
    run_sql,
    read_pandas_table,
    write_tables,
)


def test_prepare_training_set(spark, sample_dir, tmp_path):
    merged_pdf = (
        run_sql(captures_sql.MERGE_CAPTURE_FILES, sample_dir)
        .to_pandas()
        .set_index(["file_path", "line_no"])
    )
    complete_pdf = merged_pdf[
        np.isfinite(np.stack(merged_pdf.features)).all(axis=1)
    ].sort_index()
    clean_pdf = complete_pdf[
        ~complete_pdf.assign(features=complete_pdf.features.map(tuple)).duplicated()
    ]

    result_df = prepare_training_set(spark, sample_dir, str(tmp_path))
    result_pdf = result_df.toPandas().set_index(["file_path", "line_no"])
    class_counts = clean_pdf.label.value_counts()
    assert (
        result_pdf.index.is_unique
        and result_pdf.label.value_counts().to_dict()
        == dict.fromkeys(class_counts.index, class_counts.min())
    )
    assert (
        list(result_pdf.label)
        == list(clean_pdf.label[result_pdf.index])
        == [sorted(class_counts.index)[label_id] for label_id in result_pdf.label_id]
    )
    assert (result_pdf.label_binary == (result_pdf.label != "BENIGN")).all()
    assert_stratified_split(result_pdf)

    raw_features = (
        np.stack(clean_pdf.features[result_pdf.index]).astype(np.float32).astype(float)
    )
    non_constant_mask = np.ptp(raw_features, axis=0) > 0
    selected_features = raw_features[:, non_constant_mask]
    assert np.allclose(
        np.stack(result_pdf.features),
        (selected_features - selected_features.mean(axis=0))
        / selected_features.std(axis=0),
        atol=1e-6,
    )

    version_dir = tmp_path / "v0001"
    windows_pdf = read_pandas_table(version_dir, "windows")
    for split_name, split_pdf in result_pdf.sort_values("row_no").groupby("split_name"):
        assert list(split_pdf.row_no) == list(range(len(split_pdf)))
        steps = (
            windows_pdf[windows_pdf.split_name == split_name]
            .sort_values("window_no")
            .steps
        )
        assert np.array_equal(
            [window[-1] for window in steps], np.stack(split_pdf.features)[9:]
        )
    assert read_part_lines(version_dir / "feature_names.txt") == [
        list(np.array(FEATURE_HEADERS)[non_constant_mask])
    ]
    assert len(read_part_lines(version_dir / "numeric_summary.csv")[0]) == 1 + len(
        FEATURE_HEADERS
    )

    assert_same_rows(prepare_training_set(spark, sample_dir, str(tmp_path)), result_df)
    assert [path.name for path in tmp_path.iterdir()] == ["v0001"]


@pytest.mark.parametrize(
    ("balance", "sizes"), [("none", [40, 8]), ("oversample", [40, 40])]
)
def test_non_default_balance_and_scaling_options(spark, tmp_path, balance, sizes):
    lines = [
        ",".join(CAPTURE_HEADER),
        *(make_capture_line(n, "BENIGN" if n < 40 else "Sweep") for n in range(48)),
    ]
    data_dir = write_tables(
        tmp_path,
        capture_lines=make_line_rows({"day.csv": [*lines, lines[1] + ",surplus"]}),
    )
    options = PrepareOptions(
        balance=balance, scaler="minmax", fit_on_train=True, window=WindowShape(3, 2)
    )
    result_pdf = prepare_training_set(
        spark, data_dir, f"{tmp_path}/out", options=options
    ).toPandas()
    assert list(result_pdf.label.value_counts()) == sizes
    train_features = np.stack(result_pdf.query("split_name == 'train'").features)
    assert (train_features.min(axis=0) == 0).all() and (
        train_features.max(axis=0) == 1
    ).all()
    version_dir = tmp_path / "out" / "v0001"
    assert list(read_pandas_table(version_dir, "quarantine").line_no) == [49]
    assert len(read_pandas_table(version_dir, "windows")) == sum(
        map(options.window.count, result_pdf.split_name.value_counts())
    )


def test_features_can_be_inferred_from_headers(spark, tmp_path):
    files = {
        "b.csv": ["Label,y.z,x,same,Note", "A,1,2,0,fine", "B,3,5,0,"],
        "a.csv": [" x,same,Label,y.z", "7,0,A,1", "9,0,B,8"],
    }
    data_dir = write_tables(tmp_path, capture_lines=make_line_rows(files))
    assert (
        prepare_training_set(
            spark, data_dir, data_dir, options=PrepareOptions(feature_headers=())
        ).count()
        == 4
    )
    assert read_part_lines(tmp_path / "v0001" / "feature_names.txt") == [["x", "y.z"]]
    assert read_part_lines(tmp_path / "v0001" / "dropped_columns.txt") == [["Note"]]


def test_discover_feature_matrix(spark, tmp_path):
    first_file_lines = [
        "Note,b,Label,B",
        "x,1,A,0",
        "y,1,A,-0",
        "Note,b,Label,B",
        "3,inf,A,1",
        "z,2,A",
        "z,oops,A,1",
        "1,2,3,4,5",
    ]
    files = {"1.csv": first_file_lines, "2.csv": ["b,tie,label", "1,7,5", "4,seven,5"]}
    data_dir = write_tables(tmp_path, capture_lines=make_line_rows(files))
    assert sorted(
        map(tuple, discover_feature_matrix(spark, data_dir, data_dir).collect())
    ) == [
        ("1.csv", 1, "A", [0.0, 1.0, None], ["Note"]),
        ("2.csv", 1, "nan", [None, 1.0, 5.0], ["tie"]),
        ("2.csv", 2, "nan", [None, 4.0, 5.0], ["tie"]),
    ]
    version_dir = tmp_path / "v0001"
    assert read_part_lines(version_dir / "feature_names.txt") == [["B", "b", "label"]]
    assert list(read_pandas_table(version_dir, "feature_matrix").columns[3:]) == [
        "B",
        "b_",
        "label_",
    ]
    assert list(read_pandas_table(version_dir, "quarantine").line_no) == [7]
    report = read_json_lines(version_dir / "discovery_report.json")
    assert report == [
        {"kept_rows": 3, "removed_rows": 4, "dropped_columns": ["Note", "tie"]}
    ]


def test_discover_feature_matrix_raises_without_numeric_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="no numeric feature"):
        discover_feature_matrix(
            spark,
            write_tables(
                tmp_path, capture_lines=make_line_rows({"a.csv": ["x,Label", "a,b"]})
            ),
        )


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({"a.txt": ["Label"]}, "no CSV file"),
        ({"a.csv": ["label", "x"]}, "Label column"),
    ],
)
def test_invalid_captures_are_rejected(spark, tmp_path, files, message):
    with pytest.raises(ValueError, match=message):
        prepare_training_set(
            spark, write_tables(tmp_path, capture_lines=make_line_rows(files))
        )


def test_prepare_train_fitted_set(spark, sample_dir, tmp_path):
    columns = list(FEATURE_COLUMNS)
    flows_pdf = read_pandas_table(sample_dir, "flows").set_index("flow_id").sort_index()
    valid_pdf = flows_pdf[
        np.isfinite(flows_pdf[columns]).all(axis=1) & flows_pdf.label.notna()
    ]
    clean_pdf = valid_pdf.assign(label=valid_pdf.label.str.strip()).drop_duplicates(
        [*columns, "label"]
    )

    result_pdf = (
        prepare_train_fitted_set(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("flow_id")
        .sort_index()
    )
    assert list(result_pdf.index) == list(clean_pdf.index)
    assert list(result_pdf.label_id) == list(
        pd.factorize(clean_pdf.label, sort=True)[0]
    )
    assert_stratified_split(result_pdf.assign(label=clean_pdf.label))

    raw_pdf = clean_pdf[columns].loc[:, clean_pdf[columns].nunique() > 1]
    train_pdf = raw_pdf[result_pdf.split_name == "train"]
    non_constant_mask = train_pdf.nunique() > 1
    assert np.allclose(
        np.stack(result_pdf.standard_features),
        (raw_pdf - train_pdf.mean())
        / train_pdf.std(ddof=0).where(non_constant_mask, 1),
    )
    assert np.allclose(
        np.stack(result_pdf.minmax_features),
        (raw_pdf - train_pdf.min())
        / train_pdf.apply(np.ptp).where(non_constant_mask, 1),
    )

    version_dir = tmp_path / "v0001"
    expected_attacks = (
        result_pdf.query("split_name == 'train'").label_binary == 0
    ).sum() // 2
    balanced_counts = read_pandas_table(
        version_dir, "balanced_train"
    ).label_binary.value_counts()
    assert balanced_counts.to_dict() == {
        1: expected_attacks,
        0: math.floor(1.25 * expected_attacks),
    }
    assert (
        len(read_pandas_table(version_dir, "class_window_labels"))
        == len(train_pdf) - 20
    )
    assert len(read_part_lines(version_dir / "label_correlations.json")[0]) == 20
