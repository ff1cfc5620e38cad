"""Tests for the command-line interface."""

import pandas as pd
import pytest

from flowsieve.cli import main
from flowsieve.jobs import all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())


def test_nested_options_are_passed_to_job(awkward_dir, tmp_path):
    flags = [
        "--window-length",
        "4",
        "--window-stride",
        "50",
        "--output-dir",
        f"{tmp_path}/out",
    ]
    main(["split_windows", awkward_dir, *flags, "--save-as", f"{tmp_path}/result"])
    assert list(pd.read_parquet(tmp_path / "result").steps.map(len)) == [4, 4, 4]
    assert (tmp_path / "out" / "v0001" / "_COMPLETE").exists()


def test_invalid_option_error_lists_valid_choices(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["prepare_training_set", awkward_dir, "--balance", "sometimes"])
    assert "none, undersample, oversample" in capsys.readouterr().err
