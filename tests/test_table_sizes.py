"""Tests for the on-disk size of stored vectors. All data is synthetic."""

import numpy as np
import pytest

from flowsieve.frames import create_local_dataframe
from flowsieve.sinks.outputs import publish
from tests.support import read_pandas_table


@pytest.mark.parametrize("exported", [False, True])
def test_overlapping_windows_have_low_storage_overhead(spark, tmp_path, exported):
    rng = np.random.default_rng(1)
    rows = rng.choice(rng.random(5000, np.float32), (2000, 66))
    windows = [(rows[start : start + 20].tolist(),) for start in range(len(rows) - 19)]
    df = create_local_dataframe(spark, windows, "steps array<array<float>>").coalesce(1)
    with publish(spark, str(tmp_path)) as output:
        if exported:
            output.export(df, "windows.parquet")
        else:
            output.table(df, "windows")
    assert (
        sum(part.stat().st_size for part in tmp_path.rglob("part-*"))
        < 1.5 * rows.nbytes
    )
    assert [
        (np.stack(steps).tolist(),)
        for steps in read_pandas_table(output.path, "windows").steps
    ] == windows
