"""Sensor series as arrays: equal times, gaps and turns, without a shuffle; samples are made up."""

import numpy as np
import pytest

from signalframe.operators import features as FE
from signalframe.operators import series as S

SCHEMA = "file_handle_id long, sensor string, samples array<struct<ts:double,x:double,y:double,z:double>>, first_ts double"


def test_grid_of_series_is_made_where_they_are(spark):
    samples = [(5.0, 1.0, 0.0, 0.0), (5.0, 9.0, 0.0, 0.0), (5.004, 3.0, 0.0, 0.0), (5.031, 8.0, 0.0, 0.0), (4.985, -4.0, 0.0, 0.0)]
    grid = S.resample_grid(spark.createDataFrame([(1, "a", samples, 5.0), (2, None, None, None), (3, "a", samples[:1], 5.0)], SCHEMA))
    assert "Exchange" not in grid._jdf.queryExecution().executedPlan().toString()
    rows = {r.file_handle_id: r for r in grid.collect()}
    assert (rows[1].first_bin, rows[1].n, rows[2].n, rows[3].n) == (-2, 6, 0, 1)
    assert rows[1].x == pytest.approx([-4.0, -1.0, 2.0, 4.0, 6.0, 8.0])
    assert rows[1].aa == pytest.approx([4.0, 3.0, 2.0, 4.0, 6.0, 8.0])
    assert rows[3].x == [1.0]


def test_turns_end_at_sign_changes():
    td = np.arange(9) / 2
    found = S.turns(td, np.array([1.0, 3.0, 1.0, -2.0, -2.0, 0.1, 0.1, -1.0, -1.0]), 1.0)
    assert found == [(0, 2, 1.0, 2.0), (2, 4, 1.0, 1.25)]
    assert S.turns(td[:1], np.array([1.0]), 0.0) == []


def test_windows_are_measured_a_few_at_a_time():
    import pandas as pd

    values = pd.Series([np.arange(3.0)] * (2 * FE.WINDOWS_AT_ONCE + 1) + [None, np.arange(2.0)])
    parts = list(FE.equal_lengths(values))
    assert max(len(m) for _, m in parts) == FE.WINDOWS_AT_ONCE
    assert sorted(np.concatenate([rows for rows, _ in parts])) == [i for i, v in enumerate(values) if v is not None]


def test_negative_zeros_become_zero():
    values = S.grid_arrays(np.array([1]), np.array([5.0]), np.array([[-0.0], [0.0], [1.0]]), np.array([5.0]), 10_000_000)[2]
    assert not np.signbit(values).any()
