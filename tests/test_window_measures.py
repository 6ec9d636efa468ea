"""Window measures against direct definitions: DFT band energies, variance gate, labels."""

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.operators import features as FE
from signalframe.operators import label as LB
from signalframe.params import GaitParams

P = GaitParams()


def direct_freeze(values, fs=100.0):
    """The definition written out: DFT power by its sum, Python slicing of the bands, trapezoids."""
    n = len(values)
    v = [x - sum(values) / n for x in values]
    power = []
    for j in range(n):
        re = sum(v[t] * math.cos(2 * math.pi * j * t / n) for t in range(n))
        im = -sum(v[t] * math.sin(2 * math.pi * j * t / n) for t in range(n))
        power.append((re * re + im * im) / n)
    r = fs / n
    lbs, lbe, fbs, fbe = int(0.5 / r), int(3 / r), int(3 / r), int(8 / r)
    loco_q, freeze_q = power[lbs - 1:lbe], power[fbs - 1:fbe]

    def area(q):
        return (sum(q[1:]) + sum(q[:-1])) / (2 * fs) if q else 0.0

    loco, freeze = area(loco_q), area(freeze_q)
    ratio = freeze / loco if loco != 0 and math.isfinite(freeze / loco) else None
    return ratio, freeze + loco


@pytest.mark.parametrize("n", [50, 120, 199, 200, 256])
def test_freeze_index_matches_definition(n):
    rnd = np.random.default_rng(n)
    mat = rnd.normal(size=(3, n))
    ratio, total = FE.freeze_indices(mat, P)
    for i in range(3):
        want_ratio, want_total = direct_freeze(list(mat[i]))
        if want_ratio is None:
            assert math.isnan(ratio[i])
        else:
            assert ratio[i] == pytest.approx(want_ratio, rel=1e-9)
        assert total[i] == pytest.approx(want_total, rel=1e-9)


def test_sine_energy_sits_in_one_band():
    n = 512
    t = np.arange(n) / 100.0
    f = 10 * 100.0 / n  # exactly bin 10, inside the locomotion band
    ratio, total = FE.freeze_indices(np.sin(2 * math.pi * f * t)[None, :], P)
    assert ratio[0] == pytest.approx(0.0, abs=1e-12)
    assert total[0] > 0


def test_array_variance_and_gate(spark):
    rows = [(1, [1.0, 2.0, 4.0]), (2, [3.0]), (3, [5.0, 5.0, 5.0, 5.00001])]
    df = spark.createDataFrame(rows, "id int, v array<double>")
    got = {r["id"]: r["var"] for r in df.select("id", FE.array_var(F.col("v")).alias("var")).collect()}
    assert got[1] == pytest.approx(np.var([1.0, 2.0, 4.0], ddof=1))
    assert got[2] is None
    assert got[3] == pytest.approx(np.var([5.0, 5.0, 5.0, 5.00001], ddof=1))


def test_labels_and_relabelling(spark):
    # made-up window rows covering each branch of the rule
    rows = [("a", 6.0, None, 0.5, None, None), ("b", 2.0, 0.01, 0.5, None, None), ("c", 2.0, None, 0.5, 1.2, None),
            ("d", 7.0, 0.5, 0.5, None, None), ("e", 4.0, None, None, 0.3, None), ("f", None, None, None, None, "ERR"),
            ("g", 6.0, 0.01, 0.5, 0.4, None), ("h", 5.0, 0.3, None, None, None)]
    df = spark.createDataFrame(rows, "w string, window_size double, y_loco_freeze_index double, "
                                     "y_energy_freeze_index double, rotation_omega double, error_type string")
    once = LB.label_windows(df)
    got = {r["w"]: (r["gait_segment"], r["y_energy_freeze_index"]) for r in once.collect()}
    assert got["a"] == ("walk", 0.5)
    assert got["b"] == ("walk", 0.5)
    assert got["c"] == ("rotation", 0.5)
    assert got["d"] == ("walk", 0.5)
    assert got["e"] == ("rotation", 7.0)
    assert got["f"] == (None, None)
    assert got["g"] == ("rest", 0.5)
    assert got["h"] == ("rest", 7.0)
    twice = {r["w"]: (r["gait_segment"], r["y_energy_freeze_index"]) for r in LB.label_windows(once).collect()}
    assert twice == got


def test_steps_of_a_periodic_walk():
    fs = 100.0
    t = np.arange(512) / fs
    rnd = np.random.default_rng(1)
    # made-up acceleration: 2 steps per second plus a little noise
    mat = np.sin(2 * math.pi * 2.0 * t)[None, :] + 0.05 * rnd.normal(size=(1, 512))
    res = FE.window_measures(mat, P)
    strikes = res["strikes"][0]
    steps = np.diff(strikes)
    assert len(strikes) >= 8
    assert np.median(steps) == pytest.approx(0.5, abs=0.03)
    assert res["avg_step_duration"][0] == pytest.approx(0.5, abs=0.03)
    # the autocorrelation at the step lag of a clean periodic signal is close to 1
    assert res["step_regularity"][0] > 0.8


def test_flat_window_is_gated(spark):
    flat = [1.0 + 1e-4 * (i % 2) for i in range(300)]
    df = spark.createDataFrame([(1, flat, 3.0)], "id int, y array<double>, window_size double")
    spec = df.select("id", "window_size", FE.spectral_udf(P)(F.col("y")).alias("s"))
    row = spec.select(*FE.axis_features(F.col("s"), F.col("window_size"), P, "y")).first()
    assert row["y_steps"] == 0 and row["y_cadence"] == 0.0
    assert row["y_avg_step_duration"] is None and row["y_step_regularity"] is None


def test_butterworth_coefficients():
    from signalframe.operators.series import butter_lowpass

    # standard digital Butterworth designs (bilinear transform): order 2 at 2/50, order 4 at 5/50
    b, a = butter_lowpass(2, 2.0, 100.0)
    assert b == pytest.approx([0.00362168, 0.00724336, 0.00362168], abs=1e-8)
    assert a == pytest.approx([1.0, -1.82269493, 0.83718165], abs=1e-8)
    b, a = butter_lowpass(4, 5.0, 100.0)
    assert b == pytest.approx([0.0004166, 0.0016664, 0.0024996, 0.0016664, 0.0004166], abs=1e-7)
    assert a == pytest.approx([1.0, -3.18063855, 3.86119435, -2.11215536, 0.43826514], abs=1e-8)


def test_variance_takes_time_in_proportion_to_the_values(spark):
    values = spark.range(1).select(F.sequence(F.lit(1), F.lit(200_000)).cast("array<double>").alias("v"))
    began = time.monotonic()
    found = values.select(FE.array_var(F.col("v"))).first()[0]
    # the square of 200,000 steps would take minutes
    assert found == pytest.approx(200_000 * 200_001 / 12) and time.monotonic() - began < 30
