"""Gait measures of every analysis window and axis.

The spectral parts (freeze index from the power spectrum, heel strikes from the low-passed signal,
wavelet energies for the speed index) run in one pandas UDF: windows of equal length in an Arrow
batch are stacked into a matrix so the FFT and the filter run once per length, not once per window.
The same UDF returns the window variance, the step / stride statistics of the strike times and the
autocorrelation at the step and stride lags (FFT-based, all windows of a length at once); the rules
that gate them (too-still windows, at least 2 / 4 strikes, plausible step duration) are Spark
column expressions.

Definitions chosen here (the published descriptions leave the details open):

* heel strikes: demeaned signal, low-passed (Butterworth, order 4, 5 Hz, forward); between successive
  positive-to-negative crossings of the filtered signal the highest filtered sample is a candidate,
  kept when above ``delta * max(filtered)``; each candidate moves to the highest demeaned raw sample
  within the preceding half dominant period.  Strike times are seconds from the first strike.
* regularity: unbiased autocorrelation of the demeaned window normalised by its variance,
  ``(sum v_t v_(t+L) / (n-L)) / (sum v_t^2 / n)``, at the step and stride lags ``round(d * fs)``
  (clipped to n-1); symmetry = |step regularity - stride regularity|.
* speed of gait: ``0.5 * sqrt(sum_j E_j / j)`` over Haar detail levels j = 1..levels-1 of the demeaned
  window, ``E_j`` the mean squared detail coefficient of level j.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.functions.columns import safe_ratio
from signalframe.operators.series import butter_lowpass, lfilter_rows
from signalframe.params import AXES, GaitParams
from signalframe.runtime import ensure_on_workers

ARRAY_OF = {"x": "x", "y": "y", "z": "z", "AA": "aa"}

MEASURE_FIELDS = ("energy_freeze_index", "loco_freeze_index", "speed_of_gait", "variance",
                  "avg_step_duration", "sd_step_duration", "avg_number_of_strides", "avg_stride_duration",
                  "sd_stride_duration", "step_regularity", "stride_regularity")
SPECTRAL = T.StructType([T.StructField(f, T.DoubleType()) for f in MEASURE_FIELDS]
                        + [T.StructField("strikes", T.ArrayType(T.DoubleType()))])


# ----------------------------------------------------------------------------------------------
# numpy kernels (one matrix of equal-length windows at a time)


def band_bins(n: int, fs: float, band: tuple[float, float]) -> tuple[int, int]:
    f_res = fs / n
    return int(band[0] / f_res), int(band[1] / f_res)


def band_area(p: np.ndarray, start: int, stop: int, fs: float) -> np.ndarray:
    """Trapezoid area of ``p[:, start-1:stop]`` (Python slice rules, so a start of -1 means the
    slice is empty unless it reaches the end), with sample spacing 1 / fs; 0 when empty."""
    q = p[:, start - 1:stop]
    if q.shape[1] == 0:
        return np.zeros(p.shape[0])
    return (q[:, 1:].sum(axis=1) + q[:, :-1].sum(axis=1)) / (2.0 * fs)


def freeze_indices(mat: np.ndarray, params: GaitParams) -> tuple[np.ndarray, np.ndarray]:
    """(freeze / loco band energy ratio, freeze + loco energy) per row; NaN when undefined."""
    n = mat.shape[1]
    fs = params.sampling_hz
    v = mat - mat.mean(axis=1, keepdims=True)
    spec = np.fft.fft(v, n, axis=1)
    power = np.abs(spec * spec) / n
    lbs, lbe = band_bins(n, fs, params.loco_band)
    fbs, fbe = band_bins(n, fs, params.freeze_band)
    loco = band_area(power, lbs, lbe, fs)
    freeze = band_area(power, fbs, fbe, fs)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(loco != 0, freeze / np.where(loco != 0, loco, 1.0), np.nan)
    ratio = np.where(np.isfinite(ratio), ratio, np.nan)
    total = freeze + loco
    total = np.where(np.isfinite(total), total, np.nan)
    return ratio, total


def haar_speed(mat: np.ndarray, levels: int) -> np.ndarray:
    v = mat - mat.mean(axis=1, keepdims=True)
    a = v
    acc = np.zeros(mat.shape[0])
    for j in range(1, levels):
        m = (a.shape[1] // 2) * 2
        if m < 2:
            break
        d = (a[:, 0:m:2] - a[:, 1:m:2]) / math.sqrt(2.0)
        a = (a[:, 0:m:2] + a[:, 1:m:2]) / math.sqrt(2.0)
        acc += (d * d).mean(axis=1) / j
    return 0.5 * np.sqrt(acc)


def heel_strikes(mat: np.ndarray, params: GaitParams) -> list[np.ndarray]:
    """Strike times (seconds from the first strike) per row."""
    n = mat.shape[1]
    fs = params.sampling_hz
    v = mat - mat.mean(axis=1, keepdims=True)
    if n < 3:
        return [np.zeros(0) for _ in range(mat.shape[0])]
    b, a = butter_lowpass(params.gait_filter_order, params.gait_cutoff_hz, fs)
    filt = lfilter_rows(b, a, v)
    spec = np.abs(np.fft.rfft(v, axis=1))
    spec[:, 0] = 0.0
    dominant = spec.argmax(axis=1)
    out = []
    for r in range(mat.shape[0]):
        f = filt[r]
        down = np.nonzero((f[:-1] > 0) & (f[1:] <= 0))[0]
        if len(down) < 2:
            out.append(np.zeros(0))
            continue
        threshold = abs(params.gait_delta * f.max())
        half = int(n / dominant[r] / 2) if dominant[r] > 0 else 0
        idx = []
        for s, e in zip(down[:-1], down[1:]):
            i = s + int(np.argmax(f[s:e]))
            if f[i] > threshold:
                lo = max(0, i - half)
                idx.append(lo + int(np.argmax(v[r, lo:i + 1])))
        t = np.asarray(idx, dtype=float) / fs
        out.append(t - t[0] if len(t) else t)
    return out


def autocorrelation(mat: np.ndarray) -> np.ndarray:
    """Unbiased autocorrelation of each demeaned row normalised by its variance, all lags at once."""
    n = mat.shape[1]
    v = mat - mat.mean(axis=1, keepdims=True)
    size = 1 << int(np.ceil(np.log2(max(2 * n, 2))))
    spec = np.fft.rfft(v, size, axis=1)
    raw = np.fft.irfft(spec * np.conj(spec), size, axis=1)[:, :n]
    energy = (v * v).sum(axis=1, keepdims=True) / n
    with np.errstate(divide="ignore", invalid="ignore"):
        acf = (raw / (n - np.arange(n))) / energy
    return acf


def strike_statistics(t: np.ndarray, fs: float) -> tuple[float, ...]:
    """(avg step, sd step, strides count, avg stride, sd stride) of strike times; NaN where undefined."""
    nan = float("nan")
    steps = np.diff(t)
    avg_step = float(steps.mean()) if len(steps) else nan
    sd_step = float(steps.std()) if len(steps) else nan
    first, second = t[0::2], t[1::2]
    d1, d2 = np.diff(first), np.diff(second)
    if len(d1) == 0 or len(d2) == 0:
        return avg_step, sd_step, nan, nan, nan
    n_strides = (len(first) + len(second)) / 2.0
    avg_stride = float((d1.mean() + d2.mean()) / 2.0)
    sd_stride = float((d1.std() + d2.std()) / 2.0)
    return avg_step, sd_step, n_strides, avg_stride, sd_stride


def window_measures(mat: np.ndarray, params: GaitParams) -> dict[str, np.ndarray | list]:
    """All numeric kernels for a matrix of equal-length windows (one window per row)."""
    rows, n = mat.shape
    fs = params.sampling_hz
    out: dict[str, np.ndarray | list] = {f: np.full(rows, np.nan) for f in MEASURE_FIELDS}
    out["energy_freeze_index"], out["loco_freeze_index"] = freeze_indices(mat, params)
    out["speed_of_gait"] = haar_speed(mat, params.wavelet_levels)
    out["variance"] = mat.var(axis=1, ddof=1) if n > 1 else np.full(rows, np.nan)
    strikes = heel_strikes(mat, params)
    out["strikes"] = strikes
    acf = autocorrelation(mat)
    for r, t in enumerate(strikes):
        stats = strike_statistics(t, fs)
        for name, value in zip(("avg_step_duration", "sd_step_duration", "avg_number_of_strides",
                                "avg_stride_duration", "sd_stride_duration"), stats):
            out[name][r] = value
        for name, dur in (("step_regularity", stats[0]), ("stride_regularity", stats[3])):
            if np.isfinite(dur):
                lag = min(int(round(dur * fs)), n - 1)
                if lag >= 0:
                    out[name][r] = acf[r, lag]
    return out


#: Windows that are measured at once; memory depends on this number, not on how many a task holds.
WINDOWS_AT_ONCE = 256


def equal_lengths(values: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, matrix) of windows of equal length, a bounded number of them at a time."""
    lengths = np.array([len(v) if v is not None else 0 for v in values])
    for n in np.unique(lengths[lengths > 0]):
        found = np.flatnonzero(lengths == n)
        for at in range(0, len(found), WINDOWS_AT_ONCE):
            rows = found[at:at + WINDOWS_AT_ONCE]
            yield rows, np.vstack([np.asarray(values.iloc[i], dtype=float) for i in rows])


def spectral_udf(params: GaitParams):
    """Pandas UDF over an array column: every numeric kernel of each window (see module text)."""

    @F.pandas_udf(SPECTRAL)
    def measures(values: pd.Series) -> pd.DataFrame:
        count = len(values)
        cols: dict[str, np.ndarray] = {f: np.full(count, np.nan) for f in MEASURE_FIELDS}
        strikes: list = [[] for _ in range(count)]
        for rows, mat in equal_lengths(values):
            res = window_measures(mat, params)
            for f in MEASURE_FIELDS:
                cols[f][rows] = res[f]
            for k, t in zip(rows, res["strikes"]):
                strikes[k] = [float(x) for x in t]
        frame = {f: pd.Series(v).where(np.isfinite(v), None) for f, v in cols.items()}
        frame["strikes"] = pd.Series(strikes, dtype=object)
        return pd.DataFrame(frame)

    return measures


def array_var(arr: Column, ddof: int = 1) -> Column:
    """Variance of the values of an array column (divisor n - ddof), NULL when n <= ddof.

    Built from ``aggregate`` so it runs inside generated code, no Python.
    """
    n = F.size(arr).cast("double")
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / n
    # the mean travels with the sum: named inside the function, it would be computed anew for every value
    squares = F.aggregate(arr, F.struct(F.lit(0.0).alias("sum"), mean.alias("mean")),
                          lambda acc, x: F.struct((acc["sum"] + (x - acc["mean"]) * (x - acc["mean"])).alias("sum"), acc["mean"].alias("mean")),
                          lambda acc: acc["sum"])
    return F.when(n > F.lit(float(ddof)), squares / (n - F.lit(float(ddof))))


# ----------------------------------------------------------------------------------------------
# gating rules as Spark expressions


def axis_features(spec: Column, window_size: Column, params: GaitParams, axis: str) -> list[Column]:
    """The twelve measures of one axis, with the gates applied (plus ``steps`` and ``variance``).

    Too still (variance below the cut-off): no steps, cadence 0.  Step statistics need 2 strikes;
    stride statistics and regularity need 4 strikes and a mean step longer than one sample.
    """
    still = F.coalesce(spec["variance"] < F.lit(params.variance_cutoff), F.lit(False))
    steps = F.when(still, F.lit(0)).otherwise(F.coalesce(F.size(spec["strikes"]), F.lit(0)))
    cadence = F.when(still, F.lit(0.0)).otherwise(safe_ratio(steps, window_size))
    avg_step = F.when(steps >= 2, spec["avg_step_duration"])
    strides_ok = (steps >= 4) & (avg_step > F.lit(1.0 / params.sampling_hz))
    step_reg = spec["step_regularity"]
    stride_reg = spec["stride_regularity"]
    p = f"{axis}_"
    return [
        spec["energy_freeze_index"].alias(p + "energy_freeze_index"),
        spec["loco_freeze_index"].alias(p + "loco_freeze_index"),
        avg_step.alias(p + "avg_step_duration"),
        F.when(steps >= 2, spec["sd_step_duration"]).alias(p + "sd_step_duration"),
        cadence.alias(p + "cadence"),
        F.when(strides_ok, spec["avg_number_of_strides"]).alias(p + "avg_number_of_strides"),
        F.when(strides_ok, spec["avg_stride_duration"]).alias(p + "avg_stride_duration"),
        F.when(strides_ok, spec["sd_stride_duration"]).alias(p + "sd_stride_duration"),
        spec["speed_of_gait"].alias(p + "speed_of_gait"),
        F.when(strides_ok, step_reg).alias(p + "step_regularity"),
        F.when(strides_ok, stride_reg).alias(p + "stride_regularity"),
        F.when(strides_ok, F.abs(step_reg - stride_reg)).alias(p + "symmetry"),
        steps.alias(p + "steps"),
        spec["variance"].alias(p + "variance"),
    ]


def spectral_columns(windows: DataFrame, params: GaitParams = GaitParams()) -> DataFrame:
    """Add ``_spec_<axis>`` structs with the numeric kernels of each axis."""
    ensure_on_workers(windows.sparkSession)
    udf = spectral_udf(params)
    return windows.select("*", *[udf(F.col(ARRAY_OF[a])).alias(f"_spec_{a}") for a in AXES])


FREEZE = T.StructType([T.StructField("energy_freeze_index", T.DoubleType()),
                       T.StructField("loco_freeze_index", T.DoubleType())])


def freeze_udf(params: GaitParams):
    """Pandas UDF over an array column: (freeze / loco ratio, freeze + loco) of each window."""

    @F.pandas_udf(FREEZE)
    def freeze(values: pd.Series) -> pd.DataFrame:
        count = len(values)
        ratio, total = np.full(count, np.nan), np.full(count, np.nan)
        for rows, mat in equal_lengths(values):
            ratio[rows], total[rows] = freeze_indices(mat, params)
        return pd.DataFrame({"energy_freeze_index": pd.Series(ratio).where(np.isfinite(ratio), None),
                             "loco_freeze_index": pd.Series(total).where(np.isfinite(total), None)})

    return freeze


def label_measures(windows: DataFrame, params: GaitParams = GaitParams(), axis: str = "y") -> DataFrame:
    """Only the freeze indices of one axis (what labelling needs), arrays dropped.

    Much cheaper than ``window_features``: one FFT per window instead of all kernels on four axes.
    """
    ensure_on_workers(windows.sparkSession)
    spec = windows.select("*", freeze_udf(params)(F.col(ARRAY_OF[axis])).alias("_fz"))
    base = [c for c in windows.columns if c not in ("td", "x", "y", "z", "aa")]
    return spec.select(*base, F.col("_fz.energy_freeze_index").alias(f"{axis}_energy_freeze_index"),
                       F.col("_fz.loco_freeze_index").alias(f"{axis}_loco_freeze_index"))


def window_features(windows: DataFrame, params: GaitParams = GaitParams(), keep_arrays: bool = False
                    ) -> DataFrame:
    """All twelve measures for each axis of each window (plus ``<axis>_steps``, ``<axis>_variance``
    and ``<axis>_strikes``)."""
    spec = spectral_columns(windows, params)
    cols = []
    for a in AXES:
        cols += axis_features(F.col(f"_spec_{a}"), F.col("window_size"), params, a)
    base = [c for c in windows.columns if keep_arrays or c not in ("td", "x", "y", "z", "aa")]
    return spec.select(*base, *cols, *[F.col(f"_spec_{a}.strikes").alias(f"{a}_strikes") for a in AXES])
