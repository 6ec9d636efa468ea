"""Sensor series on a regular time grid, low-pass filtering, zero crossings and turn segments.

A series is one row with arrays of its samples, never larger than the file body that held them, so grid,
filter and turn search work on each row alone and nothing is shuffled or sorted sample by sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.params import GaitParams
from signalframe.runtime import ensure_on_workers

VALUE_COLS = ("td", "x", "y", "z", "aa")


def partition_by_file(df: DataFrame) -> DataFrame:
    """Hash-partition rows by file so that grouping by file and sensor runs without another exchange."""
    return df.repartition("file_handle_id")


def td_nanos(td_col: str = "td"):
    return F.round(F.col(td_col) * F.lit(1e9)).cast("bigint")


def dedupe_time(samples: DataFrame) -> DataFrame:
    """Keep, per (file, sensor) and nanosecond timestamp, the first sample in file order."""
    grouped = samples.groupBy("file_handle_id", "sensor", td_nanos().alias("td_ns")).agg(
        F.min_by(F.struct(*VALUE_COLS), F.col("src_pos")).alias("s"))
    return grouped.select("file_handle_id", "sensor", "td_ns", *[F.col(f"s.{c}").alias(c) for c in VALUE_COLS])


SERIES_ROWS = 64


def grid_arrays(lengths: np.ndarray, ts: np.ndarray, axes: np.ndarray, first_ts: np.ndarray, step_ns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first bin, number of bins, values) of several series; ``axes`` and the values have a row per column.

    Of samples with equal nanoseconds the first counts.  A bin is the mean of its samples, by integer nanoseconds
    since the first sample; an empty bin lies on the line between its neighbours.
    """
    series = np.repeat(np.arange(len(lengths)), lengths)
    td = ts - first_ts[series]
    if not np.isfinite(td).all():
        raise ValueError("a sample's time is not a finite number")
    nanos = (np.sign(td) * np.floor(np.abs(td * 1e9) + 0.5)).astype(np.int64)
    order = np.lexsort((nanos, series))
    series, nanos = series[order], nanos[order]
    changes = lambda *keys: np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])])[:len(series)]
    once = changes(series, nanos)
    order, series, bins = order[once], series[once], nanos[once] // step_ns
    starts = np.flatnonzero(changes(series, bins))
    values = np.vstack([td, axes, np.sqrt((axes * axes).sum(axis=0))])[:, order]
    if not len(starts):
        return np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), values
    # a mean of negative zeros is zero
    means = np.add.reduceat(values, starts, axis=1) / np.diff(np.append(starts, len(series))) + 0.0
    series, bins = series[starts], bins[starts]
    # every bin is filled from the one with samples before it
    follows = np.append(series[1:] == series[:-1], False)
    gap = np.where(follows, np.append(bins[1:], 0) - bins, 1)
    source = np.repeat(np.arange(len(bins)), gap)
    step = np.arange(len(source)) - np.repeat(np.cumsum(gap) - gap, gap)
    filled, between = means[:, source], np.flatnonzero(step)
    at = source[between]
    filled[:, between] += step[between] * ((means[:, at + 1] - means[:, at]) / gap[at])
    first = np.zeros(len(lengths), np.int64)
    opens = np.flatnonzero(np.append(True, ~follows[:-1]))
    first[series[opens]] = bins[opens]
    return first, np.bincount(series, gap, len(lengths)).astype(np.int64), filled


def resample_grid(series: DataFrame, params: GaitParams = GaitParams()) -> DataFrame:
    """Sensor series on a regular grid: ``first_bin``, ``n`` and the arrays ``td, x, y, z, aa`` in the order of time.

    ``series`` has ``samples`` and ``first_ts``; its other columns stay.  A row without samples keeps empty arrays.
    Every series is a row of its own, so no sample is shuffled.
    """
    ensure_on_workers(series.sparkSession)
    kept = [f for f in series.schema.fields if f.name not in ("samples", "first_ts")]
    step = params.grid_step_ns

    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a few series at a time, so that memory does not depend on the size of a batch
        for part in (b.slice(at, SERIES_ROWS) for b in batches for at in range(0, len(b), SERIES_ROWS)):
            samples = part["samples"]
            ts, *axes = [v.to_numpy(zero_copy_only=False) for v in samples.flatten().flatten()]
            lengths = pc.fill_null(pc.list_value_length(samples), 0).to_numpy(zero_copy_only=False)
            first, n, values = grid_arrays(lengths, ts, np.array(axes), part["first_ts"].to_numpy(zero_copy_only=False), step)
            ends = pa.array(np.append(0, np.cumsum(n)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in values]
            yield pa.record_batch([*[part[f.name] for f in kept], pa.array(first), pa.array(n), *lists],
                                  names=[*[f.name for f in kept], "first_bin", "n", *VALUE_COLS])

    added = [T.StructField("first_bin", T.LongType()), T.StructField("n", T.LongType()), *[T.StructField(c, T.ArrayType(T.DoubleType())) for c in VALUE_COLS]]
    return series.select(*[f.name for f in kept], "samples", "first_ts").mapInArrow(grids, T.StructType(kept + added))


def grid_rows(grid: DataFrame, columns: Sequence[str] = VALUE_COLS) -> DataFrame:
    """One row per bin of gridded series: ``file_handle_id, sensor, pos, bin`` and the listed columns."""
    rows = grid.select("file_handle_id", "sensor", "first_bin", F.posexplode(F.arrays_zip(*columns)).alias("pos", "_v"))
    return rows.select("file_handle_id", "sensor", "pos", (F.col("first_bin") + F.col("pos")).alias("bin"), *[F.col("_v")[c].alias(c) for c in columns])


# ----------------------------------------------------------------------------------------------
# low-pass filter (Butterworth, bilinear design, applied once forward from zero state)


def butter_lowpass(order: int, cutoff_hz: float, fs_hz: float) -> tuple[np.ndarray, np.ndarray]:
    """Digital Butterworth low-pass coefficients ``(b, a)``: analog prototype, pre-warped cut-off,
    bilinear transform, unit gain at 0 Hz."""
    wn = cutoff_hz / (fs_hz / 2.0)
    k = np.arange(1, order + 1)
    poles = np.exp(1j * np.pi * (2 * k + order - 1) / (2 * order))
    warped = 4.0 * np.tan(np.pi * wn / 2.0)
    poles = poles * warped
    gain = warped ** order
    zp = (4.0 + poles) / (4.0 - poles)
    kz = gain * np.real(1.0 / np.prod(4.0 - poles))
    b = kz * np.real(np.poly(-np.ones(order)))
    a = np.real(np.poly(zp))
    return b, a


def lfilter_rows(b: np.ndarray, a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Recursive filter along axis 1 of ``x`` (one series per row), zero initial state.

    Transposed direct form II; the loop runs over time steps with all series of the batch at once.
    Trailing padding does not change earlier outputs (the filter is causal).
    """
    b = np.asarray(b, dtype=float) / a[0]
    a = np.asarray(a, dtype=float) / a[0]
    order = max(len(a), len(b)) - 1
    b = np.pad(b, (0, order + 1 - len(b)))
    a = np.pad(a, (0, order + 1 - len(a)))
    rows, length = x.shape
    y = np.empty_like(x, dtype=float)
    state = np.zeros((rows, max(order, 1)))
    for t in range(length):
        xt = x[:, t]
        yt = b[0] * xt + (state[:, 0] if order else 0.0)
        for i in range(order - 1):
            state[:, i] = b[i + 1] * xt + state[:, i + 1] - a[i + 1] * yt
        if order:
            state[:, order - 1] = b[order] * xt - a[order] * yt
        y[:, t] = yt
    return y


def pad_rows(values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(v) if v is not None else 0 for v in values], dtype=int)
    width = int(lengths.max()) if len(lengths) else 0
    mat = np.zeros((len(values), width))
    for i, v in enumerate(values):
        if lengths[i]:
            mat[i, :lengths[i]] = np.asarray(v, dtype=float)
    return mat, lengths


def lowpass_udf(order: int, cutoff_hz: float, fs_hz: float):
    """Pandas UDF: array of samples -> filtered array, many series per Arrow batch."""
    b, a = butter_lowpass(order, cutoff_hz, fs_hz)

    @F.pandas_udf("array<double>")
    def lowpass(values: pd.Series) -> pd.Series:
        filtered: list[np.ndarray] = []
        for at in range(0, len(values), SERIES_ROWS):
            mat, lengths = pad_rows(values.iloc[at:at + SERIES_ROWS])
            out = lfilter_rows(b, a, mat) if mat.size else mat
            filtered += [out[i, :n] for i, n in enumerate(lengths)]
        return pd.Series(filtered, dtype=object)

    return lowpass


def rotation_lowpass(gyro_grid: DataFrame, params: GaitParams = GaitParams()) -> DataFrame:
    """Add the filtered rotation axis (``y_filtered`` for the axis y) to gridded gyroscope series."""
    ensure_on_workers(gyro_grid.sparkSession)
    filt = lowpass_udf(params.rotation_filter_order, params.rotation_cutoff_hz, params.sampling_hz)
    return gyro_grid.withColumn(f"{params.rotation_axis}_filtered", filt(F.col(params.rotation_axis)))


def zero_crossings(filtered: DataFrame, value_col: str = "y_filtered") -> DataFrame:
    """Positions i where sign(v_i) differs from sign(v_(i+1)), sign in {-1, 0, 1}."""
    w = Window.partitionBy("file_handle_id").orderBy("pos")
    s = F.signum(F.col(value_col))
    marked = filtered.select("file_handle_id", "pos", "td", s.alias("_s"), F.lead(s).over(w).alias("_ns"))
    return marked.where(F.col("_ns").isNotNull() & (F.col("_s") != F.col("_ns"))).select(
        "file_handle_id", "pos", "td")


def turns(td: np.ndarray, v: np.ndarray, limit: float) -> list[tuple[int, int, float, float]]:
    """(first position, last position, duration, area) of the segments between sign changes whose area times duration
    exceeds ``limit``.  Rows after the last change belong to no segment."""
    sign = np.sign(v)
    edges = np.unique(np.append(0, np.flatnonzero(sign[1:] != sign[:-1])))
    if len(edges) < 2:
        return []
    trapezoids = np.diff(td) * (v[1:] + v[:-1]) / 2
    area = np.abs(np.add.reduceat(trapezoids[:edges[-1]], edges[:-1]))
    duration = td[edges[1:]] - td[edges[:-1]]
    return [(int(edges[i]), int(edges[i + 1]), float(duration[i]), float(area[i])) for i in np.flatnonzero(area * duration > limit)]


def rotation_segments(filtered: DataFrame, params: GaitParams = GaitParams(), value_col: str = "y_filtered") -> DataFrame:
    """Turns of filtered gyroscope series, numbered k = 1, 2, ... in each file."""
    ensure_on_workers(filtered.sparkSession)
    limit = params.rotation_auc_x_t_limit

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["file_handle_id", "k", "start_pos", "end_pos", "duration", "auc"]
        for batch in batches:
            yield pd.DataFrame([(file, k, *turn) for file, td, v in zip(batch["file_handle_id"], batch["td"], batch[value_col])
                                for k, turn in enumerate(turns(td, v, limit), 1)], columns=names)

    found = filtered.select("file_handle_id", "td", value_col).mapInPandas(
        find, "file_handle_id long, k int, start_pos long, end_pos long, duration double, auc double")
    return found.select("file_handle_id", "k", "start_pos", "end_pos", "duration", (F.col("auc") / F.col("duration")).alias("omega"),
                        (F.col("auc") * F.col("duration")).alias("auc_x_t"))
