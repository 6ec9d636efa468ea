"""Walking / turning chunks of an acceleration series, and the analysis windows cut from them.

Chunks come from the (small) turns table: turn k covers positions (s_k, e_k] (or [0, e_k] when it
starts at 0); walking chunks lie between turns and after the last one.  Turns are applied by
position, so positions beyond the acceleration series are ignored.  Windows are ranges of positions;
their samples are slices of the file's acceleration arrays (one row per file, joined on the file key
with the same partitioning), so no row is copied through a shuffle once per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.params import GaitParams


def chunk_ranges(rotations: DataFrame, lengths: DataFrame) -> DataFrame:
    """Chunks per file: ``file_handle_id, chunk_kind, chunk_no, first_pos, last_pos, rotation_omega``.

    ``lengths`` holds ``file_handle_id, n`` (rows of the acceleration grid).  Empty chunks are
    dropped; walking chunk numbers still count them.
    """
    w = Window.partitionBy("file_handle_id").orderBy("k")
    wall = Window.partitionBy("file_handle_id")
    r = rotations.select(
        "file_handle_id", "k", "start_pos", "end_pos", "omega",
        F.lag("end_pos").over(w).alias("_prev_end"),
        F.max("k").over(wall).alias("_K"),
        F.max(F.when((F.col("k") == 1) & (F.col("start_pos") == 0), 1).otherwise(0)).over(wall).alias("_z"))
    zero_start = (F.col("k") == 1) & (F.col("start_pos") == 0)
    turn = r.select("file_handle_id", F.lit("rotation").alias("chunk_kind"), F.col("k").alias("chunk_no"),
                    F.when(zero_start, F.lit(0)).otherwise(F.col("start_pos") + 1).alias("first_pos"),
                    F.col("end_pos").alias("last_pos"), F.col("omega").alias("rotation_omega"))
    before = r.where(~zero_start).select(
        "file_handle_id", F.lit("walk").alias("chunk_kind"), (F.col("k") - F.col("_z")).alias("chunk_no"),
        F.coalesce(F.col("_prev_end") + 1, F.lit(0)).alias("first_pos"), F.col("start_pos").alias("last_pos"),
        F.lit(None).cast("double").alias("rotation_omega"))
    tail = r.where(F.col("k") == F.col("_K")).select(
        "file_handle_id", F.lit("walk").alias("chunk_kind"), (F.col("_K") - F.col("_z") + 1).alias("chunk_no"),
        (F.col("end_pos") + 1).alias("first_pos"), F.lit(None).cast("bigint").alias("last_pos"),
        F.lit(None).cast("double").alias("rotation_omega"))
    no_turn = lengths.join(rotations.select("file_handle_id").distinct(), "file_handle_id", "left_anti").select(
        "file_handle_id", F.lit("walk").alias("chunk_kind"), F.lit(1).alias("chunk_no"),
        F.lit(0).cast("bigint").alias("first_pos"), F.lit(None).cast("bigint").alias("last_pos"),
        F.lit(None).cast("double").alias("rotation_omega"))
    specs = turn.unionByName(before).unionByName(tail).unionByName(no_turn)
    sized = specs.join(lengths.select("file_handle_id", "n"), "file_handle_id", "inner")
    last = F.least(F.coalesce(F.col("last_pos"), F.col("n") - 1), F.col("n") - 1)
    out = sized.select("file_handle_id", "chunk_kind", F.col("chunk_no").cast("int").alias("chunk_no"),
                       F.col("first_pos").cast("bigint").alias("first_pos"),
                       last.cast("bigint").alias("last_pos"), "rotation_omega")
    return out.where(F.col("first_pos") <= F.col("last_pos"))


def chunk_rows(chunks: DataFrame) -> DataFrame:
    """One row per grid position with its chunk: ``file_handle_id, pos, chunk_kind, chunk_no``."""
    return chunks.select("file_handle_id", F.explode(F.sequence("first_pos", "last_pos")).alias("pos"),
                         "chunk_kind", "chunk_no")


def window_ranges(chunks: DataFrame, params: GaitParams = GaitParams()) -> DataFrame:
    """Analysis windows of every chunk, numbered per file over chunks then offsets.

    A chunk of fewer than ``0.5 * fs`` rows gives no window; a shorter-than-window chunk or a turn
    gives one window of the whole chunk; otherwise windows of ``window_size`` rows start every
    ``step_rows`` rows while start + size < n (so the window ending exactly at the end is not cut).
    """
    size, step = params.window_size, params.step_rows
    n = F.col("last_pos") - F.col("first_pos") + 1
    whole = (n < size) | ((F.col("chunk_kind") == "rotation") & (F.col("rotation_omega") > 0))
    offsets = (F.when(whole, F.array(F.lit(0).cast("bigint")))
                .when(n > size, F.sequence(F.lit(0).cast("bigint"), (n - size - 1).cast("bigint"),
                                           F.lit(step).cast("bigint")))
                .otherwise(F.array().cast("array<bigint>")))
    rows = chunks.where(n >= F.lit(params.min_chunk_rows)).select(
        "*", n.alias("_n"), whole.alias("_whole"), F.explode(offsets).alias("_off"))
    length = F.when(F.col("_whole"), F.col("_n")).otherwise(F.lit(size))
    w = Window.partitionBy("file_handle_id").orderBy("first_pos", "_off")
    return rows.select(
        "file_handle_id", "chunk_kind", "chunk_no", "rotation_omega",
        (F.col("first_pos") + F.col("_off")).alias("start_row"), length.cast("int").alias("n_rows"),
        F.row_number().over(w).cast("int").alias("window_no"))


def window_samples(ranges: DataFrame, arrays: DataFrame) -> DataFrame:
    """Attach the window's samples (slices of the file arrays) and its time bounds.

    Output: ``file_handle_id, window, window_no, chunk_kind, chunk_no, n_rows, window_start,
    window_end, window_size, rotation_omega, td, x, y, z, aa`` (arrays).
    """
    # the ranges are the small side: hashed, so that the arrays need no sorting
    j = ranges.hint("shuffle_hash").join(arrays, "file_handle_id", "inner")
    start = (F.col("start_row") + 1).cast("int")
    sl = {c: F.slice(F.col(c), start, F.col("n_rows")) for c in ("td", "x", "y", "z", "aa")}
    out = j.select("file_handle_id", "window_no", "chunk_kind", "chunk_no", "n_rows", "rotation_omega",
                   *[sl[c].alias(c) for c in sl])
    first_td = F.element_at(F.col("td"), 1)
    last_td = F.element_at(F.col("td"), -1)
    return out.select(
        "file_handle_id", F.concat(F.lit("window_"), F.col("window_no").cast("string")).alias("window"),
        "window_no", "chunk_kind", "chunk_no", "n_rows",
        first_td.alias("window_start"), last_td.alias("window_end"), (last_td - first_td).alias("window_size"),
        "rotation_omega", "td", "x", "y", "z", "aa")
