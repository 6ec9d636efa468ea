"""Window labels (walk / rest / rotation) and the window table with one row per failed file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.params import GaitParams


def label_windows(df: DataFrame, params: GaitParams = GaitParams()) -> DataFrame:
    """Set ``gait_segment`` and fill a missing ``y_energy_freeze_index`` with threshold + 1.

    'rest' when (loco index < loco threshold or energy index > energy threshold) and the window lasts
    at least ``min_rest_window_s``; otherwise 'walk', or 'rotation' for a walk window with a turn
    speed.  Error rows get null label and index.  Labelling labelled rows again changes nothing
    (the filled value stays above the threshold).
    """
    err = F.col("error_type").isNotNull()
    e_filled = F.coalesce(F.col("y_energy_freeze_index"), F.lit(params.energy_threshold + 1.0))
    rest = (((F.col("y_loco_freeze_index") < F.lit(params.loco_threshold))
             | (e_filled > F.lit(params.energy_threshold)))
            & (F.col("window_size") >= F.lit(params.min_rest_window_s)))
    seg = F.when(rest, F.lit("rest")).otherwise(F.lit("walk"))
    seg = F.when((seg == "walk") & (F.col("rotation_omega") > 0), F.lit("rotation")).otherwise(seg)
    return (df.withColumn("y_energy_freeze_index", F.when(err, F.lit(None).cast("double")).otherwise(e_filled))
              .withColumn("gait_segment", F.when(err, F.lit(None).cast("string")).otherwise(seg)))


def rows_with_errors(catalogue_errors: DataFrame, windows: DataFrame, meta_cols: list[str]) -> DataFrame:
    """Window rows of good catalogue rows plus one error row per failed catalogue row.

    ``catalogue_errors`` has ``meta_cols``, ``file_handle_id`` and ``error_type``; ``windows`` is keyed
    by ``file_handle_id``.  A good file without windows contributes no row; repeated catalogue rows
    repeat their rows.
    """
    good = catalogue_errors.where(F.col("error_type").isNull()).select(*meta_cols, "file_handle_id")
    bad = catalogue_errors.where(F.col("error_type").isNotNull()).select(*meta_cols, "error_type")
    win = good.join(windows, "file_handle_id", "inner").drop("file_handle_id").withColumn(
        "error_type", F.lit(None).cast("string"))
    return bad.unionByName(win, allowMissingColumns=True)
