"""Per-recording / per-person statistics of window rows, and the metadata that goes with them.

Walking windows (label 'walk', at least 5 s long) and turning windows (label 'rotation') are
summarised separately: median, sample standard deviation and interquartile range of every measure,
named ``{median|std|iqr}_{column}``; a group appears when either part has rows.

The quantiles are exact (see ``operators.quantiles``) and stay distributed when one person holds a
large share of all windows: values are exploded to a long table keyed by (group, column) and each
group is bracketed by a mergeable sketch before the exact pick.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions.columns import nan_to_null, phone_model
from signalframe.operators.quantiles import grouped_quantiles_long, grouped_mode

# always-present helper column: every group of the input keeps a row in the long table
_PRESENT = "__rows__"


def not_rest(rows: DataFrame) -> DataFrame:
    """Rows whose label is not 'rest' (error rows, with a null label, stay)."""
    return rows.where(~F.col("gait_segment").eqNullSafe(F.lit("rest")))


def window_statistics(rows: DataFrame, keys: Sequence[str], walk_columns: Sequence[str],
                      rotation_columns: Sequence[str] = ("rotation_omega",),
                      min_window_s: float = 5.0) -> DataFrame:
    """Walking-part statistics full-outer-joined with turning-part statistics on ``keys``.

    ``rows`` are labelled window rows (rest and error windows may be present; they join neither
    part).  Both parts go through one long table and one grouped pass: a key is present when it has a
    row in either part, and each part's columns are summarised over that part's rows only, which is
    what the full outer join of two separate summaries gives, without scanning the rows twice.
    """
    keys = list(keys)
    is_walk = (F.col("gait_segment") == "walk") & (F.col("window_size") >= F.lit(min_window_s))
    is_rot = F.col("gait_segment") == "rotation"

    def pairs(cols: Sequence[str]) -> Column:
        return F.array(*[F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("v"))
                         for c in [*cols, _PRESENT]])

    src = rows.where(is_walk | is_rot).withColumn(_PRESENT, F.lit(1.0))
    long = (src.select(*keys, F.explode(F.when(is_walk, pairs(walk_columns))
                                        .otherwise(pairs(rotation_columns))).alias("_kv"))
               .select(*keys, "_kv.column", "_kv.v").where(F.col("v").isNotNull()))
    stats = grouped_quantiles_long(long, keys + ["column"], (0.25, 0.5, 0.75))
    aggs: list[Column] = []
    for c in [*walk_columns, *rotation_columns]:
        is_c = F.col("column") == F.lit(c)
        aggs += [F.max(F.when(is_c, F.col("q1"))).alias(f"median_{c}"),
                 F.max(F.when(is_c, F.col("std"))).alias(f"std_{c}"),
                 F.max(F.when(is_c, F.col("q2") - F.col("q0"))).alias(f"iqr_{c}")]
    return stats.groupBy(*keys).agg(*aggs)


def first_row_per_recording(rows: DataFrame, keys: Sequence[str] = ("recordId",)) -> DataFrame:
    """One row per key: the row of smallest window_start (nulls last), ties broken by columns."""
    cols = [c for c in rows.columns if c not in keys]
    order = F.struct(F.col("window_start").isNull().alias("a"), F.col("window_start").alias("b"),
                     F.col("test_type").alias("c"), F.col("table_version").alias("d"),
                     F.col("window").alias("e"))
    best = rows.groupBy(*keys).agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def recording_metadata(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: number of distinct recordings, most common phone (as a model class) and app version.

    Modes count (group, value) pairs first, so a large group is spread over many tasks; ties go to
    the smallest text; nulls are not counted.
    """
    keys = list(keys)
    firsts = first_row_per_recording(rows)
    n = firsts.groupBy(*keys).agg(F.count_distinct("recordId").cast("bigint").alias("nrecords"))
    phone = grouped_mode(firsts, keys, "phoneInfo")
    app = grouped_mode(firsts, keys, "appVersion", "app_version")
    out = n.join(phone, keys, "left").join(app, keys, "left")
    return out.select(*keys, "nrecords", phone_model(F.col("phoneInfo")).alias("phone_model"), "app_version")
