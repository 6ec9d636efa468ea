"""Exact grouped statistics that stay distributed when one group holds a large share of the rows.

``percentile``/``median`` aggregates keep every distinct value of a group in one task's buffer, so a
single very active person (or a global quantile, where the whole table is one group) would end up in
one task.  Here exact linearly-interpolated quantiles come from running counts:

1. equal values of a group become one row with their number, so a value that many rows share costs
   one row;
2. these rows are dealt to tasks by ranges of (group, value); a large group simply spans several;
3. the number of rows before each value is its running count within the task's share plus the sizes
   of the group's earlier shares, and the values whose counts enclose a wanted rank are picked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.functions.columns import nan_to_null
from signalframe.storage import spool


def to_long(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
            column_name: str = "column", value_name: str = "v") -> DataFrame:
    """(keys..., column, v) rows, one per non-null value of each listed column."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias(column_name), nan_to_null(F.col(c).cast("double")).alias(value_name))
        for c in value_cols]))
    return (df.select(*keys, pairs.alias("_kv"))
              .select(*keys, f"_kv.{column_name}", f"_kv.{value_name}")
              .where(F.col(value_name).isNotNull()))


def grouped_quantiles_long(long: DataFrame, keys: Sequence[str], probs: Sequence[float],
                           value: str = "v", with_std: bool = True) -> DataFrame:
    """Exact quantiles per group of a long table.

    Returns ``keys + [n, std (optional), q0, q1, ...]`` with ``qi`` the linearly interpolated
    ``probs[i]`` quantile (the pandas / SQL ``quantile_cont`` definition).
    """
    keys = list(keys)
    counts = (long.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v"))
                  .agg(F.count(F.lit(1)).alias("_c")))
    # groups as one key: a null group is a group
    dealt = counts.select(F.struct(*keys).alias("_k"), "_v", "_c").repartitionByRange("_k", "_v")
    rows = spool(dealt.withColumn("_share", F.spark_partition_id()), "value-counts")

    shares = rows.groupBy("_k", "_share").agg(F.sum("_c").alias("_n"), F.sum(F.col("_c") * F.col("_v")).alias("_s"),
                                              F.count(F.lit(1)).alias("_d"))
    group = Window.partitionBy("_k")
    earlier = group.orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("_k", "_share", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_n").over(group).alias("n"), (F.sum("_s").over(group) / F.sum("_n").over(group)).alias("_mean"),
                           F.sum("_d").over(group).alias("_distinct"))
    ahead = Window.partitionBy("_k", "_share").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_ahead", F.coalesce(F.sum("_c").over(ahead), F.lit(0))).join(shares, ["_k", "_share"])
    first = F.col("_before") + F.col("_ahead")

    def at(rank: Column) -> Column:
        return F.max(F.when((first <= rank) & (rank < first + F.col("_c")), F.col("_v")))

    picks = [F.first("n").alias("n"), F.first("_distinct").alias("_distinct"),
             F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("_mean"), F.lit(2.0))).alias("_squares")]
    for i, p in enumerate(probs):
        rank = F.lit(float(p)) * (F.col("n") - 1)
        picks += [at(F.floor(rank)).alias(f"_lo{i}"), at(F.ceil(rank)).alias(f"_hi{i}")]
    found = placed.groupBy("_k").agg(*picks)
    n = F.col("n")
    std = F.when(n > 1, F.when(F.col("_distinct") == 1, F.lit(0.0)).otherwise(F.sqrt(F.col("_squares") / (n - 1))))
    quantiles = []
    for i, p in enumerate(probs):
        rank, low, high = F.lit(float(p)) * (n - 1), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        quantiles.append((low + (rank - F.floor(rank)) * (high - low)).alias(f"q{i}"))
    return found.select(*[F.col("_k")[k].alias(k) for k in keys], "n", *[std.alias("std")] * with_std, *quantiles)


def grouped_stats(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                  probs: Sequence[float] = (0.25, 0.5, 0.75), with_std: bool = True) -> DataFrame:
    """Long result ``keys + [column, n, std, q0..]`` for every listed column."""
    long = to_long(df, keys, value_cols)
    return grouped_quantiles_long(long, list(keys) + ["column"], probs, with_std=with_std)


def quantiles_of(df: DataFrame, value_col: str, probs: Sequence[float],
                 keys: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of one column, per group of ``keys`` (or over the whole table)."""
    long = (df.select(*keys, nan_to_null(F.col(value_col).cast("double")).alias("v"))
              .where(F.col("v").isNotNull()))
    if not keys:
        long = long.withColumn("_all", F.lit(1))
        res = grouped_quantiles_long(long, ["_all"], probs, with_std=False)
        return res.drop("_all")
    return grouped_quantiles_long(long, list(keys), probs, with_std=False)


def grouped_mode(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Most frequent non-null value of ``col`` per group, ties to the smallest value.

    Counted per (group, value) first, so a large group is spread over as many tasks as it has values.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(col), F.struct((-F.col("_n")).alias("a"), F.col(col).alias("b"))).alias(alias or col))
