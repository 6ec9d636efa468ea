"""Recording catalogue: scans, id lookups, de-duplication and the standardised (record, file) table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.sources.tables import FILE_COLUMNS

# which file columns each study version exports: names containing this text
VERSION_FILE_PATTERN = {
    "STUDY_V1": "deviceMotion",
    "MS_ACTIVE": "deviceMotion",
    "STUDY_V2": "json",
    "STUDY_PASSIVE": "json",
}
PASSIVE_VERSION = "STUDY_PASSIVE"

CATALOGUE_COLUMNS = ["recordId", "healthCode", "appVersion", "phoneInfo", "createdOn", "sourceTable",
                     *FILE_COLUMNS]

# a list of ids up to this length is shipped to every task with the plan; longer lists are joined
BROADCAST_ID_LIMIT = 200_000


def apple_rows(walk_records: DataFrame) -> DataFrame:
    """Rows recorded on Apple phones: phoneInfo contains 'iPhone' or 'iOS' (case-sensitive)."""
    p = F.col("phoneInfo")
    return walk_records.where(p.contains("iPhone") | p.contains("iOS"))


def rows_matching(walk_records: DataFrame, column: str, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Catalogue rows whose ``column`` equals one of ``ids`` (repeats in ``ids`` do not multiply).

    ``ids`` is either a list (its length is known, so up to ``BROADCAST_ID_LIMIT`` values are
    broadcast) or a DataFrame with that column (semi-joined; the planner picks the strategy).
    """
    spark = walk_records.sparkSession
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(column)).where(F.col(column).isNotNull()).distinct()
        return walk_records.join(keys, on=column, how="left_semi")
    values = sorted({v for v in ids if v is not None})
    keys = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(column, T.StringType())]))
    if len(values) <= BROADCAST_ID_LIMIT:
        keys = F.broadcast(keys)
    return walk_records.join(keys, on=column, how="left_semi")


def first_row_per_record(walk_records: DataFrame) -> DataFrame:
    """One row per recordId; if copies differ, the one with smallest uploadDate, then createdOn.

    A grouped ``min_by`` combines partial results in every task before the exchange.
    """
    cols = [c for c in walk_records.columns if c != "recordId"]
    best = walk_records.groupBy("recordId").agg(
        F.min_by(F.struct(*cols), F.struct(F.col("uploadDate"), F.col("createdOn"),
                                           F.col("phoneInfo"), F.col("healthCode"))).alias("r"))
    return best.select("recordId", *[F.col(f"r.{c}").alias(c) for c in cols])


def _check_version(version):
    known = F.col("sourceTable").isin(*VERSION_FILE_PATTERN.keys())
    return F.when(known, version).otherwise(
        F.raise_error(F.concat(F.lit("unknown study version: "), F.coalesce(version, F.lit("null")))))


def standard_catalogue(walk_records: DataFrame, motion_files: DataFrame,
                       apple_only: bool = True) -> DataFrame:
    """One row per catalogue row and file column of its version, with test type and file lookup.

    Rows with a null handle stay (they become 'ERROR: Empty Filepath' later); an unknown
    ``sourceTable`` fails the job.  ``file_found`` says whether ``motion_files`` holds the handle.
    """
    base = apple_rows(walk_records) if apple_only else walk_records
    ids = ["recordId", "healthCode", "appVersion", "phoneInfo", "createdOn", "sourceTable"]
    long = base.select(*ids, *FILE_COLUMNS).unpivot(ids, list(FILE_COLUMNS), "file_column", "file_handle_id")
    version = _check_version(F.col("sourceTable"))
    pattern = F.col("sourceTable")
    chosen = None
    for v, text in VERSION_FILE_PATTERN.items():
        cond = (pattern == v) & F.col("file_column").contains(text)
        chosen = cond if chosen is None else (chosen | cond)
    # rows of an unknown version pass the filter so that the version check fails the job on them
    unknown = ~F.col("sourceTable").isin(*VERSION_FILE_PATTERN.keys())
    picked = long.where(chosen | unknown).withColumn("table_version", version)
    test_type = F.when(F.col("file_column").contains("rest") | F.col("file_column").contains("balance"),
                       F.lit("balance")).otherwise(F.lit("walking"))
    # file handles are unique in motion_files, so the lookup cannot multiply rows; rows without a
    # handle skip the join (in a shuffle all null keys would meet in one task)
    handles = motion_files.select(F.col("file_handle_id").alias("_h"))
    with_handle = picked.where(F.col("file_handle_id").isNotNull())
    found = with_handle.join(handles, with_handle["file_handle_id"] == handles["_h"], "left").withColumn(
        "file_found", F.col("_h").isNotNull())
    missing = picked.where(F.col("file_handle_id").isNull()).withColumn("file_found", F.lit(False))
    cols = ["recordId", "healthCode", "appVersion", "phoneInfo", "createdOn", "table_version", "file_column",
            test_type.alias("test_type"), "file_handle_id", "file_found"]
    return found.select(*cols).unionByName(missing.select(*cols))


def new_records(catalogue: DataFrame, previous: DataFrame) -> DataFrame:
    """Catalogue rows whose recordId is not among the previous output's non-null recordIds."""
    seen = previous.select("recordId").where(F.col("recordId").isNotNull()).distinct()
    return catalogue.join(seen, on="recordId", how="left_anti")
