"""Typed readers for the study tables (one Parquet folder or file per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "walk_records": [
        ("recordId", "string"), ("healthCode", "string"), ("appVersion", "string"),
        ("phoneInfo", "string"), ("createdOn", "bigint"), ("uploadDate", "string"),
        ("sourceTable", "string"), ("deviceMotion_walking_outbound", "bigint"),
        ("deviceMotion_walking_rest", "bigint"), ("walk_motion_json", "bigint"),
        ("balance_motion_json", "bigint"),
    ],
    "motion_files": [
        ("file_handle_id", "bigint"), ("fileName", "string"), ("contentMd5", "string"),
        ("contentSize", "bigint"), ("body", "string"),
    ],
    "profiles_v1": [
        ("age", "string"), ("healthCode", "string"), ("inferred_diagnosis", "boolean"),
        ("gender", "string"), ("dataGroups", "string"),
    ],
    "ms_enrollment": [
        ("healthCode", "string"), ("dataGroups", "string"), ("gender_json_answer", "string"),
    ],
    "ms_profiles": [("healthCode", "string"), ("demographics_age", "double")],
    "baseline_survey": [
        ("birthYear", "int"), ("createdOn", "bigint"), ("healthCode", "string"),
        ("diagnosis", "string"), ("sex", "string"), ("dataGroups", "string"),
    ],
    "model_scores": [
        ("healthCode", "string"), ("recordId", "string"), ("model", "string"), ("scoredOn", "bigint"),
        ("probability", "double"),
    ],
}

FILE_COLUMNS = ("deviceMotion_walking_outbound", "deviceMotion_walking_rest",
                "walk_motion_json", "balance_motion_json")


def table_location(tables_dir: str, name: str) -> str:
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a study table with the declared column names and types (extra columns dropped)."""
    df = spark.read.parquet(table_location(tables_dir, name))
    cols = SCHEMAS.get(name)
    if cols is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols])


class StudyTables:
    """Lazy access to the study tables below one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def read_delimited(spark: SparkSession, path: str, schema: str | None = None,
                   index_column: bool = True) -> DataFrame:
    """Read an exported CSV or TSV table (tab-separated when the name contains '.tsv').

    The header row names the columns; ``index_column`` drops the first column (a row index written
    by the exporting tool).  With ``schema`` (DDL text) the listed columns get those types.
    """
    sep = "\t" if ".tsv" in path else ","
    df = spark.read.option("header", "true").option("sep", sep).option("mode", "PERMISSIVE").csv(path)
    if index_column and df.columns:
        df = df.drop(df.columns[0])
    if schema:
        types = [part.strip().split(None, 1) for part in schema.split(",") if part.strip()]
        df = df.select(*[F.col(c).try_cast(t).alias(c) if c in dict(types) else F.col(c)
                         for c in df.columns for t in [dict(types).get(c, "string")]])
    return df
