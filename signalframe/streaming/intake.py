"""Streaming intake of newly arriving catalogue rows.

Catalogue files landing in a folder are read as a file stream (oldest first).  Each recording is
kept once: a stateful de-duplication on ``recordId`` (its state lives in the checkpoint) passes only
the first row seen of every recording, and the rows go to a Parquet file sink, whose commit log makes
each micro-batch land exactly once.  The checkpoint also records which source files were consumed, so a
restarted stream neither skips nor re-reads a file.  Event time plays no part: late recordings are
kept, so the de-duplication state holds every recordId seen, in a store on disk.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.sources import catalogue as C
from signalframe.sources.tables import FILE_COLUMNS, SCHEMAS, table_location
from signalframe.storage import table_path

OUTPUT_SCHEMA = T.StructType([T.StructField("recordId", T.StringType()),
                              T.StructField("healthCode", T.StringType()),
                              T.StructField("table_version", T.StringType()),
                              T.StructField("createdOn", T.LongType()),
                              T.StructField("file_count", T.IntegerType())])


def catalogue_schema() -> T.StructType:
    return T.StructType([T.StructField(c, _spark_type(t)) for c, t in SCHEMAS["walk_records"]])


def _spark_type(name: str) -> T.DataType:
    return {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
            "double": T.DoubleType(), "boolean": T.BooleanType()}[name]


def file_count() -> Column:
    """Number of non-null file handles among the file columns the row's study version uses."""
    total = None
    for column in FILE_COLUMNS:
        used = None
        for version, text in C.VERSION_FILE_PATTERN.items():
            if text in column:
                cond = F.col("sourceTable") == version
                used = cond if used is None else (used | cond)
        term = F.when(used & F.col(column).isNotNull(), 1).otherwise(0)
        total = term if total is None else total + term
    return total.cast("int")


def intake_rows(rows: DataFrame) -> DataFrame:
    """The intake columns of catalogue rows (one per input row)."""
    return rows.select("recordId", "healthCode", F.col("sourceTable").alias("table_version"), "createdOn",
                       file_count().alias("file_count"))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB instead of executor memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def first_arrivals(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1, file_pattern: str | None = None) -> DataFrame:
    """Stream of the first catalogue row of every recording, files in the order of their arrival."""
    reader = spark.readStream.schema(catalogue_schema()).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source_dir).dropDuplicates(["recordId"])


def catalogue_location(tables_dir: str) -> tuple[str, str | None]:
    """Folder to stream the catalogue table from, and the file name to watch if the table is a single file."""
    source = table_location(tables_dir, "walk_records")
    if source.endswith(".parquet") and os.path.isfile(source):
        return os.path.dirname(source), os.path.basename(source)
    return source, None


def start_intake(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                 files_per_batch: int = 1, file_pattern: str | None = None,
                 every: str | None = None):
    """Start the intake stream and return the running query.

    ``every`` (e.g. ``"5 minutes"``) keeps it running with a micro-batch at that interval; without it
    the stream drains the files present now and stops.
    """
    stream = intake_rows(first_arrivals(spark, source_dir, files_per_batch, file_pattern))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    with state_on_disk(spark):
        return writer.start()


def ingest_catalogue(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                     files_per_batch: int = 1, file_pattern: str | None = None) -> DataFrame:
    """Drain the catalogue files now in ``source_dir`` into ``output_path`` and return the table.

    ``file_pattern`` restricts the stream to matching file names.  Safe to call again after a stop
    (or with new files): progress and the seen recordIds live in ``checkpoint_path``.
    """
    start_intake(spark, source_dir, output_path, checkpoint_path, files_per_batch, file_pattern).awaitTermination()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output_path)


def catalogue_stream_ingest(spark: SparkSession, tables_dir: str, run_name: str | None = None) -> DataFrame:
    """Stream the catalogue table's files into a stored intake table (one row per recording)."""
    base = table_path(spark, f"catalogue_intake_{run_name or uuid.uuid4().hex}")
    source, pattern = catalogue_location(tables_dir)
    return ingest_catalogue(spark, source, f"{base}/table", f"{base}/checkpoint", file_pattern=pattern)


CATALOGUE_STREAM_INGEST_SQL = """
SELECT recordId, any_value(healthCode) AS healthCode, any_value(sourceTable) AS table_version,
       any_value(createdOn) AS createdOn,
       CAST(any_value(
         CASE WHEN sourceTable IN ('STUDY_V1', 'MS_ACTIVE') THEN
                (deviceMotion_walking_outbound IS NOT NULL)::INT + (deviceMotion_walking_rest IS NOT NULL)::INT
              WHEN sourceTable IN ('STUDY_V2', 'STUDY_PASSIVE') THEN
                (walk_motion_json IS NOT NULL)::INT + (balance_motion_json IS NOT NULL)::INT
              ELSE 0 END) AS INTEGER) AS file_count
FROM walk_records GROUP BY recordId
"""
