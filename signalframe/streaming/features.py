"""Gait features of recordings as their catalogue rows arrive.

Each micro-batch builds the labelled window features of its new recordings and writes them to a folder of its own,
named by the number of the batch. A batch that is repeated after a stop replaces its folder, so every recording is in
the table once, whatever was interrupted. Which recordings were seen is kept by the stream's state store, on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from signalframe.params import GaitParams
from signalframe.plans import gait as G
from signalframe.sources import catalogue as C
from signalframe.sources.tables import StudyTables
from signalframe.storage import run_path
from signalframe.streaming.intake import catalogue_location, first_arrivals, state_on_disk


def write_batch(spark: SparkSession, batch: DataFrame, number: int, tables_dir: str, output_path: str, params: GaitParams) -> None:
    """Features of the recordings of one micro-batch."""
    # the batch is read once: its recordings are new only to the first reader.  They are read again in the caller's
    # session, as that of the stream plans without adaptive execution: each shuffle would keep all its partitions
    path = run_path(spark, "arrived")
    batch.write.parquet(path)
    arrived = spark.read.schema(batch.schema).parquet(path)
    tables = StudyTables(spark, tables_dir)
    rows = G.labelled_rows(tables, C.standard_catalogue(arrived, tables.motion_files), params)
    rows.write.mode("overwrite").parquet(f"{output_path}/batch={number}")


def start_features(spark: SparkSession, source_dir: str, tables_dir: str, output_path: str, checkpoint_path: str, files_per_batch: int | None = None,
                   file_pattern: str | None = None, every: str | None = None, params: GaitParams = GaitParams()):
    """Start the stream over the catalogue files in ``source_dir`` and return the running query.

    ``tables_dir`` holds the motion files. ``every`` (e.g. ``"5 minutes"``) keeps the stream running; without it the
    files present now are processed and the stream ends. Calling again with the same ``checkpoint_path`` goes on.
    Every batch scans the motion files once, so it takes all catalogue files that wait, unless ``files_per_batch`` is set.
    """
    stream = first_arrivals(spark, source_dir, files_per_batch, file_pattern)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda batch, number: write_batch(spark, batch, number, tables_dir, output_path, params))
    with state_on_disk(spark):
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def read_streamed(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).drop("batch")


def streamed_gait_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled window features of every recording, built while the catalogue is read as a stream."""
    source, pattern = catalogue_location(tables_dir)
    base = run_path(spark, f"streamed-{uuid.uuid4().hex[:8]}")
    start_features(spark, source, tables_dir, f"{base}/table", f"{base}/checkpoint", file_pattern=pattern).awaitTermination()
    return read_streamed(spark, f"{base}/table")
