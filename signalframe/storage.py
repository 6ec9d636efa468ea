"""Where jobs write their tables and cut lineage.

Written tables go below the shared folder the cluster names in ``spark.checkpoint.dir``; a session
without that setting (a laptop, a test) gets a fresh folder of its own once.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "signalframe.output.dir"

#: Run folder of each Spark application, made on first use.
_RUN_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Order: ``signalframe.output.dir`` session setting, the context's checkpoint folder,
    ``spark.checkpoint.dir``; when none is set, a new local folder is made and registered as the
    checkpoint folder; that fallback exists for single-machine sessions only, a cluster session
    without a shared folder is refused.
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir (or signalframe.output.dir) to a folder every "
                         "executor can reach")
    local = tempfile.mkdtemp(prefix="signalframe-")
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        shared_dir(spark)


def table_path(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark).rstrip('/')}/signalframe/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``dynamic=True`` replaces only the partitions present in ``df`` (one output per partition
    value, earlier outputs of other values kept).
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            writer.parquet(path)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    else:
        writer.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (shared folder), for plans reused by several later steps."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_path(spark: SparkSession, name: str) -> str:
    """A new path below this application's own run folder in the shared folder, never used before."""
    app = spark.sparkContext.applicationId
    if app not in _RUN_DIRS:
        _RUN_DIRS[app] = table_path(spark, f"run-{uuid.uuid4().hex}")
    return f"{_RUN_DIRS[app]}/{name}-{uuid.uuid4().hex[:12]}"


def spool(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once into a Parquet table of the run folder and read that table.

    For results that several later steps use: unlike a checkpoint, each step reads only the columns
    it needs, and a lost executor costs a re-read instead of a recomputation. The tables stay until
    ``remove_run_tables``.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_run_tables(spark: SparkSession) -> None:
    """Delete this application's run folder; DataFrames that still read from it stop working."""
    folder = _RUN_DIRS.pop(spark.sparkContext.applicationId, None)
    if folder:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
