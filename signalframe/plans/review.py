"""Recordings for visual review: the series behind a model's most and least certain scores.

Query functions take ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.plans import gait as G
from signalframe.sources import catalogue as C
from signalframe.sources import motion as M
from signalframe.sources.tables import StudyTables
from signalframe.storage import cut_lineage

TOP, BOTTOM, MIDDLE = 10, 30, 10

#: Catalogue column of the walk file, by study version.
WALK_FILE = {"STUDY_V1": "deviceMotion_walking_outbound", "MS_ACTIVE": "deviceMotion_walking_outbound",
             "STUDY_V2": "walk_motion_json", "STUDY_PASSIVE": "walk_motion_json"}


def recordings_to_review(scores: DataFrame, top: int = TOP, bottom: int = BOTTOM, middle: int = MIDDLE) -> DataFrame:
    """(model, group, recordId): per model the highest, the lowest and the undecided recordings, ties by id.

    A recording scored in several runs has its latest score, of equally late ones the highest.
    """
    latest = (scores.where("recordId is not null and probability is not null").groupBy("model", "recordId")
              .agg(F.max(F.struct("scoredOn", "probability"))["probability"].alias("p")))
    lists = []
    for name, rows, order, n in (("top", latest, F.desc("p"), top), ("bottom", latest, F.asc("p"), bottom),
                                 ("middle", latest.where("p = 0.5"), F.asc("p"), middle)):
        place = F.row_number().over(Window.partitionBy("model").orderBy(order, "recordId"))
        lists.append(rows.withColumn("_place", place).where(F.col("_place") <= n).select("model", F.lit(name).alias("group"), "recordId"))
    return lists[0].unionByName(lists[1]).unionByName(lists[2])


def review_series_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample of the walk files of the recordings to review; a recording without samples keeps one row.

    The lists hold at most 50 recordings per model, so their file handles enter the scan of the motion files as a
    filter: files of other recordings are neither read nor parsed.
    """
    t = StudyTables(spark, tables_dir)
    picked = cut_lineage(recordings_to_review(t.model_scores))
    handle = F.coalesce(*[F.when(F.col("sourceTable") == v, F.col(c)) for v, c in WALK_FILE.items()])
    records = C.first_row_per_record(C.rows_matching(t.walk_records, "recordId", picked))
    wanted = cut_lineage(picked.join(records.select("recordId", handle.alias("file_handle_id")), "recordId", "left"))
    handles = [r[0] for r in wanted.where("file_handle_id is not null").select("file_handle_id").distinct().collect()]
    files = t.motion_files.select("file_handle_id", "body").where(F.col("file_handle_id").isin(handles))
    samples = G.samples_of(M.sensor_series(M.parse_motion_files(files)))
    return wanted.join(samples, "file_handle_id", "left").select("model", "group", "recordId", "sensor", "td", "x", "y", "z", "aa")
