"""Reports on intake, data quality and repeated measurement, built on the window features.

Query functions take ``(spark, tables_dir)``.  A recording here is one test of a catalogue row (walking
or balance); catalogue rows that an export repeats count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.functions.columns import phone_model
from signalframe.operators.quantiles import grouped_mode
from signalframe.params import AXES, GaitParams
from signalframe.plans import gait as G
from signalframe.sources import catalogue as C
from signalframe.sources.tables import StudyTables
from signalframe.storage import spool

DEFAULT = GaitParams()
DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS
#: Phones whose clock was reset report times before this one (1971-01-01 UTC).
CLOCK_RESET_MS = 365 * DAY_MS
RECORDING = ["recordId", "test_type"]


def participant_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each version's monthly joiners who still record, by weeks since joining.

    Recordings are first reduced to the earliest and latest of each calendar week: these two name every
    week since joining that the recordings between them fall into, so a very active person costs no
    more than a few rows a week.
    """
    person = ["table_version", "healthCode"]
    weekly = (StudyTables(spark, tables_dir).walk_records.where(F.col("createdOn") >= CLOCK_RESET_MS)
              .groupBy(F.col("sourceTable").alias("table_version"), "healthCode", F.floor(F.col("createdOn") / WEEK_MS))
              .agg(F.min("createdOn").alias("first"), F.max("createdOn").alias("last"))
              .withColumn("joined", F.min("first").over(Window.partitionBy(*person))))
    week = lambda c: F.floor((F.col(c) - F.col("joined")) / WEEK_MS).cast("int")
    month = F.date_format(F.date_from_unix_date(F.floor(F.col("joined") / DAY_MS).cast("int")), "yyyy-MM")
    active = weekly.select(*person, month.alias("cohort_month"), F.explode(F.array(week("first"), week("last"))).alias("week")).distinct()
    counts = active.groupBy("table_version", "cohort_month", "week").agg(F.count(F.lit(1)).alias("active"))
    # everyone records in the week of joining
    size = F.max(F.when(F.col("week") == 0, F.col("active"))).over(Window.partitionBy("table_version", "cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("active") / F.col("cohort_size"))


PARTICIPANT_RETENTION_SQL = """
WITH r AS (SELECT sourceTable AS table_version, healthCode, createdOn FROM walk_records WHERE createdOn >= 31536000000),
j AS (SELECT table_version, healthCode, min(createdOn) AS joined FROM r GROUP BY ALL),
a AS (SELECT table_version, healthCode, strftime(make_timestamp(joined * 1000), '%Y-%m') AS cohort_month,
             CAST((createdOn - joined) // 604800000 AS INTEGER) AS week FROM r JOIN j USING (table_version, healthCode)),
s AS (SELECT table_version, cohort_month, count(DISTINCT healthCode) AS cohort_size FROM a GROUP BY ALL)
SELECT table_version, cohort_month, week, count(DISTINCT healthCode) AS active, cohort_size,
       count(DISTINCT healthCode) / cohort_size AS share
FROM a JOIN s USING (table_version, cohort_month) GROUP BY table_version, cohort_month, week, cohort_size
"""


def recordings_and_windows(spark: SparkSession, tables_dir: str, params: GaitParams, test_type: str | None = None,
                           **options: bool) -> tuple[DataFrame, DataFrame]:
    """(one row per recording, labelled window and error rows of these recordings)."""
    t = StudyTables(spark, tables_dir)
    listed = C.standard_catalogue(C.first_row_per_record(C.apple_rows(t.walk_records)), t.motion_files)
    recordings = spool(listed.where(F.col("test_type") == test_type) if test_type else listed, "recordings")
    return recordings, G.labelled_rows(t, recordings, params, **options)


def is_long_walk(params: GaitParams) -> Column:
    return (F.col("gait_segment") == "walk") & (F.col("window_size") >= params.min_rest_window_s)


def recording_yield_report(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """How many recordings per version, test and phone give files, usable series, windows and turns."""
    recordings, rows = recordings_and_windows(spark, tables_dir, params, all_measures=False)
    found = rows.groupBy(*RECORDING).agg(
        F.max("error_type").alias("error_type"), F.count("window").alias("windows"), F.count_if(is_long_walk(params)).alias("walks"),
        F.count_if(F.col("gait_segment") == "rotation").alias("turns"))
    # a usable recording without a window has no row
    each = spool(recordings.join(found, RECORDING, "left").withColumn("phone_model", phone_model(F.col("phoneInfo"))), "yield")
    keys = ["table_version", "test_type", "phone_model"]
    counts = each.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("recordings"), F.count("file_handle_id").alias("handles"),
        F.count_if("file_found").alias("files_found"), F.count_if(F.col("error_type").isNull()).alias("usable"),
        F.count_if(F.col("windows") > 0).alias("with_windows"), F.count_if(F.col("walks") > 0).alias("with_walk"),
        F.count_if(F.col("turns") > 0).alias("with_turn"))
    return (counts.withColumn("usable_share", F.col("usable") / F.col("recordings"))
            .join(grouped_mode(each, keys, "error_type", "top_error"), keys, "left"))


def gait_feature_quality(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Share of each usable recording's windows that are too still or too short for gait measures, per axis."""
    recordings, rows = recordings_and_windows(spark, tables_dir, params, with_still=True)
    lacking = {"null_step_share": "avg_step_duration", "null_stride_share": "avg_stride_duration",
               "null_regularity_share": "step_regularity"}
    share = lambda condition: F.avg(F.when(F.col("window").isNotNull(), condition.cast("double")))
    per_axis = [F.struct(F.lit(a).alias("axis"), share(F.col(f"{a}_still")).alias("still_share"),
                         *[share(F.col(f"{a}_{m}").isNull()).alias(name) for name, m in lacking.items()]) for a in AXES]
    found = rows.groupBy(*RECORDING).agg(F.max("error_type").alias("error_type"), F.count("window").alias("windows"),
                                         F.array(*per_axis).alias("axes"))
    none = F.array(*[F.struct(F.lit(a).alias("axis"), *[F.lit(None).cast("double").alias(n) for n in ("still_share", *lacking)])
                     for a in AXES])
    usable = recordings.join(found, RECORDING, "left").where(F.col("error_type").isNull())
    return usable.select("recordId", "table_version", "test_type", "healthCode", F.coalesce("windows", F.lit(0)).alias("n_windows"),
                         F.explode(F.coalesce("axes", none)).alias("a")).select(
        "recordId", "table_version", "test_type", "a.axis", "healthCode", "n_windows", "a.still_share", *[f"a.{n}" for n in lacking])


def activity_bouts(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Timeline of every recording: successive windows of one label merged into bouts of walking, resting and turning.

    The time limit of a recording bounds its number of windows.
    """
    _, rows = recordings_and_windows(spark, tables_dir, params, all_measures=False, with_measured_index=True)
    in_order = Window.partitionBy(*RECORDING).orderBy(F.regexp_extract("window", r"(\d+)$", 1).cast("int"))
    changed = F.coalesce(F.lag("gait_segment").over(in_order) != F.col("gait_segment"), F.lit(True))
    numbered = rows.where("window is not null").withColumn("changed", changed.cast("int")).withColumn("bout", F.sum("changed").over(in_order).cast("int"))
    start, end = F.min("window_start"), F.max("window_end")
    return numbered.groupBy("recordId", "healthCode", "table_version", "test_type", "bout", "gait_segment").agg(
        F.count("window").alias("windows"), start.alias("bout_start"), end.alias("bout_end"), (end - start).alias("duration"),
        F.max("measured_index").alias("peak_freeze_index"))


def recording_medians(rows: DataFrame, measures: list[str], params: GaitParams) -> DataFrame:
    """Median of each measure per walking recording: turn speed over turns, the others over long walks.

    The time limit of a recording bounds its number of windows.
    """
    of = lambda m: F.col("gait_segment") == "rotation" if m == "rotation_omega" else is_long_walk(params)
    return rows.groupBy("recordId").agg(
        *[F.first(c).alias(c) for c in ("healthCode", "table_version", "createdOn")],
        *[F.median(F.when(of(m), F.col(m))).alias(m) for m in measures])


def person_measure_drift(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Change of each person's turn speed and cadence from their first to their last recording."""
    _, rows = recordings_and_windows(spark, tables_dir, params, test_type="walking")
    medians = recording_medians(rows.where(F.col("createdOn") >= CLOCK_RESET_MS), ["rotation_omega", "y_cadence"], params)
    named = {"turn": ("rotation_omega", "turn_speed"), "cadence": ("y_cadence", "cadence")}
    found, out = [], []
    for part, (measure, name) in named.items():
        at = F.when(F.col(measure).isNotNull(), F.struct("createdOn", "recordId"))
        found += [F.count(measure).alias(f"{part}_recordings"), F.min_by(measure, at).alias(f"first_{name}"),
                  F.max_by(measure, at).alias(f"last_{name}")]
        change = F.when(F.col(f"{part}_recordings") > 1, F.col(f"last_{name}") - F.col(f"first_{name}"))
        out += [f"{part}_recordings", f"first_{name}", f"last_{name}", change.alias(f"{name}_change")]
    return (medians.groupBy("healthCode", "table_version").agg(*found)
            .where("turn_recordings + cadence_recordings > 0").select("healthCode", "table_version", *out))


def measure_reliability(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Test-retest reliability of every gait measure: the intraclass correlation of repeated recordings."""
    _, rows = recordings_and_windows(spark, tables_dir, params, test_type="walking")
    measures = ["rotation_omega", *G.feature_columns()]
    values = recording_medians(rows, measures, params).unpivot(["healthCode", "table_version"], measures, "measure", "v")
    return agreement(values)


def agreement(values: DataFrame) -> DataFrame:
    """Intraclass correlation of ``values`` (table_version, measure, healthCode, v), one row per recording.

    Persons with a single value say nothing about agreement and are left out.
    """
    people = spool(values.where("v IS NOT NULL").groupBy("table_version", "measure", "healthCode")
                   .agg(F.count("v").alias("n"), F.avg("v").alias("mean"), (F.var_pop("v") * F.count("v")).alias("within"))
                   .where("n > 1"), "person-means")
    keys = ["table_version", "measure"]
    means = people.groupBy(*keys).agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("all_mean"))
    sums = people.join(means, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("persons"), F.sum("n").alias("recordings"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("all_mean"), F.lit(2.0))).alias("between"), F.sum("within").alias("within"))
    between = F.try_divide("between", F.col("persons") - 1)
    within = F.col("within") / (F.col("recordings") - F.col("persons"))
    size = F.try_divide(F.col("recordings") - F.col("squares") / F.col("recordings"), F.col("persons") - 1)
    return sums.select(*keys, "persons", "recordings", F.try_divide(between - within, between + (size - 1) * within).alias("icc"))
