"""Gait feature build: catalogue -> motion files -> grid series -> turns -> chunks -> windows.

Query functions take ``(spark, tables_dir)``.  The series chain runs on the motion files of catalogued
recordings that pass every check (see ``series_error_type``); each series is one row of arrays from the grid
to the turns, and windows are slices of these arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import features as FE
from signalframe.operators import label as LB
from signalframe.operators import series as S
from signalframe.operators import windows as W
from signalframe.params import ACCEL, AXES, AXIS_FEATURES, GYRO, GaitParams
from signalframe.runtime import ensure_on_workers
from signalframe.sources import catalogue as C
from signalframe.sources import motion as M
from signalframe.sources.tables import StudyTables
from signalframe.storage import cut_lineage, run_path, spool, table_path, write_table

DEFAULT = GaitParams()


# ----------------------------------------------------------------------------------------------
# catalogue


def catalogue_ios_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows recorded on Apple phones (the scan that starts a full build)."""
    return C.apple_rows(StudyTables(spark, tables_dir).walk_records).select(*C.CATALOGUE_COLUMNS)


CATALOGUE_IOS_SCAN_SQL = """
SELECT recordId, healthCode, appVersion, phoneInfo, createdOn, sourceTable, deviceMotion_walking_outbound,
       deviceMotion_walking_rest, walk_motion_json, balance_motion_json
FROM walk_records WHERE phoneInfo LIKE '%iPhone%' OR phoneInfo LIKE '%iOS%'
"""


def catalogue_by_records(spark: SparkSession, tables_dir: str, record_ids) -> DataFrame:
    """Catalogue rows for a list (or DataFrame) of recording ids."""
    wr = StudyTables(spark, tables_dir).walk_records
    return C.rows_matching(wr, "recordId", record_ids).select(
        "recordId", "healthCode", "phoneInfo", "createdOn", "sourceTable")


def catalogue_by_people(spark: SparkSession, tables_dir: str, health_codes) -> DataFrame:
    """Catalogue rows for a list (or DataFrame) of persons."""
    wr = StudyTables(spark, tables_dir).walk_records
    return C.rows_matching(wr, "healthCode", health_codes).select(
        "recordId", "healthCode", "phoneInfo", "createdOn", "sourceTable")


def catalogue_first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalogue row per recording (export repeats removed)."""
    wr = StudyTables(spark, tables_dir).walk_records
    return C.first_row_per_record(wr).select("recordId", "healthCode", "appVersion", "phoneInfo", "createdOn",
                                             "uploadDate", "sourceTable")


CATALOGUE_FIRST_ROW_SQL = """
SELECT recordId, healthCode, appVersion, phoneInfo, createdOn, uploadDate, sourceTable FROM (
  SELECT *, row_number() OVER (PARTITION BY recordId ORDER BY uploadDate, createdOn, phoneInfo, healthCode) AS rn
  FROM walk_records) WHERE rn = 1
"""


def standard_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per recording and motion-file column of its study version."""
    t = StudyTables(spark, tables_dir)
    return C.standard_catalogue(t.walk_records, t.motion_files)


STANDARD_CATALOGUE_SQL = """
WITH s AS (SELECT * FROM walk_records WHERE phoneInfo LIKE '%iPhone%' OR phoneInfo LIKE '%iOS%'),
u AS (
  SELECT recordId, healthCode, appVersion, phoneInfo, createdOn, sourceTable, 'deviceMotion_walking_outbound' AS file_column,
         deviceMotion_walking_outbound AS file_handle_id FROM s WHERE sourceTable IN ('STUDY_V1', 'MS_ACTIVE')
  UNION ALL
  SELECT recordId, healthCode, appVersion, phoneInfo, createdOn, sourceTable, 'deviceMotion_walking_rest',
         deviceMotion_walking_rest FROM s WHERE sourceTable IN ('STUDY_V1', 'MS_ACTIVE')
  UNION ALL
  SELECT recordId, healthCode, appVersion, phoneInfo, createdOn, sourceTable, 'walk_motion_json',
         walk_motion_json FROM s WHERE sourceTable IN ('STUDY_V2', 'STUDY_PASSIVE')
  UNION ALL
  SELECT recordId, healthCode, appVersion, phoneInfo, createdOn, sourceTable, 'balance_motion_json',
         balance_motion_json FROM s WHERE sourceTable IN ('STUDY_V2', 'STUDY_PASSIVE'))
SELECT recordId, healthCode, appVersion, phoneInfo, createdOn, sourceTable AS table_version, file_column,
       CASE WHEN file_column LIKE '%rest%' OR file_column LIKE '%balance%' THEN 'balance' ELSE 'walking' END
         AS test_type,
       file_handle_id,
       file_handle_id IS NOT NULL AND EXISTS (SELECT 1 FROM motion_files m WHERE m.file_handle_id = u.file_handle_id)
         AS file_found
FROM u
"""


# ----------------------------------------------------------------------------------------------
# motion files


def parsed_motion_files(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    return M.parse_motion_files(StudyTables(spark, tables_dir).motion_files, params)


def samples_of(series: DataFrame) -> DataFrame:
    """Deduplicated samples of sensor series (motion_samples rows plus ``td_ns``)."""
    return S.dedupe_time(M.sample_rows(series))


def motion_samples(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Cleaned per-sensor samples of every readable motion file."""
    parsed = S.partition_by_file(parsed_motion_files(spark, tables_dir, params))
    s = samples_of(M.sensor_series(parsed, params))
    return s.select("file_handle_id", "sensor", "td", "x", "y", "z", "aa")


def duration_gate(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Per readable sensor series: first/last elapsed time and whether it exceeds the time limit."""
    series = M.sensor_series(parsed_motion_files(spark, tables_dir, params), params)
    return series.select("file_handle_id", "sensor", "min_td", "max_td", "exceeded")


def series_errors(catalogue: DataFrame, parsed: DataFrame) -> DataFrame:
    """Error text per catalogue row: missing file first, then the file's own first error."""
    status = M.file_status(parsed)
    # only found files have a status to look up; the rest (null or unknown handles) skip the join
    found = catalogue.where(F.col("file_found")).join(status, "file_handle_id", "left")
    missing = catalogue.where(~F.col("file_found")).withColumn("file_error", F.lit(None).cast("string"))
    j = found.unionByName(missing)
    err = F.when(~F.col("file_found"), F.lit(M.ERR_NO_FILE)).otherwise(F.col("file_error"))
    return j.withColumn("error_type", err)


def series_error_type(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Each catalogued motion file: null when usable, else the first error that stops extraction."""
    t = StudyTables(spark, tables_dir)
    cat = C.standard_catalogue(t.walk_records, t.motion_files)
    handles = cat.where(F.col("file_found")).select("file_handle_id").distinct()
    files = t.motion_files.select("file_handle_id", "body").join(handles, "file_handle_id", "left_semi")
    return series_errors(cat, M.parse_motion_files(files, params)).select(
        "recordId", "table_version", "file_column", "file_handle_id", "error_type")


def gridded_files(files: DataFrame, params: GaitParams = DEFAULT) -> DataFrame:
    """Sensor series of motion files on a regular grid, a row each, and a row with ``file_error`` per file that has one.

    The JSON bodies are parsed exactly once and the series written as columns: error routing, turns and windows read
    what they need of them.
    """
    return spool(S.resample_grid(M.usable_series(M.parse_motion_files(files, params), params), params), "series")


def catalogued_files(t: StudyTables, catalogue: DataFrame, params: GaitParams = DEFAULT) -> DataFrame:
    """Series of the motion files that the catalogue points to.  Only these are parsed: a semi-join on the catalogue's
    handles comes first."""
    handles = catalogue.where(F.col("file_found")).select("file_handle_id").distinct()
    return gridded_files(t.motion_files.select("file_handle_id", "body").join(handles, "file_handle_id", "left_semi"), params)


def grid_series(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Gridded series of all motion files without errors, catalogued or not."""
    return gridded_files(StudyTables(spark, tables_dir).motion_files.select("file_handle_id", "body"), params).where("sensor is not null")


def resample_grid(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Each usable sensor series on a regular 10 ms grid, gaps filled linearly."""
    return S.grid_rows(grid_series(spark, tables_dir, params)).drop("pos")


def lowpass_of(grid: DataFrame, params: GaitParams = DEFAULT) -> DataFrame:
    return S.rotation_lowpass(grid.where(F.col("sensor") == GYRO), params)


def rotation_lowpass(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Low-pass filtered rotation axis of every usable gyroscope series."""
    filtered = lowpass_of(grid_series(spark, tables_dir, params), params)
    return S.grid_rows(filtered, ["td", "y", "y_filtered"]).drop("sensor", "pos")


def zero_crossings(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Sign changes of the filtered rotation axis."""
    return S.zero_crossings(S.grid_rows(lowpass_of(grid_series(spark, tables_dir, params), params), ["td", "y_filtered"]))


def rotations_of(grid: DataFrame, params: GaitParams = DEFAULT) -> DataFrame:
    return S.rotation_segments(lowpass_of(grid, params), params)


def rotation_segments(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Turns found on the filtered rotation axis."""
    return rotations_of(grid_series(spark, tables_dir, params), params)


def chunks_of(grid: DataFrame, params: GaitParams = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(chunk ranges, acceleration arrays) of usable files."""
    arrays = grid.where(F.col("sensor") == ACCEL).select("file_handle_id", "n", "td", "x", "y", "z", "aa")
    # the turn table (a few rows per file) feeds two branches of the chunk plan; write it once so
    # the filter and turn search run once
    turns = cut_lineage(rotations_of(grid, params))
    chunks = W.chunk_ranges(turns, arrays.select("file_handle_id", "n"))
    return chunks, arrays


def walk_chunks(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Every acceleration grid position with its walking / turning chunk."""
    chunks, _ = chunks_of(grid_series(spark, tables_dir, params), params)
    return W.chunk_rows(chunks)


def windows_of(grid: DataFrame, params: GaitParams = DEFAULT) -> DataFrame:
    chunks, arrays = chunks_of(grid, params)
    return W.window_samples(W.window_ranges(chunks, params), arrays)


def gait_windows(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Analysis windows with time bounds and turn speed."""
    return windows_of(grid_series(spark, tables_dir, params), params).select(
        "file_handle_id", "window", "chunk_kind", "chunk_no", "n_rows", "window_start", "window_end",
        "window_size", "rotation_omega")


# ----------------------------------------------------------------------------------------------
# window measures


def feature_windows(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Windows of usable files with every axis measure (arrays dropped)."""
    return FE.window_features(windows_of(grid_series(spark, tables_dir, params), params), params)


def by_axis(feats: DataFrame, names: list[str]) -> DataFrame:
    """Long form: one row per (file, window, axis) with the listed measures."""
    arr = F.array(*[F.struct(F.lit(a).alias("axis"), *[F.col(f"{a}_{n}").alias(n) for n in names])
                    for a in AXES])
    return feats.select("file_handle_id", "window", F.explode(arr).alias("_a")).select(
        "file_handle_id", "window", "_a.*")


def window_variance_gate(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Sample variance of each window axis and whether it is too still for step counting."""
    windows = windows_of(grid_series(spark, tables_dir, params), params)
    arr = F.array(*[F.struct(F.lit(a).alias("axis"), FE.array_var(F.col(FE.ARRAY_OF[a]), 1).alias("variance"))
                    for a in AXES])
    long = windows.select("file_handle_id", "window", F.explode(arr).alias("_a")).select(
        "file_handle_id", "window", "_a.*")
    return long.withColumn("still", F.coalesce(F.col("variance") < F.lit(params.variance_cutoff), F.lit(False)))


def freeze_index(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Freeze-of-gait and locomotion band energies per window and axis."""
    windows = windows_of(grid_series(spark, tables_dir, params), params)
    ensure_on_workers(spark)
    udf = FE.freeze_udf(params)
    arr = F.array(*[F.struct(F.lit(a).alias("axis"), udf(F.col(FE.ARRAY_OF[a])).alias("f")) for a in AXES])
    long = windows.select("file_handle_id", "window", F.explode(arr).alias("_a"))
    return long.select("file_handle_id", "window", "_a.axis", "_a.f.energy_freeze_index",
                       "_a.f.loco_freeze_index")


def heel_strikes(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Heel-strike times (seconds from the window's first strike) per window and axis."""
    feats = feature_windows(spark, tables_dir, params)
    arr = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(f"{a}_strikes").alias("s")) for a in AXES])
    long = feats.select("file_handle_id", "window", F.explode(arr).alias("_a"))
    return long.select("file_handle_id", "window", "_a.axis",
                       F.posexplode("_a.s").alias("strike_no", "strike_time"))


def step_features(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Steps, cadence and step-duration mean / deviation per window and axis."""
    return by_axis(feature_windows(spark, tables_dir, params),
                   ["steps", "cadence", "avg_step_duration", "sd_step_duration"])


def stride_features(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Stride count, mean and deviation from alternating strikes per window and axis."""
    return by_axis(feature_windows(spark, tables_dir, params),
                   ["avg_number_of_strides", "avg_stride_duration", "sd_stride_duration"])


def gait_regularity(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Step / stride regularity and symmetry per window and axis."""
    return by_axis(feature_windows(spark, tables_dir, params),
                   ["step_regularity", "stride_regularity", "symmetry"])


def gait_speed(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Speed-of-gait index per window and axis from Haar wavelet energies."""
    return by_axis(feature_windows(spark, tables_dir, params), ["speed_of_gait"])


def gait_segment_label(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Each window labelled walk, rest or rotation."""
    windows = windows_of(grid_series(spark, tables_dir, params), params)
    feats = FE.label_measures(windows, params, "y").withColumn("error_type", F.lit(None).cast("string"))
    return LB.label_windows(feats, params).select("file_handle_id", "window", "y_energy_freeze_index",
                                                  "gait_segment")


# ----------------------------------------------------------------------------------------------
# whole feature table

META = ["recordId", "healthCode", "appVersion", "phoneInfo", "createdOn", "test_type", "table_version"]
WINDOW_COLS = ["window", "window_start", "window_end", "window_size", "rotation_omega"]


def feature_columns() -> list[str]:
    return [f"{a}_{n}" for a in AXES for n in AXIS_FEATURES]


def labelled_rows(t: StudyTables, catalogue: DataFrame, params: GaitParams = DEFAULT,
                  all_measures: bool = True, with_still: bool = False,
                  with_measured_index: bool = False) -> DataFrame:
    """Labelled window rows (and error rows) of the given standard-catalogue rows.

    ``all_measures=False`` computes only what the labels need (the freeze indices of the y axis),
    for jobs that use window bounds and labels but not the gait measures.  ``with_still`` adds, per
    axis, whether the window is too still for step counting, ``with_measured_index`` the y axis's
    freeze index as measured, which labelling replaces where it is missing.
    """
    series = catalogued_files(t, catalogue, params)
    # one row per catalogue row, read by the window rows and by the error rows: written once
    errors = cut_lineage(series_errors(catalogue, series))
    windows = windows_of(series, params)
    if all_measures:
        measures = feature_columns() + [f"{a}_still" for a in AXES] * with_still
        feats = FE.window_features(windows, params)
        still = {f"{a}_still": F.coalesce(F.col(f"{a}_variance") < params.variance_cutoff, F.lit(False)) for a in AXES}
        feats = feats.withColumns(still)
    else:
        measures = ["y_energy_freeze_index", "y_loco_freeze_index"]
        feats = FE.label_measures(windows, params, "y")
    if with_measured_index:
        feats, measures = feats.withColumn("measured_index", F.col("y_energy_freeze_index")), [*measures, "measured_index"]
    feats = feats.select("file_handle_id", *WINDOW_COLS, *measures)
    rows = LB.rows_with_errors(errors, feats, META)
    cols = META + WINDOW_COLS + measures + ["error_type"]
    return LB.label_windows(rows.select(*cols), params)


def window_feature_matrix(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Full per-window feature table: metadata, window bounds, 48 axis measures, error and label."""
    t = StudyTables(spark, tables_dir)
    return labelled_rows(t, C.standard_catalogue(t.walk_records, t.motion_files), params)


def labelled_windows(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Labelled window rows with metadata and bounds but only the label measures."""
    t = StudyTables(spark, tables_dir)
    return labelled_rows(t, C.standard_catalogue(t.walk_records, t.motion_files), params, all_measures=False)


def window_rows_with_errors(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Window rows of good recordings with one error row per failed recording file."""
    return labelled_windows(spark, tables_dir, params).select(
        "recordId", "healthCode", "table_version", "test_type", "window", "window_start", "window_end",
        "window_size", "rotation_omega", "error_type", "gait_segment")


def write_by_version(rows: DataFrame, path: str) -> None:
    """One output folder per study version; versions present in ``rows`` replace their old output."""
    # no shuffle by version (four values would mean four writing tasks): every task writes its own
    # rows, sorted so that it opens one file per version
    write_table(rows.sortWithinPartitions("table_version"), path, partition_by=["table_version"], dynamic=True)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def build_gait_features(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                        params: GaitParams = DEFAULT) -> DataFrame:
    """Whole build: catalogue to labelled window features of all recordings, written per version."""
    path = output_path or run_path(spark, "gait_features")
    write_by_version(window_feature_matrix(spark, tables_dir, params), path)
    return read_features(spark, path)


def features_by_version_write(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                              params: GaitParams = DEFAULT) -> DataFrame:
    """Write the labelled window table, one output per version, and list what each version holds."""
    rows = cut_lineage(window_feature_matrix(spark, tables_dir, params))
    path = output_path or run_path(spark, "gait_features_by_version")
    write_by_version(rows, path)
    # the path may hold versions that this run did not write
    stored = read_features(spark, path).join(F.broadcast(rows.select("table_version").distinct()), "table_version", "left_semi")
    return stored.groupBy("table_version").agg(
        F.count_distinct("recordId").alias("recordings"), F.count(F.lit(1)).alias("rows"),
        F.count("error_type").alias("error_rows"))


def update_new_records(spark: SparkSession, tables_dir: str, previous: DataFrame) -> DataFrame:
    """Standard-catalogue rows whose recording is not in ``previous`` (a stored feature output)."""
    t = StudyTables(spark, tables_dir)
    cat = C.standard_catalogue(t.walk_records, t.motion_files)
    return C.new_records(cat, previous).select("recordId", "table_version", "file_column", "file_handle_id")


def update_gait_features(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                         params: GaitParams = DEFAULT) -> DataFrame:
    """Incremental build: featurise only recordings missing from the stored output and add them.

    Labelling is idempotent (a stored row relabelled keeps its label), so relabelling the stored rows
    and rewriting the table gives the same table as appending the newly labelled rows; the update
    therefore appends, per version, and never rewrites what is stored.  Without a stored output this
    is the whole build.
    """
    path = output_path or table_path(spark, "gait_features")
    t = StudyTables(spark, tables_dir)
    cat = C.standard_catalogue(t.walk_records, t.motion_files)
    try:
        stored = read_features(spark, path)
    except Exception as exc:  # nothing stored yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc) \
                and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return build_gait_features(spark, tables_dir, path, params)
    fresh = labelled_rows(t, C.new_records(cat, stored), params)
    (fresh.sortWithinPartitions("table_version").write.mode("append")
          .partitionBy("table_version").parquet(path))
    return read_features(spark, path)
