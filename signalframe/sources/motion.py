"""Raw motion files: parse the JSON body once per file row and classify each sensor series.

A body is a JSON array of samples in one of two shapes:

* long: ``{"sensorType", "timestamp", "x", "y", "z", ...}``, one object per sensor reading;
* wide: ``{"timestamp", "<sensor>": {"x", "y", "z"}, ...}``, all sensors of one instant per object.

One ``from_json`` with a merged schema reads both (axes of the wide shape as a map, so a missing key
is told apart from a null value).  All per-series checks (shape, missing keys, usable samples, first
timestamp, duration) are array expressions on the file's own row, so they need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.params import ACCEL, GYRO, GaitParams

AXIS_MAP = T.MapType(T.StringType(), T.DoubleType())


def body_schema(sensors=(ACCEL, GYRO)) -> T.ArrayType:
    fields = [T.StructField("sensorType", T.StringType()), T.StructField("timestamp", T.DoubleType()),
              T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
              T.StructField("z", T.DoubleType())]
    fields += [T.StructField(s, AXIS_MAP) for s in sensors]
    return T.ArrayType(T.StructType(fields))


# error texts, in the order the checks apply
ERR_NO_FILE = "ERROR: Empty Filepath"
ERR_JSON = "ERROR: JSONDecodeError"
ERR_EMPTY = "ERROR: Filepath has Empty Dataframe"
ERR_KEY = "ERROR: KeyError"
ERR_TOO_LONG = "ERROR: Exceeded Time Offset"

SAMPLE = T.StructType([T.StructField("ts", T.DoubleType()), T.StructField("x", T.DoubleType()),
                       T.StructField("y", T.DoubleType()), T.StructField("z", T.DoubleType())])


def _has_axes(m: Column) -> Column:
    return F.map_contains_key(m, "x") & F.map_contains_key(m, "y") & F.map_contains_key(m, "z")


def _sensor_columns(arr: Column, is_long: Column, sensor: str, prefix: str,
                    max_duration_s: float) -> list[Column]:
    """Per-sensor columns: key error flag, usable samples (file order), first ts, min/max td, error."""
    long_samples = F.transform(F.filter(arr, lambda o: o["sensorType"] == F.lit(sensor)),
                               lambda o: F.struct(o["timestamp"].alias("ts"), o["x"].alias("x"),
                                                  o["y"].alias("y"), o["z"].alias("z")))
    wide_samples = F.transform(arr, lambda o: F.struct(
        o["timestamp"].alias("ts"), o[sensor].getItem("x").alias("x"),
        o[sensor].getItem("y").alias("y"), o[sensor].getItem("z").alias("z")))
    samples = F.when(is_long, long_samples).otherwise(wide_samples)
    long_key_error = ~F.exists(arr, lambda o: o["sensorType"] == F.lit(sensor))
    wide_key_error = (~F.exists(arr, lambda o: o[sensor].isNotNull())
                      | F.exists(arr, lambda o: o[sensor].isNotNull() & ~_has_axes(o[sensor])))
    key_error = F.when(is_long, long_key_error).otherwise(wide_key_error)
    usable = F.filter(samples, lambda s: s["ts"].isNotNull() & s["x"].isNotNull()
                      & s["y"].isNotNull() & s["z"].isNotNull())
    first_ts = F.try_element_at(usable, F.lit(1))["ts"]
    ts_values = F.transform(usable, lambda s: s["ts"])
    min_td = F.array_min(ts_values) - first_ts
    max_td = F.array_max(ts_values) - first_ts
    n_usable = F.size(usable)
    error = (F.when(key_error, F.lit(ERR_KEY))
              .when(n_usable == 0, F.lit(ERR_EMPTY))
              .when((max_td > F.lit(max_duration_s)) & (min_td <= F.lit(0.0)), F.lit(ERR_TOO_LONG)))
    return [key_error.alias(f"{prefix}_key_error"), usable.alias(f"{prefix}_samples"),
            first_ts.alias(f"{prefix}_first_ts"), min_td.alias(f"{prefix}_min_td"),
            max_td.alias(f"{prefix}_max_td"), error.alias(f"{prefix}_error")]


SENSOR_PREFIX = {ACCEL: "acc", GYRO: "gyro"}


def parse_motion_files(motion_files: DataFrame, params: GaitParams = GaitParams()) -> DataFrame:
    """One row per motion file: file status plus, per sensor, usable samples and checks.

    Columns: ``file_handle_id, valid_json, n_objects, file_error`` and for each sensor prefix
    (``acc``, ``gyro``): ``*_key_error, *_samples, *_first_ts, *_min_td, *_max_td, *_error``.
    ``file_error`` is the first error of the whole file (JSON, empty, then accelerometer checks,
    then gyroscope checks), null when the file is usable.
    """
    parsed = motion_files.select("file_handle_id",
                                 F.from_json(F.col("body"), body_schema(params.sensors)).alias("_a"))
    arr = F.col("_a")
    is_long = F.exists(arr, lambda o: o["sensorType"].isNotNull())
    cols = [F.col("file_handle_id"), arr.isNotNull().alias("valid_json"), F.size(arr).alias("n_objects")]
    for sensor in params.sensors:
        cols += _sensor_columns(arr, is_long, sensor, SENSOR_PREFIX[sensor], params.max_duration_s)
    out = parsed.select(*cols)
    file_error = (F.when(~F.col("valid_json"), F.lit(ERR_JSON))
                   .when(F.col("n_objects") == 0, F.lit(ERR_EMPTY)))
    for sensor in params.sensors:
        file_error = file_error.when(F.col(f"{SENSOR_PREFIX[sensor]}_error").isNotNull(),
                                     F.col(f"{SENSOR_PREFIX[sensor]}_error"))
    return out.withColumn("file_error", file_error)


def file_status(parsed: DataFrame) -> DataFrame:
    """(file_handle_id, file_error) per parsed file or file of series."""
    status = parsed.select("file_handle_id", "file_error")
    # each file has a row per sensor, or a single one
    return status.distinct() if "sensor" in parsed.columns else status


def _per_sensor(params: GaitParams) -> Column:
    return F.array(*[
        F.struct(F.lit(s).alias("sensor"), F.col(f"{p}_samples").alias("samples"),
                 F.col(f"{p}_first_ts").alias("first_ts"), F.col(f"{p}_min_td").alias("min_td"),
                 F.col(f"{p}_max_td").alias("max_td"),
                 (F.col(f"{p}_key_error") | (F.size(F.col(f"{p}_samples")) == 0)).alias("failed"))
        for s, p in ((s, SENSOR_PREFIX[s]) for s in params.sensors)])


def sensor_series(parsed: DataFrame, params: GaitParams = GaitParams()) -> DataFrame:
    """One row per (file, sensor) whose samples can be read: sample array in file order + checks.

    A sensor with a key error or no usable sample gives no row; a series that is too long is kept
    (``exceeded`` tells).
    """
    base = parsed.where(F.col("valid_json") & (F.col("n_objects") > 0))
    series = base.select("file_handle_id", F.explode(_per_sensor(params)).alias("s")).select("file_handle_id", "s.*")
    exceeded = (F.col("max_td") > F.lit(params.max_duration_s)) & (F.col("min_td") <= F.lit(0.0))
    return series.where(~F.col("failed")).drop("failed").withColumn("exceeded", exceeded)


def usable_series(parsed: DataFrame, params: GaitParams = GaitParams()) -> DataFrame:
    """``file_handle_id, file_error, sensor, samples, first_ts``: a row per sensor of a file without error, and one row
    without sensor and samples for every other file."""
    series = F.explode_outer(F.when(F.col("file_error").isNull(), _per_sensor(params))).alias("s")
    return parsed.select("file_handle_id", "file_error", series).select("file_handle_id", "file_error", "s.sensor", "s.samples", "s.first_ts")


def sample_rows(series: DataFrame) -> DataFrame:
    """Explode series into samples: ``file_handle_id, sensor, src_pos, td, x, y, z, aa``.

    ``td`` is relative to the first usable sample in file order; ``aa`` is the resultant
    ``sqrt(x²+y²+z²)`` of the raw sample.
    """
    exploded = series.select("file_handle_id", "sensor", "first_ts",
                             F.posexplode("samples").alias("src_pos", "s"))
    x, y, z = F.col("s.x"), F.col("s.y"), F.col("s.z")
    return exploded.select(
        "file_handle_id", "sensor", "src_pos",
        (F.col("s.ts") - F.col("first_ts")).alias("td"),
        x.alias("x"), y.alias("y"), z.alias("z"),
        F.sqrt(x * x + y * y + z * z).alias("aa"))
