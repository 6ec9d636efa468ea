"""Aggregation job: window rows -> per-recording or per-person statistics, metadata, demographics,
and the cohort tables built on them.

Query functions take ``(spark, tables_dir)``.  ``aggregate_gait_features`` is the whole job (all gait
measures, written as a table); the smaller queries use the window bounds and turn speeds only, which
need just the label measures of each window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.functions.columns import nan_to_null
from signalframe.operators import aggregate as A
from signalframe.operators.quantiles import grouped_quantiles_long, quantiles_of
from signalframe.params import GaitParams
from signalframe.plans import demographics as D
from signalframe.plans import gait as G
from signalframe.storage import cut_lineage, run_path, write_table

DEFAULT = GaitParams()
RECORD_KEYS = ["recordId", "table_version", "test_type"]
PERSON_KEYS = ["healthCode", "table_version", "test_type"]
WINDOW_BOUNDS = ["window_start", "window_end", "window_size"]
PASSIVE_VERSION = "STUDY_PASSIVE"


def _window_rows(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Labelled non-rest window rows, written once to the shared checkpoint folder.

    Statistics, modes and record counts all read these rows; materialising them once keeps the
    motion files from being parsed and featurised again for every branch of the plan.
    """
    return cut_lineage(A.not_rest(G.labelled_windows(spark, tables_dir, params)))


def record_window_aggregates(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Per recording, version and test type: median / sd / IQR of window bounds and turn speed."""
    stats = A.window_statistics(_window_rows(spark, tables_dir, params), RECORD_KEYS, WINDOW_BOUNDS,
                                min_window_s=params.min_rest_window_s)
    return stats.select(*RECORD_KEYS, "median_window_size", "std_window_size", "iqr_window_size",
                        "median_window_start", "median_window_end", "median_rotation_omega",
                        "std_rotation_omega", "iqr_rotation_omega")


def person_window_stats(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    return A.window_statistics(_window_rows(spark, tables_dir, params), PERSON_KEYS, WINDOW_BOUNDS,
                               min_window_s=params.min_rest_window_s)


def person_window_aggregates(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Same statistics per person, pooled over all windows of their recordings."""
    return person_window_stats(spark, tables_dir, params).select(
        *PERSON_KEYS, "median_window_size", "std_window_size", "iqr_window_size",
        "median_rotation_omega", "std_rotation_omega", "iqr_rotation_omega")


def person_recording_metadata(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Per person, version and test type: recordings, most common phone model and app version."""
    return A.recording_metadata(_window_rows(spark, tables_dir, params), PERSON_KEYS)


def with_metadata_and_demographics(stats: DataFrame, metadata: DataFrame, demographics: DataFrame,
                                   keys: Sequence[str]) -> DataFrame:
    """Left joins: statistics + metadata on ``keys``, + demographics on healthCode."""
    j = stats.join(metadata, on=list(keys), how="left")
    return j.join(demographics.select("healthCode", "age", "gender", "class"), on="healthCode", how="left")


def aggregate_with_demographics(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Per-person window statistics with recording metadata and demographics attached."""
    rows = _window_rows(spark, tables_dir, params)
    stats = A.window_statistics(rows, PERSON_KEYS, WINDOW_BOUNDS, min_window_s=params.min_rest_window_s)
    meta = A.recording_metadata(rows, PERSON_KEYS)
    demo = D.demographics_rows(spark, tables_dir)
    out = with_metadata_and_demographics(stats, meta, demo, PERSON_KEYS)
    return out.select(*PERSON_KEYS, "median_window_size", "median_rotation_omega", "nrecords", "phone_model",
                      "age", "gender", "class")


# ----------------------------------------------------------------------------------------------
# whole aggregation job (all gait measures)


def aggregate_rows(rows: DataFrame, demographics: DataFrame, group: str = "healthCode",
                   measures: Sequence[str] | None = None, params: GaitParams = DEFAULT,
                   min_records: int | None = None) -> DataFrame:
    """Statistics of every window measure per (group, version, test type) with metadata and
    demographics.  ``rows`` are labelled window rows (error and rest rows may be present).

    ``min_records`` (per-person grouping only) keeps persons with at least that many recordings in
    the group; off by default."""
    measures = list(measures) if measures is not None else G.feature_columns()
    keys = [group, "table_version", "test_type"]
    kept = cut_lineage(A.not_rest(rows))
    stats = A.window_statistics(kept, keys, WINDOW_BOUNDS + measures, min_window_s=params.min_rest_window_s)
    if group == "recordId":
        firsts = A.first_row_per_recording(kept, keys)
        from signalframe.functions.columns import phone_model
        meta = firsts.select(*keys, "healthCode", "appVersion", "createdOn",
                             phone_model(F.col("phoneInfo")).alias("phone_model"))
    else:
        meta = A.recording_metadata(kept, keys)
    out = with_metadata_and_demographics(stats, meta, demographics, keys)
    if min_records is not None and group == "healthCode":
        out = out.where(F.col("nrecords") >= F.lit(min_records))
    return out


def aggregate_gait_features(spark: SparkSession, tables_dir: str, group: str = "healthCode",
                            features_path: str | None = None, output_path: str | None = None,
                            params: GaitParams = DEFAULT) -> DataFrame:
    """Whole aggregation job, written as a table (one folder per version) and read back.

    ``features_path`` names a stored window feature table (from ``build_gait_features``); without
    it the window features are computed from the study tables.
    """
    if features_path:
        rows = spark.read.parquet(features_path)
    else:
        rows = G.window_feature_matrix(spark, tables_dir, params)
    demo = D.demographics_rows(spark, tables_dir)
    out = aggregate_rows(rows, demo, group, params=params)
    path = output_path or run_path(spark, f"aggregated_by_{group}")
    write_table(out.sortWithinPartitions("table_version"), path, partition_by=["table_version"])
    return spark.read.parquet(path)


def aggregate_gait_features_by_record(spark: SparkSession, tables_dir: str,
                                      output_path: str | None = None, params: GaitParams = DEFAULT) -> DataFrame:
    """Whole aggregation job per recording: statistics of every window measure per recording,
    version and test type, with the recording's metadata and the person's demographics."""
    return aggregate_gait_features(spark, tables_dir, group="recordId", output_path=output_path, params=params)


# ----------------------------------------------------------------------------------------------
# cohort


def cohort_rows(df: DataFrame, passive: bool = False) -> DataFrame:
    """Walking tests of persons with a positive age, not MS, of the chosen version family; adds
    ``target`` (1 = PD, 0 = control, else null)."""
    version = F.col("table_version") == F.lit(PASSIVE_VERSION)
    keep = ((F.col("test_type") == "walking") & (F.col("age") > 0)
            & (version if passive else ~version) & ~F.col("class").eqNullSafe(F.lit("MS")))
    target = F.when(F.col("class") == "PD", 1).when(F.col("class") == "control", 0).cast("int")
    return df.where(keep).withColumn("target", target)


def cohort_filter(spark: SparkSession, tables_dir: str, passive: bool = False,
                  params: GaitParams = DEFAULT) -> DataFrame:
    """Person rows of the analysis cohort with a binary target."""
    rows = cohort_rows(aggregate_with_demographics(spark, tables_dir, params), passive)
    return rows.select(*PERSON_KEYS, "age", "gender", "class", "target")


NAME_DROP_PATTERNS = ("window", "steps", "avg_number_of_strides", "filepath")
#: Further measures that the models leave out: speed of gait per direction, and largest amplitudes.
MODEL_DROP_PATTERNS = (*NAME_DROP_PATTERNS, "amax", "x_speed_of_gait", "y_speed_of_gait", "z_speed_of_gait")


def null_fractions(df: DataFrame, max_null_fraction: float = 0.2,
                   drop_patterns: Sequence[str] = NAME_DROP_PATTERNS) -> DataFrame:
    """One row per column: fraction of null (or NaN) values, name-based drop flag and the keep flag.

    One pass over the rows (a count per column), then a small unpivot.
    """
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    counts = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        v = nan_to_null(F.col(c)) if c in numeric else F.col(c)
        counts.append(F.count(v).alias(f"_n{len(counts)}"))
    one = df.agg(*counts)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i + 1}").alias("filled"))
                    for i, c in enumerate(df.columns)])
    long = one.select("_rows", F.explode(arr).alias("e"))
    frac = F.try_divide((F.col("_rows") - F.col("e.filled")).cast("double"), F.col("_rows").cast("double"))
    dropped = F.lit(False)
    for p in drop_patterns:
        dropped = dropped | F.col("e.column_name").contains(p)
    return long.select(F.col("e.column_name").alias("column_name"), frac.alias("null_fraction"),
                       dropped.alias("name_dropped"),
                       (~dropped & (frac < F.lit(max_null_fraction))).alias("kept"))


def null_fraction_columns(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Which columns of the per-person table are filled enough to model on."""
    return null_fractions(aggregate_with_demographics(spark, tables_dir, params))


def boxplot_summary(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Min, quartiles, max and count of median turn speed per (age group, gender, class)."""
    rows = aggregate_with_demographics(spark, tables_dir, params).where(F.col("median_rotation_omega") > 0)
    bounds = D.quartile_bounds(D.demographics_rows(spark, tables_dir), "age")
    grouped = rows.select(D.quartile_group(F.col("age"), bounds).alias("age_group"), "gender", "class",
                          F.col("median_rotation_omega").alias("v"))
    keys = ["age_group", "gender", "class"]
    stats = grouped_quantiles_long(grouped, keys, (0.0, 0.25, 0.5, 0.75, 1.0), with_std=False)
    return stats.select(*keys, F.col("n").cast("bigint").alias("n"), F.col("q0").alias("min"),
                        F.col("q1").alias("q25"), F.col("q2").alias("median"), F.col("q3").alias("q75"),
                        F.col("q4").alias("max"))


def omega_age_regression(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Least-squares line of median turn speed on age, per class."""
    rows = aggregate_with_demographics(spark, tables_dir, params).where(
        F.col("class").isNotNull() & F.col("age").isNotNull() & F.col("median_rotation_omega").isNotNull())
    y, x = F.col("median_rotation_omega"), F.col("age")
    agg = rows.groupBy("class").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                    F.count_distinct(x).alias("_ages"),
                                    F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_icpt"))
    ok = F.col("_ages") >= 2
    return agg.select("class", "n", F.when(ok, F.col("_slope")).alias("slope"),
                      F.when(ok, F.col("_icpt")).alias("intercept"))


def top_correlations(df: DataFrame, n: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` pairs of double columns with the largest absolute Pearson correlation.

    Pairwise-complete: each pair uses rows where both values are present.  One pass computes every
    pair's correlation; ranking runs over the (small) table of pairs.
    """
    cols = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "rank int, feature_a string, feature_b string, correlation double")
    clean = df.select(*[nan_to_null(F.col(c)).alias(c) for c in cols])
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.corr(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"_c{i}"),
                 F.count(F.when(both, 1)).alias(f"_n{i}")]
    one = clean.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                             F.when(F.col(f"_n{i}") >= 2, nan_to_null(F.col(f"_c{i}"))).alias("correlation"))
                    for i, (a, b) in enumerate(pairs)])
    long = one.select(F.explode(arr).alias("e")).select("e.*")
    w = Window.orderBy(F.abs(F.col("correlation")).desc_nulls_last(), "feature_a", "feature_b")
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("rank", "feature_a", "feature_b", "correlation")


def top_feature_correlations(spark: SparkSession, tables_dir: str, n: int = 10,
                             params: GaitParams = DEFAULT) -> DataFrame:
    """Most strongly correlated pairs of per-person aggregated measures."""
    return top_correlations(aggregate_with_demographics(spark, tables_dir, params), n)


# ----------------------------------------------------------------------------------------------
# modelling table


def model_matrix_of(rows: DataFrame, passive: bool = False, max_null_fraction: float = 0.2,
                    feature_list: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Cohort rows, pruned to mostly-filled numeric measures, with ``split`` and ``target``.

    ``rows`` is the per-person aggregated table.  Returns the table (``healthCode, table_version,
    split, class, target, <features>``) and the feature list.  With ``feature_list`` given (scoring
    new persons with a trained model) those columns are used and a missing one is an error.
    """
    cohort = cohort_rows(rows, passive)
    if feature_list is None:
        candidates = [f.name for f in cohort.schema.fields
                      if f.dataType.typeName() == "double" and f.name != "age"]
        fractions = null_fractions(cohort.select(*candidates), max_null_fraction, MODEL_DROP_PATTERNS)
        features = [r["column_name"] for r in fractions.where("kept").select("column_name").collect()]
        features = [c for c in candidates if c in set(features)]
        features.append("age")
    else:
        missing = [c for c in feature_list if c not in cohort.columns]
        if missing:
            raise ValueError(f"features missing from the scored table: {missing}")
        features = list(feature_list)
    out = D.split_by_hash(cohort.select("healthCode", "table_version", "class", "target",
                                        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in features]))
    return out.select("healthCode", "table_version", "split", "class", "target", *features), features


def per_person_measures(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Per-person statistics of all gait measures with metadata and demographics (not written)."""
    rows = G.window_feature_matrix(spark, tables_dir, params)
    return aggregate_rows(rows, D.demographics_rows(spark, tables_dir), "healthCode", params=params)


def model_matrix(spark: SparkSession, tables_dir: str, passive: bool = False,
                 params: GaitParams = DEFAULT) -> DataFrame:
    """Modelling table: cohort persons, mostly-filled measure statistics, split and binary target."""
    table, _ = model_matrix_of(per_person_measures(spark, tables_dir, params), passive)
    return table
