"""Disease models on the per-person gait table: preparation, MLlib classifiers, searches and the
walking-versus-balance detector.

Query functions take ``(spark, tables_dir)``.  The per-person table (statistics of every window
measure, metadata, demographics) is computed once per query and written to the shared checkpoint
folder, since fits, folds and scoring read it many times.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.functions.columns import md5_prefix_int
from signalframe.operators import metrics as MT
from signalframe.operators import models as MD
from signalframe.operators.quantiles import grouped_stats
from signalframe.plans import aggregate as AG
from signalframe.plans import cohort as CH
from signalframe.plans import demographics as D
from signalframe.plans import gait as G
from signalframe.storage import cut_lineage, run_path, spool, write_table

PREDICTION_SCHEMA = "healthCode string, probability double, prediction int"


def modelling_table(spark: SparkSession, tables_dir: str, passive: bool = False,
                    people: DataFrame | None = None, unlabelled: bool = False) -> tuple[DataFrame, list[str]]:
    """(model matrix, feature list), materialised once.  ``people`` is the per-person table when the
    caller already has it; persons without a known target are kept only if ``unlabelled``."""
    # the null fractions and the table itself both read the statistics
    people = people if people is not None else spool(AG.per_person_measures(spark, tables_dir), "people")
    table, features = AG.model_matrix_of(people, passive)
    return cut_lineage(table if unlabelled else table.where(F.col("target").isNotNull())), features


def prepared(table: DataFrame, features: Sequence[str], scale: bool) -> DataFrame:
    """Training-median imputation, then (optionally) training min-max scaling."""
    out = MD.median_impute(table, features)
    return MD.minmax_scale(out, features) if scale else out


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def held_out_predictions(spark: SparkSession, tables_dir: str, kind: str, scale: bool, **params) -> DataFrame:
    """Every test person scored once; over several study versions the probabilities are averaged."""
    table, features = modelling_table(spark, tables_dir, unlabelled=True)
    data = prepared(table, features, scale)
    train = data.where((F.col("split") == MD.TRAIN) & F.col("target").isNotNull())
    if train.limit(1).count() == 0:
        return _empty(spark, PREDICTION_SCHEMA)
    model = MD.fit(kind, train, features, **params)
    test = data.where(F.col("split") == MD.TEST)
    people = MD.scored(model, test, features).groupBy("healthCode").agg(F.avg("probability").alias("probability"))
    return people.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def logistic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L1-regularised logistic regression on imputed, scaled features; held-out persons scored."""
    return held_out_predictions(spark, tables_dir, "logistic", scale=True)


def random_forest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest of 100 trees on imputed features; held-out persons scored."""
    return held_out_predictions(spark, tables_dir, "forest", scale=False)


def boosted_trees_model(spark: SparkSession, tables_dir: str, max_depth: int = 3, step_size: float = 0.1,
                        rounds: int = 50, subsampling: float = 0.8) -> DataFrame:
    """Gradient-boosted trees on imputed features; held-out persons scored."""
    return held_out_predictions(spark, tables_dir, "boosted", scale=False, maxDepth=max_depth,
                                stepSize=step_size, maxIter=rounds, subsamplingRate=subsampling)


def mlp_model(spark: SparkSession, tables_dir: str, hidden: Sequence[int] = (16,)) -> DataFrame:
    """Multilayer perceptron on imputed, scaled features; held-out persons scored."""
    return held_out_predictions(spark, tables_dir, "mlp", scale=True, hidden=list(hidden))


def feature_importance_top(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most important features of the 100-tree forest fitted on the training persons."""
    table, features = modelling_table(spark, tables_dir)
    data = prepared(table, features, scale=False)
    train = data.where(F.col("split") == MD.TRAIN)
    schema = "rank int, feature string, importance double"
    if train.limit(1).count() == 0:
        return _empty(spark, schema)
    model = MD.fit("forest", train, features)
    imp = model.featureImportances.toArray().tolist()
    ranked = sorted(zip(features, imp), key=lambda t: (-abs(t[1]), t[0]))[:n]
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)], schema)


def score_passive_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons of the passive version scored by the forest trained on the active versions.

    The passive table is projected onto the training feature list (a missing feature is an error)
    and imputed with the training medians.
    """
    people = cut_lineage(AG.per_person_measures(spark, tables_dir))
    table, features = modelling_table(spark, tables_dir, people=people)
    train = table.where(F.col("split") == MD.TRAIN)
    schema = "healthCode string, class string, probability double, prediction int"
    medians = MD.train_medians(table, features)
    passive, _ = AG.model_matrix_of(people, passive=True, feature_list=features)
    if train.limit(1).count() == 0:
        return _empty(spark, schema)
    model = MD.fit("forest", MD.median_impute(train, features, medians=medians), features)
    scored = MD.scored(model, MD.median_impute(passive, features, medians=medians), features)
    return scored.select("healthCode", "class", "probability", "prediction")


# ----------------------------------------------------------------------------------------------
# searches

SCALED = {"logistic", "mlp"}


def folded_train(spark: SparkSession, tables_dir: str, k: int = 10):
    table, features = modelling_table(spark, tables_dir)
    raw = prepared(table, features, scale=False)
    scaled = prepared(table, features, scale=True)
    folded = {}
    for kind, data in ((False, raw), (True, scaled)):
        is_train = F.col("split") == MD.TRAIN
        dealt = MD.stratified_folds(data.where(is_train), "healthCode", "target", k)
        folded[kind] = cut_lineage(dealt.unionByName(data.where(~is_train), allowMissingColumns=True))
    return folded, features


def learning_curve(spark: SparkSession, tables_dir: str, k: int = 10, kind: str = "logistic") -> DataFrame:
    """Mean train and validation AUC over ``k`` folds at training fractions 0.1 .. 1.0.

    A fraction f keeps the training rows whose hash position lies below f (nested subsets, the same
    for every run).
    """
    folded, features = folded_train(spark, tables_dir, k)
    data = folded[kind in SCALED].where(F.col("split") == MD.TRAIN)
    pos = (md5_prefix_int(F.concat(F.col("healthCode"), F.lit("curve"))) % 1000) / 1000.0
    data = cut_lineage(data.withColumn("_u", pos))
    fractions = [round(step / 10.0, 1) for step in range(1, 11)]
    # sizes and class counts of every (fraction, fold) training part from one aggregate
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("target").alias("pos")]
    for i, frac in enumerate(fractions):
        below = F.col("_u") < F.lit(frac)
        aggs += [F.sum(F.when(below, 1).otherwise(0)).alias(f"n{i}"),
                 F.sum(F.when(below, F.col("target")).otherwise(0)).alias(f"p{i}")]
    per_fold = {r["fold"]: r for r in data.groupBy("fold").agg(*aggs).collect()}

    def part(i: int, f: int) -> tuple[int, int]:
        n = sum(r[f"n{i}"] for g, r in per_fold.items() if g != f)
        p = sum(r[f"p{i}"] for g, r in per_fold.items() if g != f)
        return n, p

    def one(task):
        i, f = task
        frac = fractions[i]
        n, pos = part(i, f)
        held = per_fold.get(f)
        if n == 0 or held is None:
            return frac, n, None, None
        fit_rows = data.where((F.col("fold") != f) & (F.col("_u") < F.lit(frac)))
        model = MD.fit(kind, fit_rows, features)
        train_classes = int(pos > 0) + int(pos < n)
        held_classes = int(held["pos"] > 0) + int(held["pos"] < held["n"])
        return (frac, n, MD.auc_of(MD.scored(model, fit_rows, features), classes=train_classes),
                MD.auc_of(MD.scored(model, data.where(F.col("fold") == f), features), classes=held_classes))

    with ThreadPoolExecutor(max_workers=8) as pool:
        results = list(pool.map(one, [(i, f) for i in range(len(fractions)) for f in range(k)]))
    out = []
    for frac in fractions:
        mine = [r for r in results if r[0] == frac]
        sizes = [r[1] for r in mine]
        tr = [r[2] for r in mine if r[2] is not None]
        va = [r[3] for r in mine if r[3] is not None]
        out.append((frac, int(round(sum(sizes) / len(sizes))) if sizes else 0,
                    sum(tr) / len(tr) if tr else None, sum(va) / len(va) if va else None))
    return spark.createDataFrame(out, "fraction double, n_train bigint, train_auc double, valid_auc double")


# ----------------------------------------------------------------------------------------------
# matched cohort

#: Baseline models: family and settings.
BASELINES: dict[str, tuple[str, dict]] = {
    "logistic_regression": ("logistic", {}),
    "random_forest": ("forest", {"numTrees": 40, "maxDepth": 4}),
    "gradient_boosting": ("boosted", {"maxIter": 10, "maxDepth": 1, "subsamplingRate": 1.0}),
    "boosted_trees": ("boosted", {"maxIter": 10, "maxDepth": 1, "subsamplingRate": 0.9}),
}


def matched_cohort_models(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Baseline models on patients and controls matched by age and gender, compared on held-out persons.

    Only gait measures are features: the matching has already balanced age.
    """
    return compared_baselines(*matched_table(spark, tables_dir), k)


def matched_table(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Modelling table of the matched persons, and its features."""
    matched = CH.caliper_matching(spark, tables_dir).select("healthCode")
    people = spool(AG.per_person_measures(spark, tables_dir).join(matched, "healthCode", "left_semi"), "matched-people")
    return modelling_table(spark, tables_dir, people=people)


def compared_baselines(table: DataFrame, features: Sequence[str], k: int = 10) -> DataFrame:
    """Size of each side, cross-validated and held-out AUC of every baseline model on a modelling table."""
    features = [f for f in features if f != "age"]
    data = cut_lineage(MD.median_impute(table, features))
    test = data.where(F.col("split") == MD.TEST)
    train = cut_lineage(MD.stratified_folds(data.where(F.col("split") == MD.TRAIN), "healthCode", "target", k))
    sides = {r["split"]: r for r in data.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("target").alias("classes")).collect()}
    size = lambda side: sides[side]["n"] if side in sides else 0
    can_fit = bool(features) and size(MD.TRAIN) > 0 and sides[MD.TRAIN]["classes"] == 2
    scaled_train, scaled_test = (MD.minmax_scale(data, features).where(F.col("split") == s) for s in (MD.TRAIN, MD.TEST))
    scaled_train = scaled_train.join(train.select("healthCode", "table_version", "fold"), ["healthCode", "table_version"])

    def row(name: str) -> tuple:
        kind, settings = BASELINES[name]
        fit_on, held_out = (scaled_train, scaled_test) if kind in SCALED else (train, test)
        cv_auc = test_auc = None
        if can_fit:
            aucs = [a for _, a in MD.cross_validated_auc(kind, fit_on, features, range(k), **settings) if a is not None]
            cv_auc = sum(aucs) / len(aucs) if aucs else None
            if size(MD.TEST):
                test_auc = MD.auc_of(MD.scored(MD.fit(kind, fit_on, features, **settings), held_out, features))
        return name, len(features), size(MD.TRAIN), size(MD.TEST), cv_auc, test_auc

    with ThreadPoolExecutor(max_workers=len(BASELINES)) as pool:
        rows = list(pool.map(row, BASELINES))
    return table.sparkSession.createDataFrame(
        rows, "model string, features int, train_rows bigint, test_rows bigint, cv_auc double, test_auc double")


# ----------------------------------------------------------------------------------------------
# walking versus balance


def recording_statistics(rows: DataFrame) -> DataFrame:
    """Median, deviation and interquartile range of every gait measure over all windows of a recording, resting ones too."""
    measures = ["rotation_omega", *G.feature_columns()]
    windows = rows.where("window is not null").dropDuplicates([*AG.RECORD_KEYS, "window"]).select(*AG.RECORD_KEYS, *measures)
    windows = spool(windows, "recording-windows")
    stats = grouped_stats(windows, AG.RECORD_KEYS, measures)
    chosen = lambda c, value: F.max(F.when(F.col("column") == c, value))
    wide = stats.groupBy(*AG.RECORD_KEYS).agg(*[
        chosen(c, value).alias(f"{name}_{c}") for c in measures if "steps" not in c
        for name, value in (("median", F.col("q1")), ("std", F.col("std")), ("iqr", F.col("q2") - F.col("q0")))])
    # a recording without any measure still has windows
    return windows.select(*AG.RECORD_KEYS).distinct().join(wide, AG.RECORD_KEYS, "left")


def walking_detector(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scores of the passive recordings, held-out report) of a forest that tells walking from balance tests.

    ``stats`` has a row of measures per recording, version and test type.  The report holds ROC-AUC, log-loss and F1 on a
    fifth of the labelled recordings; the forest that scores is then fitted on all of them.
    """
    spark, passive = stats.sparkSession, F.col("table_version") == AG.PASSIVE_VERSION
    held_out = F.when(md5_prefix_int(F.col("recordId")) % 5 == 0, MD.TEST).otherwise(MD.TRAIN)
    labelled = cut_lineage(stats.where(~passive).withColumn("target", (F.col("test_type") == "walking").cast("int")).withColumn("split", held_out))
    measures = [f.name for f in stats.schema.fields if f.dataType == T.DoubleType()]
    filled = {r["column_name"] for r in AG.null_fractions(labelled.select(*measures), drop_patterns=()).where("kept").collect()}
    features = [c for c in measures if c in filled]

    def scored(train: DataFrame, rows: DataFrame) -> DataFrame | None:
        if not features or train.limit(1).count() == 0:
            return None
        medians = MD.train_medians(train.withColumn("split", F.lit(MD.TRAIN)), features)
        model = MD.fit("forest", MD.median_impute(train, features, medians=medians), features)
        return MD.scored(model, MD.median_impute(rows, features, medians=medians), features)

    judged = scored(labelled.where(F.col("split") == MD.TRAIN), labelled.where(F.col("split") == MD.TEST))
    if judged is None:
        judged = _empty(spark, "target int, probability double, prediction int")
    judged = cut_lineage(judged.select("target", "probability", "prediction"))
    report = MT.roc_auc(judged, "target", "probability").crossJoin(MT.logloss_f1(judged, "target"))
    found = scored(labelled, stats.where(passive))
    if found is None:
        return _empty(spark, "recordId string, probability double, prediction int"), report
    return found.select("recordId", "probability", "prediction"), report


def walking_vs_balance_classifier(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Probability that a passive recording is one of walking; the detector's held-out scores are written beside it."""
    stats = spool(recording_statistics(G.window_feature_matrix(spark, tables_dir)), "recording-statistics")
    found, report = walking_detector(stats)
    write_table(report, report_path or run_path(spark, "walking-detector-report"))
    return found


# ----------------------------------------------------------------------------------------------
# preparation queries


def imputed_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort persons (the per-person statistics table through the cohort filter) with their split,
    turn and window statistics imputed by training medians."""
    cohort = AG.cohort_rows(AG.aggregate_with_demographics(spark, tables_dir))
    split = D.split_by_hash(D.demographics_rows(spark, tables_dir).select("healthCode"))
    rows = cohort.join(split, "healthCode", "left").withColumn(
        "split", F.coalesce(F.col("split"), F.lit(MD.TRAIN)))
    cols = ["median_window_size", "median_rotation_omega", "age"]
    return MD.median_impute(rows.select("healthCode", "split", *cols), cols)


def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort persons' turn and window statistics with gaps filled by training medians."""
    return imputed_cohort(spark, tables_dir)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The imputed cohort statistics scaled to [0, 1] by training minimum and maximum."""
    cols = ["median_window_size", "median_rotation_omega", "age"]
    rows = cut_lineage(imputed_cohort(spark, tables_dir))
    return MD.minmax_scale(rows, cols).select("healthCode", *cols)
