"""Comparisons of persons, groups, ways of recording and stored models.

Query functions take ``(spark, tables_dir)``. A person's value of a gait measure is the median over their walking
recordings of the recording's own median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.functions.stats import two_sided_p
from signalframe.operators.neighbours import nearest
from signalframe.operators.ordered import mid_ranks, places_within
from signalframe.operators.quantiles import grouped_quantiles_long, quantiles_of
from signalframe.params import AXES, GaitParams
from signalframe.plans import cohort as CH
from signalframe.plans import demographics as D
from signalframe.plans import gait as G
from signalframe.plans import reports as R
from signalframe.sources.tables import StudyTables
from signalframe.storage import spool

DEFAULT = GaitParams()
PASSIVE = "STUDY_PASSIVE"
#: Turn speed and the freeze indices of all axes.
PROFILE = ["rotation_omega", *[f"{a}_{n}" for n in ("energy_freeze_index", "loco_freeze_index") for a in AXES]]
#: Stored model whose probability says that a recording holds rest instead of walking.
REST_MODEL = "rest_forest"


def recording_values(spark: SparkSession, tables_dir: str, measures: list[str], params: GaitParams) -> DataFrame:
    """(recordId, healthCode, table_version, measure, v) of every walking recording, without missing values."""
    _, rows = R.recordings_and_windows(spark, tables_dir, params, test_type="walking")
    medians = R.recording_medians(rows, measures, params)
    return medians.unpivot(["recordId", "healthCode", "table_version"], measures, "measure", "v").where("v is not null and not isnan(v)")


def medians(values: DataFrame, *keys: str) -> DataFrame:
    """``keys, v``: exact median per group."""
    return grouped_quantiles_long(values, keys, [0.5], with_std=False).select(*keys, F.col("q0").alias("v"))


def standardised(people: DataFrame, measures: list[str]) -> tuple[DataFrame, list[str]]:
    """One row per person with each measure centred and scaled, and the measures that vary.

    ``people`` has healthCode, measure and v. A missing measure takes the median of those who have it.
    """
    typical = {r["measure"]: r["v"] for r in medians(people, "measure").collect()}
    wide = spool(people.groupBy("healthCode").pivot("measure", measures).agg(F.first("v")).fillna(typical), "profiles")
    known = [m for m in measures if m in typical]
    found = wide.agg(F.count("healthCode").alias("n"), *[f(m).alias(f"{f.__name__}_{m}") for m in known for f in (F.avg, F.stddev_samp, F.min, F.max)]).first()
    varied = [m for m in known if found["n"] and found[f"min_{m}"] < found[f"max_{m}"]]
    return wide.select("healthCode", *[((F.col(m) - found[f"avg_{m}"]) / found[f"stddev_samp_{m}"]).alias(m) for m in varied]), varied


def similar_gait_people(spark: SparkSession, tables_dir: str, k: int = 5, params: GaitParams = DEFAULT) -> DataFrame:
    """The ``k`` persons whose turning and freezing is most like each person's, to find comparable cases."""
    values = recording_values(spark, tables_dir, PROFILE, params).where(F.col("table_version") != PASSIVE)
    profiles, varied = standardised(spool(medians(values, "healthCode", "measure"), "person-values"), PROFILE)
    return nearest(profiles, profiles, "healthCode", varied, k)


def rank_sum_tests(values: DataFrame, *keys: str) -> DataFrame:
    """Per group: patients, controls, share of patient-control pairs with the higher patient, and rank-sum p-value.

    ``values`` has ``keys``, ``patient`` (1/0) and ``v``. Equal values count half; the p-value is two-sided and uses the
    normal approximation with the variance corrected for ties.
    """
    levels = places_within(values.select(*keys, "patient", "v"), keys, "v").groupBy(*keys, "v").agg(
        F.min("rank").alias("below"), F.count("v").alias("n"), F.sum("patient").alias("patients"))
    number = F.col("n").cast("double")
    sums = levels.groupBy(*keys).agg(
        F.sum("patients").alias("pd_n"), F.sum("n").alias("all"), F.sum(F.col("patients") * (F.col("below") + (number + 1) / 2)).alias("ranks"),
        F.sum(number * number * number - number).alias("ties"), F.max("n").alias("largest"))
    patients, everyone = F.col("pd_n").cast("double"), F.col("all").cast("double")
    controls = everyone - patients
    pairs = patients * controls
    higher = F.col("ranks") - patients * (patients + 1) / 2
    variance = pairs / 12 * (everyone + 1 - F.try_divide("ties", everyone * (everyone - 1)))
    z = F.when((pairs > 0) & (F.col("largest") < F.col("all")), (higher - pairs / 2) / F.sqrt(variance))
    return sums.select(*keys, "pd_n", controls.cast("long").alias("control_n"), F.try_divide(higher, pairs).alias("superiority"), two_sided_p(z).alias("p_value"))


def adjusted(tests: DataFrame, *keys: str) -> DataFrame:
    """Add ``q_value``: p-values adjusted for the number of tests per group, controlling the share of false findings."""
    tested = F.col("p_value").isNotNull()
    group = Window.partitionBy(*keys, tested)
    rising = group.orderBy("p_value")
    scaled = F.col("p_value") * F.count("p_value").over(group) / F.row_number().over(rising)
    onward = rising.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return tests.withColumn("_scaled", scaled).withColumn("q_value", F.min("_scaled").over(onward)).drop("_scaled")


def gait_group_differences(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """Which gait measures differ between patients and controls, among all persons and in the matched cohort."""
    values = recording_values(spark, tables_dir, ["rotation_omega", *G.feature_columns()], params).where(F.col("table_version") != PASSIVE)
    classes = D.demographics_rows(spark, tables_dir).where(F.col("class").isin(*CH.CLASSES)).select("healthCode", "class")
    matched = CH.caliper_matching(spark, tables_dir).select("healthCode", F.lit("after").alias("view"))
    views = classes.withColumn("view", F.lit("before")).unionByName(classes.join(matched, "healthCode"))
    people = spool(medians(values, "healthCode", "measure").join(views, "healthCode").withColumn("patient", (F.col("class") == "PD").cast("int")), "compared")
    middle = medians(people, "view", "measure", "patient").groupBy("view", "measure").agg(
        *[F.max(F.when(F.col("patient") == side, F.col("v"))).alias(name) for side, name in ((1, "pd_median"), (0, "control_median"))])
    found = adjusted(rank_sum_tests(people, "view", "measure"), "view").join(middle, ["view", "measure"])
    return found.select("view", "measure", "pd_n", "control_n", "pd_median", "control_median", "superiority", "p_value", "q_value")


def latest_scores(scores: DataFrame, *keys: str) -> DataFrame:
    """``keys, probability``: the latest score of each; of equally late ones, the highest."""
    return (scores.where("probability is not null").groupBy(*keys)
            .agg(F.max(F.struct("scoredOn", "probability"))["probability"].alias("probability")))


def passive_active_agreement(spark: SparkSession, tables_dir: str, params: GaitParams = DEFAULT) -> DataFrame:
    """How far gait measured passively agrees with the same persons' active tests, with all passive recordings and
    without those that a stored model takes for rest."""
    values = spool(recording_values(spark, tables_dir, ["rotation_omega", *G.feature_columns()], params), "recording-values")
    scored = StudyTables(spark, tables_dir).model_scores.where((F.col("model") == REST_MODEL) & F.col("recordId").isNotNull())
    resting = latest_scores(scored, "recordId").where("probability > 0.5")
    passive = values.where(F.col("table_version") == PASSIVE)
    sides = {"active": values.where(F.col("table_version") != PASSIVE), "all": passive, "walking": passive.join(resting, "recordId", "left_anti")}
    named = [rows.select("healthCode", "measure", "v", F.lit(name).alias("side")) for name, rows in sides.items()]
    people = spool(medians(named[0].unionByName(named[1]).unionByName(named[2]), "healthCode", "measure", "side"), "person-values")
    active = people.where("side = 'active'").select("healthCode", "measure", F.col("v").alias("active"))
    return agreement(people.where("side != 'active'").withColumnsRenamed({"side": "view", "v": "passive"}).join(active, ["healthCode", "measure"]))


def agreement(pairs: DataFrame) -> DataFrame:
    """Mean difference, its limits of agreement and correlation of ``passive`` and ``active`` per view and measure."""
    difference = F.col("passive") - F.col("active")
    varied = (F.min("passive") < F.max("passive")) & (F.min("active") < F.max("active"))
    correlation = F.try_divide(F.covar_samp("passive", "active"), F.stddev_samp("passive") * F.stddev_samp("active"))
    found = pairs.groupBy("view", "measure").agg(F.count("active").alias("persons"), F.avg(difference).alias("bias"), F.stddev_samp(difference).alias("deviation"),
                                                 F.when(varied, correlation).alias("correlation"))
    margin = F.when(F.col("persons") > 1, 1.96 * F.col("deviation"))
    return found.select("view", "measure", "persons", "bias", (F.col("bias") - margin).alias("lower"), (F.col("bias") + margin).alias("upper"), "correlation")


def stored_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC-AUC of every two stored models on the persons both scored, overall and by gender and age group."""
    people = D.quartile_groups(D.demographics_rows(spark, tables_dir), "age").where(F.col("class").isin(*CH.CLASSES))
    scores = latest_scores(StudyTables(spark, tables_dir).model_scores.where("recordId is null"), "healthCode", "model")
    level = lambda name, value: F.struct(F.lit(name).alias("variable"), value.cast("string").alias("level"))
    groups = F.inline(F.array(level("all", F.lit(None)), level("gender", F.col("gender")), level("age_group", F.col("age_group"))))
    scored = spool(people.select("healthCode", (F.col("class") == "PD").cast("int").alias("patient"), groups)
                   .where("variable = 'all' or level is not null").join(scores, "healthCode"), "scored")
    return compared_models(scored)


def compared_models(scored: DataFrame) -> DataFrame:
    """Compare every two models per group by the share of patient-control pairs they order rightly.

    ``scored`` has variable, level, healthCode, patient (1/0), model and probability. A person's share counts the pairs
    they are in, equal scores half; the difference of two models is tested by the variance of these shares.
    """
    group = ["variable", "level", "model_a", "model_b"]
    side = lambda s: scored.select("variable", "level", "healthCode", "patient", F.col("model").alias(f"model_{s}"), F.col("probability").alias(f"score_{s}"))
    a, b = side("a"), side("b").drop("patient").withColumnsRenamed({"variable": "_variable", "level": "_level", "healthCode": "_person"})
    same = (F.col("variable") == F.col("_variable")) & F.col("level").eqNullSafe(F.col("_level")) & (F.col("healthCode") == F.col("_person"))
    pairs = a.join(b, same & (F.col("model_a") < F.col("model_b"))).select(*group, "healthCode", "patient", F.posexplode(F.array("score_a", "score_b")).alias("which", "score"))
    # the rank among all less the rank within the own class: how many of the other class score lower
    ranked = mid_ranks(pairs, [*group, "which"], "score").withColumnRenamed("mid_rank", "among_all")
    ranked = mid_ranks(ranked, [*group, "which", "patient"], "score").withColumn("lower", F.col("among_all") - F.col("mid_rank"))
    people = spool(ranked.groupBy(*group, "healthCode", "patient").agg(*[F.max(F.when(F.col("which") == i, F.col("lower"))).alias(n) for i, n in enumerate("ab")]), "ranked")
    sizes = people.groupBy(*group).agg(F.sum("patient").alias("patients"), F.sum(1 - F.col("patient")).alias("controls"))
    is_patient = F.col("patient") == 1
    moments = people.groupBy(*group).agg(*[F.avg(F.when(is_patient, F.col(n))).alias(f"lower_{n}") for n in "ab"],
                                         *[F.var_samp(F.when(F.col("patient") == p, F.col("a") - F.col("b"))).alias(f"v{p}") for p in (1, 0)])
    named = [F.col(c).alias(f"_{c}") for c in group]
    found = sizes.join(moments.select(*named, "lower_a", "lower_b", "v1", "v0"), [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    auc = {n: F.try_divide(f"lower_{n}", F.col("controls")) for n in "ab"}
    # shares of patients are of all controls, shares of controls of all patients
    patients, controls = F.col("patients").cast("double"), F.col("controls").cast("double")
    spread = F.sqrt(F.try_divide("v1", controls * controls * patients) + F.try_divide("v0", patients * patients * controls))
    difference = auc["a"] - auc["b"]
    return found.select(*group, "patients", "controls", auc["a"].alias("auc_a"), auc["b"].alias("auc_b"), difference.alias("difference"),
                        two_sided_p(F.try_divide(difference, spread)).alias("p_value"))


def turn_speed_norms(spark: SparkSession, tables_dir: str, years: float = 5, params: GaitParams = DEFAULT) -> DataFrame:
    """Every person's turn speed among controls of their gender and about their age, to see who turns unusually slowly."""
    _, rows = R.recordings_and_windows(spark, tables_dir, params, test_type="walking", all_measures=False)
    turns = rows.where((F.col("gait_segment") == "rotation") & (F.col("table_version") != PASSIVE))
    speeds = quantiles_of(turns, "rotation_omega", [0.5], ["healthCode"]).select("healthCode", F.col("q0").alias("v"))
    people = D.demographics_rows(spark, tables_dir).select("healthCode", "age", "gender", "class").join(speeds, "healthCode")
    return placed_among_controls(people, years).select("healthCode", "age", "gender", "class", F.col("v").alias("turn_speed"), "controls", "norm_median", "percentile")


def placed_among_controls(people: DataFrame, years: float) -> DataFrame:
    """Add ``controls``, ``norm_median`` and ``percentile``: where ``v`` lies among the other controls of the norm group.

    ``people`` has healthCode, age, gender, class and v. The norm group has the same gender and an age at most ``years``
    away; without age or gender it is empty. Persons of one age and gender share a group, so a control is copied once
    per age within reach and not per person, and each group is ordered across tasks.
    """
    people = spool(people, "placed-people")
    known = people.where("age is not null and gender is not null")
    width = max(years, 1)
    # ages within reach lie at most one bin apart
    reach = F.sequence(F.floor((F.col("age") - years) / width), F.floor((F.col("age") + years) / width))
    ages = known.select(F.col("gender").alias("_gender"), F.col("age").alias("_age"), F.floor(F.col("age") / width).alias("_bin")).distinct()
    controls = known.where(F.col("class") == "control").select("gender", "age", "v", F.explode(reach).alias("bin"))
    copies = controls.join(ages, (F.col("gender") == F.col("_gender")) & (F.col("bin") == F.col("_bin")) & (F.abs(F.col("age") - F.col("_age")) <= years))
    group = ["_gender", "_age"]
    norms = copies.select(*group, "v", F.lit(1).alias("side"), F.lit(None).cast("string").alias("healthCode"))
    # a person stands before controls with an equal value; less the persons before them, their place counts the slower controls
    asking = known.select(F.col("gender").alias("_gender"), F.col("age").alias("_age"), "v", F.lit(0).alias("side"), "healthCode")
    order = ["v", "side", "healthCode"]
    everyone = spool(places_within(norms.unionByName(asking), group, *order).withColumnRenamed("rank", "all"), "norm-places")
    slower = places_within(everyone.where("side = 0"), group, *order).select("healthCode", *group, "v", (F.col("all") - F.col("rank")).alias("slower"))
    ordered = spool(places_within(everyone.where("side = 1").select(*group, "v"), group, "v"), "norm-controls")
    equal = ordered.groupBy(*group, "v").agg(F.count("v").alias("equal"))
    sizes = ordered.groupBy(*group).agg(F.count("v").alias("n"))
    # without one of its controls, a group's median lies at most one place further
    middle = ordered.join(sizes, group).where("rank between floor((n - 2) / 2) and ceil((n - 2) / 2) + 1")
    sizes = middle.groupBy(*group).agg(F.first("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("middle"))
    found = slower.join(sizes, group, "left").join(equal, [*group, "v"], "left").select("healthCode", "slower", "n", "middle", F.coalesce("equal", F.lit(0)).alias("equal"))
    own = F.coalesce((F.col("class") == "control").cast("int"), F.lit(0))
    others = F.coalesce(F.col("n"), F.lit(0)) - F.when(F.col("n").isNotNull(), own).otherwise(0)
    placed = people.join(found, "healthCode", "left").withColumn("own", own).withColumn("controls", others)

    def at(rank: Column) -> Column:
        return F.try_element_at("middle", rank + F.when((F.col("own") == 1) & (rank >= F.col("slower")), 1).otherwise(0))

    low, high = at(F.floor((F.col("controls") - 1) / 2)), at(F.ceil((F.col("controls") - 1) / 2))
    share = (F.col("slower") + (F.col("equal") - F.col("own")) / 2) / F.col("controls")
    some = F.col("controls") > 0
    return placed.select(*people.columns, "controls", F.when(some, (low + high) / 2).alias("norm_median"), F.when(some, 100 * share).alias("percentile"))
