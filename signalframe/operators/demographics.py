"""Demographics: merge three study sources into one cleaned row per person.

Sources (each without rows whose ``dataGroups`` is null or names a test account):

* A, first study version: typed age, diagnosis flag, gender;
* B, MS study: enrolment (class, gender) inner-joined with the profile (age);
* C, second study version: birth year and survey time give the age; 'no_answer' diagnoses removed.

The union keeps adults (18-120 years, finite, parsable age) with gender 'female' or 'male' after
lower-casing, then one row per person: the highest age, ties by class then gender.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.functions.columns import parse_number

TEST_ACCOUNT_TAG = "test_user"
CLEAN_COLUMNS = ["healthCode", "age", "gender", "class"]


def real_participant(data_groups: Column) -> Column:
    """True for rows whose data groups are known and do not mark a test account."""
    return data_groups.isNotNull() & ~data_groups.contains(TEST_ACCOUNT_TAG)


def _survey_year() -> Column:
    # calendar day in UTC from whole days since the epoch, independent of the session time zone
    return F.year(F.date_from_unix_date(F.floor(F.col("createdOn") / F.lit(86_400_000)).cast("int")))


def _birth_year_clean() -> Column:
    return F.when(F.col("birthYear") >= 0, F.col("birthYear"))


def age_from_birth_year(baseline_survey: DataFrame) -> DataFrame:
    """Age at survey time: UTC year of ``createdOn`` minus a non-negative birth year (else null)."""
    return baseline_survey.select(
        "healthCode", "createdOn",
        _survey_year().cast("int").alias("survey_year"),
        _birth_year_clean().cast("int").alias("birth_year_clean"),
        (_survey_year() - _birth_year_clean()).cast("int").alias("age"))


def source_first_version(profiles_v1: DataFrame) -> DataFrame:
    return (profiles_v1
            .where(real_participant(F.col("dataGroups")) & F.col("inferred_diagnosis").isNotNull())
            .select("healthCode",
                    F.col("age").cast("string").alias("age_text"),
                    F.col("gender"),
                    F.when(F.col("inferred_diagnosis"), F.lit("PD")).otherwise(F.lit("control")).alias("class")))


def source_ms_study(ms_enrollment: DataFrame, ms_profiles: DataFrame) -> DataFrame:
    enrol = ms_enrollment.where(real_participant(F.col("dataGroups")))
    joined = enrol.join(ms_profiles, on="healthCode", how="inner")
    cls = (F.when(F.col("dataGroups") == "ms_patient", F.lit("MS"))
            .when(F.col("dataGroups") == "control", F.lit("control")))
    return joined.select("healthCode",
                         F.col("demographics_age").cast("string").alias("age_text"),
                         F.col("gender_json_answer").alias("gender"),
                         cls.alias("class"))


def source_second_version(baseline_survey: DataFrame) -> DataFrame:
    kept = baseline_survey.where(real_participant(F.col("dataGroups"))
                                 & ~F.col("diagnosis").eqNullSafe("no_answer"))
    cls = (F.when(F.col("diagnosis") == "parkinsons", F.lit("PD"))
            .when(F.col("diagnosis") == "control", F.lit("control")))
    return kept.select("healthCode",
                       (_survey_year() - _birth_year_clean()).cast("string").alias("age_text"),
                       F.col("sex").alias("gender"), cls.alias("class"))


def cleaned_sources(profiles_v1: DataFrame, ms_enrollment: DataFrame, ms_profiles: DataFrame,
                    baseline_survey: DataFrame) -> DataFrame:
    """Union of the three sources after the gender and age filters, before one row per person."""
    union = (source_first_version(profiles_v1)
             .unionByName(source_second_version(baseline_survey))
             .unionByName(source_ms_study(ms_enrollment, ms_profiles)))
    age = parse_number(F.col("age_text"))
    gender = F.lower(F.col("gender"))
    return (union.select("healthCode", age.alias("age"), gender.alias("gender"), "class")
            .where(F.col("gender").isin("female", "male"))
            .where(~F.isnan(F.col("age")) & F.col("age").between(18.0, 120.0)))


def one_row_per_person(rows: DataFrame) -> DataFrame:
    """Keep the row of highest age per person; ties by class, then gender (ascending, nulls last).

    A grouped ``min_by`` merges partial results per task, so a person with many rows never needs
    all of them in one place.
    """
    order_key = F.struct((-F.col("age")).alias("a"), F.col("class").isNull().alias("b"),
                         F.col("class").alias("c"), F.col("gender").isNull().alias("d"),
                         F.col("gender").alias("e"))
    best = rows.groupBy("healthCode").agg(
        F.min_by(F.struct("age", "gender", "class"), order_key).alias("r"))
    return best.select("healthCode", "r.age", "r.gender", "r.class")


def build_demographics(profiles_v1: DataFrame, ms_enrollment: DataFrame, ms_profiles: DataFrame,
                       baseline_survey: DataFrame, drop_double_class: bool = False) -> DataFrame:
    """One cleaned row per person.  ``drop_double_class`` removes persons whose sources report two
    or more different classes (off by default: the oldest row is kept for them too)."""
    cleaned = cleaned_sources(profiles_v1, ms_enrollment, ms_profiles, baseline_survey)
    people = one_row_per_person(cleaned)
    if drop_double_class:
        doubles = double_class_people(cleaned).where("has_double_class").select("healthCode")
        people = people.join(doubles, "healthCode", "left_anti")
    return people


def double_class_people(cleaned: DataFrame) -> DataFrame:
    """Per person: number of distinct non-null classes reported, and whether it is two or more."""
    per = cleaned.groupBy("healthCode").agg(F.count_distinct("class").alias("n_classes"))
    return per.select("healthCode", F.col("n_classes").cast("bigint").alias("n_classes"),
                      (F.col("n_classes") >= 2).alias("has_double_class"))


def dummy_code(df: DataFrame, column: str, levels: list[str]) -> DataFrame:
    """Replace ``column`` by 0/1 indicator columns ``<column>_<level>`` for every level but the first.

    ``levels`` are the sorted distinct values (found with a distinct query on the column); a null
    value gives null indicators.
    """
    ordered = sorted(levels)
    indicators = [F.when(F.col(column).isNull(), F.lit(None).cast("int"))
                   .otherwise((F.col(column) == F.lit(level)).cast("int")).alias(f"{column}_{level}")
                  for level in ordered[1:]]
    return df.select(*[c for c in df.columns if c != column], *indicators)


def distinct_levels(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values of a low-cardinality column (a small list on the driver)."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).collect()
    return [r[0] for r in rows]
