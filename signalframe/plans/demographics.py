"""Demographics job and the cohort overviews built on it.

Every function here takes ``(spark, tables_dir)`` and returns a DataFrame; ``tables_dir`` is the folder
holding the study tables.  SQL constants beside the functions state the same results in plain SQL
(DuckDB dialect, tables as views under their own names) and are used as reference checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.functions.columns import histogram, md5_prefix_int
from signalframe.operators import demographics as demo
from signalframe.operators.quantiles import quantiles_of
from signalframe.sources.tables import StudyTables
from signalframe.storage import run_path, write_table


def demographics_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return demo.build_demographics(t.profiles_v1, t.ms_enrollment, t.ms_profiles, t.baseline_survey)


def cleaned_demographic_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = StudyTables(spark, tables_dir)
    return demo.cleaned_sources(t.profiles_v1, t.ms_enrollment, t.ms_profiles, t.baseline_survey)


def build_demographics(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole demographics job: one cleaned row per person, written as a table and read back."""
    path = output_path or run_path(spark, "demographics")
    write_table(demographics_rows(spark, tables_dir), path)
    return spark.read.parquet(path)


BUILD_DEMOGRAPHICS_SQL = """
WITH a AS (
  SELECT healthCode, CAST(age AS VARCHAR) AS age_text, gender,
         CASE WHEN inferred_diagnosis THEN 'PD' ELSE 'control' END AS class
  FROM profiles_v1
  WHERE dataGroups IS NOT NULL AND dataGroups NOT LIKE '%test_user%' AND inferred_diagnosis IS NOT NULL),
b AS (
  SELECT e.healthCode, CAST(p.demographics_age AS VARCHAR) AS age_text, e.gender_json_answer AS gender,
         CASE e.dataGroups WHEN 'ms_patient' THEN 'MS' WHEN 'control' THEN 'control' END AS class
  FROM ms_enrollment e JOIN ms_profiles p ON e.healthCode = p.healthCode
  WHERE e.dataGroups IS NOT NULL AND e.dataGroups NOT LIKE '%test_user%'),
c AS (
  SELECT healthCode,
         CAST(year(make_timestamp(createdOn * 1000)) - CASE WHEN birthYear >= 0 THEN birthYear END AS VARCHAR)
           AS age_text,
         sex AS gender,
         CASE diagnosis WHEN 'parkinsons' THEN 'PD' WHEN 'control' THEN 'control' END AS class
  FROM baseline_survey
  WHERE dataGroups IS NOT NULL AND dataGroups NOT LIKE '%test_user%' AND diagnosis IS DISTINCT FROM 'no_answer'),
u AS (SELECT * FROM a UNION ALL SELECT * FROM c UNION ALL SELECT * FROM b),
f AS (SELECT healthCode, TRY_CAST(trim(age_text) AS DOUBLE) AS age, lower(gender) AS gender, class
      FROM u WHERE lower(gender) IN ('female', 'male')),
g AS (SELECT * FROM f WHERE age IS NOT NULL AND NOT isnan(age) AND age BETWEEN 18 AND 120),
r AS (SELECT *, row_number() OVER (PARTITION BY healthCode
                                   ORDER BY age DESC, class ASC NULLS LAST, gender ASC NULLS LAST) AS rn
      FROM g)
SELECT healthCode, age, gender, class FROM r WHERE rn = 1
"""

CLEANED_SOURCES_SQL = BUILD_DEMOGRAPHICS_SQL.split("r AS (")[0].rstrip().rstrip(",")


def double_class_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose cleaned source rows report two or more different classes."""
    return demo.double_class_people(cleaned_demographic_sources(spark, tables_dir))


DOUBLE_CLASS_PEOPLE_SQL = CLEANED_SOURCES_SQL + """
SELECT healthCode, CAST(count(DISTINCT class) AS BIGINT) AS n_classes,
       count(DISTINCT class) >= 2 AS has_double_class
FROM g GROUP BY healthCode
"""


def age_from_birth_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age at survey time for every baseline survey row."""
    return demo.age_from_birth_year(StudyTables(spark, tables_dir).baseline_survey)


AGE_FROM_BIRTH_YEAR_SQL = """
SELECT healthCode, createdOn,
       CAST(year(make_timestamp(createdOn * 1000)) AS INTEGER) AS survey_year,
       CAST(CASE WHEN birthYear >= 0 THEN birthYear END AS INTEGER) AS birth_year_clean,
       CAST(year(make_timestamp(createdOn * 1000)) - CASE WHEN birthYear >= 0 THEN birthYear END AS INTEGER) AS age
FROM baseline_survey
"""


def class_gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons per (gender, class); a null class is its own group."""
    return (demographics_rows(spark, tables_dir).groupBy("gender", "class")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


CLASS_GENDER_COUNTS_SQL = BUILD_DEMOGRAPHICS_SQL.replace(
    "SELECT healthCode, age, gender, class FROM r WHERE rn = 1",
    "SELECT gender, class, CAST(count(*) AS BIGINT) AS n FROM r WHERE rn = 1 GROUP BY gender, class")


def age_histogram(spark: SparkSession, tables_dir: str, bin_width: float = 5.0) -> DataFrame:
    """Persons per class and 5-year age bin (bin_start = 5 * floor(age / 5))."""
    d = demographics_rows(spark, tables_dir).where(F.col("class").isNotNull())
    return histogram(d, "age", bin_width, ["class"])


AGE_HISTOGRAM_SQL = BUILD_DEMOGRAPHICS_SQL.replace(
    "SELECT healthCode, age, gender, class FROM r WHERE rn = 1",
    "SELECT class, CAST(5 * floor(age / 5) AS DOUBLE) AS bin_start, CAST(count(*) AS BIGINT) AS n "
    "FROM r WHERE rn = 1 AND class IS NOT NULL GROUP BY 1, 2")


def quartile_bounds(df: DataFrame, value_col: str = "age") -> list[float | None]:
    """Exact min, q25, q50, q75 and max of ``value_col``: one row of five numbers to the driver."""
    row = quantiles_of(df, value_col, [0.0, 0.25, 0.5, 0.75, 1.0]).first()
    return [None if row is None else row[f"q{i}"] for i in range(5)]


def quartile_group(v: Column, bounds: list[float | None]) -> Column:
    """Group 1-4 of ``v`` for right-closed quartile ``bounds`` (lowest value in group 1)."""
    b = [F.lit(x).cast("double") for x in bounds]
    group = F.when(v <= b[1], 1).when(v <= b[2], 2).when(v <= b[3], 3).otherwise(4)
    return F.when(v.isNotNull() & F.lit(bounds[1] is not None), group).cast("int")


def quartile_groups(df: DataFrame, value_col: str = "age") -> DataFrame:
    """Add ``age_group`` 1-4 at the exact quartiles of ``value_col`` and the group's bounds.

    Group 1 = [min, q25], 2 = (q25, q50], 3 = (q50, q75], 4 = (q75, max].  The five bounds are
    computed once and enter the plan as literals.
    """
    bounds = quartile_bounds(df, value_col)
    b = [F.lit(x).cast("double") for x in bounds]
    group = quartile_group(F.col(value_col), bounds)
    low = F.element_at(F.array(*b[:4]), group)
    high = F.element_at(F.array(*b[1:]), group)
    return df.select(*df.columns, group.alias("age_group"), low.alias("group_low"), high.alias("group_high"))


def age_quartile_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons in four age groups split at the exact age quartiles."""
    d = demographics_rows(spark, tables_dir).select("healthCode", "age")
    return quartile_groups(d, "age")


AGE_QUARTILE_BUCKETS_SQL = BUILD_DEMOGRAPHICS_SQL.replace(
    "SELECT healthCode, age, gender, class FROM r WHERE rn = 1", """,
d AS (SELECT healthCode, age FROM r WHERE rn = 1),
q AS (SELECT min(age) AS b0, quantile_cont(age, 0.25) AS b1, quantile_cont(age, 0.5) AS b2,
             quantile_cont(age, 0.75) AS b3, max(age) AS b4 FROM d),
x AS (SELECT d.*, q.*, CASE WHEN age <= b1 THEN 1 WHEN age <= b2 THEN 2 WHEN age <= b3 THEN 3 ELSE 4 END AS g
      FROM d, q)
SELECT healthCode, age, CAST(g AS INTEGER) AS age_group,
       CASE g WHEN 1 THEN b0 WHEN 2 THEN b1 WHEN 3 THEN b2 ELSE b3 END AS group_low,
       CASE g WHEN 1 THEN b1 WHEN 2 THEN b2 WHEN 3 THEN b3 ELSE b4 END AS group_high
FROM x""")


def dummy_coding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender as 0/1 indicator columns, first level (alphabetically) dropped."""
    d = demographics_rows(spark, tables_dir)
    levels = demo.distinct_levels(d, "gender")
    return demo.dummy_code(d.select("healthCode", "age", "class", "gender"), "gender", levels)


DUMMY_CODING_SQL = BUILD_DEMOGRAPHICS_SQL.replace(
    "SELECT healthCode, age, gender, class FROM r WHERE rn = 1",
    "SELECT healthCode, age, class, CAST(gender = 'male' AS INTEGER) AS gender_male FROM r WHERE rn = 1")


def split_by_hash(df: DataFrame, key: str = "healthCode", test_mod: int = 4) -> DataFrame:
    """Add ``split``: 'test' when the first 8 hex digits of md5(key) are divisible by ``test_mod``.

    Depends only on the key, never on other rows or on partitioning.
    """
    h = md5_prefix_int(F.col(key))
    return df.withColumn("split", F.when(h % test_mod == 0, F.lit("test")).otherwise(F.lit("train")))


def hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable 75 / 25 train / test split of persons."""
    return split_by_hash(demographics_rows(spark, tables_dir).select("healthCode"))


HASH_SPLIT_SQL = BUILD_DEMOGRAPHICS_SQL.replace(
    "SELECT healthCode, age, gender, class FROM r WHERE rn = 1",
    "SELECT healthCode, CASE WHEN CAST(('0x' || substr(md5(healthCode), 1, 8)) AS BIGINT) % 4 = 0 "
    "THEN 'test' ELSE 'train' END AS split FROM r WHERE rn = 1")


QQ_PROBS = [round(i * 0.05, 2) for i in range(21)]


def qq_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age quantiles at q = 0, 0.05, ..., 1 for patients and controls side by side."""
    d = demographics_rows(spark, tables_dir).where(F.col("class").isin("PD", "control"))
    qs = quantiles_of(d, "age", QQ_PROBS, keys=["class"])
    arr = F.array(*[F.struct(F.lit(p).alias("q"), F.col(f"q{i}").alias("v")) for i, p in enumerate(QQ_PROBS)])
    long = qs.select("class", F.explode(arr).alias("e")).select("class", "e.q", "e.v")
    probs = spark.createDataFrame([(p,) for p in QQ_PROBS], T.StructType([T.StructField("q", T.DoubleType())]))
    pd_side = long.where(F.col("class") == "PD").select("q", F.col("v").alias("pd_age"))
    ctl_side = long.where(F.col("class") == "control").select("q", F.col("v").alias("control_age"))
    return (F.broadcast(probs).join(pd_side, "q", "left").join(ctl_side, "q", "left")
            .select("q", "pd_age", "control_age"))


def sample_per_class(spark: SparkSession, tables_dir: str, sizes: dict[str, int] | None = None,
                     seed: str = "100") -> DataFrame:
    """A reproducible sample of ``sizes[class]`` persons per class (smallest md5(healthCode || seed)).

    The row-number filter lets Spark keep only the first rows per class in every task before the
    exchange, so a class holding most persons never travels whole.
    """
    sizes = sizes or {"PD": 15, "control": 11}
    d = demographics_rows(spark, tables_dir).where(F.col("class").isin(*sizes.keys()))
    from pyspark.sql import Window
    w = Window.partitionBy("class").orderBy(F.md5(F.concat(F.col("healthCode"), F.lit(seed))), "healthCode")
    limit = F.lit(None)
    for cls, n in sizes.items():
        limit = F.when(F.col("class") == cls, F.lit(n)).otherwise(limit)
    ranked = d.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max(sizes.values()))
    return ranked.where(F.col("_rn") <= limit).select("healthCode", "class")


SAMPLE_PER_CLASS_SQL = BUILD_DEMOGRAPHICS_SQL.replace(
    "SELECT healthCode, age, gender, class FROM r WHERE rn = 1", """,
d AS (SELECT healthCode, class FROM r WHERE rn = 1 AND class IN ('PD', 'control')),
s AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY md5(healthCode || '100'), healthCode) AS k FROM d)
SELECT healthCode, class FROM s WHERE k <= CASE class WHEN 'PD' THEN 15 ELSE 11 END""")


QQ_COVARIATES_SQL = BUILD_DEMOGRAPHICS_SQL.replace(
    "SELECT healthCode, age, gender, class FROM r WHERE rn = 1", """,
d AS (SELECT age, class FROM r WHERE rn = 1 AND class IN ('PD', 'control')),
pq AS (SELECT quantile_cont(age, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65,
                                 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0]) AS l FROM d WHERE class = 'PD'),
cq AS (SELECT quantile_cont(age, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65,
                                 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0]) AS l FROM d WHERE class = 'control')
SELECT CAST(round(i * 0.05, 2) AS DOUBLE) AS q, pq.l[i + 1] AS pd_age, cq.l[i + 1] AS control_age FROM range(21) t(i), pq, cq""")
