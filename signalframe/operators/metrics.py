"""Classifier evaluation on (label, score / prediction) rows: ROC-AUC, ROC points, log-loss, F1,
confusion report and the top / bottom / undecided review lists.

Everything is an aggregate or a running total along the score order; rows are first collapsed to one
row per distinct score (positives and negatives counted), so equal scores cost nothing extra and a
score held by a third of all rows is a single row.  The running totals use ``running_sums`` (range
partitioned, no single-task window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions.columns import safe_ratio
from signalframe.operators.ordered import running_sums

EPS = 1e-15


def score_counts(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct non-null score: ``score, pos, neg`` (label 1 / label 0 counts)."""
    return (df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
              .groupBy(F.col(score).cast("double").alias("score"))
              .agg(F.sum(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("pos"),
                   F.sum(F.when(F.col(label) == 0, 1.0).otherwise(0.0)).alias("neg")))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row ``auc, n_pos, n_neg``: P(random positive scores above random negative), ties half.

    AUC = sum over scores s of pos(s) * (negatives below s + neg(s) / 2) / (n_pos * n_neg), the
    rank-sum form with average ranks.  Null when either class is absent.
    """
    counts = running_sums(score_counts(df, label, score), "score", ["neg"], ascending=True)
    below = F.col("cum_neg") - F.col("neg")
    agg = counts.agg(F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("_u"),
                     F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    n_pos = F.coalesce(F.col("_p"), F.lit(0.0)).cast("bigint")
    n_neg = F.coalesce(F.col("_n"), F.lit(0.0)).cast("bigint")
    auc = F.when((n_pos > 0) & (n_neg > 0), F.col("_u") / (F.col("_p") * F.col("_n")))
    return agg.select(auc.alias("auc"), n_pos.alias("n_pos"), n_neg.alias("n_neg"))


def roc_curve_points(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """ROC points: a first row (threshold null, 0, 0), then one row per distinct score s in
    descending order with tpr / fpr = share of positives / negatives scoring >= s."""
    counts = running_sums(score_counts(df, label, score), "score", ["pos", "neg"], ascending=False)
    totals = df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1)).agg(
        F.sum(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("P"),
        F.sum(F.when(F.col(label) == 0, 1.0).otherwise(0.0)).alias("N")).first()
    p, n = (totals["P"] or 0.0), (totals["N"] or 0.0)
    points = counts.select(F.col("score").alias("threshold"),
                           safe_ratio(F.col("cum_neg"), F.lit(n)).alias("fpr"),
                           safe_ratio(F.col("cum_pos"), F.lit(p)).alias("tpr"))
    origin = df.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                             F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def logloss_f1(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``logloss, f1, n`` for hard 0/1 predictions (probability clipped to [eps, 1-eps])."""
    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.col(prediction).cast("double"), F.lit(EPS)), F.lit(1.0 - EPS))
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    agg = rows.agg(F.avg(loss).alias("logloss"),
                   F.sum(F.when((y == 1) & (F.col(prediction) == 1), 1).otherwise(0)).alias("_tp"),
                   F.sum(F.when((y == 0) & (F.col(prediction) == 1), 1).otherwise(0)).alias("_fp"),
                   F.sum(F.when((y == 1) & (F.col(prediction) == 0), 1).otherwise(0)).alias("_fn"),
                   F.count(F.lit(1)).cast("bigint").alias("n"))
    f1 = safe_ratio(2 * F.col("_tp"), 2 * F.col("_tp") + F.col("_fp") + F.col("_fn"))
    return agg.select("logloss", f1.alias("f1"), "n")


def confusion_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """One row per class: tp, fp, fn, precision, recall, f1 and support (one aggregate pass)."""
    y, p = F.col(label), F.col(prediction)
    aggs = []
    for c in classes:
        aggs += [F.sum(F.when((y == c) & (p == c), 1).otherwise(0)).cast("bigint").alias(f"tp{c}"),
                 F.sum(F.when((y != c) & (p == c), 1).otherwise(0)).cast("bigint").alias(f"fp{c}"),
                 F.sum(F.when((y == c) & (p != c), 1).otherwise(0)).cast("bigint").alias(f"fn{c}"),
                 F.sum(F.when(y == c, 1).otherwise(0)).cast("bigint").alias(f"sup{c}")]
    one = df.where(y.isNotNull() & p.isNotNull()).agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("class"), F.coalesce(F.col(f"tp{c}"), F.lit(0)).alias("tp"),
                             F.coalesce(F.col(f"fp{c}"), F.lit(0)).alias("fp"),
                             F.coalesce(F.col(f"fn{c}"), F.lit(0)).alias("fn"),
                             F.coalesce(F.col(f"sup{c}"), F.lit(0)).alias("support")) for c in classes])
    long = one.select(F.explode(arr).alias("e")).select("e.*")
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = long.select(F.col("class").cast("int").alias("class"), F.col("tp").cast("bigint").alias("tp"),
                      F.col("fp").cast("bigint").alias("fp"), F.col("fn").cast("bigint").alias("fn"),
                      precision.alias("precision"), recall.alias("recall"),
                      F.col("support").cast("bigint").alias("support"))
    f1 = safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("class", "tp", "fp", "fn", "precision", "recall", f1.alias("f1"), "support")


def top_bottom_probability(df: DataFrame, key: str = "healthCode", p: str = "p", top: int = 10,
                           bottom: int = 30, middle: int = 10) -> DataFrame:
    """The ``top`` highest, ``bottom`` lowest and up to ``middle`` exactly-0.5 probabilities.

    Each list is an ordered limit (Spark keeps a bounded top-k per task before merging), ties by key.
    """
    rows = df.where(F.col(p).isNotNull()).select(key, F.col(p).cast("double").alias("p"))
    hi = rows.orderBy(F.col("p").desc(), F.col(key)).limit(top).withColumn("group", F.lit("top"))
    lo = rows.orderBy(F.col("p").asc(), F.col(key)).limit(bottom).withColumn("group", F.lit("bottom"))
    mid = (rows.where(F.col("p") == 0.5).orderBy(F.col(key)).limit(middle)
               .withColumn("group", F.lit("middle")))
    return hi.unionByName(lo).unionByName(mid).select("group", key, "p")

