"""Evaluation metrics against brute-force definitions on small made-up score tables."""

import itertools
import math
import random

import pytest

from signalframe.operators import metrics as MT


def _rows(seed, n=60, levels=7):
    rnd = random.Random(seed)
    # made-up labels and scores for the test; few score levels so that ties are common
    return [(f"p{i}", rnd.randint(0, 1), rnd.randint(0, levels) / levels, rnd.randint(0, 1)) for i in range(n)]


def _df(spark, rows):
    return spark.createDataFrame(rows, "healthCode string, label int, score double, prediction int")


def brute_auc(rows):
    pos = [s for _, y, s, _ in rows if y == 1]
    neg = [s for _, y, s, _ in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_roc_auc_equals_pair_count(spark, seed):
    rows = _rows(seed)
    got = MT.roc_auc(_df(spark, rows)).first()
    assert got["auc"] == pytest.approx(brute_auc(rows))
    assert got["n_pos"] == sum(r[1] for r in rows)


def test_roc_auc_one_class_is_null(spark):
    rows = [("a", 1, 0.2, 1), ("b", 1, 0.4, 0)]
    got = MT.roc_auc(_df(spark, rows)).first()
    assert got["auc"] is None and got["n_neg"] == 0


def test_roc_curve_points(spark):
    rows = _rows(5)
    got = {r["threshold"]: (r["fpr"], r["tpr"]) for r in MT.roc_curve_points(_df(spark, rows)).collect()}
    pos = sum(r[1] for r in rows)
    neg = len(rows) - pos
    assert got[None] == (0.0, 0.0)
    for s in {r[2] for r in rows}:
        tp = sum(1 for r in rows if r[1] == 1 and r[2] >= s)
        fp = sum(1 for r in rows if r[1] == 0 and r[2] >= s)
        assert got[s] == pytest.approx((fp / neg, tp / pos))


def test_logloss_f1_and_confusion(spark):
    rows = _rows(7)
    df = _df(spark, rows)
    got = MT.logloss_f1(df).first()
    eps = 1e-15
    loss = []
    for _, y, _, p in rows:
        q = min(max(p, eps), 1 - eps)
        loss.append(-(y * math.log(q) + (1 - y) * math.log(1 - q)))
    tp = sum(1 for r in rows if r[1] == 1 and r[3] == 1)
    fp = sum(1 for r in rows if r[1] == 0 and r[3] == 1)
    fn = sum(1 for r in rows if r[1] == 1 and r[3] == 0)
    assert got["logloss"] == pytest.approx(sum(loss) / len(loss))
    assert got["f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn))
    rep = {r["class"]: r for r in MT.confusion_report(df).collect()}
    assert rep[1]["tp"] == tp and rep[1]["fp"] == fp and rep[1]["fn"] == fn
    assert rep[0]["support"] == sum(1 for r in rows if r[1] == 0)
    assert rep[1]["precision"] == pytest.approx(tp / (tp + fp))


def test_top_bottom_probability(spark):
    rows = [(f"p{i:02d}", 0, 0, 0) for i in range(50)]
    probs = [(r[0], (i % 11) / 10.0) for i, r in enumerate(rows)]
    df = spark.createDataFrame(probs, "healthCode string, p double")
    got = MT.top_bottom_probability(df, top=3, bottom=4, middle=2).collect()
    by = {}
    for r in got:
        by.setdefault(r["group"], []).append((r["p"], r["healthCode"]))
    ordered = sorted(probs, key=lambda t: (-t[1], t[0]))
    assert sorted(by["top"], key=lambda t: (-t[0], t[1])) == [(p, h) for h, p in ordered[:3]]
    assert len(by["bottom"]) == 4 and all(p == 0.0 for p, _ in by["bottom"])
    assert sorted(h for _, h in by["middle"]) == sorted(h for h, p in probs if p == 0.5)[:2]
