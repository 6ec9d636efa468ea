"""Logistic regressions fitted side by side against the conditions of their optimum, on made-up rows."""
import random

import numpy as np
import pytest

from signalframe.operators import logisticgrid as LG
from signalframe.operators import treegrid as TG
from signalframe.plans import tuning as TU


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(8)
    out = []
    for i in range(240):
        target = i % 2
        a = target + rng.gauss(0, 0.9)
        out.append((target, TG.TEST_ROWS if i % 5 == 0 else i // 2 % 4, a, a + rng.gauss(0, 0.5), rng.random(), 1.0, None if i % 3 else 0.2))
    return spark.createDataFrame(out, "target int, fold int, a double, b double, c double, same double, gaps double").repartition(3)


NAMES = ["a", "b", "c", "same", "gaps"]


def test_no_weight_can_be_bettered(rows):
    packed, plans = LG.packed(rows, NAMES), [(1.0, 0), (0.05, 2), (0.3, TG.NO_FOLD)]
    models = LG.fitted(packed, plans, range(5), 100)
    data = rows.toPandas()
    for m, (c, fold) in zip(models, plans):
        own = data[(data["fold"] >= 0) & (data["fold"] != fold)]
        x, y = own[NAMES].fillna(0).to_numpy(), own["target"].to_numpy()
        slope = (1 / (1 + np.exp(-x @ m.weights[:-1] - m.weights[-1])) - y)
        penalty = x.std(axis=0, ddof=1) / c
        assert m.settled and m.steps < 20 and abs(slope.sum()) < 1e-3 and m.weights[3] == 0
        for j, w in enumerate(m.weights[:-1]):
            if w:
                assert x[:, j] @ slope == pytest.approx(-np.sign(w) * penalty[j], abs=1e-3)
            elif j != 3:
                assert abs(x[:, j] @ slope) <= penalty[j] + 1e-3
    fewer = [LG.fitted(packed, plans, [0, 2, 4], 100, starts) for starts in (None, models)]
    assert [m.weights.tolist() for m in fewer[0]] == [pytest.approx(m.weights.tolist(), abs=1e-3) for m in fewer[1]]


def test_all_settings_and_folds_share_their_passes(spark, rows):
    data = rows.selectExpr("uuid() AS healthCode", "'V1' AS table_version", "if(fold < 0, 'test', 'train') AS split", "target", "a", "b", "c").localCheckpoint()
    search = TU.searches(data, ["a", "b", "c"], 4)[0]["logistic_regression"]
    jobs = lambda: set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    scores = search.scored(["a", "b", "c"])
    assert len(scores) == 9 and all(auc > 0.6 for per_fold, test in scores for auc in [*per_fold, test])
    # 45 fits of up to 300 steps
    assert len(jobs() - before) < 80
