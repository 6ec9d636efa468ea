"""Baseline models on a small modelling table made up for the test."""
import random

import pytest

from signalframe.plans import models as M


def test_baselines_tell_separable_classes_apart(spark):
    draw = random.Random(5)
    rows = []
    for i in range(120):
        target = i % 2
        rows.append((f"p{i}", "V1", "test" if i % 5 == 0 else "train", target, target + draw.gauss(0, 0.2), None if i % 7 == 0 else draw.random(), 60.0))
    table = spark.createDataFrame(rows, "healthCode string, table_version string, split string, target int, a double, b double, age double")
    got = {r.model: r for r in M.compared_baselines(table, ["a", "b", "age"], k=3).collect()}
    assert set(got) == set(M.BASELINES)
    for r in got.values():
        assert (r.features, r.train_rows, r.test_rows) == (2, 96, 24)
        assert r.cv_auc > 0.9 and r.test_auc > 0.9


@pytest.mark.parametrize("keep", ["target = 1", "false"])
def test_missing_classes_give_no_auc(spark, keep):
    table = spark.createDataFrame([("p", "V1", "train", 1, 0.5), ("q", "V1", "test", 0, 0.1)],
                                  "healthCode string, table_version string, split string, target int, a double").where(keep)
    assert all(r.cv_auc is None and r.test_auc is None for r in M.compared_baselines(table, ["a"], k=2).collect())


def test_no_features_give_no_auc(spark):
    table = spark.createDataFrame([("p", "V1", "train", 1, 60.0), ("q", "V1", "test", 0, 61.0)],
                                  "healthCode string, table_version string, split string, target int, age double")
    rows = M.compared_baselines(table, ["age"], k=2).collect()
    assert len(rows) == 4 and all((r.features, r.train_rows, r.cv_auc) == (0, 1, None) for r in rows)
