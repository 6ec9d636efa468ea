"""Feature elimination and grid search on a small modelling table made up for the test."""
import random

from signalframe.plans import tuning as TU


def test_one_feature_leaves_at_a_time_and_unused_ones_without_a_fit():
    worth = {"a": 3.0, "b": 2.0, "c": 1.0, "d": 0.0, "e": 0.0}
    fits = []

    def fit(names):
        fits.append(list(names))
        return 0.9 if "b" in names else 0.5, {n: worth[n] for n in names}, {n for n in names if worth[n]}

    steps = TU.eliminated(list(worth), fit, least=1)
    assert [names for names, _ in steps] == [list("abcde"), list("abcd"), list("abc"), list("ab"), list("a")]
    assert fits == [list("abcde"), list("ab"), list("a")]
    assert TU.best_set(steps) == ["a", "b"]
    assert TU.best_set([(["a"], None)]) == ["a"]


def test_every_setting_of_every_model_is_scored(spark, monkeypatch):
    monkeypatch.setattr(TU, "LEAST_FEATURES", 2)
    draw = random.Random(5)
    rows = []
    for i in range(200):
        target = i % 2
        rows.append((f"p{i}", "V1", "test" if i % 5 == 0 else "train", target, target + draw.gauss(0, 0.4), None if i % 7 == 0 else draw.random(), draw.random(), 60.0))
    table = spark.createDataFrame(rows, "healthCode string, table_version string, split string, target int, a double, b double, c double, age double")
    found = TU.tuned(table, ["a", "b", "c", "age"], folds=3).toPandas()
    assert found.groupby("model").size().to_dict() == {"logistic_regression": 9, "random_forest": 54, "gradient_boosting": 54, "boosted_trees": 108}
    keys = ["model", "c", "max_iter", "trees", "depth", "min_split", "min_leaf", "learning_rate", "subsample", "leaf_l1"]
    assert not found.duplicated(keys).any() and found["cv_auc"].between(0, 1).all()
    for _, own in found.groupby("model"):
        best = own[own["best"]]
        assert len(best) == 1 and best["cv_auc"].iloc[0] == own["cv_auc"].max() > 0.85 and best["test_auc"].iloc[0] > 0.8
        assert own[~own["best"]]["test_auc"].isna().all()


def test_a_missing_class_gives_settings_without_scores(spark):
    table = spark.createDataFrame([("p", "V1", "train", 1, 0.5), ("q", "V1", "test", 0, 0.1)],
                                  "healthCode string, table_version string, split string, target int, a double")
    rows = TU.tuned(table, ["a"], folds=2).collect()
    assert len(rows) == 225 and not any(r.best or r.cv_auc is not None for r in rows)
