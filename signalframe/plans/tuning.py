"""Model optimisation: features leave one at a time, then every setting of the parameter grids is cross-validated.

Models of all settings and folds are fitted side by side (``operators.treegrid``, ``operators.logisticgrid``), so a whole
grid costs as many passes over the persons as its longest model.  Query functions take ``(spark, tables_dir)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.operators import logisticgrid as LG
from signalframe.operators import models as MD
from signalframe.operators import treegrid as TG
from signalframe.plans import models as M
from signalframe.storage import cut_lineage

LEAST_FEATURES = 20


def _settings(**values: Sequence) -> list[dict]:
    return [dict(zip(values, row)) for row in product(*values.values())]


#: Every setting that is tried, by model.
GRIDS: dict[str, list[dict]] = {
    "logistic_regression": _settings(c=(0.1, 0.3, 0.5), max_iter=(100, 200, 300)),
    "random_forest": _settings(trees=(20, 30), min_split=(2, 5, 10), min_leaf=(1, 2, 4), depth=(1, 2, 3)),
    "gradient_boosting": _settings(trees=(3, 4, 5), depth=(1, 2, 3), learning_rate=(0.1, 0.2, 0.3), subsample=(0.75, 0.85)),
    "boosted_trees": _settings(trees=(3, 4, 5), depth=(1, 2), learning_rate=(0.1, 0.2, 0.3), subsample=(0.75, 0.85), leaf_l1=(0.2, 0.3, 0.4)),
}
#: Settings with which tree models choose their features.
BASE = {
    "random_forest": TG.Settings(boosted=False, trees=40, depth=4, features=0.1),
    "gradient_boosting": TG.Settings(boosted=True, trees=10, depth=1, rate=0.1),
    "boosted_trees": TG.Settings(boosted=True, trees=10, depth=1, rate=0.3, rows=0.9, leaf_l2=1.0),
}
#: L1 penalty with which the regression chooses its features, as in the grid.
BASE_C = 1.0

Steps = list[tuple[list[str], float | None]]


def mean(values: Sequence[float | None]) -> float | None:
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def eliminated(features: Sequence[str], fit: Callable[[list[str]], tuple[float | None, dict[str, float], set[str]]], least: int = LEAST_FEATURES) -> Steps:
    """Feature sets with their mean AUC, one feature fewer each, down to ``least``.

    ``fit`` returns the AUC of a set, the importance of its features and those that any of its models uses.  A
    feature that none uses leaves without a new fit, since the models would be the same.
    """
    left, fitted, steps = list(features), None, []
    while True:
        fitted = fitted or fit(left)
        auc, importance, used = fitted
        steps.append((list(left), auc))
        if len(left) <= least or auc is None:
            return steps
        leaves = min(reversed(left), key=lambda f: importance.get(f, 0.0))
        left.remove(leaves)
        if leaves in used:
            fitted = None


def best_set(steps: Steps) -> list[str]:
    """The features of highest AUC, the fewest of them on ties."""
    known = [(auc, -len(names), names) for names, auc in steps if auc is not None]
    return max(known)[2] if known else steps[0][0]


class TreeSearch:
    """Searches of one tree model on binned rows."""

    def __init__(self, model: str, blocks: DataFrame, features: Sequence[str], folds: int):
        self.model, self.blocks, self.numbers, self.names = model, blocks, {f: i for i, f in enumerate(features)}, list(features)
        self.folds = [*range(folds), TG.NO_FOLD]

    def eliminated(self, features: Sequence[str]) -> Steps:
        models = None

        def fit(names: list[str]):
            nonlocal models
            models = TG.grow(self.blocks, [(BASE[self.model], f) for f in self.folds], [self.numbers[n] for n in names], models)
            found = TG.aucs(self.blocks, models[:-1], [(m, None, None) for m in range(len(models) - 1)])
            named = lambda model: {self.names[f]: gain for f, gain in TG.importances(model).items()}
            return mean(list(found.values())), named(models[-1]), set().union(*map(named, models))

        return eliminated(features, fit)

    def scored(self, features: Sequence[str]) -> list[tuple[list[float | None], float | None]]:
        """AUC per fold and on the test rows, for every setting of the grid.

        Settings that differ in the number of trees, or in a forest's depth, share the largest of these models.
        """
        grid, base = GRIDS[self.model], BASE[self.model]
        own = lambda s: replace(base, trees=max(g["trees"] for g in grid), depth=s["depth"] if base.boosted else max(g["depth"] for g in grid),
                                rate=s.get("learning_rate", 1.0), rows=s.get("subsample", 1.0), min_split=s.get("min_split", 2),
                                min_leaf=s.get("min_leaf", 1), leaf_l1=s.get("leaf_l1", 0.0))
        plans = list(dict.fromkeys((own(s), f) for s in grid for f in self.folds))
        models = TG.grow(self.blocks, plans, [self.numbers[n] for n in features])
        cuts = [(plans.index((own(s), f)), s["trees"], s["depth"]) for s in grid for f in self.folds]
        found = TG.aucs(self.blocks, models, cuts)
        rows = [[found[i * len(self.folds) + j] for j in range(len(self.folds))] for i in range(len(grid))]
        return [(r[:-1], r[-1]) for r in rows]


class RegressionSearch:
    """Searches of the L1-penalised logistic regression on features scaled to 0 to 1."""

    def __init__(self, rows: DataFrame, features: Sequence[str], folds: int):
        self.rows, self.numbers = LG.packed(rows, features), {f: i for i, f in enumerate(features)}
        self.folds = [*range(folds), TG.NO_FOLD]

    def eliminated(self, features: Sequence[str]) -> Steps:
        models = None

        def fit(names: list[str]):
            nonlocal models
            models = LG.fitted(self.rows, [(BASE_C, f) for f in self.folds], [self.numbers[n] for n in names], 100, models)
            sizes = [{n: abs(float(m.weights[self.numbers[n]])) for n in names} for m in models if m]
            return mean(LG.aucs(self.rows, models[:-1])), sizes[-1] if sizes else {}, {f for s in sizes for f, size in s.items() if size > 0}

        return eliminated(features, fit)

    def scored(self, features: Sequence[str]) -> list[tuple[list[float | None], float | None]]:
        """As for trees; fits that have settled within fewer iterations are those of every larger limit too."""
        grid, models, found = GRIDS["logistic_regression"], None, {}
        plans = list(dict.fromkeys((s["c"], f) for s in grid for f in self.folds))
        for limit in sorted({s["max_iter"] for s in grid}):
            if models is None or any(m and not m.settled for m in models):
                models = LG.fitted(self.rows, plans, [self.numbers[n] for n in features], limit)
                aucs = dict(zip(plans, LG.aucs(self.rows, models)))
            found[limit] = aucs
        rows = [[found[s["max_iter"]][s["c"], f] for f in self.folds] for s in grid]
        return [(r[:-1], r[-1]) for r in rows]


def searches(table: DataFrame, features: Sequence[str], folds: int = 10) -> tuple[dict[str, TreeSearch | RegressionSearch], bool]:
    """A search per model over a modelling table, and whether its training rows hold both classes."""
    data = MD.median_impute(table, features)
    scaled = MD.minmax_scale(data, features)
    split = F.col("split") == MD.TRAIN

    def with_folds(rows: DataFrame) -> DataFrame:
        return cut_lineage(MD.stratified_folds(rows.where(split), "healthCode", "target", folds)
                           .unionByName(rows.where(~split).withColumn("fold", F.lit(TG.TEST_ROWS))))

    rows = with_folds(data)
    usable = bool(features) and rows.where("fold >= 0").select("target").distinct().count() == 2
    if not usable:
        return {}, False
    blocks = TG.binned(rows, features)
    return {m: RegressionSearch(with_folds(scaled), features, folds) if m not in BASE else TreeSearch(m, blocks, features, folds) for m in GRIDS}, True


def first_best(means: Sequence[float | None]) -> int | None:
    known = [m for m in means if m is not None]
    return means.index(max(known)) if known else None


def tuned(table: DataFrame, features: Sequence[str], folds: int = 10) -> DataFrame:
    """Every setting of every model on its best features: cross-validated AUC, and for the best the AUC on the test rows."""
    columns = {"model": "string", "c": "double", "max_iter": "int", "trees": "int", "depth": "int", "min_split": "int", "min_leaf": "int",
               "learning_rate": "double", "subsample": "double", "leaf_l1": "double", "features": "int", "cv_auc": "double", "best": "boolean", "test_auc": "double"}
    features = [f for f in features if f != "age"]
    found, usable = searches(table, features, folds)

    def rows(model: str) -> list[tuple]:
        chosen, scores = list(features), [([None], None)] * len(GRIDS[model])
        if usable:
            chosen = best_set(found[model].eliminated(features))
            scores = found[model].scored(chosen)
        means = [mean(per_fold) for per_fold, _ in scores]
        best = first_best(means)
        results = [s | {"model": model, "features": len(chosen), "cv_auc": m, "best": i == best, "test_auc": test if i == best else None}
                   for i, (s, m, (_, test)) in enumerate(zip(GRIDS[model], means, scores))]
        return [tuple(r.get(c) for c in columns) for r in results]

    with ThreadPoolExecutor(max_workers=len(GRIDS)) as pool:
        out = [row for part in pool.map(rows, GRIDS) for row in part]
    return table.sparkSession.createDataFrame(out, ", ".join(f"{c} {kind}" for c, kind in columns.items()))


def matched_cohort_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature elimination and grid search of every model on patients and controls matched by age and gender."""
    return tuned(*M.matched_table(spark, tables_dir))


def grid_search_cv(spark: SparkSession, tables_dir: str, folds: int = 10) -> DataFrame:
    """AUC of every setting on each held-out fold of the training persons, all features used; the best setting of a
    model (highest mean, first in grid order on ties) is fitted on all training persons and scored on the test persons."""
    table, features = M.modelling_table(spark, tables_dir)
    found, usable = searches(table, features, folds)

    def rows(model: str) -> list[tuple]:
        scores = found[model].scored(features) if usable else [([None] * folds, None)] * len(GRIDS[model])
        best = first_best([mean(per_fold) for per_fold, _ in scores])
        text = [",".join(f"{k}={v}" for k, v in s.items()) for s in GRIDS[model]]
        return [(model, text[i], fold, auc, i == best, test if i == best else None)
                for i, (per_fold, test) in enumerate(scores) for fold, auc in enumerate(per_fold)]

    with ThreadPoolExecutor(max_workers=len(GRIDS)) as pool:
        out = [row for part in pool.map(rows, GRIDS) for row in part]
    return spark.createDataFrame(out, "model string, setting string, fold int, fold_auc double, best boolean, test_auc double")


def feature_elimination_cv(spark: SparkSession, tables_dir: str, folds: int = 10, model: str = "random_forest") -> DataFrame:
    """One row per step of the elimination: the features left, their ten-fold AUC, and whether they are the best set."""
    table, features = M.modelling_table(spark, tables_dir)
    found, usable = searches(table, features, folds)
    steps = found[model].eliminated(features) if usable else [(list(features), None)]
    best = best_set(steps)
    rows = [(len(names), auc, auc is not None and names == best, ",".join(names)) for names, auc in steps]
    return spark.createDataFrame(rows, "n_features int, cv_auc double, best boolean, features string")
