"""Cohort tools against direct loop / numpy versions on small made-up cohorts."""

import math
import random

import numpy as np
import pytest

from signalframe.functions import stats as ST


def test_test_p_values():
    assert ST.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert ST.f_sf(4.964602743730711, 1, 10) == pytest.approx(0.05, abs=1e-9)
    # two groups: ANOVA F equals the squared pooled t statistic
    a, b = [1.0, 2.0, 4.0, 5.0], [3.0, 6.0, 7.0, 9.0, 10.0]
    p = ST.anova_two_groups_p(len(a), np.mean(a), np.var(a, ddof=1), len(b), np.mean(b), np.var(b, ddof=1))
    sp = ((len(a) - 1) * np.var(a, ddof=1) + (len(b) - 1) * np.var(b, ddof=1)) / (len(a) + len(b) - 2)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(sp * (1 / len(a) + 1 / len(b)))
    assert p == pytest.approx(ST.f_sf(t * t, 1, len(a) + len(b) - 2))
    assert ST.chi_square_p(20 / 3, levels=2) == pytest.approx(ST.chi2_sf(20 / 3, 1))
    assert ST.chi_square_p(0.0, levels=1) is None


def newton_logistic(x, y, iters=50):
    """Unregularised logistic regression with intercept by Newton's method."""
    X = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ w))
        grad = X.T @ (y - p)
        hess = X.T @ (X * (p * (1 - p))[:, None])
        w += np.linalg.solve(hess, grad)
    return 1 / (1 + np.exp(-X @ w))


def test_drop_double_class_option(spark):
    from signalframe.operators import demographics as demo
    from signalframe.sources.tables import StudyTables

    from .conftest import scale_dir

    t = StudyTables(spark, scale_dir("odd"))
    args = (t.profiles_v1, t.ms_enrollment, t.ms_profiles, t.baseline_survey)
    kept = {r["healthCode"] for r in demo.build_demographics(*args).collect()}
    dropped = {r["healthCode"] for r in demo.build_demographics(*args, drop_double_class=True).collect()}
    doubles = {r["healthCode"] for r in demo.double_class_people(demo.cleaned_sources(*args))
               .where("has_double_class").collect()}
    assert dropped == kept - doubles
