"""Caliper matching against a plain loop over everyone, on made-up cohorts."""
import random

import pytest

from signalframe.operators.matching import caliper_match

SCHEMA = "healthCode string, treated int, score double"


def greedy(rows, caliper):
    """Patients by falling score, then id; each takes the nearest unused control, ties by id."""
    controls, pairs = {(hc, s) for hc, treated, s in rows if treated == 0 and s is not None}, []
    for _, patient, s in sorted((-s, hc, s) for hc, treated, s in rows if treated == 1 and s is not None):
        distance, control, score = min(((abs(t - s), c, t) for c, t in controls), default=(1e9, None, None))
        if distance <= caliper:
            controls.remove((control, score))
            pairs.append((patient, control, distance))
    return pairs


def matched(spark, rows, caliper, **sizes):
    found = {}
    for r in caliper_match(spark.createDataFrame(rows, SCHEMA).repartition(3), caliper, **sizes).collect():
        found.setdefault(r.pair_id, {"distance": r.distance})[r.role] = r.healthCode
    assert sorted(found) == list(range(1, len(found) + 1))
    return [(p["patient"], p["control"], p["distance"]) for _, p in sorted(found.items())]


def cohort(seed, n, score, patients=0.5):
    rng = random.Random(seed)
    ids = rng.sample(range(10**6), n)
    return [(f"h{i:06d}", int(rng.random() < patients), score(rng)) for i in ids]


@pytest.mark.parametrize("range_scores", [250_000, 60, 9])
@pytest.mark.parametrize("patients", [0.3, 0.7])
def test_matching_equals_a_loop(spark, range_scores, patients):
    # nearly all scores differ; with more patients than controls, far ranges depend on each other
    rows = cohort(range_scores, 400, lambda rng: rng.choice([rng.random(), round(rng.random(), 2)]), patients)
    assert matched(spark, rows, 0.01, range_scores=range_scores) == greedy(rows, 0.01)


@pytest.mark.parametrize("range_scores", [250_000, 4])
def test_hot_scores_and_equal_distances_on_both_sides(spark, range_scores):
    # a third of all persons hold one score; the others lie on a grid of eighths, so distances are exactly equal
    rows = cohort(5, 150, lambda rng: 0.5 if rng.random() < 0.33 else rng.randint(0, 8) / 8)
    rows += [("none", 1, None), ("nobody", 0, None)]
    assert matched(spark, rows, 0.25, range_scores=range_scores) == greedy(rows, 0.25)


def test_one_side_only_and_no_rows(spark):
    assert matched(spark, [("a", 1, 0.5), ("b", 1, 0.5)], 0.1) == []
    assert caliper_match(spark.createDataFrame([], SCHEMA)).count() == 0
