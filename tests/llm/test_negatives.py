"""Hard negatives against a full comparison of all pairs, on made-up vectors."""
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def compared(rows, is_anchor, positives=5, wanted=3) -> set[tuple]:
    """Every anchor, positive and negative, from all scores."""
    usable = [(i, label, np.floor(256 * np.array(e, np.float32).astype(float)).astype(int)) for i, e, label, _ in rows
              if i is not None and label is not None and e and all(x is not None and math.isfinite(x) for x in e)]
    out = set()
    for i, label, v in usable:
        if not is_anchor(i):
            continue
        ranked = sorted((-int(v @ w), j, k) for j, k, w in usable if j != i and len(w) == len(v))
        for down, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [(j, -s) for s, j, k in ranked if k != label and 50 * -down <= 100 * -s <= 95 * -down]
            out |= {(i, positive, n + 1, j, -down, s) for n, (j, s) in enumerate(fits[:wanted])}
    return out


def made_up_vectors(n: int, dims: int) -> list[tuple]:
    """Clusters with exact copies, small whole steps that tie often, and rows that cannot take part."""
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(6, dims))
    steps = lambda x: [float(v) for v in np.round(x * 4) / 4]
    rows = [(i, steps(centres[i % 6] + rng.normal(size=dims) * 0.7), int(rng.integers(0, 4)), "kept") for i in range(n)]
    rows += [(n + i, rows[0][1], i % 2, None) for i in range(40)]
    odd = [(None, [1.0] * dims, 1), (9001, None, 1), (9002, [1.0] * dims, None), (9003, [None] + [1.0] * (dims - 1), 1), (9004, [float("nan")] * dims, 1),
           (9005, [float("inf")] * dims, 1), (9006, [], 1), (9010, [1.0, 2.0], 1), (9020, [0.0] * dims, 2)]
    return rows + [(*r, None) for r in odd]


@pytest.mark.parametrize(("n", "dims"), [(700, 8), (60, 3)])
def test_negatives_equal_a_full_comparison(spark, n, dims):
    rows = made_up_vectors(n, dims)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == compared(rows, lambda i: i % 10 == 0)


def test_no_vectors_and_no_anchors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert negatives.hard_negatives(spark.createDataFrame(made_up_vectors(20, 4), SCHEMA), F.lit(False)).count() == 0


def test_successive_places_on_the_curve_are_neighbours(monkeypatch):
    # with all steps of one deviation in the grid, each step along the curve changes one coordinate by one
    grid = np.array([(x, y, z) for x in (-1.5, -0.5, 0.5, 1.5) for y in (-1.5, -0.5, 0.5, 1.5) for z in (-1.5, -0.5, 0.5, 1.5)])
    monkeypatch.setattr(negatives.np, "sqrt", np.ones_like)
    places = negatives.curve_places(grid)
    ordered = grid[sorted(range(64), key=places.__getitem__)]
    assert len(set(places)) == 64
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_score_bounds_hold_every_score():
    rng = np.random.default_rng(4)
    block, anchors = rng.integers(-90, 90, (50, 7)), rng.integers(-90, 90, (20, 7)).astype(float)
    least, most = negatives.score_bounds(anchors, block.min(axis=0)[:, None].astype(float), block.max(axis=0)[:, None].astype(float))
    scores = anchors @ block.T
    assert (least <= scores).all() and (scores <= most).all()
