"""Trees from shared histograms against direct computations on small made-up tables."""
import random

import numpy as np
import pytest

from signalframe.operators import treegrid as TG


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    out = []
    for i in range(400):
        target = i % 2
        out.append((f"p{i}", target, TG.TEST_ROWS if i % 5 == 0 else i // 2 % 4, target + rng.gauss(0, 0.8), rng.random(), rng.choice([0.0, 1.0, None])))
    return spark.createDataFrame(out, "healthCode string, target int, fold int, a double, b double, c double").repartition(3)


@pytest.fixture(scope="module")
def blocks(rows):
    return TG.binned(rows, ["a", "b", "c"])


def opened(blocks):
    parts = [[np.frombuffer(r.bins, np.uint8).reshape(r.n, -1), np.frombuffer(r.target, np.int8), np.frombuffer(r.fold, np.int8)] for r in blocks.collect()]
    return [np.concatenate(x) for x in zip(*parts)]


@pytest.mark.parametrize(("l1", "l2"), [(0.0, 0.0), (3.0, 1.0)])
def test_leaf_values_of_a_stump(blocks, l1, l2):
    settings = TG.Settings(boosted=True, trees=1, depth=1, leaf_l1=l1, leaf_l2=l2)
    tree = TG.grow(blocks, [(settings, 2)], [0, 1, 2])[0].trees[0]
    bins, target, fold = opened(blocks)
    used = (fold >= 0) & (fold != 2)
    gradient = 0.5 - target[used]
    shrink = lambda g: np.sign(g) * max(abs(g) - l1, 0)
    worth = lambda part: shrink(gradient[part].sum()) ** 2 / (0.25 * part.sum() + l2) if part.any() else 0
    leaf = lambda part: -shrink(gradient[part].sum()) / (0.25 * part.sum() + l2)
    gain, f, b = max((round(worth(left) + worth(~left), 9), -f, -b) for f in range(3) for b in range(TG.BINS) if 0 < (left := bins[used][:, f] <= b).sum() < used.sum())
    left = bins[used][:, -f] <= -b
    assert (tree.feature[0], tree.bin[0]) == (-f, -b)
    assert tree.value[1:3].tolist() == pytest.approx([leaf(left), leaf(~left)])


def test_a_shorter_model_is_the_beginning_of_a_longer_one(blocks):
    long, short = (TG.Settings(boosted=True, trees=n, depth=2, rate=0.3, rows=0.8) for n in (5, 3))
    models = TG.grow(blocks, [(long, 0), (short, 0)], [0, 1, 2])
    bins = opened(blocks)[0]
    assert models[0].score(bins, 3).tolist() == models[1].score(bins).tolist()
    deep, flat = (TG.Settings(boosted=False, trees=4, depth=d, min_leaf=3) for d in (3, 1))
    models = TG.grow(blocks, [(deep, 0), (flat, 0)], [0, 1, 2])
    assert models[0].score(bins, depth=1).tolist() == models[1].score(bins).tolist()


def test_auc_of_held_out_rows(blocks):
    settings = [TG.Settings(boosted=True, trees=8, depth=2, rate=0.3), TG.Settings(boosted=False, trees=30, depth=3, features=0.8)]
    bins, target, fold = opened(blocks)
    for s in settings:
        models = TG.grow(blocks, [(s, 1), (s, TG.NO_FOLD)], [0, 1, 2])
        found = TG.aucs(blocks, models, [(0, None, None), (1, None, None), (1, 1, None)])
        for (m, trees), held in (((0, None), fold == 1), ((1, None), fold == TG.TEST_ROWS), ((1, 1), fold == TG.TEST_ROWS)):
            score = np.round(models[m].score(bins[held], trees), 12)
            pos, neg = score[target[held] == 1], score[target[held] == 0]
            exact = ((pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2)
            assert found[[(0, None), (1, None), (1, 1)].index((m, trees))] == pytest.approx(exact)
        assert found[1] > 0.7


def test_one_class_has_no_auc(rows):
    blocks = TG.binned(rows.where("target = 1"), ["a"])
    models = TG.grow(blocks, [(TG.Settings(boosted=True, trees=1, depth=1), 0)], [0])
    assert TG.aucs(blocks, models, [(0, None, None)]) == {0: None}


@pytest.mark.parametrize("settings", [TG.Settings(boosted=False, trees=12, depth=3, features=0.7), TG.Settings(boosted=True, trees=6, depth=1, rate=0.3, features=0.7)])
def test_only_trees_that_a_missing_feature_changes_grow_anew(blocks, settings, monkeypatch):
    plans = [(settings, 0), (settings, TG.NO_FOLD)]
    whole = TG.grow(blocks, plans, [0, 1, 2])
    anew = TG.grow(blocks, plans, [0, 1])
    grown, level = set(), TG._grow_level
    monkeypatch.setattr(TG, "_grow_level", lambda blocks, models, growing, *rest: (grown.update(growing), level(blocks, models, growing, *rest)))
    found = TG.grow(blocks, plans, [0, 1], whole)
    bins = opened(blocks)[0]
    assert len(grown) < 2 * settings.trees
    for a, b in zip(anew, found):
        assert a.score(bins).tolist() == pytest.approx(b.score(bins).tolist())
        assert TG.importances(a) == pytest.approx(TG.importances(b))
