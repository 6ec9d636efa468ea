"""Nearest neighbours against a comparison of all pairs, on made-up vectors."""
import math
import random

import pytest

from signalframe.operators.neighbours import nearest, vote


def made_up(seed, n, dims, step):
    """Clusters on a grid with many equal distances; a third of all rows share one vector, a few hold a null."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-20, 20) for _ in range(dims)] for _ in range(6)]
    place = lambda: [round(rng.gauss(x, 2) / step) * step for x in rng.choice(centres)]
    ids = rng.sample(range(10 * n), n)
    return [(f"p{i:05d}", *([1.0] * dims if rng.random() < 0.33 else place() if rng.random() < 0.97 else [None] * dims)) for i in ids]


def compared(queries, candidates, k):
    usable = lambda rows: [r for r in rows if None not in r]
    return {q[0]: sorted((math.dist(q[1:], c[1:]), c[0]) for c in usable(candidates) if c[0] != q[0])[:k] for q in usable(queries)}


@pytest.mark.parametrize(("dims", "step", "part_rows"), [(2, 0.5, 20_000), (4, 1.0, 12), (1, 0.25, 30)])
def test_neighbours_equal_all_pairs(spark, dims, step, part_rows):
    rows = made_up(dims, 400, dims, step)
    df = spark.createDataFrame(rows, "id string, " + ", ".join(f"x{i} double" for i in range(dims)))
    found = {}
    for r in nearest(df, df, "id", df.columns[1:], 5, part_rows).orderBy("id", "rank").collect():
        found.setdefault(r.id, []).append((r.distance, r.neighbour))
    wanted = compared(rows, rows, 5)
    assert {i: [n for _, n in near] for i, near in found.items()} == {i: [n for _, n in near] for i, near in wanted.items()}
    assert all(a == pytest.approx(b) for i in wanted for (a, _), (b, _) in zip(found[i], wanted[i]))


def test_votes_and_too_few_neighbours(spark):
    train = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 0), ("c", 9.0, 0), ("d", 1.0, None)], "id string, x double, label int")
    test = spark.createDataFrame([("q", 0.0), ("r", 10.0)], "id string, x double")
    assert sorted(map(tuple, vote(train, test, "id", ["x"], k=2).collect())) == [("q", 1, 0), ("r", 0, 0)]
    assert sorted(map(tuple, vote(train, test, "id", ["x"], k=1).collect())) == [("q", 1, 1), ("r", 0, 0)]
    assert vote(train.limit(0), test, "id", ["x"]).count() == 0
    assert vote(train, test.limit(0), "id", ["x"]).count() == 0
