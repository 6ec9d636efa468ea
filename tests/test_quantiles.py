"""Quantiles from running counts against sorted lists."""
import math
import random

import numpy as np
import pytest

from signalframe.operators.quantiles import grouped_quantiles_long

PROBS = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)


@pytest.mark.parametrize("tasks", ["1", "16"])
def test_skewed_groups_with_shared_values(spark, tasks):
    rng = random.Random(2)
    rows = [("hot" if i % 3 else None, 7.0 if i % 2 else rng.gauss(0, 1) * 10 ** rng.randint(0, 6)) for i in range(30_000)]
    rows += [("same", 0.1)] * 3 + [("one", 5.0), ("pair", 1.0), ("pair", 2.0), ("empty", None)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        found = {r.k: r for r in grouped_quantiles_long(spark.createDataFrame(rows, "k string, v double"), ["k"], PROBS).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(found) == set(groups)
    for k, values in groups.items():
        row = found[k]
        assert row.n == len(values)
        assert [row[f"q{i}"] for i in range(len(PROBS))] == pytest.approx(np.quantile(values, PROBS).tolist())
        assert row.std is None if len(values) == 1 else math.isclose(row.std, np.std(values, ddof=1), abs_tol=1e-12)
    assert found["same"].std == 0.0
