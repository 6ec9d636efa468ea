"""Many L1-penalised logistic regressions fitted side by side.

Every pass over the rows adds up, for all models that have not settled, the slope and the curvature of the loss; where
the sums of a model meet, the penalised minimum of this parabola gives its next weights.  So a search takes as many Spark
jobs as its slowest model needs Newton steps, about ten, not one per model and gradient step.  Only weights reach
the Spark driver.

The penalty weighs a feature by its standard deviation, as if all were standardised; the intercept is free.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.operators.treegrid import BLOCK_ROWS, NO_FOLD, TEST_ROWS, areas
from signalframe.runtime import ensure_on_workers
from signalframe.storage import spool

#: A model has settled when a step lowers its mean loss by less.
SETTLED = 1e-10


@dataclass
class Regression:
    """``weights`` of all features, then the intercept."""

    c: float
    fold: int
    weights: np.ndarray
    loss: float = np.inf
    #: Weights to try next.
    trial: np.ndarray | None = None
    steps: int = 0
    settled: bool = False


@dataclass
class Rows:
    """Blocks of rows, and per fold the number of rows and the sums of every feature and its square."""

    blocks: DataFrame
    sums: dict[int, np.ndarray]

    def deviations(self, without: int) -> tuple[int, np.ndarray]:
        """(rows, standard deviation of every feature) over the training rows outside a fold."""
        n, total, squares = sum((s for f, s in self.sums.items() if f != without), np.zeros_like(next(iter(self.sums.values()))))
        variance = (squares - total**2 / np.maximum(n, 1)) / np.maximum(n - 1, 1)
        return int(n[0]), np.sqrt(np.where(variance > 1e-14 * squares, variance, 0))


def packed(df: DataFrame, features: Sequence[str], target: str = "target", fold: str = "fold") -> Rows:
    """Rows in blocks; ``fold`` is 0, 1, ... for training rows and ``TEST_ROWS`` for others, missing values count as 0."""
    ensure_on_workers(df.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                values = np.stack([part[f"f{i}"].to_numpy(zero_copy_only=False) for i in range(len(features))], axis=1)
                marks = [part[c].to_numpy(zero_copy_only=False).astype(np.int8) for c in ("target", "fold")]
                yield pa.record_batch([pa.array([len(part)]), *[pa.array([c.tobytes()]) for c in (values, *marks)]], names=["n", "values", "target", "fold"])

    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f{i}") for i, c in enumerate(features)]
    rows = df.select(F.col(target).cast("int").alias("target"), F.col(fold).cast("int").alias("fold"), *values)
    blocks = spool(rows.mapInArrow(pack, "n long, values binary, target binary, fold binary"), "rows")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, _, fold in _opened(batches):
            for f in np.unique(fold[fold >= 0]):
                own = x[fold == f]
                sums = np.stack([np.full(x.shape[1], len(own)), own.sum(axis=0), (own * own).sum(axis=0)])
                yield pa.record_batch([pa.array([int(f)]), pa.array([sums.ravel()])], names=["fold", "sums"])

    parts = blocks.mapInArrow(add_up, "fold long, sums array<double>").select("fold", F.posexplode("sums").alias("at", "v"))
    sums = {}
    for r in parts.groupBy("fold", "at").agg(F.sum("v").alias("v")).collect():
        sums.setdefault(r["fold"], np.zeros(3 * len(features)))[r["at"]] = r["v"]
    return Rows(blocks, {f: s.reshape(3, -1) for f, s in sums.items()})


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield np.frombuffer(row["values"]).reshape(row["n"], -1), np.frombuffer(row["target"], np.int8), np.frombuffer(row["fold"], np.int8)


def penalised_minimum(a: np.ndarray, b: np.ndarray, penalty: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The x of least ``x'ax / 2 - b'x + sum(penalty * |x|)``.

    With known signs this is a linear system.  A weight that would change its sign on the way to the solution stops at
    zero; then the zero weight whose slope exceeds its penalty most gets a sign, until none does.
    """
    x, free = start.copy(), penalty == 0
    sign = np.where(free, 0, np.sign(x))
    for _ in range(50 * len(x)):
        on = np.flatnonzero(free | (sign != 0))
        goal = np.linalg.solve(a[np.ix_(on, on)], b[on] - penalty[on] * sign[on])
        crossing = np.flatnonzero(goal * sign[on] < 0)
        if len(crossing):
            way = x[on[crossing]] / (x[on[crossing]] - goal[crossing])
            first = int(np.argmin(way))
            x[on] += way[first] * (goal - x[on])
            x[on[crossing[first]]] = sign[on[crossing[first]]] = 0
            continue
        x[on] = goal
        slope = a @ x - b
        excess = np.where(free | (sign != 0), 0, np.abs(slope) - penalty)
        most = int(np.argmax(excess))
        if excess[most] <= 1e-10:
            break
        sign[most] = -np.sign(slope[most])
    return x


def _step(rows: Rows, models: list[Regression], columns: np.ndarray, penalties: dict[int, tuple[int, np.ndarray]]) -> None:
    """One Newton step of every given model; a step that raised the loss is halved instead."""
    at = np.append(columns, -1)
    trials = [(m.fold, m.trial[at]) for m in models]
    known = [(m.weights[at], m.loss) for m in models]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for x, target, fold in _opened(batches):
            x = np.column_stack([x[:, columns], np.ones(len(x))])
            for k, (held, weights) in enumerate(trials):
                used = (fold >= 0) & (fold != held)
                own, label = x[used], target[used]
                margin = own @ weights
                chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
                loss = (np.logaddexp(0, margin) - label * margin).sum()
                parts = np.concatenate([[loss], own.T @ (chance - label), (own.T @ (own * (chance * (1 - chance))[:, None])).ravel()])
                sums[k] = sums.get(k, 0) + parts
        if sums:
            yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()])], names=["k", "sums"])

    def move(table: pa.Table) -> pa.Table:
        k = table["k"][0].as_py()
        (_, weights), (last, least), (n, penalty) = trials[k], known[k], penalties[k]
        total = sum(np.frombuffer(s) for s in table["sums"].to_pylist()) / n
        loss, slope, curve = total[0] + penalty @ np.abs(weights), total[1:len(at) + 1], total[len(at) + 1:].reshape(len(at), -1)
        if loss > least + SETTLED:
            following = (weights + last) / 2
        else:
            curve = curve + 1e-9 * np.eye(len(at))
            following = penalised_minimum(curve, curve @ weights - slope, penalty, weights)
        return pa.table({"k": [k], "loss": [loss], "trial": [following]})

    for r in rows.blocks.mapInArrow(add_up, "k long, sums binary").groupBy("k").applyInArrow(move, "k long, loss double, trial array<double>").collect():
        model = models[r["k"]]
        model.steps += 1
        if r["loss"] <= model.loss + SETTLED:
            model.settled = model.loss - r["loss"] < SETTLED
            model.weights, model.loss = model.trial, r["loss"]
        model.trial = np.zeros_like(model.weights)
        model.trial[at] = r["trial"]


def fitted(rows: Rows, plans: Sequence[tuple[float, int]], features: Sequence[int], max_iter: int, starts: Sequence[Regression] | None = None) -> list[Regression | None]:
    """A model per (inverse penalty ``c``, held-out fold) on the given feature numbers, None without training rows.

    ``starts`` are models of the same plans on other features, from whose weights the search sets out.
    """
    columns = np.array(sorted(features), int)
    models: list[Regression | None] = []
    penalties = {}
    for i, (c, fold) in enumerate(plans):
        n, deviation = rows.deviations(fold)
        weights = np.zeros(len(deviation) + 1)
        if starts and starts[i]:
            weights[[*columns, -1]] = starts[i].weights[[*columns, -1]]
        # a feature with a single value keeps the weight 0
        penalties[i] = n, np.append(np.where(deviation > 0, deviation / (c * max(n, 1)), np.finfo(float).max)[columns], 0)
        models.append(Regression(c, fold, weights, trial=weights) if n else None)
    for _ in range(max_iter):
        moving = [i for i, m in enumerate(models) if m and not m.settled]
        if not moving:
            break
        _step(rows, [models[i] for i in moving], columns, {k: penalties[i] for k, i in enumerate(moving)})
    return models


def aucs(rows: Rows, models: Sequence[Regression | None]) -> list[float | None]:
    """ROC-AUC of every model on the rows it held out: its fold, or the test rows."""
    weights = [(k, TEST_ROWS if m.fold == NO_FOLD else m.fold, m.weights) for k, m in enumerate(models) if m]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, target, fold in _opened(batches):
            for k, held, w in weights:
                own = fold == held
                if own.any():
                    positive = target[own].astype(np.int64)
                    yield pa.record_batch([np.full(len(positive), k), np.round(x[own] @ w[:-1] + w[-1], 9), positive, 1 - positive], names=["k", "score", "pos", "neg"])

    found = areas(rows.blocks.mapInArrow(score, "k long, score double, pos long, neg long"))
    return [found.get(k) for k in range(len(models))]
