"""Many small tree models grown side by side from shared histograms.

Cross-validating a parameter grid means hundreds of fits on the same rows. Here the features are cut into
bins once, and every pass over the rows adds up, for all trees that are growing, the gradients per node,
feature and bin. A pass grows one level of all trees of all models, so the number of Spark jobs depends on the
depth and length of the longest model, not on the number of models. Tasks return sums; the best split of
a node is chosen where its sums meet, and only splits reach the driver.

Boosting is of second order: a leaf's value is its summed gradient, shrunk by the L1 penalty, over its summed
second derivative and the L2 penalty. A forest is the same tree on plain labels. A model with fewer trees, or a
forest of less depth, is the beginning of a larger one, so one fit serves them all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.runtime import ensure_on_workers
from signalframe.storage import spool

BINS = 32
BLOCK_ROWS = 4096
#: Values of ``fold`` besides 0, 1, ...: rows for the final test, and models that hold out no fold.
TEST_ROWS, NO_FOLD = -2, -1


@dataclass(frozen=True)
class Settings:
    """One kind of model; ``boosted`` trees correct each other, others are averaged."""

    boosted: bool
    trees: int
    depth: int
    rate: float = 1.0
    #: Share of the rows that a boosted tree sees; a forest draws its rows with replacement.
    rows: float = 1.0
    #: Share of the features that a tree may use.
    features: float = 1.0
    min_split: int = 2
    min_leaf: int = 1
    leaf_l1: float = 0.0
    leaf_l2: float = 0.0


@dataclass
class Tree:
    """Nodes in heap order: ``feature`` -1 where the tree ends, ``value`` of every node, so that it can end earlier."""

    feature: np.ndarray
    bin: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def of_depth(cls, depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(np.full(n, -1), np.zeros(n, int), np.zeros(n), np.zeros(n))

    def places(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """Node of each row after at most ``depth`` splits."""
        at = np.zeros(len(bins), np.int64)
        for _ in range(depth):
            splits = self.feature[at] >= 0
            right = bins[np.arange(len(bins)), np.maximum(self.feature[at], 0)] > self.bin[at]
            at = np.where(splits, 2 * at + 1 + right, at)
        return at


@dataclass
class Model:
    settings: Settings
    fold: int
    trees: list[Tree] = field(default_factory=list)

    def score(self, bins: np.ndarray, trees: int | None = None, depth: int | None = None) -> np.ndarray:
        """Log-odds of boosted trees, mean label of a forest."""
        used, depth = self.trees[:trees], self.settings.depth if depth is None else depth
        total = sum((t.value[t.places(bins, depth)] for t in used), np.zeros(len(bins)))
        return total * self.settings.rate if self.settings.boosted else total / max(len(used), 1)


def binned(df: DataFrame, features: Sequence[str], key: str = "healthCode", target: str = "target", fold: str = "fold") -> DataFrame:
    """Blocks of rows with every feature as its number among ``BINS`` quantile bins of the rows with a fold.

    ``fold`` is 0, 1, ... for training rows and ``TEST_ROWS`` for others; missing values count as the lowest.
    """
    ensure_on_workers(df.sparkSession)
    steps = [i / BINS for i in range(1, BINS)]
    cuts = df.where(F.col(fold) >= 0).agg(*[F.percentile_approx(F.col(c).cast("double"), steps, 10_000) for c in features]).first()
    bounds = [np.unique(c) if c else np.zeros(0) for c in cuts]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                column = lambda i: part[f"f{i}"].fill_null(-np.inf).to_numpy(zero_copy_only=False)
                bins = np.stack([np.searchsorted(b, column(i)) for i, b in enumerate(bounds)], axis=1).astype(np.uint8)
                columns = [bins, *(part[c].to_numpy(zero_copy_only=False).astype(k) for c, k in (("target", np.int8), ("fold", np.int8), ("row", np.uint64)))]
                yield pa.record_batch([pa.array([len(part)]), *[pa.array([c.tobytes()]) for c in columns]], names=["n", "bins", "target", "fold", "row"])

    rows = df.select(F.col(target).cast("int").alias("target"), F.col(fold).cast("int").alias("fold"), F.xxhash64(key).alias("row"),
                     *[F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)])
    return spool(rows.mapInArrow(pack, "n long, bins binary, target binary, fold binary, row binary"), "binned")


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield (np.frombuffer(row["bins"], np.uint8).reshape(row["n"], -1), np.frombuffer(row["target"], np.int8),
                   np.frombuffer(row["fold"], np.int8), np.frombuffer(row["row"], np.uint64))


def _chance(keys: np.ndarray, seed: int) -> np.ndarray:
    """A number in [0, 1) per key and seed, the same in every run."""
    x = keys.astype(np.uint64) ^ np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(11)) / 2.0**53


def _weights(settings: Settings, rows: np.ndarray, tree: int) -> np.ndarray:
    chance = _chance(rows, tree)
    if settings.boosted:
        return (chance < settings.rows).astype(float)
    # how often a row is drawn when as many rows are drawn with replacement
    return np.searchsorted(np.cumsum([np.exp(-1) / f for f in (1, 1, 2, 6, 24, 120)]), chance).astype(float)


def _shrunk(gradient: np.ndarray, by: float) -> np.ndarray:
    return np.sign(gradient) * np.maximum(np.abs(gradient) - by, 0)


def best_splits(sums: np.ndarray, settings: Settings, columns: np.ndarray) -> list[tuple[int, int, float, float, float, float]]:
    """Per node (feature, bin, gain, value, left value, right value); ``sums`` has gradient, second derivative and rows
    per node, feature and bin."""
    def worth(part):
        top, bottom = _shrunk(part[0], settings.leaf_l1), part[1] + settings.leaf_l2
        safe = np.where(bottom > 0, bottom, 1)
        return np.where(bottom > 0, top**2 / safe, 0), np.where(bottom > 0, -top / safe, 0)

    left = np.cumsum(sums, axis=3)
    whole = left[..., -1:]
    right = whole - left
    gain = worth(left)[0] + worth(right)[0] - worth(whole)[0]
    allowed = (left[2] >= settings.min_leaf) & (right[2] >= settings.min_leaf) & (whole[2] >= settings.min_split)
    gain = np.where(allowed, gain, 0)
    found = []
    for node in range(gain.shape[0]):
        # equal gains up to rounding: the first feature and bin
        flat = np.round(gain[node], 9).ravel()
        f, b = divmod(int(np.argmax(flat)), BINS)
        values = [float(worth(part[:, node, f, min(b, part.shape[3] - 1)])[1]) for part in (whole, left, right)]
        found.append((int(columns[f]) if flat.max() > 0 else -1, b, float(flat.max()), *values))
    return found


def _grow_level(blocks: DataFrame, models: list[Model], growing: list[tuple[int, int]], level: int, columns: dict[int, np.ndarray]) -> None:
    """Split the nodes of one level of the ``growing`` (model, tree) pairs."""
    first, nodes = 2**level - 1, 2**level

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for bins, target, fold, row in _opened(batches):
            margins: dict[int, np.ndarray] = {}
            for k, (m, t) in enumerate(growing):
                model, settings = models[m], models[m].settings
                weight = np.where((fold >= 0) & (fold != model.fold), _weights(settings, row, t), 0)
                if settings.boosted:
                    if m not in margins:
                        margins[m] = 1 / (1 + np.exp(-model.score(bins, t)))
                    gradient, second = margins[m] - target, margins[m] * (1 - margins[m])
                else:
                    gradient, second = -target.astype(float), np.ones(len(target))
                node = model.trees[t].places(bins, level) - first
                used = np.flatnonzero((weight > 0) & (node >= 0))
                own = columns[t]
                cell = ((node[used, None] * len(own) + np.arange(len(own))) * BINS + bins[used][:, own]).ravel()
                parts = [np.bincount(cell, np.repeat(x[used] * weight[used], len(own)), nodes * len(own) * BINS) for x in (gradient, second, np.ones(len(row)))]
                sums[k] = sums.get(k, 0) + np.stack(parts)
        if sums:
            yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()])], names=["k", "sums"])

    def choose(table: pa.Table) -> pa.Table:
        k = table["k"][0].as_py()
        m, t = growing[k]
        total = sum(np.frombuffer(s, float) for s in table["sums"].to_pylist()).reshape(3, nodes, len(columns[t]), BINS)
        splits = best_splits(total, models[m].settings, columns[t])
        return pa.table({"k": [k] * nodes, "node": list(range(first, first + nodes)), **dict(zip(_SPLIT, map(list, zip(*splits))))})

    schema = "k long, node long, feature long, bin long, gain double, value double, left double, right double"
    for r in blocks.mapInArrow(add_up, "k long, sums binary").groupBy("k").applyInArrow(choose, schema).collect():
        m, t = growing[r["k"]]
        tree, node = models[m].trees[t], r["node"]
        if level == 0:
            tree.value[0] = r["value"]
        if r["feature"] >= 0:
            tree.feature[node], tree.bin[node], tree.gain[node] = r["feature"], r["bin"], r["gain"]
            tree.value[2 * node + 1], tree.value[2 * node + 2] = r["left"], r["right"]


_SPLIT = ("feature", "bin", "gain", "value", "left", "right")


def _unchanged(model: Model, columns: dict[int, np.ndarray]) -> list[Tree | None]:
    """Trees of a model that would grow the same on fewer features: None where one splits on a feature that is missing,
    and after it where trees build on each other."""
    same: list[Tree | None] = []
    for t, tree in enumerate(model.trees):
        kept = len(columns[t]) > 0 and np.isin(tree.feature[tree.feature >= 0], columns[t]).all()
        same.append(tree if kept and not (model.settings.boosted and None in same) else None)
    return same


def grow(blocks: DataFrame, plans: Sequence[tuple[Settings, int]], features: Sequence[int], earlier: Sequence[Model] | None = None) -> list[Model]:
    """Fit a model per (settings, held-out fold) on the given feature numbers of ``binned`` rows.

    ``earlier`` are models of the same plans on these and more features; only trees that the missing ones change grow anew.
    """
    models = [Model(s, fold) for s, fold in plans]
    own = np.array(sorted(features))
    share = plans[0][0].features
    if any(s.features != share for s, _ in plans):
        raise ValueError("models grown together use the same share of the features")
    # by feature number, so that the choice doesn't depend on which other features are left
    columns = {t: own[_chance(own, t) < share] for t in range(max(s.trees for s, _ in plans))}
    forests = [m for m, model in enumerate(models) if not model.settings.boosted]
    same = {(m, t): tree for m, model in enumerate(earlier or ()) for t, tree in enumerate(_unchanged(model, columns)) if tree}
    for m, model in enumerate(models):
        model.trees = [same.get((m, t)) or Tree.of_depth(model.settings.depth) for t in range(model.settings.trees)]
    passes = [[(m, t) for m in forests for t in range(models[m].settings.trees)]]
    passes += [[(m, t) for m, model in enumerate(models) if model.settings.boosted and t < model.settings.trees] for t in columns]
    for growing in filter(None, ([(m, t) for m, t in p if len(columns[t]) and (m, t) not in same] for p in passes)):
        for level in range(max(models[m].settings.depth for m, _ in growing)):
            _grow_level(blocks, models, [(m, t) for m, t in growing if models[m].settings.depth > level], level, columns)
    return models


def importances(model: Model) -> dict[int, float]:
    """Summed gain of every feature that the model splits on."""
    total: dict[int, float] = {}
    for tree in model.trees:
        for f, gain in zip(tree.feature.tolist(), tree.gain.tolist()):
            if f >= 0:
                total[f] = total.get(f, 0.0) + gain
    return total


def areas(scores: DataFrame) -> dict[int, float | None]:
    """Area under the ROC curve per ``k`` from scores with their numbers of positive and negative rows."""
    counts = scores.groupBy("k", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    below = F.sum("neg").over(Window.partitionBy("k").orderBy("score")) - F.col("neg") / 2
    found = counts.withColumn("below", below).groupBy("k").agg(F.try_divide(F.sum(F.col("pos") * F.col("below")), F.sum("pos") * F.sum("neg")).alias("auc"))
    return {r["k"]: r["auc"] for r in found.collect()}


def aucs(blocks: DataFrame, models: Sequence[Model], cuts: Sequence[tuple[int, int | None, int | None]]) -> dict[int, float | None]:
    """ROC-AUC of every cut (model, number of trees, depth) on the rows its model held out: its fold, or the test rows."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, target, fold, _ in _opened(batches):
            for k, (m, trees, depth) in enumerate(cuts):
                held = fold == (TEST_ROWS if models[m].fold == NO_FOLD else models[m].fold)
                if held.any():
                    # rounded, so that equal sums in another order are ties
                    value, at = np.unique(np.round(models[m].score(bins[held], trees, depth), 12), return_inverse=True)
                    positive = np.bincount(at, target[held], len(value)).astype(np.int64)
                    yield pa.record_batch([np.full(len(value), k), value, positive, np.bincount(at, minlength=len(value)) - positive], names=["k", "score", "pos", "neg"])

    return dict.fromkeys(range(len(cuts))) | areas(blocks.mapInArrow(score, "k long, score double, pos long, neg long"))
