"""Exact nearest neighbours in Euclidean distance, without comparing all pairs.

Candidates are dealt to the nearest of some pivots, candidates themselves. For a query, the pivots and the few
candidates nearest to each bound the distance within which enough neighbours lie; the triangle inequality then rules
out every cell that begins farther away. The query meets the candidates of the remaining cells only. Cells with many
rows are cut into parts, so a task never holds more than one part of candidates and one of queries.

Equal vectors count once: of many candidates with the same values only those with the smallest keys can be chosen,
and equal queries are answered together. Rows with a null in any column take no part.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.runtime import ensure_on_workers
from signalframe.storage import spool

#: Candidates or queries in a part of a cell.
PART_ROWS = 20_000
MOST_PIVOTS = 1_000


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        squares += (x[:, None] - y) ** 2
    return np.sqrt(squares)


def _first(frame: DataFrame, n: int, group: Sequence[str], *order: str) -> DataFrame:
    """The first ``n`` rows of each group, with their ``rank`` from 1."""
    return frame.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= n)


def nearest(queries: DataFrame, candidates: DataFrame, key: str, columns: Sequence[str], k: int = 5, part_rows: int = PART_ROWS) -> DataFrame:
    """``key, rank, neighbour, distance``: the ``k`` nearest candidates of each query (all, if fewer), ties by their key.

    Nobody is their own neighbour. Keys are unique on either side.
    """
    ensure_on_workers(queries.sparkSession)
    vector = F.array(*[F.col(c).cast("double") for c in columns]).cast("array<double>").alias("v")
    keyed = lambda df, name: df.dropna(subset=[key, *columns]).select(F.col(key).alias(name), vector)
    # one more than asked for, since a query may find itself
    wanted = k + 1
    asked = spool(keyed(queries, "asking"), "asking")
    others = spool(_first(keyed(candidates, "neighbour"), wanted, ["v"], "neighbour").drop("rank"), "candidates")
    rows = others.count()
    # in the order of a hash, so they are spread like the candidates
    pivots = np.array([r.v for r in others.orderBy(F.xxhash64("v"), "neighbour").limit(min(max(rows // part_rows, 8), MOST_PIVOTS)).collect()], float)

    def to_cells(batches):
        for b in batches:
            if len(b):
                apart = _distances(np.stack(b["v"]), pivots)
                cell = apart.argmin(axis=1)
                yield b.assign(cell=cell, apart=apart[np.arange(len(b)), cell])

    types = dict(asked.dtypes) | dict(others.dtypes)
    placed = spool(others.mapInPandas(to_cells, f"neighbour {types['neighbour']}, v array<double>, cell long, apart double"), "cells")
    # at most one row a pivot
    near = _first(placed, wanted, ["cell"], "apart").where(F.col("rank") == wanted).select("cell", F.col("apart").alias("enough"))
    cells = placed.groupBy("cell").agg(F.count("cell").alias("n"), F.max("apart").alias("radius")).join(near, "cell", "left").toPandas().sort_values("cell")
    number, radius, enough = (cells[c].to_numpy() for c in ("cell", "radius", "enough"))
    centres = pivots[number] if len(cells) else pivots

    def to_reach(batches):
        for b in batches:
            if len(b) and len(centres):
                apart = _distances(np.stack(b["v"]), centres)
                # enough candidates lie within this distance
                bound = np.nanmin(np.column_stack([apart + enough, np.full(len(b), np.inf)]), axis=1)[:, None]
                # a vector of another cell is at least half as far away as its pivot is farther than the nearest one
                least = np.maximum(apart - radius, (apart - apart.min(axis=1)[:, None]) / 2)
                query, cell = np.nonzero(least <= bound * (1 + 1e-9) + 1e-9)
                yield pd.DataFrame({"v": b["v"].to_numpy()[query], "cell": number[cell]})

    distinct = asked.select("v").distinct()
    reach = spool(distinct.mapInPandas(to_reach, "v array<double>, cell long"), "reach")
    parts = lambda counts: F.ceil(F.col(counts) / part_rows).cast("long")
    sizes = F.broadcast(spool(reach.groupBy("cell").agg(F.count("v").alias("asking")).join(placed.groupBy("cell").agg(F.count("v").alias("there")), "cell"), "sizes"))
    own = lambda column, counts: F.pmod(F.xxhash64(column), parts(counts))
    each = lambda counts: F.explode(F.sequence(F.lit(0).cast("long"), parts(counts) - 1))
    left = reach.join(sizes, "cell").select("cell", own("v", "asking").alias("a"), each("there").alias("b"), "v", F.lit(None).cast(types["neighbour"]).alias("neighbour"))
    right = placed.join(sizes, "cell").select("cell", own("neighbour", "there").alias("b"), each("asking").alias("a"), "v", "neighbour")

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        asking, there = part[part["neighbour"].isna()], part[part["neighbour"].notna()].sort_values("neighbour")
        found = []
        if len(asking) and len(there):
            vectors, names = np.stack(there["v"]), there["neighbour"].to_numpy()
            for at in range(0, len(asking), 256):
                own = asking["v"].to_numpy()[at:at + 256]
                apart = _distances(np.stack(own), vectors)
                last = np.partition(apart, min(wanted, len(there)) - 1, axis=1)[:, min(wanted, len(there)) - 1]
                query, other = np.nonzero(apart <= last[:, None])
                best = pd.DataFrame({"query": query, "neighbour": names[other], "distance": apart[query, other]})
                # candidates are sorted by key, so a stable sort settles ties
                best = best.sort_values(["query", "distance"], kind="stable").groupby("query").head(wanted)
                found.append(pd.DataFrame({"v": own[best["query"]], "neighbour": best["neighbour"].to_numpy(), "distance": best["distance"].to_numpy()}))
        return pd.concat(found) if found else pd.DataFrame({"v": [], "neighbour": [], "distance": []})

    met = left.unionByName(right).groupBy("cell", "a", "b").applyInPandas(meet, f"v array<double>, neighbour {types['neighbour']}, distance double")
    answers = _first(met, wanted, ["v"], "distance", "neighbour").drop("rank")
    found = asked.join(answers, "v").where(F.col("asking") != F.col("neighbour"))
    return _first(found, k, ["asking"], "distance", "neighbour").select(F.col("asking").alias(key), "rank", "neighbour", "distance")


def vote(train: DataFrame, test: DataFrame, key: str, columns: Sequence[str], label: str = "label", k: int = 5) -> DataFrame:
    """``key, votes, prediction`` for every test row: how many of its ``k`` nearest training rows have label 1, and
    the label that more of them hold; a tie goes to 0."""
    labelled = train.where(F.col(label).isNotNull())
    near = nearest(test, labelled, key, columns, k).join(labelled.select(F.col(key).alias("neighbour"), F.col(label).cast("int").alias("_label")), "neighbour")
    votes = near.groupBy(key).agg(F.sum("_label").cast("int").alias("votes"), F.count("_label").alias("_n"))
    return votes.select(key, "votes", (F.col("votes") * 2 > F.col("_n")).cast("int").alias("prediction"))
