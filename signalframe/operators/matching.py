"""One-to-one matching of patients to controls on a score, within a caliper and without replacement.

Greedy rule: patients in order of falling score, then id; each takes the unused control whose score lies nearest,
ties by id, if it lies within the caliper.

Patients of one score see the same distances, so together they take the first free controls in order of distance and
id. The rule therefore needs only the distinct scores with their numbers of patients and controls. These are cut into
ranges that are matched side by side: a range holds its own patients and all controls within reach, and learns from
the range above how many controls of each score are gone. Rounds repeat until no range reports anything new; what
happens at one end of a range rarely reaches the other, so two or three rounds are usual.

Only when a score has free controls at exactly equal distances on both sides, and too few patients to take them all,
do ids decide. Such an open choice ends its range's round; Spark puts those controls in the order of their ids and
the next round goes on from there. Persons are paired at the end, by joins on their score and their place within it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.operators.ordered import places_within
from signalframe.runtime import ensure_on_workers
from signalframe.storage import spool

#: Distinct scores in a range.
RANGE_SCORES = 250_000
#: Persons of one step that are listed by one row before the rows are dealt out.
_LISTED = 10_000

#: pairs: patients ``first`` .. of ``score`` take controls ``other_first`` .. of ``other``; used: controls gone of ``score``,
#: as the range below must know; open: ``n`` patients of ``score`` choose between the scores ``other`` and ``above``.
_STEPS = ("range long, kind string, score double, first long, n long, other double, other_first long, above double, "
          "above_first long, distance double, choice long")


class _Free:
    """Controls by score, with links that skip the scores that have none left."""

    def __init__(self, scores: np.ndarray, counts: np.ndarray, used: np.ndarray):
        self.scores, self.left, self.used = scores.tolist(), (counts - used).tolist(), used.tolist()
        # index i is place i of the upward links and place i + 1 of the downward ones
        self.upward, self.downward = list(range(len(scores) + 1)), list(range(len(scores) + 1))
        for i in np.flatnonzero(counts == used).tolist():
            self._skip(i)

    def _skip(self, i: int) -> None:
        self.upward[i], self.downward[i + 1] = i + 1, i

    @staticmethod
    def _follow(links: list[int], at: int) -> int:
        while links[at] != at:
            links[at] = links[links[at]]
            at = links[at]
        return at

    def below(self, at: int) -> int:
        """Largest index below ``at`` with free controls, or -1."""
        return self._follow(self.downward, at) - 1

    def above(self, at: int) -> int:
        """Smallest index from ``at`` on with free controls, or the number of scores."""
        return self._follow(self.upward, at)

    def take(self, i: int, n: int) -> int:
        """Place of the first of ``n`` controls taken at index ``i``."""
        first = self.used[i]
        self.used[i] += n
        self.left[i] -= n
        if not self.left[i]:
            self._skip(i)
        return first


def _match_range(number: int, patients: pd.DataFrame, free: _Free, caliper: float, chosen: dict[tuple, tuple[int, int]]) -> list[tuple]:
    """Steps of the greedy rule for the patients of one range, up to its first open choice."""
    steps = []
    places = np.searchsorted(free.scores, patients["score"])
    for s, wanted, at in zip(patients["score"].tolist(), patients["patients"].tolist(), places.tolist()):
        first = 0
        while first < wanted:
            i, j = free.below(at), free.above(at)
            down = s - free.scores[i] if i >= 0 else math.inf
            up = free.scores[j] - s if j < len(free.scores) else math.inf
            if min(down, up) > caliper:
                break
            if down != up:
                i, distance = (i, down) if down < up else (j, up)
                n = min(wanted - first, free.left[i])
                steps.append((number, "pairs", s, first, n, free.scores[i], free.take(i, n), None, None, distance, None))
            else:
                n = min(wanted - first, free.left[i] + free.left[j])
                choice = (s, free.used[i], free.used[j], n)
                if choice not in chosen:
                    steps.append((number, "open", s, first, n, free.scores[i], free.used[i], free.scores[j], free.used[j], down, None))
                    return steps
                name, from_below = chosen[choice]
                steps.append((number, "chosen", s, first, n, None, None, None, None, down, name))
                free.take(i, from_below)
                free.take(j, n - from_below)
            first += n
    return steps


def _range_edges(scores: DataFrame, size: int) -> list[float]:
    """Scores at which a new range starts, rising."""
    parts = -(-scores.count() // size)
    return sorted(set(scores.approxQuantile("score", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []


def _dealt(scores: DataFrame, edges: list[float], reach: float) -> DataFrame:
    """Every score in its own range and in all others within reach, there without its patients."""
    def deal(batches):
        for b in batches:
            own, low, high = (np.searchsorted(edges, b["score"] + shift, side="right") for shift in (0, -reach, reach))
            rows = np.repeat(np.arange(len(b)), high - low + 1)
            number = np.concatenate([np.arange(a, z + 1) for a, z in zip(low, high)]) if len(b) else low
            out = b.iloc[rows].assign(range=number)
            yield out.assign(patients=np.where(number == own[rows], out["patients"], 0), used=0)[["range", "score", "patients", "controls", "used"]]

    return scores.mapInPandas(deal, "range long, score double, patients long, controls long, used long")


def matched_steps(scores: DataFrame, controls: DataFrame, caliper: float, range_scores: int) -> tuple[DataFrame, DataFrame | None]:
    """What the greedy rule does with ``scores`` (score, patients, controls), and the controls of its choices by id."""
    edges = _range_edges(scores, range_scores)
    reach = caliper * (1 + 1e-9) + 1e-12
    cells = spool(_dealt(scores, edges, reach), "score-ranges")
    chosen: dict[tuple, tuple[int, int]] = {}
    ordered: DataFrame | None = None
    gone, known = cells.limit(0), None

    def match(cell: pd.DataFrame) -> pd.DataFrame:
        number = int(cell["range"].iloc[0])
        cell = cell.groupby("score", as_index=False)[["patients", "controls", "used"]].sum()
        own = cell[cell["controls"] > 0]
        free = _Free(*(own[c].to_numpy() for c in ("score", "controls", "used")))
        steps = _match_range(number, cell[cell["patients"] > 0][::-1], free, caliper, chosen)
        if number:
            steps += [(number - 1, "used", s, None, n, *[None] * 6) for s, n in zip(free.scores, free.used) if n and s <= edges[number - 1] + reach]
        names = [f.split()[0] for f in _STEPS.split(", ")]
        return pd.DataFrame(steps, columns=names).astype({c: "Int64" for c in ("first", "n", "other_first", "above_first", "choice")})

    while True:
        steps = spool(cells.unionByName(gone).groupBy("range").applyInPandas(match, _STEPS), "matching-round")
        used = steps.where("kind = 'used'")
        report = used.agg(F.count("n"), F.bit_xor(F.xxhash64("range", "score", "n"))).first()
        # at most one open choice a range
        choices = steps.where("kind = 'open'").collect()
        if not choices and (report == known or not edges):
            return steps, ordered
        known = report
        gone = used.select("range", "score", F.lit(0).alias("patients"), F.lit(0).alias("controls"), F.col("n").alias("used"))
        if choices:
            named = {len(chosen) + i: c for i, c in enumerate(choices)}
            taken = _in_order_of_ids(controls, named)
            below = {r["choice"]: r["below"] for r in taken.groupBy("choice").agg(F.count_if(F.col("distance_sign") < 0).alias("below")).collect()}
            chosen.update({(c["score"], c["other_first"], c["above_first"], c["n"]): (name, below[name]) for name, c in named.items()})
            ordered = taken if ordered is None else ordered.unionByName(taken)


def _in_order_of_ids(controls: DataFrame, choices: dict) -> DataFrame:
    """(choice, rank, other, other_first, distance_sign): controls that each choice takes, from both scores by id."""
    sides = [(name, c[score], c[first], sign, c["n"]) for name, c in choices.items() for score, first, sign in (("other", "other_first", -1), ("above", "above_first", 1))]
    sides = F.broadcast(controls.sparkSession.createDataFrame(sides, "choice long, score double, first long, distance_sign int, wanted long"))
    pool = controls.join(sides, "score").where(F.col("rank") >= F.col("first")).select(
        "choice", "healthCode", F.col("score").alias("other"), F.col("rank").alias("other_first"), "distance_sign", "wanted")
    return spool(places_within(pool, ["choice"], "healthCode").where("rank < wanted").drop("healthCode", "wanted"), "choices")


def caliper_match(df: DataFrame, caliper: float = 0.01, range_scores: int = RANGE_SCORES) -> DataFrame:
    """Matched persons: ``healthCode, role, pair_id, distance, weights`` (pair ids 1.. in patient order).

    ``df`` has one row per person with ``healthCode, treated (1/0), score``; persons without a score stay unmatched.
    """
    ensure_on_workers(df.sparkSession)
    rows = df.where("score is not null").select("healthCode", F.col("treated").cast("int").alias("treated"), F.col("score").cast("double").alias("score"))
    persons = spool(places_within(rows, ["treated", "score"], "healthCode"), "scored-persons")
    scores = spool(persons.groupBy("score").agg(F.count_if(F.col("treated") == 1).alias("patients"), F.count_if(F.col("treated") == 0).alias("controls")), "scores")
    side = lambda treated, name, score, rank: persons.where(F.col("treated") == treated).select(
        F.col("healthCode").alias(name), F.col("score").alias(score), F.col("rank").alias(rank))
    steps, ordered = matched_steps(scores, persons.where("treated = 0").select("healthCode", "score", "rank"), caliper, range_scores)

    # a step of very many persons is listed by several tasks
    listed = steps.where("kind = 'pairs'").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(_LISTED)))).repartition("score", "first", "part")
    each = listed.withColumn("i", F.explode(F.sequence("part", F.least(F.col("part") + _LISTED, F.col("n")) - 1)))
    links = each.select("score", (F.col("first") + F.col("i")).alias("place"), "other", (F.col("other_first") + F.col("i")).alias("other_first"), "distance")
    if ordered is not None:
        by_choice = steps.where("kind = 'chosen'").select("choice", "score", "first", "distance")
        links = links.unionByName(ordered.join(F.broadcast(by_choice), "choice").select(
            "score", (F.col("first") + F.col("rank")).alias("place"), "other", "other_first", "distance"))
    pairs = links.join(side(1, "patient", "score", "place"), ["score", "place"]).join(side(0, "control", "other", "other_first"), ["other", "other_first"])
    numbered = places_within(pairs.select("patient", "control", "distance", (-F.col("score")).alias("falling")), [], "falling", "patient")
    both = F.inline(F.array(*[F.struct(F.col(name).alias("healthCode"), F.lit(name).alias("role")) for name in ("patient", "control")]))
    return numbered.select((F.col("rank") + 1).cast("int").alias("pair_id"), "distance", both, F.lit(1.0).alias("weights")).select(
        "healthCode", "role", "pair_id", "distance", "weights")
