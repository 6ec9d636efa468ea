"""Connected components of a link table, by alternating star contractions.

Every round is a grouped minimum and a join on the larger link end; the number of rounds grows with the
logarithm of the longest chain. Links never leave the executors: the driver sees one count and one
checksum a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.storage import spool


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each id named in ``links`` (a, b).

    Null ends and links of an id to itself are ignored; an empty table gives an empty result.
    """
    edges = spool(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        edges = spool(_small_stars(_large_stars(edges)), "links")
        last, state = state, _state(edges)
        if state == last:
            break
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def _large_stars(edges: DataFrame) -> DataFrame:
    """Each id's larger neighbours are linked to the smallest id around it."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return edges.select(F.col("b").alias("_of"), F.col("a").alias("_up")).join(
        least, F.col("_of") == F.col("a")).select(F.col("_up").alias("a"), F.col("least").alias("b")).distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    """Each id's smaller neighbours, and the id itself, are linked to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
