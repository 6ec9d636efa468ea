"""Exact search for the rows with the largest inner products, in buckets of similar vector length.

All vectors are packed into buckets from the longest to the shortest. A first look at the longest bucket
gives every query a score that its results must reach. For each other bucket that score, divided by both
lengths, is the cosine a vector needs there: above 1 the bucket is skipped; a high cosine prunes by the
query's largest coordinate, which bounds the same coordinate of a match; a low one prunes by length
alone. What is left is multiplied out in full, so results are exact.

Odd input: vectors that are null or hold a null or non-finite component take no part; vectors of another
dimension than the query are no candidates; equal scores go to the smaller id; a null id takes no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalframe.runtime import ensure_on_workers
from signalframe.storage import spool

BUCKET_ROWS = 2048
SCALE = 256
#: From this cosine on, one coordinate prunes better than the length.
COORDINATE_COSINE = 0.5

_BLOCK = "dim int, longest double, ids binary, vectors binary"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v, dim, length): components as floor(256 x), unusable vectors left out."""
    x = F.col("embedding")
    usable = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    scaled = F.transform(x, lambda e: F.floor(e.cast("double") * SCALE))
    return (vectors.where("vec_id is not null and embedding is not null").where(usable).select("vec_id", scaled.alias("v"))
            .withColumn("dim", F.size("v"))
            .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, e: s + e.cast("double") * e))))


def packed(vectors: DataFrame, rows: int = BUCKET_ROWS) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one dimension, from the longest to the shortest."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims, ids = batch["dim"].to_numpy(), batch["vec_id"].to_numpy()
            lengths, values = batch["length"].to_numpy(), batch["v"]
            cuts = np.flatnonzero(np.append(True, np.diff(dims) != 0)) if len(dims) else []
            for a, b in zip(cuts, [*cuts[1:], len(dims)]):
                for at in range(a, b, rows):
                    to = min(b, at + rows)
                    yield pa.record_batch([pa.array([dims[at]], pa.int32()), pa.array([lengths[at]]), pa.array([ids[at:to].tobytes()]),
                                           pa.array([values.slice(at, to - at).flatten().to_numpy().tobytes()])],
                                          names=["dim", "longest", "ids", "vectors"])

    ordered = vectors.repartitionByRange("dim", F.desc("length")).sortWithinPartitions("dim", F.desc("length"))
    return ordered.select("vec_id", "v", "dim", "length").mapInArrow(pack, _BLOCK)


def _opened(ids: bytes, vectors: bytes, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    v = np.frombuffer(vectors, np.int64).reshape(-1, dim)
    return np.frombuffer(ids, np.int64), v, np.sqrt((v.astype(float) ** 2).sum(axis=1))


def _products(q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Integer inner products; floating arithmetic where it is exact."""
    bound = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * v.shape[1]
    return (v.astype(float) @ q.astype(float)).astype(np.int64) if bound < 2**53 else v @ q


def search_bucket(query: np.ndarray, least: float, length: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places in a bucket, longest first, that may reach the score ``least``."""
    if not np.isfinite(least) or least <= 0 or length == 0:
        return np.arange(len(vectors))
    least *= 1 - 1e-9
    long_enough = int(np.searchsorted(-lengths, -least / length, side="right"))
    if not long_enough:
        return np.zeros(0, np.int64)
    cosine = least / (length * lengths[0])
    if cosine < COORDINATE_COSINE:
        return np.arange(long_enough)
    f = int(np.argmax(np.abs(query)))
    own = query[f] / length
    need = np.minimum(least / (length * lengths[:long_enough]), 1.0)
    spread = np.sqrt((1 - own * own) * (1 - need * need)) + 1e-9
    there = vectors[:long_enough, f] / lengths[:long_enough]
    # a unit vector at least ``need`` close to the query lies within ``spread`` of its projection
    low = np.where(own <= -need, -1.0, own * need - spread)
    high = np.where(own >= need, 1.0, own * need + spread)
    return np.flatnonzero((there >= low) & (there <= high))


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors, lengths = _opened(row["ids"], row["vectors"], row["dim"])
                queries, wanted, sizes = _opened(row["q_ids"], row["q_vectors"], row["dim"])
                least = np.frombuffer(row["least"], float) if row["least"] else np.full(len(queries), -np.inf)
                found: list[list[np.ndarray]] = [[], [], []]
                for q, v, bound, size in zip(queries, wanted, least, sizes):
                    at = search_bucket(v, bound, size, vectors, lengths)
                    at = at[ids[at] != q]
                    score = _products(v, vectors[at])
                    best = np.lexsort((ids[at], -score))[:k]
                    best = best[score[best] >= bound]
                    for part, x in zip(found, (np.full(len(best), q), ids[at][best], score[best])):
                        part.append(x)
                yield pa.record_batch([np.concatenate([np.zeros(0, np.int64), *p]) for p in found], names=["query_id", "vec_id", "score"])
    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows of ``vectors`` (vec_id, embedding) that ``is_query`` selects."""
    ensure_on_workers(vectors.sparkSession)
    whole = whole_vectors(vectors)
    buckets = spool(packed(whole).withColumn("bucket", F.monotonically_increasing_id()), "buckets")
    queries = spool(packed(whole.where(is_query)).select("dim", F.col("longest").alias("q_longest"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
                    .withColumn("block", F.monotonically_increasing_id()), "queries")
    schema = "query_id long, vec_id long, score long"

    # one bucket per dimension sets the score to reach
    longest = buckets.groupBy("dim").agg(F.max_by("bucket", "longest").alias("bucket"))
    first = queries.withColumn("least", F.lit(None).cast("binary")).join(buckets.join(longest, ["dim", "bucket"]), "dim")
    seen = _ranked(first.mapInArrow(_search(k), schema), k).where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    bounded = spool(_with_bounds(queries, seen), "bounded-queries")

    names = buckets.select("dim", "bucket", "longest")
    pairs = bounded.join(names, "dim").where(F.col("q_longest") * F.col("longest") >= F.col("lowest")).drop("longest")
    found = pairs.join(buckets.drop("dim"), "bucket").mapInArrow(_search(k), schema)
    return _ranked(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _with_bounds(queries: DataFrame, seen: DataFrame) -> DataFrame:
    """Query blocks with the score each query must reach, in the block's order, and the lowest of them."""
    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["q_ids"], np.int64)
                yield pa.record_batch([np.full(len(own), row["block"]), np.arange(len(own)), own], names=["block", "place", "query_id"])

    placed = queries.select("block", "q_ids").mapInArrow(ids, "block long, place long, query_id long")
    bounds = (placed.join(seen, "query_id", "left").withColumn("least", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))))
              .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "least"))).alias("bounds"), F.min("least").alias("lowest")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packs = [np.array([x["least"] for x in row], float).tobytes() for row in batch["bounds"].to_pylist()]
            yield pa.record_batch([batch["block"], batch["lowest"], pa.array(packs, pa.binary())], names=["block", "lowest", "least"])

    return queries.join(bounds.mapInArrow(pack, "block long, lowest double, least binary"), "block")
