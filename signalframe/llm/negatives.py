"""Hard negatives: for an anchor and each of its positives, other-label vectors that score almost as well.

Vectors lie in Parquet blocks along a Hilbert curve, so a block's vectors resemble each other, and each block
carries the smallest and largest value of every dimension. From these, interval arithmetic bounds the score that
any vector of a block can reach with an anchor; a block is read for an anchor only if that interval meets one of
the anchor's score windows. Positives are the window above the scores found in the anchor's own block; negatives
are one window per positive.

Work is cut into cells of one group of anchors and one stripe of blocks; each returns the best few per window, so
no task holds more than a cell and nothing grows with the number of copies of a vector.

Odd input: rows without an id, label or vector, or with an empty one or a null or non-finite component, take no part; vectors of
another dimension than the anchor are no candidates; equal scores go to the smaller id; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalframe.runtime import ensure_on_workers
from signalframe.storage import spool

SCALE = 256
BLOCK_ROWS = 512
#: Bits per dimension of the places on the curve.
CURVE_BITS = 2
POSITIVES, NEGATIVES = 5, 3
#: A negative scores at least and at most this percentage of its positive.
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95

_BLOCKS = ("stripe long, block long, dim int, ids binary, labels binary, vectors binary, asked binary, low binary, high binary, "
           "first_label long, last_label long")
_ANCHORS = "block long, anchor_id long, dim int, label long, vector binary, least double"
_FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def curve_places(vectors: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Place of each vector on a Hilbert curve through as many dimensions as it has.

    Components are cut into ``2 ** bits`` steps of one standard deviation around zero, whatever the length.
    The steps become curve coordinates by the usual exchange and inversion of lower bits, then a Gray code.
    """
    rows, dims = vectors.shape
    if not dims:
        return [b""] * rows
    spread = np.sqrt((vectors.astype(float) ** 2).mean(axis=1, keepdims=True))
    steps = np.floor(vectors / np.where(spread > 0, spread, 1)) + (1 << bits - 1)
    x = np.clip(steps, 0, (1 << bits) - 1).astype(np.uint8).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = np.uint8((1 << bit) - 1)
        for d in range(dims):
            ahead = (x[d] >> bit & 1).astype(bool)
            swapped = np.where(ahead, 0, (x[0] ^ x[d]) & lower).astype(np.uint8)
            x[0] ^= np.where(ahead, lower, swapped).astype(np.uint8)
            x[d] ^= swapped
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turned = np.zeros(rows, np.uint8)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)
    x ^= turned
    planes = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)]).reshape(bits * dims, rows)
    return [p.tobytes() for p in np.packbits(planes, axis=0).T]


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    slack = 1e-9 * (np.abs(anchors) @ np.maximum(np.abs(low), np.abs(high)))
    return up @ low + down @ high - slack, up @ high + down @ low + slack


def _products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; floating arithmetic where it is exact."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    if most < 2**53:
        return (anchors.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return anchors.astype(np.int64) @ vectors.astype(np.int64).T


def _stored(values: np.ndarray) -> bytes:
    """Bytes of an integer array in the narrowest type that holds it, named by the first byte."""
    for kind in ("i1", "i2", "i4", "i8"):
        limits = np.iinfo(kind)
        if not values.size or (values.min() >= limits.min and values.max() <= limits.max):
            return kind[1].encode() + values.astype(kind).tobytes()
    raise AssertionError("unreachable")


def _loaded(stored: bytes, dim: int) -> np.ndarray:
    return np.frombuffer(stored, f"i{chr(stored[0])}", offset=1).reshape(-1, dim)


def whole_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """(vec_id, label, asked, v, dim): components as floor(256 x), rows that cannot take part left out."""
    x = F.col("embedding")
    usable = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return (vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable)
            .select("vec_id", F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asked"),
                    F.transform(x, lambda e: F.floor(e.cast("double") * SCALE)).alias("v"))
            .withColumn("dim", F.size("v")).where("dim > 0"))


def _matrix(values: pa.Array, dim: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), dim)


def write_blocks(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Store all vectors in curve order and return the table of blocks with their value ranges."""
    whole = spool(whole_vectors(vectors, is_anchor), "whole-vectors")
    rows = whole.count()
    stripes = -(-rows // min(max(rows // 16, 4096), 262_144)) or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["dim"].to_numpy()
            places = np.empty(len(dims), object)
            for dim in np.unique(dims):
                at = np.flatnonzero(dims == dim)
                places[at] = curve_places(_matrix(batch["v"].take(pa.array(at)), dim))
            yield pa.record_batch([*batch.columns, pa.array(places.tolist(), pa.binary())], names=[*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        stripe, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            dims = batch["dim"].to_numpy()
            edges = np.flatnonzero(np.append(True, np.diff(dims) != 0)) if len(dims) else []
            cuts = [at for a, b in zip(edges, [*edges[1:], len(dims)]) for at in range(a, b, BLOCK_ROWS)]
            out = []
            for a, b in zip(cuts, [*cuts[1:], len(dims)]):
                v = _matrix(batch["v"].slice(a, b - a), int(dims[a]))
                labels = batch["label"].to_numpy()[a:b]
                out.append((stripe, (stripe << 32) + n, int(dims[a]), batch["vec_id"].to_numpy()[a:b].tobytes(), labels.tobytes(), _stored(v),
                            batch["asked"].to_numpy(zero_copy_only=False)[a:b].tobytes(), v.min(axis=0).tobytes(), v.max(axis=0).tobytes(), int(labels.min()), int(labels.max())))
                n += 1
            yield _batch(out, _BLOCKS)

    placed = whole.mapInArrow(place, "vec_id long, label long, asked boolean, v array<long>, dim int, place binary")
    ordered = placed.repartitionByRange(stripes, "dim", "place", "vec_id").sortWithinPartitions("dim", "place", "vec_id")
    return spool(ordered.drop("place").mapInArrow(pack, _BLOCKS), "vector-blocks")


_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.record_batch([pa.array(c, _ARROW[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _own_block(blocks: DataFrame, k: int) -> DataFrame:
    """The anchors with their vectors and a score that their k best of the same label reach, from their own block."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, v = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64), _loaded(row["vectors"], row["dim"])
                asked = np.flatnonzero(np.frombuffer(row["asked"], bool))
                scores = _products(v[asked], v).astype(float)
                scores[(labels[asked, None] != labels) | (ids[asked, None] == ids)] = -np.inf
                least = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(asked), -np.inf)
                yield _batch([(row["block"], int(ids[i]), row["dim"], int(labels[i]), _stored(v[i]), float(s)) for i, s in zip(asked, least)], _ANCHORS)

    return blocks.select("block", "dim", "ids", "labels", "vectors", "asked").mapInArrow(look, _ANCHORS)


def best_in_windows(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best vectors of the anchor's own label, or of all others, in each score window of each anchor.

    ``anchors`` has block, anchor_id, dim, label, vector and windows, an array of (positive_id, low, high).
    """
    grouped = spool(_grouped(anchors), "anchor-groups")
    cells = spool(_wanted_blocks(grouped, blocks, same_label), "cells")
    payload = ["dim", "ids", "labels", "vectors", "low", "high"]
    nothing = lambda *names: [F.lit(None).cast("binary").alias(c) for c in names]
    anchor_rows = cells.select("group", "stripe").distinct().join(grouped, "group").select(
        "group", "stripe", "dim", "ids", "labels", "vectors", *nothing("low", "high"), "positives", "lows", "highs")
    block_rows = cells.select("group", F.explode("blocks").alias("block")).join(blocks, "block").select(
        "group", "stripe", *payload, *nothing("positives", "lows", "highs"))

    def search(cell: pa.Table) -> pa.Table:
        rows = cell.to_pylist()
        anchor = next(r for r in rows if r["positives"] is not None)
        return pa.Table.from_batches([_search(anchor, (r for r in rows if r["positives"] is None), k, same_label)])

    found = anchor_rows.unionByName(block_rows).groupBy("group", "stripe").applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _grouped(anchors: DataFrame) -> DataFrame:
    """Anchors packed into groups, each with its windows as matrices."""
    count = anchors.count()
    groups = -(-count // min(max(count // 8, 256), 8192)) or 1
    schema = "group long, dim int, ids binary, labels binary, vectors binary, positives binary, lows binary, highs binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        n = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows = batch.to_pylist()
            for dim in sorted({r["dim"] for r in rows}):
                own = [r for r in rows if r["dim"] == dim]
                width = max(len(r["windows"]) for r in own)
                part = lambda name, gap, kind: np.array([[w[name] for w in r["windows"]] + [gap] * (width - len(r["windows"])) for r in own], kind).tobytes()
                yield _batch([(n, dim, np.array([r["anchor_id"] for r in own], np.int64).tobytes(), np.array([r["label"] for r in own], np.int64).tobytes(),
                               _stored(np.concatenate([_loaded(r["vector"], dim) for r in own]).astype(np.int64)),
                               part("positive_id", -1, np.int64), part("low", np.inf, float), part("high", -np.inf, float))], schema)
                n += 1

    return anchors.repartitionByRange(groups, "block", "anchor_id").mapInArrow(pack, schema)


def _wanted_blocks(groups: DataFrame, blocks: DataFrame, same_label: bool) -> DataFrame:
    """(group, stripe, blocks): what each group of anchors has to read, from the value ranges alone."""
    zones = blocks.groupBy("stripe", "dim").agg(F.collect_list(F.struct("block", "low", "high", "first_label", "last_label")).alias("zones"))
    last = blocks.agg(F.max("stripe")).first()[0] or 0
    pairs = groups.select("group", "dim", "labels", "vectors", "lows", "highs", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))).alias("stripe")).join(
        zones, ["stripe", "dim"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                v, labels = _loaded(row["vectors"], row["dim"]).astype(float), np.frombuffer(row["labels"], np.int64)
                lows, highs = (np.frombuffer(row[c], float).reshape(len(v), -1) for c in ("lows", "highs"))
                zones = row["zones"]
                low, high = (np.stack([np.frombuffer(z[c], np.int64) for z in zones], axis=1).astype(float) for c in ("low", "high"))
                least, most = score_bounds(v, low, high)
                first, last = (np.array([z[c] for z in zones]) for c in ("first_label", "last_label"))
                own = labels[:, None]
                possible = (own >= first) & (own <= last) if same_label else (first != last) | (own != first)
                wanted = np.zeros(possible.shape, bool)
                for w in range(lows.shape[1]):
                    wanted |= (most >= lows[:, w, None]) & (least <= highs[:, w, None])
                chosen = np.flatnonzero((wanted & possible).any(axis=0))
                if len(chosen):
                    yield pa.record_batch([pa.array([row["group"]]), pa.array([row["stripe"]]), pa.array([[zones[i]["block"] for i in chosen]], pa.list_(pa.int64()))],
                                          names=["group", "stripe", "blocks"])

    return pairs.select("group", "stripe", "dim", "labels", "vectors", "lows", "highs", "zones").mapInArrow(
        choose, "group long, stripe long, blocks array<long>")


def _search(anchor: dict, blocks: Iterator[dict], k: int, same_label: bool) -> pa.RecordBatch:
    dim = anchor["dim"]
    ids, labels, v = np.frombuffer(anchor["ids"], np.int64), np.frombuffer(anchor["labels"], np.int64), _loaded(anchor["vectors"], dim)
    positives, lows, highs = (np.frombuffer(anchor[c], kind).reshape(len(ids), -1) for c, kind in (("positives", np.int64), ("lows", float), ("highs", float)))
    reach = lows.copy()
    best = [np.zeros(0, np.int64)] * 4
    for block in blocks:
        low, high = (np.frombuffer(block[c], np.int64).astype(float)[:, None] for c in ("low", "high"))
        least, most = score_bounds(v.astype(float), low, high)
        at = np.flatnonzero(((most >= reach) & (least <= highs)).any(axis=1))
        if not len(at):
            continue
        own, kinds = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
        scores = _products(v[at], _loaded(block["vectors"], dim))
        fits = ((labels[at, None] == kinds) == same_label) & (ids[at, None] != own)
        for w in range(reach.shape[1]):
            a, c = np.nonzero(fits & (scores >= reach[at, w, None]) & (scores <= highs[at, w, None]))
            if len(a):
                found = [at[a], np.full(len(a), w), own[c], scores[a, c]]
                best = [np.concatenate(pair) for pair in zip(best, found)]
        best = _first(best, k, reach)
    a, w, vec, score = best
    return pa.record_batch([ids[a], positives[a, w], vec, score], names=["anchor_id", "positive_id", "vec_id", "score"])


def _first(found: list[np.ndarray], k: int, reach: np.ndarray) -> list[np.ndarray]:
    """The k best per anchor and window; ``reach`` rises to the score of the last of them."""
    a, w, vec, score = found
    order = np.lexsort((vec, -score, w, a))
    a, w, vec, score = (x[order] for x in found)
    window = a * reach.shape[1] + w
    rank = np.arange(len(window)) - np.searchsorted(window, window)
    full = rank == k - 1
    reach[a[full], w[full]] = score[full]
    return [x[rank < k] for x in (a, w, vec, score)]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` selects.

    ``vectors`` has vec_id, embedding and label; each id stands for one vector.
    """
    ensure_on_workers(vectors.sparkSession)
    blocks = write_blocks(vectors, is_anchor)
    anchors = spool(_own_block(blocks, positives), "anchors")
    window = lambda positive, low, high: F.struct(positive.cast("long").alias("positive_id"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    above = anchors.withColumn("windows", F.array(window(F.lit(-1), F.col("least"), F.lit(float("inf")))))
    liked = spool(best_in_windows(above, blocks, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    between = liked.groupBy("anchor_id").agg(F.collect_list(window(
        F.col("positive_id"), F.ceil(score * LOWEST_PERCENT / 100), F.floor(score * HIGHEST_PERCENT / 100))).alias("windows"))
    found = best_in_windows(anchors.join(between, "anchor_id"), blocks, negatives, False)
    return found.join(liked, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
