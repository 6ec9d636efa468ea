"""Join texts whose word n-grams overlap, with prefix filters under several global orders.

A text is the set of its distinct three-word shingles. Two sets as similar as asked must share a shingle
among the first few of each under any fixed order of all shingles. Two orders are used: both put
shingles that many texts share last, and break ties by different hashes. A pair is compared in full only
if it passes the prefix filter of both orders.

Equal sets are one class, so copies cost one row each. Within the classes that share a prefix shingle,
the one with the fewest rarer shingles is compared with all others first; later only classes that are
still in different components meet. No link between different texts is lost: a pair that is skipped is
already connected.

Odd input: texts without a word, null or empty, have an empty set and link with nothing; a text of one or
two words has one shingle, the whole sequence; rows that share an id share their links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.components import components
from signalframe.llm.words import ASCII_LOWER, mix, shingles, slices, split_words, text_buffer
from signalframe.runtime import ensure_on_workers
from signalframe.storage import spool

SHINGLE_WORDS = 3
PERCENT = 90
#: The order knows at most this many frequent shingles; others count as rare, which costs time only.
MOST_FREQUENT = 1 << 16
_CLASS_BITS = 20
#: Least bits of a set's parity sketch; bits that name the documents to read again.
_SKETCH_BITS, _NAME_BITS = 1024, 1 << 23
_ORDERS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


def hashed_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: all shingle hashes, and where each text's begin."""
    data, offsets = text_buffer(column)
    for a, b in slices(offsets):
        words = split_words(ASCII_LOWER[data[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a])
        hashes, at = shingles(words, size)
        first = np.searchsorted(at, words.first)
        short = np.flatnonzero((words.per_text > 0) & (words.per_text < size))
        if len(short):
            whole = mix(np.array([_sequence(words.hashes[words.first[i]:words.first[i + 1]]) for i in short], np.uint64))
            hashes = np.insert(hashes, first[short], whole)
            first = first + np.searchsorted(short, np.arange(len(first)), side="left")
        yield hashes, first


def _sequence(hashes: np.ndarray) -> int:
    value = len(hashes)
    for h in hashes.tolist():
        value = (value * 0x9E3779B97F4A7C15 + h) % 2**64
    return value


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Order class of each hash bucket: 0 for rare shingles, else the magnitude of their count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.sort(np.concatenate([np.zeros(0, np.uint64), *[h for h, _ in hashed_sets(batch["text"], size)]]))
            at = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
            times = np.diff(np.append(at, len(found)))
            often = times >= max(3, len(batch) // 500)
            yield pa.record_batch([found[at[often]].view(np.int64), times[often]], names=["shingle", "times"])

    rows = (docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
            .orderBy(F.desc("times"), "shingle").limit(MOST_FREQUENT).collect())
    classes = np.zeros(1 << _CLASS_BITS, np.uint8)
    if rows:
        shingle, times = np.array(rows, dtype=np.int64).T.copy()
        bucket = shingle.view(np.uint64) >> np.uint64(64 - _CLASS_BITS)
        np.maximum.at(classes, bucket.astype(np.int64), np.minimum(np.log2(times) + 1, 63).astype(np.uint8))
    return classes


def prefix_length(n: int, percent: int) -> int:
    return n - (percent * n + 99) // 100 + 1


def _keys(hashes: np.ndarray, classes: np.ndarray, order: int) -> np.ndarray:
    """Places of the shingles in a global order; equal shingles have equal places."""
    of = classes[(hashes >> np.uint64(64 - _CLASS_BITS)).astype(np.int64)]
    return (of.astype(np.uint64) << np.uint64(58)) | (mix(hashes * _ORDERS[order]) >> np.uint64(6))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)))


def signatures(docs: DataFrame, classes: np.ndarray, size: int, percent: int) -> DataFrame:
    """(doc_id, n, signature, sketch, prefix): size and fingerprint of each set, and its prefix in the first order.

    The sketch has about one bit per shingle, each set when an odd number of shingles fall on it, so two
    sketches never differ in more bits than their sets do in shingles.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, marks, sketches, prefixes = [], [], [], []
            for hashes, first in hashed_sets(batch["text"], size):
                keys = _keys(hashes, classes, 0)
                for a, b in zip(first[:-1], first[1:]):
                    own = np.unique(hashes[a:b])
                    n.append(len(own))
                    bits = max(_SKETCH_BITS, 1 << (len(own) - 1).bit_length() if len(own) else 0)
                    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                    sketches.append(np.packbits(odd.astype(bool)).view(np.uint64))
                    marks.append(own.sum().tobytes() + mix(own).sum().tobytes())
                    prefixes.append(np.unique(keys[a:b])[:prefix_length(len(own), percent)] if len(own) else own)
            yield pa.record_batch([batch["doc_id"], pa.array(n, pa.int64()), pa.array(marks, pa.binary()), _lists(sketches), _lists(prefixes)],
                                  names=["doc_id", "n", "signature", "sketch", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n long, signature binary, sketch array<long>, prefix array<long>")


def full_sets(docs: DataFrame, ids: DataFrame, classes: np.ndarray, size: int, percent: int) -> DataFrame:
    """(id, n, prefix, shingles): whole sets of the documents in ``ids`` (id), with their prefix in the second order.

    The texts are not shuffled: a bitmap of fixed size over the ids tells each task which texts to
    read; some others may come along.
    """
    place = (F.pmod("id", F.lit(_NAME_BITS)) + 1).alias("place")
    parts = (ids.select(place).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect())
    bitmap = np.zeros((_NAME_BITS // 32768, 4096), np.uint8)
    for part, bits in parts:
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    bitmap = bitmap.reshape(-1)

    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name = batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False) % _NAME_BITS
            batch = batch.filter(pa.array((bitmap[name >> 3] >> (name & 7)) & 1 == 1))
            sets, prefixes = [], []
            for hashes, first in hashed_sets(batch["text"], size):
                for a, b in zip(first[:-1], first[1:]):
                    own = np.unique(hashes[a:b])
                    sets.append(own)
                    prefixes.append(np.sort(_keys(own, classes, 1))[:prefix_length(len(own), percent)] if len(own) else own)
            yield pa.record_batch([batch["doc_id"], pa.array(map(len, sets), pa.int64()), _lists(prefixes), _lists(sets)],
                                  names=["id", "n", "prefix", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(list_all, "id long, n long, prefix array<long>, shingles array<long>")


def _can_link(n: Column, m: Column, i: Column, j: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` whose first common shingle is ``i``-th and ``j``-th may reach the similarity."""
    overlap = F.least(n - i, m - j)
    return overlap * (100 + percent) >= (n + m) * percent


def _with_both(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the facts (id, ...) of either end, named _a_... and _b_..."""
    for end in "ab":
        own = facts.select(*[F.col(c).alias(f"_{end}_{c}") for c in facts.columns])
        pairs = pairs.join(own, F.col(end) == F.col(f"_{end}_id"))
    return pairs


def _differing_bits(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ, the longer one folded to the length of the other."""
    xor = lambda x, y: x.bitwiseXOR(y)

    def folded(own: Column, other: Column) -> Column:
        half = (F.size(own) / 2).cast("int")
        return F.when(F.size(own) > F.size(other), F.zip_with(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half), xor)).otherwise(own)

    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), xor), F.lit(0), lambda n, x: n + F.coalesce(F.bit_count(x), F.lit(0)))


def _close(n: Column, m: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` with the sketches ``a`` and ``b`` may reach the similarity."""
    return _differing_bits(a, b) * (100 + percent) <= (n + m) * (100 - percent)


def open_shingles(placed: DataFrame) -> DataFrame:
    """The shingles (shingle) whose sets are in different components; of those that the same sets share, only the first.

    A pair is judged by its first common shingle, so the others would only repeat it.
    """
    own = F.xxhash64("id")
    groups = placed.groupBy("shingle").agg(F.min("component").alias("_a"), F.max("component").alias("_b"), F.sum(F.shiftrightunsigned(own, 32)).alias("high"),
                                           F.sum(own.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")).where("_a < _b")
    # places are unsigned numbers
    first = groups.groupBy("high", "low").agg(F.min(F.struct(F.col("shingle") < 0, F.col("shingle"))).alias("first"))
    return spool(first.select("first.shingle"), "open-shingles")


def verified(pairs: DataFrame, signed: DataFrame, docs: DataFrame, classes: np.ndarray, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough: first by sketch, then by the second order, then in full."""
    both = F.col("_a_n") + F.col("_b_n")
    may = _close(F.col("_a_n"), F.col("_b_n"), F.col("_a_sketch"), F.col("_b_sketch"), percent)
    close = _with_both(pairs, signed.select(F.col("doc_id").alias("id"), "n", "sketch")).where(may)
    close = spool(close.select("a", "b").distinct(), "close-pairs")
    ids = close.select(F.explode(F.array("a", "b")).alias("id"))
    sets = spool(full_sets(docs, ids, classes, size, percent), "sets")
    common = F.size(F.array_intersect("_a_shingles", "_b_shingles"))
    return spool(_with_both(close, sets).where(F.arrays_overlap("_a_prefix", "_b_prefix"))
                 .where(common * (100 + percent) >= both * percent).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text)."""
    ensure_on_workers(docs.sparkSession)
    classes = frequent_shingles(docs, size)
    signed = spool(signatures(docs, classes, size, percent), "signatures")
    equal = signed.where("n > 0").groupBy("signature").agg(F.min("doc_id").alias("first"))
    chosen = signed.where("n > 0").join(equal.select(F.col("first").alias("doc_id"), F.col("signature").alias("_of")), "doc_id")
    chosen = chosen.where("signature = _of").select(F.col("doc_id").alias("id"), "n", F.posexplode("prefix").alias("place", "shingle"))

    # per prefix shingle: the class with the fewest rarer shingles is the hub of the others
    hubs = (chosen.groupBy("shingle").agg(F.min(F.struct("place", "n", "id")).alias("hub"), F.max("id").alias("_most"), F.min("id").alias("_least"))
            .where("_least < _most").select("shingle", "hub"))
    shared = spool(chosen.join(hubs, "shingle"), "shared-shingles")
    may = _can_link(F.col("n"), F.col("hub.n"), F.col("place"), F.col("hub.place"), percent)
    first_pairs = shared.where(F.col("id") != F.col("hub.id")).where(may).select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct()
    links = verified(first_pairs, signed, docs, classes, size, percent)

    # classes that share a shingle and are not connected yet
    joined = components(links).withColumnRenamed("id", "_id")
    placed = (shared.select("shingle", "id", "n", "place").join(joined, F.col("id") == F.col("_id"), "left")
              .select("shingle", "id", "n", "place", F.coalesce("component", "id").alias("component")))
    placed = spool(placed, "placed")
    rest = placed.join(open_shingles(placed), "shingle", "left_semi").join(
        signed.select(F.col("doc_id").alias("id"), F.col("n").alias("size"), "sketch"), "id")
    # of two sets the smaller one's common shingle stands within the shorter prefix
    small = rest.where(F.col("place") * (100 + percent) <= F.col("n") * (100 - percent)).select("shingle", *[F.col(c).alias(f"_{c}") for c in rest.columns if c != "shingle"])
    # sketches are compared within the join: edited copies that stay below the similarity are many pairs, and none is written
    apart = (rest.join(small, (rest["shingle"] == small["shingle"]) & (F.col("component") != F.col("_component")) & (F.col("_n") <= F.col("n"))
                       & _can_link(F.col("n"), F.col("_n"), F.col("place"), F.col("_place"), percent)
                       & _close(F.col("size"), F.col("_size"), F.col("sketch"), F.col("_sketch"), percent))
             .select(F.greatest("id", "_id").alias("a"), F.least("id", "_id").alias("b")).distinct())
    links = links.unionByName(verified(apart, signed, docs, classes, size, percent))

    groups = components(links).withColumnRenamed("id", "_id")
    classes_of = equal.join(groups, F.col("first") == F.col("_id"), "left").select("signature", F.coalesce("component", "first").alias("component"))
    return (signed.select("doc_id", "n", "signature").join(classes_of, "signature", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))
