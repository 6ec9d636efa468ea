"""Remove passages that an earlier document already holds, with run-length suffix indexes.

Every window of ``LENGTH`` bytes is assigned to the smallest hashed k-mer within it, so equal windows meet
wherever they stand. Neighbouring windows with the same k-mer form a segment, and segments travel to the
bucket of their k-mer, first as hashes, then, where several documents share the k-mer, as text. Copies of a whole segment are settled first, within each task and then within the
bucket, so whole copies cost a bucket one row per task.

A common phrase stands in a different segment in every document. Where a k-mer has more than ``MOST_SEGMENTS``,
its segments are taken apart into windows: each task settles its own copies of a window and sends the
smallest document's to the bucket of the window's hash. So no bucket gets a segment of every document.

Segments that differ but share a k-mer go into the bucket's index: a Burrows-Wheeler transform kept as
runs. Only where a run starts is the match with the neighbour in suffix order measured; along the text
each next match is one byte shorter until the next sample, which streams the match lengths of all
positions. Matches of ``LENGTH`` or more join windows into groups, and the smallest document of a group
keeps it.

Odd input: a null text is empty; texts shorter than a window are kept whole; rows without an id neither
lose nor take anything; rows that share an id count as one document and do not take from each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from signalframe.llm.words import PrefixHash, mix, text_buffer
from signalframe.runtime import ensure_on_workers
from signalframe.storage import spool

LENGTH, KMER = 50, 20
#: Text handled at once in a task, and text per bucket.
PART_BYTES, BUCKET_BYTES = 1 << 22, 1 << 22
#: Segments that one k-mer may bring into a bucket, and those of one part from which on only their number goes there.
MOST_SEGMENTS, MANY_IN_PART = 1 << 12, 8
_PLACE = np.uint64((1 << 24) - 1)
#: The six bytes of a k-mer's hash that travel.
_SHORT = np.uint64((1 << 48) - 1)

_PACK = "bucket long, facts binary, texts binary"
_MARKS = "bucket long, marks binary"


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)


def segments(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, PrefixHash | None]:
    """(start, end, k-mer start) of every segment of the texts that ``edges`` bound."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, None
    prefix = PrefixHash(data)
    keys = prefix.windows(KMER)
    keys = (keys & ~_PLACE) | np.arange(len(keys), dtype=np.uint64)
    span, width = 1, LENGTH - KMER + 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    keys = np.minimum(keys[:len(keys) - (width - span)], keys[width - span:])
    kmer = (keys & _PLACE).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int32)
    long_enough = np.diff(edges) >= LENGTH
    inside[edges[:-1][long_enough]] += 1
    inside[edges[1:][long_enough] - LENGTH + 1] -= 1
    inside = np.cumsum(inside[:len(kmer)]) > 0
    change = np.append(True, kmer[1:] != kmer[:-1]) | np.append(True, inside[1:] != inside[:-1])
    bounds = np.append(np.flatnonzero(change), len(kmer))
    valid = inside[bounds[:-1]]
    starts, ends = bounds[:-1][valid], bounds[1:][valid] - 1 + LENGTH
    return starts, ends, kmer[starts], prefix


#: Prime and factor that scatter document ids over groups, on both sides of a join.
_PRIME, _FACTOR = 2**31 - 1, 1_103_515_245


def _first_of(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's key, and the smallest document of each key."""
    order = np.argsort(keys)
    new = np.append(True, np.diff(keys[order]) != 0) if len(keys) else np.zeros(0, bool)
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return number, np.minimum.reduceat(docs[order], np.flatnonzero(new)) if len(keys) else docs


def _marks(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Ranges to remove, packed per group of documents."""
    group = docs % _PRIME * _FACTOR % _PRIME % buckets
    order = np.argsort(group, kind="stable")
    table = np.stack([docs, starts, ends]).astype(np.int64)[:, order]
    cuts = np.flatnonzero(np.append(True, np.diff(group[order]) != 0)) if len(docs) else []
    for a, b in zip(cuts, [*cuts[1:], len(docs)]):
        yield int(group[order[a]]), zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(table[:, a:b].T).tobytes())


def _window_ranges(docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges (document, start, end) that windows cover, neighbours joined."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    new = np.append(True, (np.diff(docs) != 0) | (np.diff(places) != 1))[:len(docs)]
    return docs[new], places[new], places[np.append(new[1:], True)[:len(docs)]] + LENGTH


def _pieces(texts: pa.Array, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in parts of bounded size; a longer text is cut with an overlap that keeps every window whole."""
    data, offsets = text_buffer(texts)
    cuts, own, first = [], [], []
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        for at in range(a, max(b - LENGTH + 1, a + 1), PART_BYTES):
            cuts.append((at, min(b, at + PART_BYTES + LENGTH - 1)))
            own.append(ids[i])
            first.append(at - a)
    at = 0
    while at < len(cuts):
        to, size = at, 0
        while to < len(cuts) and (to == at or size + cuts[to][1] - cuts[to][0] <= PART_BYTES):
            size += cuts[to][1] - cuts[to][0]
            to += 1
        parts = [data[a:b] for a, b in cuts[at:to]]
        yield np.concatenate(parts), np.cumsum([0, *map(len, parts)]), np.array(own[at:to], np.int64), np.array(first[at:to], np.int64)
        at = to


def _packed(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = {"bucket": pa.int64(), "late": pa.bool_()}
    return pa.table([pa.array([r[i] for r in rows], kinds.get(n, pa.binary())) for i, n in enumerate(names)], names=names)


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by bucket of the k-mer, where each bucket starts in it, and the bucket of each row."""
    bucket = ((hashes >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.append(np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)), len(order)), bucket[order]


def shared_segments(docs: DataFrame, buckets: int) -> DataFrame:
    """Per group of documents, the segments whose k-mer several documents hold, and ranges already settled (late).

    Only hashes travel here, six bytes and a place for each segment; texts follow for shared ones alone.
    Rows whose ``late`` is null list the k-mers with more than ``MOST_SEGMENTS``.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(1)
        for batch in batches:
            for data, edges, ids, first in _pieces(batch["text"], batch["doc_id"].to_numpy(zero_copy_only=False)):
                starts, ends, kmers, prefix = segments(data, edges)
                if not len(starts):
                    continue
                text = np.searchsorted(edges, starts, side="right") - 1
                doc, place = ids[text], starts - edges[text] + first[text]
                number, least = _first_of(prefix.of(starts, ends), doc)
                mine = doc == least[number]
                rows = [(-1 - g, m) for g, m in _marks(doc[~mine], place[~mine], (place + ends - starts)[~mine], buckets)]
                rows = [(*r, None) for r in rows]
                hashes, doc, place = prefix.of(kmers[mine], kmers[mine] + KMER), doc[mine], place[mine]
                # many segments of several documents: surely shared, so the bucket only has to know their number
                number, least = _first_of(hashes, doc)
                size, several = np.bincount(number), np.zeros(len(least), bool)
                several[number[doc != least[number]]] = True
                many = (several & (size >= MANY_IN_PART))[number]
                rows += [(-1 - buckets - g, m, None) for g, m in _marks(doc[many], place[many], place[many], buckets)]
                listed, one = np.unique(hashes[many], return_index=True)
                order, cuts, bucket = _by_bucket(listed, buckets)
                counts = np.stack([listed & _SHORT, size[number[many][one]].astype(np.uint64)], axis=1)[order]
                rows += [(bucket[a], None, counts[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
                hashes, doc, place = hashes[~many], doc[~many], place[~many]
                order, cuts, bucket = _by_bucket(hashes, buckets)
                short = np.ascontiguousarray(hashes[order].view(np.uint8).reshape(-1, 8)[:, :6])
                doc, place = doc[order], place[order]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    if b > a:
                        rows.append((bucket[a], press.compress(np.diff(doc[a:b], prepend=0).tobytes() + np.diff(place[a:b], prepend=0).tobytes() + short[a:b].tobytes()), None))
                yield from _packed(rows, ["bucket", "marks", "counts"]).to_batches()

    def share(table: pa.Table) -> pa.Table:
        bucket, packs, unpack = table["bucket"][0].as_py(), table["marks"].to_pylist(), zstandard.ZstdDecompressor()
        if bucket < 0:
            return _packed([((-1 - bucket) % buckets, bucket >= -buckets, m) for m in packs], ["bucket", "late", "marks"])
        counts = np.frombuffer(b"".join(c for c in table["counts"].to_pylist() if c), np.uint64).reshape(-1, 2)
        docs, places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for f in (unpack.decompress(m) for m in packs if m):
            n = len(f) // 22
            docs.append(np.cumsum(np.frombuffer(f, np.int64, n)))
            places.append(np.cumsum(np.frombuffer(f, np.int64, n, 8 * n)))
            own = np.zeros((n, 8), np.uint8)
            own[:, :6] = np.frombuffer(f, np.uint8, 6 * n, 16 * n).reshape(n, 6)
            hashes.append(own.view(np.uint64)[:, 0])
        docs, places, hashes = np.concatenate(docs), np.concatenate(places), np.concatenate([*hashes, counts[:, 0]])
        every, least = _first_of(hashes, np.append(docs, np.zeros(len(counts), np.int64)))
        total = np.bincount(every, np.append(np.ones(len(docs)), counts[:, 1]))
        number, several = every[:len(docs)], np.zeros(len(least), bool)
        several[number[docs != least[number]]] = True
        several[every[len(docs):]] = True
        keep = several[number]
        common = np.unique(hashes[(several & (total > MOST_SEGMENTS))[every]])
        return _packed([*[(g, False, m) for g, m in _marks(docs[keep], places[keep], places[keep], buckets)],
                        *([(bucket, None, common.tobytes())] if len(common) else [])], ["bucket", "late", "marks"])

    named = docs.where(f"doc_id is not null and octet_length(text) >= {LENGTH}").select("doc_id", "text").mapInArrow(name, f"{_MARKS}, counts binary")
    return spool(named.groupBy("bucket").applyInArrow(share, "bucket long, late boolean, marks binary"), "shared-segments")


def _unpacked(marks: pa.Table) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor()
    table = np.concatenate([np.zeros((0, 3), np.int64), *[np.frombuffer(unpack.decompress(m), np.int64).reshape(-1, 3) for m in marks["marks"].to_pylist()]])
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def _cut(texts: pa.Table, wanted: np.ndarray, common: np.ndarray, buckets: int) -> list[tuple[int, bytes, bytes | None]]:
    """The wanted segments (document, start) of the texts, packed by bucket.

    Those of ``common`` k-mers come as windows, without text; a negative bucket holds ranges already settled.
    """
    press, rows = zstandard.ZstdCompressor(1), []
    has = np.isin(texts["doc_id"].to_numpy(), wanted[:, 0])
    texts = texts.filter(pa.array(has)).combine_chunks()
    if not len(texts):
        return rows
    key = lambda doc, place: mix(doc.astype(np.uint64) ^ mix(place.astype(np.uint64)))
    keys = np.sort(key(wanted[:, 0], wanted[:, 1]))
    for data, edges, ids, first in _pieces(texts["text"].chunk(0), texts["doc_id"].to_numpy()):
        starts, ends, kmers, prefix = segments(data, edges)
        if not len(starts):
            continue
        text = np.searchsorted(edges, starts, side="right") - 1
        doc, place = ids[text], starts - edges[text] + first[text]
        own = key(doc, place)
        at = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, own), len(keys) - 1)] == own)
        hashes = prefix.of(kmers[at], kmers[at] + KMER)
        apart = np.isin(hashes & _SHORT, common)
        if apart.any():
            rows += _windows(prefix, *(x[at[apart]] for x in (starts, ends, doc, place)), buckets)
            at, hashes = at[~apart], hashes[~apart]
        order, cuts, bucket = _by_bucket(hashes, buckets)
        starts, sizes, kmers, doc, place = (x[at][order] for x in (starts, ends - starts, kmers, doc, place))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                facts = (sizes[a:b].astype(np.uint8).tobytes() + (kmers - starts)[a:b].astype(np.uint8).tobytes()
                         + np.diff(doc[a:b], prepend=0).tobytes() + np.diff(place[a:b], prepend=0).tobytes())
                rows.append((int(bucket[a]), press.compress(facts), press.compress(data[ragged(starts[a:b], sizes[a:b])])))
    return rows


def _windows(prefix: PrefixHash, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray, places: np.ndarray,
             buckets: int) -> list[tuple[int, bytes, None]]:
    """All windows of the segments: the smallest document's by bucket of their hash, the others settled."""
    count = ends - starts - LENGTH + 1
    at, docs, places = ragged(starts, count), np.repeat(docs, count), ragged(places, count)
    hashes = prefix.of(at, at + LENGTH)
    number, least = _first_of(hashes, docs)
    late = docs > least[number]
    rows = [(-1 - g, m, None) for g, m in _marks(*_window_ranges(docs[late], places[late]), buckets)]
    hashes, docs, places = hashes[~late], docs[~late], places[~late]
    order, cuts, bucket = _by_bucket(hashes, buckets)
    hashes, docs, places = hashes[order], docs[order], places[order]
    press = zstandard.ZstdCompressor(1)
    return rows + [(int(bucket[a]), press.compress(hashes[a:b].tobytes() + np.diff(docs[a:b], prepend=0).tobytes() + np.diff(places[a:b], prepend=0).tobytes()), None)
                   for a, b in zip(cuts[:-1], cuts[1:])]


def _settle_windows(packs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges (document, start, end) to remove among the windows of one bucket."""
    tables = [np.frombuffer(f, np.int64).reshape(3, -1) for f in map(zstandard.ZstdDecompressor().decompress, packs)]
    hashes, docs, places = (np.concatenate(x) for x in zip(*[(t[0], np.cumsum(t[1]), np.cumsum(t[2])) for t in tables]))
    number, least = _first_of(hashes, docs)
    late = docs > least[number]
    return _window_ranges(docs[late], places[late])


class RunLengthIndex:
    """Suffix order of many short strings, as runs of the Burrows-Wheeler transform with sampled run starts."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        n = len(data)
        self.ends = np.repeat(np.cumsum(sizes), sizes)
        self.left = self.ends - np.arange(n)
        self.data = np.append(data, np.zeros(128, np.uint8))
        self.order = self._sorted(n)
        before = np.where(self.left[self.order - 1] == 1, 256, data[self.order - 1].astype(np.int16))
        self.run_starts = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (before[1:] == 256)))

    def _sorted(self, n: int) -> np.ndarray:
        """Positions by suffix up to their string's end, then by place."""
        key = np.zeros(n, np.uint64)
        for k in range(8):
            key = (key << np.uint64(8)) | np.where(self.left > k, self.data[k:n + k], 0).astype(np.uint64)
        done = 8
        while True:
            order = np.argsort(key, kind="stable")
            new = np.append(True, np.diff(key[order]) != 0)
            if done >= int(self.left.max(initial=0)) or new.all():
                return order
            rank = np.empty(n, np.uint64)
            rank[order] = np.cumsum(new).astype(np.uint64)
            rest = np.where(self.left > done, np.append(rank[done:], np.zeros(min(done, n), np.uint64))[:n], 0).astype(np.uint64)
            key, done = (rank << np.uint64(32)) | rest, 2 * done

    def matches(self) -> np.ndarray:
        """At each position, how many bytes its suffix shares with the one before it in suffix order."""
        n = len(self.order)
        rank = np.empty(n, np.int64)
        rank[self.order] = np.arange(n)
        starts = np.flatnonzero(np.append(True, self.left[:-1] == 1))
        sampled = np.union1d(self.order[self.run_starts], starts)
        length = np.zeros(n, np.int64)
        for at in range(0, len(sampled), 1 << 17):
            own = sampled[at:at + (1 << 17)]
            other = self.order[np.maximum(rank[own] - 1, 0)]
            most = np.where(rank[own] > 0, np.minimum(self.left[own], self.left[other]), 0)
            same, k = np.flatnonzero(most > 0), 0
            shared = np.zeros(len(own), np.int64)
            while len(same):
                same = same[(self.data[own[same] + k] == self.data[other[same] + k]) & (most[same] > k)]
                shared[same] += 1
                k += 1
            length[own] = shared
        last = np.zeros(n, np.int64)
        last[sampled] = sampled
        last = np.maximum.accumulate(last)
        return np.maximum(length[last] - (np.arange(n) - last), 0)

    def first_documents(self, docs: np.ndarray, length: int) -> np.ndarray:
        """The smallest of ``docs`` (one per position) among all windows of ``length`` bytes equal to each one."""
        ordered = self.order
        new = self.matches()[ordered] < length
        new[0] = True
        group = np.cumsum(new) - 1
        least = np.minimum.reduceat(docs[ordered], np.flatnonzero(new))
        out = np.empty(len(docs), docs.dtype)
        out[ordered] = least[group]
        return out


def _settle(facts: list[bytes], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges (document, start, end) to remove among the segments of one bucket."""
    unpack = zstandard.ZstdDecompressor()
    sizes, offsets, docs, places = [], [], [], []
    for f in facts:
        f = unpack.decompress(f)
        n = len(f) // 18
        sizes.append(np.frombuffer(f, np.uint8, n))
        offsets.append(np.frombuffer(f, np.uint8, n, n))
        docs.append(np.cumsum(np.frombuffer(f, np.int64, n, 2 * n)))
        places.append(np.cumsum(np.frombuffer(f, np.int64, n, 10 * n)))
    sizes, offsets, docs, places = (np.concatenate(x).astype(np.int64) for x in (sizes, offsets, docs, places))
    data = np.frombuffer(b"".join(map(unpack.decompress, texts)), np.uint8)
    starts = np.cumsum(sizes) - sizes

    # segments meet by k-mer; those of one document alone were named by chance
    kmers = np.zeros((len(sizes), 24), np.uint8)
    kmers[:, :KMER] = np.lib.stride_tricks.sliding_window_view(data, KMER)[starts + offsets]
    a, b, c = kmers.view(np.uint64).T
    number, least = _first_of(mix(a ^ mix(b ^ mix(c))), docs)
    shared = np.zeros(len(least), bool)
    shared[number[docs != least[number]]] = True
    keep = shared[number]
    sizes, docs, places, starts, number = (x[keep] for x in (sizes, docs, places, starts, number))
    if not len(sizes):
        return docs, places, places
    data = data[ragged(starts, sizes)]
    starts = np.cumsum(sizes) - sizes

    # whole copies belong to the smallest document
    segment, owner = _first_of(PrefixHash(data).of(starts, starts + sizes), docs)
    late = docs > owner[segment]
    found = [(docs[late], places[late], places[late] + sizes[late])]

    # different segments around one k-mer go into the index
    one = np.full(len(owner), -1)
    one[segment] = np.arange(len(segment))
    several = np.bincount(number[one], minlength=len(shared))[number[one]] > 1
    indexed = one[several]
    if len(indexed):
        size, base = sizes[indexed], np.cumsum(sizes[indexed]) - sizes[indexed]
        index = RunLengthIndex(data[ragged(starts[indexed], size)], size)
        doc = np.repeat(owner[several], size)
        gone = (index.first_documents(doc, LENGTH) < doc) & (index.left >= LENGTH)
        first = np.flatnonzero(gone & ~np.append(False, gone[:-1]))
        last = np.flatnonzero(gone & ~np.append(gone[1:], False))
        of = np.searchsorted(base, first, side="right") - 1
        # every place where the owner has the segment
        ranges = np.zeros(len(owner), np.int64)
        np.add.at(ranges, np.flatnonzero(several)[of], 1)
        before = np.cumsum(ranges) - ranges
        rows = np.flatnonzero(~late & (ranges[segment] > 0))
        pick = ragged(before[segment[rows]], ranges[segment[rows]])
        row = np.repeat(rows, ranges[segment[rows]])
        found.append((docs[row], places[row] + (first - base[of])[pick], places[row] + (last - base[of])[pick] + LENGTH))
    return tuple(np.concatenate(x) for x in zip(*found))


def _by_group(docs: DataFrame, buckets: int) -> GroupedData:
    """Documents in groups of about equal size whatever the steps of their ids; those without an id go by their text."""
    group = F.pmod("doc_id", F.lit(_PRIME)) * F.lit(_FACTOR) % F.lit(_PRIME) % F.lit(buckets)
    return docs.select("doc_id", "text", F.coalesce(group, F.pmod(F.xxhash64("text"), F.lit(buckets))).cast("long").alias("bucket")).groupBy("bucket")


def bucket_contents(docs: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """Packs (bucket, facts, texts) of the ``shared`` segments; those without texts hold windows of common k-mers."""
    common = np.frombuffer(b"".join(r.marks for r in shared.where("late is null").select("marks").collect()), np.uint64)

    def cut(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        return _packed(_cut(texts, _unpacked(wanted), common, buckets) if len(wanted) and len(texts) else [], ["bucket", "facts", "texts"])

    return _by_group(docs, buckets).cogroup(shared.where("not late").groupBy("bucket")).applyInArrow(cut, _PACK)


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of ``docs`` (doc_id, text)."""
    ensure_on_workers(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16, total // BUCKET_BYTES)

    def settle(table: pa.Table) -> pa.Table:
        bucket, packs = table["bucket"][0].as_py(), list(zip(table["facts"].to_pylist(), table["texts"].to_pylist()))
        if bucket < 0:
            return _packed([(-1 - bucket, m) for m, _ in packs], ["bucket", "marks"])
        whole, apart = [p for p in packs if p[1] is not None], [f for f, t in packs if t is None]
        found = [*([_settle(*zip(*whole))] if whole else []), *([_settle_windows(apart)] if apart else [])]
        return _packed([m for ranges in found for m in _marks(*ranges, buckets)], ["bucket", "marks"])

    def remove(texts: pa.Table, marks: pa.Table) -> pa.Table:
        table = _unpacked(marks)
        out: list[tuple] = []
        for doc, text in zip(texts["doc_id"].to_pylist(), texts["text"]):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            a, b = np.searchsorted(table[:, 0], [doc, doc + 1]) if doc is not None else (0, 0)
            spans = 0
            kept = data
            if b > a:
                change = np.bincount(table[a:b, 1], minlength=len(data) + 1) - np.bincount(table[a:b, 2], minlength=len(data) + 1)
                gone = np.cumsum(change)[:len(data)] > 0
                spans, kept = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])), data[~gone]
            out.append((doc, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept.tobytes()))
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)], names=names)

    shared = shared_segments(docs, buckets)
    marks = bucket_contents(docs, shared, buckets).groupBy("bucket").applyInArrow(settle, _MARKS).unionByName(shared.where("late").select("bucket", "marks"))
    return _by_group(docs, buckets).cogroup(marks.groupBy("bucket")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
