"""Positional inverted index of a corpus, and the benchmark passages it finds there.

Training documents are dealt into blocks of a few megabytes. A block's index has one row per word with the places
where it stands, so even the most common word is cut into one short list per block. A benchmark phrase is found by
taking the places of its rarest word, shifting them to where the phrase would start, and striking those whose other
words are not where they should be; what is left is an exact match. Words near a place, in any order, give looser
matches in the same way.

A word is a run of ASCII letters, digits and characters beyond ASCII; capital ASCII letters count as small ones.

Odd input: null and empty texts have no words; an item of fewer words than a phrase is one phrase, one without words
is never found; rows that share an id keep results of their own; long texts and items are indexed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalframe.llm.words import ASCII_LOWER, PrefixHash, text_buffer
from signalframe.runtime import ensure_on_workers
from signalframe.storage import spool

PHRASE_WORDS = 10
#: Words on either side of a phrase's rarest word in which all its other words make a near match.
NEAR_WORDS = 15
#: A block takes texts until it holds this many bytes.
BLOCK_BYTES = 8 << 20
#: Words of benchmark items that are looked up together.
ITEM_WORDS = 1 << 17
#: Bytes hashed at a time.
_PART = 1 << 20

_IN_WORD = np.ones(256, bool)
_IN_WORD[:0x80] = [chr(b).isalnum() for b in range(0x80)]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IN_WORD[data]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    # a text's end also ends its last word
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    gaps = np.flatnonzero(~inside)
    ends = gaps[np.searchsorted(gaps, starts)]
    ends = np.minimum(ends, offsets[np.searchsorted(offsets, starts, side="right")]) if len(starts) else ends
    hashes, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _PART, side="right")))
        own = slice(at, to)
        prefix = PrefixHash(ASCII_LOWER[data[starts[at]:ends[to - 1]]])
        hashes[own] = prefix.of(starts[own] - starts[at], ends[own] - starts[at])
        at = to
    return hashes, np.searchsorted(starts, offsets)


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Successive rows that together hold about ``BLOCK_BYTES``; a longer text stands alone."""
    held, size = [], 0
    for batch in batches:
        offsets = text_buffer(batch["text"])[1]
        at = 0
        while at < len(batch):
            to = int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES - size, side="right")) - 1
            to = min(len(batch), max(to, at if held else at + 1))
            if to > at:
                held.append(batch.slice(at, to - at))
                size += int(offsets[to] - offsets[at])
                at = to
            if at < len(batch):
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


_INDEX = "block long, word long, places binary, ids array<long>, n_words array<long>"


def build_index(docs: DataFrame) -> DataFrame:
    """Store the index of ``docs`` (doc_id, text) and return it.

    A row without a word describes its block: the ids of its documents and the words of each. Places count the
    words of a block, with one place left free after every document.
    """
    ensure_on_workers(docs.sparkSession)
    schema = pa.schema([("block", pa.int64()), ("word", pa.int64()), ("places", pa.binary()), ("ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64()))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        block = TaskContext.get().partitionId() << 32
        for table in _blocks_of(batches):
            hashes, before = word_hashes(*text_buffer(table["text"].combine_chunks()))
            places = (np.arange(len(hashes)) + np.repeat(np.arange(len(before) - 1), np.diff(before))).astype(np.int32)
            order = np.argsort(hashes, kind="stable")
            hashes, places = hashes[order], places[order]
            cuts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
            lists = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer((np.append(cuts, len(places)) * 4).astype(np.int32)), pa.py_buffer(places)])
            none = pa.nulls(len(cuts), pa.list_(pa.int64()))
            yield pa.record_batch([pa.array([block]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([table["doc_id"].to_pylist()], pa.list_(pa.int64())),
                                   pa.array([np.diff(before)], pa.list_(pa.int64()))], schema=schema)
            yield pa.record_batch([np.full(len(cuts), block), hashes[cuts].view(np.int64), lists, none, none], schema=schema)
            block += 1

    return spool(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, _INDEX), "phrase-index")


def _packed_items(items: DataFrame) -> DataFrame:
    """(chunk, item_ids, firsts, words): the hashed words of up to ``ITEM_WORDS`` words of items a row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            hashes, before = word_hashes(*text_buffer(batch["text"]))
            at = 0
            while at < len(batch):
                to = min(len(batch), max(at + 1, int(np.searchsorted(before, before[at] + ITEM_WORDS, side="right")) - 1))
                yield pa.record_batch([pa.array([chunk]), pa.array([batch["item_id"].slice(at, to - at).to_pylist()], pa.list_(pa.string())),
                                       pa.array([before[at:to + 1] - before[at]], pa.list_(pa.int64())),
                                       pa.array([hashes[before[at]:before[to]].view(np.int64)], pa.list_(pa.int64()))], names=["chunk", "item_ids", "firsts", "words"])
                chunk, at = chunk + 1, to

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        pack, "chunk long, item_ids array<string>, firsts array<long>, words array<long>")


def find_phrases(index: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS, near_words: int = NEAR_WORDS) -> DataFrame:
    """Where phrases of ``items`` (item_id, text) stand in the indexed documents.

    Every run of ``phrase_words`` words of an item is a phrase. Result: block, document (its place in the block),
    doc_id, item_id, exact, first and last; ``exact`` matches cover the words ``first`` to ``last`` of the document.
    The others name the rarest word of a phrase around which all its words stand within ``near_words``, in any order;
    for them an item is cut into phrases that do not overlap.
    """
    ensure_on_workers(index.sparkSession)
    chunks = spool(_packed_items(items), "phrases")
    wanted = chunks.select("chunk", F.explode(F.array_distinct("words")).alias("word"))
    counts = index.join(wanted.select("word").distinct(), "word").groupBy("word").agg(F.sum(F.length("places") / 4).cast("long").alias("count"))
    wanted = spool(wanted.join(counts, "word"), "phrase-words")
    none = lambda kind, *names: [F.lit(None).cast(kind).alias(c) for c in names]
    lists = index.join(wanted, "word").select("block", "chunk", "word", "count", "places", *none("array<long>", "ids", "n_words", "words", "firsts"), *none("array<string>", "item_ids"))
    # every block meets every chunk of items: the items are a given set, looked up in all documents
    last = (chunks.select("chunk").distinct().agg(F.collect_list("chunk")).first() or [[]])[0]
    heads = index.where("word is null").withColumn("chunk", F.explode(F.lit(last).cast("array<long>"))).join(
        chunks, "chunk").select(
        "block", "chunk", "word", F.lit(0).cast("long").alias("count"), "places", "ids", "n_words", "words", "firsts", "item_ids")

    def match(cell: pa.Table) -> pa.Table:
        return _matches(cell, phrase_words, near_words)

    return lists.unionByName(heads).groupBy("block", "chunk").applyInArrow(
        match, "block long, document long, doc_id long, item_id string, exact boolean, first long, last long")


def _matches(cell: pa.Table, size: int, reach: int) -> pa.Table:
    head = cell.filter(cell["word"].is_null()).to_pylist()[0]
    lists = cell.filter(cell["word"].is_valid()).sort_by("word").combine_chunks()
    words = lists["word"].to_numpy()
    places = [np.frombuffer(p.as_buffer(), np.int32) for p in lists["places"]]
    firsts, bounds = np.cumsum([0, *(n + 1 for n in head["n_words"])]), np.array(head["firsts"])
    # items as numbers of the block's words, -1: not in this block
    asked = np.array(head["words"], np.int64)
    number = np.minimum(np.searchsorted(words, asked), max(len(words) - 1, 0))
    number = np.where(words[number] == asked, number, -1) if len(words) else np.full(len(asked), -1)
    there = np.full(firsts[-1] + 1, -2, np.int64)
    for i, p in enumerate(places):
        there[p] = i
    rarity = np.append(lists["count"].to_numpy(), 0)

    found = [np.zeros((0, 4), np.int64)]
    for item in range(len(bounds) - 1):
        own = number[bounds[item]:bounds[item + 1]]
        if len(own):
            found += [_phrases(own, there, places, rarity, min(size, len(own)), item), _near(own, places, firsts, rarity, size, reach, item)]
    item, exact, first, last = np.concatenate(found).T
    document = np.searchsorted(firsts, first, side="right") - 1
    ids = pa.array(head["ids"], pa.int64()).take(pa.array(document))
    return pa.table({"block": np.full(len(item), head["block"]), "document": document, "doc_id": ids,
                     "item_id": pa.array(head["item_ids"], pa.string()).take(pa.array(item)), "exact": exact.astype(bool),
                     "first": first - firsts[document], "last": last - firsts[document]})


def _phrases(own: np.ndarray, there: np.ndarray, places: list[np.ndarray], rarity: np.ndarray, size: int, item: int) -> np.ndarray:
    """Longest runs of at least ``size`` words that stand in the documents as in the item."""
    windows = np.lib.stride_tricks.sliding_window_view(own, size)
    whole = np.flatnonzero((windows >= 0).all(axis=1))
    rarest = np.unique(whole + np.argmin(rarity[windows[whole]], axis=1))
    runs = []
    for at in rarest:
        start = places[own[at]].astype(np.int64)
        left, right = _run(own[:at][::-1], there, start, -1, size), _run(own[at + 1:], there, start, 1, size)
        long_enough = left + right + 1 >= size
        runs.append(np.stack([start - left, start + right], axis=1)[long_enough])
    runs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *runs]), axis=0)
    return np.concatenate([np.full((len(runs), 1), item), np.ones((len(runs), 1), np.int64), runs], axis=1)


def _run(onward: np.ndarray, there: np.ndarray, start: np.ndarray, step: int, size: int) -> np.ndarray:
    """For each place, how many of the next words (``size`` - 1 at most) are those of the item."""
    length, alive = np.zeros(len(start), np.int64), np.arange(len(start))
    for k, word in enumerate(onward[:size - 1], start=1):
        to = start[alive] + step * k
        alive = alive[(to >= 0) & (there[np.clip(to, 0, len(there) - 1)] == word) & (word >= 0)]
        if not len(alive):
            break
        length[alive] = k
    return length


def _near(own: np.ndarray, places: list[np.ndarray], firsts: np.ndarray, rarity: np.ndarray, size: int, reach: int, item: int) -> np.ndarray:
    """Places of the rarest word of each part of an item that have all its words within ``reach``."""
    found = [np.zeros((0, 4), np.int64)]
    for at in range(0, max(len(own) - size, 0) + 1, size):
        part = np.unique(own[at:at + size])
        if part[0] < 0:
            continue
        part = part[np.argsort(rarity[part], kind="stable")]
        start = places[part[0]].astype(np.int64)
        document = np.searchsorted(firsts, start, side="right")
        least, most = np.maximum(start - reach, firsts[document - 1]), np.minimum(start + reach, firsts[document] - 1)
        for word in part[1:]:
            others = places[word]
            onward = np.searchsorted(others, least)
            fits = (onward < len(others)) & (others[np.minimum(onward, len(others) - 1)] <= most)
            start, least, most = start[fits], least[fits], most[fits]
            if not len(start):
                break
        found.append(np.stack([np.full(len(start), item), np.zeros(len(start), np.int64), start, start], axis=1))
    return np.concatenate(found)


def contaminated(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Per indexed document: doc_id, its words, those inside an exact match, and the items found exactly and nearly."""
    docs = index.where("word is null").select("block", F.posexplode(F.arrays_zip("ids", "n_words")).alias("document", "d")).select(
        "block", F.col("document").cast("long").alias("document"), F.col("d.ids").alias("doc_id"), "d.n_words")
    earlier = Window.partitionBy("block", "document").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    runs = matches.where("exact").select("block", "document", "first", "last").distinct()
    hit = F.greatest(F.col("last") - F.greatest("first", F.coalesce(F.max("last").over(earlier) + 1, F.lit(0))) + 1, F.lit(0))
    hits = runs.withColumn("hit", hit).groupBy("block", "document").agg(F.sum("hit").alias("n_hit"))
    items = matches.groupBy("block", "document").agg(*[F.array_sort(F.collect_set(F.when(F.col("exact") == e, F.col("item_id")))).alias(c) for c, e in (("items", True), ("near_items", False))])
    none = F.array().cast("array<string>")
    return docs.join(items, ["block", "document"], "left").join(hits, ["block", "document"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
