"""Quality rules: does a text read more like trusted documents than like the raw corpus?

Two multinomials over hashed byte n-grams are counted, one over a bounded sample of trusted documents and
one over every document of the corpus. A text's score is its mean log-likelihood ratio per n-gram, so
length does not matter, and a fixed threshold decides. Simple counts (symbols, repeated lines, repeated
word windows) reject the plainly broken texts first.

Odd input: a null or empty text has no words and is rejected by the word minimum; without trusted
documents every score is 0 and only the counts decide; columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.llm.words import IS_WORD, SLICE_BYTES, Words, shingles, slices, split_words, text_buffer, totals
from signalframe.runtime import ensure_on_workers

BUCKETS = 1 << 15
NGRAM = 3
#: Labelled documents of each kind that the fit may use, those with the smallest hashes.
LABELLED_SAMPLE = 10_000
#: Share of the trusted sample that the threshold may cost.
TRUSTED_LOSS = 0.005
LEAST_WORDS, REPEAT_WINDOW, MOST_REPEAT_PERCENT = 20, 8, 30

RESULTS = {"n_words": T.LongType(), "word_chars": T.LongType(), "n_symbols": T.LongType(), "n_dup_lines": T.LongType(),
           "n_repeat_words": T.LongType(), "base_failed": T.BooleanType(), "score": T.DoubleType(), "kept": T.BooleanType()}

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


@dataclass(frozen=True)
class QualityModel:
    log_ratio: np.ndarray
    threshold: float


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each byte and whether that n-gram lies within one text."""
    size = max(len(data) - n + 1, 0)
    code = np.zeros(size, np.uint64)
    for k in range(n):
        code = (code << np.uint64(8)) | data[k:size + k]
    bucket = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    within = np.ones(size, bool)
    for k in range(1, n):
        last = offsets[1:] - k
        within[last[(last >= 0) & (last < size)]] = False
    return bucket, within


def ngram_parts(data: np.ndarray, offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets and validity of all n-grams, at most ``size`` at a time, with the places where the texts begin and end among them."""
    for at in range(0, len(data), size):
        part = data[at:at + size + NGRAM - 1]
        bucket, within = ngram_buckets(part, np.clip(offsets - at, 0, len(part)))
        yield bucket, within, np.clip(offsets - at, 0, len(bucket))


def repeated_lines(words: Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of the text."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[ends - 1] == 10))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(offsets, starts, side="right") - 1
    return _repeats(words.prefix.of(starts, ends), text, len(offsets) - 1)[0]


def _repeats(hashes: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, how many hashes equal an earlier one of it; and the (text, hash) keys that occur twice or more."""
    keys = _keys(hashes, text, texts)
    keys = np.sort(keys)
    again = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount((again >> np.uint64(64 - _bits(texts))).astype(np.int64), minlength=texts)[:texts], again


def _bits(texts: int) -> int:
    return max(1, int(texts).bit_length())


def _keys(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    bits = _bits(texts)
    return (hashes >> np.uint64(bits)) | (text.astype(np.uint64) << np.uint64(64 - bits))


def repeated_window_words(words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, words covered by a window of ``size`` words that the text holds twice or more."""
    texts = len(words.first) - 1
    hashes, at = shingles(words, size)
    text = words.text_of[at]
    _, again = _repeats(hashes, text, texts)
    covered = np.zeros(len(words.starts) + size + 1, np.int64)
    if len(again):
        keys = _keys(hashes, text, texts)
        place = np.minimum(np.searchsorted(again, keys), len(again) - 1)
        found = at[again[place] == keys]
        covered[found] += 1
        covered[found + size] -= 1
    return totals(np.cumsum(covered)[:len(words.starts)] > 0, words.first)


def measures(column: pa.Array, model: QualityModel | None) -> dict[str, np.ndarray]:
    """All results for a column of texts."""
    data, offsets = text_buffer(column)
    parts: dict[str, list[np.ndarray]] = {c: [np.zeros(0, bool if k == T.BooleanType() else float if k == T.DoubleType() else np.int64)] for c, k in RESULTS.items()}
    for a, b in slices(offsets):
        own, edges = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        words = split_words(own, edges)
        n_words, repeats = words.per_text, repeated_window_words(words)
        bad = (n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEAT_PERCENT * n_words)
        score = np.zeros(b - a)
        if model is not None:
            counted = np.zeros(b - a)
            for bucket, within, bounds in ngram_parts(own, edges):
                score += totals(np.where(within, model.log_ratio[bucket], 0), bounds)
                counted += totals(within, bounds)
            # rounded, since the last bits of a sum depend on the texts before it
            score = np.round(score / np.maximum(counted, 1), 9)
        kept = ~bad & (score >= (model.threshold if model else 0))
        for c, x in zip(RESULTS, (n_words, totals(IS_WORD[own] & _STARTS_CHARACTER[own], edges), totals(_IS_SYMBOL[own], edges),
                                  repeated_lines(words), repeats, bad, score, kept), strict=True):
            parts[c].append(x)
    return {c: np.concatenate(x) for c, x in parts.items()}


def fit(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> QualityModel | None:
    """Count both multinomials and set the threshold.

    ``labels`` has doc_id and quality (1 trusted, 0 poor) and may have toxic (1: not trusted). Only the
    choice of labelled documents is a sample; the raw corpus is counted in full. What reaches the
    driver is one number per bucket and one score per sampled document.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    clean = F.coalesce(F.col("toxic"), F.lit(0)) == 0 if "toxic" in labels.columns else F.lit(True)

    def sampled(condition) -> np.ndarray:
        rows = labels.where(condition & F.col("doc_id").isNotNull()).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        return np.sort(np.array([r[0] for r in rows.collect()], dtype=np.int64))

    trusted, poor = sampled((F.col("quality") == 1) & clean), sampled(F.col("quality") == 0)
    if not len(trusted):
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            chosen = np.isin(batch["doc_id"].fill_null(-1).to_numpy(zero_copy_only=False), trusted)
            for a, b in slices(offsets):
                own, edges = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                for bucket, within, bounds in ngram_parts(own, edges):
                    raw += np.bincount(bucket[within], minlength=BUCKETS)
                    of_target = np.repeat(chosen[a:b], np.diff(bounds)) & within
                    target += np.bincount(bucket[of_target], minlength=BUCKETS)
        some = np.flatnonzero(raw)
        yield pa.record_batch([some, raw[some], target[some]], names=["bucket", "raw", "target"])

    counts = (docs.select("doc_id", "text").mapInArrow(count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect())
    table = np.zeros((BUCKETS, 2))
    for bucket, *both in counts:
        table[bucket] = both
    table += 0.5
    logs = np.log(table / table.sum(axis=0))
    model = QualityModel((logs[:, 1] - logs[:, 0]), 0.0)

    rows = spark.createDataFrame([(int(i), k) for k, ids in enumerate((poor, trusted)) for i in ids], "_id long, _good int")
    labelled = docs.select("doc_id", "text").join(F.broadcast(rows), F.col("doc_id") == F.col("_id")).select("_good", "text")
    scores = scored(labelled, model).where("not base_failed").select("_good", "score").collect()
    good, bad = (np.array([s for g, s in scores if g == k]) for k in (1, 0))
    return QualityModel(model.log_ratio, threshold(good, bad))


def threshold(good: np.ndarray, bad: np.ndarray, loss: float = TRUSTED_LOSS) -> float:
    """The cut with the best balanced accuracy among those that lose at most ``loss`` of the good scores."""
    if not len(good):
        return -np.inf
    highest = np.quantile(good, loss)
    if not len(bad):
        return float(highest)
    cuts = np.unique(np.append(np.nextafter(bad[bad < highest], np.inf), highest))
    lost, caught = np.searchsorted(np.sort(good), cuts) / len(good), np.searchsorted(np.sort(bad), cuts) / len(bad)
    return float(cuts[np.argmax(caught - lost)])


def scored(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with the counts, score and verdict of every text."""
    ensure_on_workers(docs.sparkSession)
    own = [f for f in docs.schema.fields if f.name not in RESULTS]
    names = [f.name for f in own]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measures(batch["text"], model)
            yield pa.record_batch([*[batch[c] for c in names], *map(pa.array, found.values())], names=[*names, *found])

    return docs.select(*names).mapInArrow(judge, T.StructType([*own, *[T.StructField(c, k) for c, k in RESULTS.items()]]))


def passed(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs`` whose text is kept, columns unchanged."""
    ensure_on_workers(docs.sparkSession)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(measures(batch["text"], model)["kept"]))

    return docs.mapInArrow(select, docs.schema)
