"""Tokenise documents and store their ids in compact binary files.

A file holds the ids of a range of documents in ascending id order, as independently coded blocks (see
``idcoder``), then a Zstandard-packed table with each document's id and number of ids. Files are written
by the tasks that tokenise and decoded by tasks again; the driver sees neither.

Odd input: a null text has only the end id; documents without an id come first; rows that share an id
are each stored, in any order among themselves; an empty table makes no file.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from signalframe.llm.files import new_file, one_per_task, reader
from signalframe.llm.idcoder import BLOCK_IDS, HEAD_BYTES, body_bytes, decode_group, encode_group
from signalframe.llm.words import ASCII_LOWER, text_buffer
from signalframe.runtime import ensure_on_workers
from signalframe.storage import run_path, spool

MODEL = "word_bpe_49k.json"
END_ID = 1
#: Distinct words whose ids a task remembers, and their bytes.
MOST_WORDS, MOST_BYTES = 600_000, 16_000_000
#: 1 for ASCII letters, 2 for ASCII punctuation but the apostrophe, which may belong to the letters after it.
_KIND = np.array([1 if chr(c).isalpha() else 2 if chr(c) in string.punctuation.replace("'", "") else 0 for c in range(128)] + [0] * 128, np.uint8)
_FOOT = "<QII"
_FOOT_BYTES = struct.calcsize(_FOOT)


def plainer(data: np.ndarray, offsets: np.ndarray, whole: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in small letters and with blanks between letters and punctuation, so that they hold fewer distinct words.

    They stay as they are if one of them has a token of ``whole``, in whatever letters.
    """
    small = ASCII_LOWER[data]
    text = small.tobytes()
    if any(token in text for token in whole):
        return data, offsets
    kind = _KIND[data]
    cuts = np.flatnonzero(kind[:-1] + kind[1:] == 3) + 1
    cuts = cuts[kind[cuts] != kind[cuts - 1]]
    # a few small letters merge with a combining mark (first byte 0xCC) where their capitals don't
    return np.insert(data if b"\xcc" in text else small, cuts, 32), offsets + np.searchsorted(cuts, offsets)


class WordTokens(dict):
    """Ids of blank-separated words, each distinct word tokenised once.

    Exact for tokenizers that ignore case and blanks and part letters from punctuation.
    """

    def __init__(self, model: str):
        # a task owns one core
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        # every word comes once, so that remembering it again would only take time
        self.tokenizer.model._resize_cache(0)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        added = self.tokenizer.get_added_tokens_decoder()
        self.whole = [t.content.lower().encode() for t in added.values()]
        self.mark_id, self.mark = next(((i, f" {t.content} ") for i, t in added.items()), (-1, " "))
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.starts, self.sizes, self.flat, self.bytes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), 0

    def __missing__(self, word: bytes) -> int:
        self[word] = at = len(self)
        self.new.append(word)
        return at

    def tokenise(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, and their number per word: all tokenised as one text with an added token between them."""
        ids = np.array(self.tokenise([self.mark.join(words)])[0], np.int32)
        marks = np.flatnonzero(ids == self.mark_id)
        if len(marks) == len(words) - 1:
            return np.delete(ids, marks), np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
        # some word holds that token itself
        each = self.tokenise(words)
        sizes = np.array([len(e) for e in each], np.int64)
        return np.fromiter(chain.from_iterable(each), np.int32, int(sizes.sum())), sizes

    def learn(self) -> None:
        """Tokenise the new words: those of letters only as one text, cut where a token closes a word."""
        new = b"\n".join(self.new).decode().split("\n")
        # some capitals become a letter and a mark
        letters = np.array([w.lower().isalpha() for w in new])
        joined = np.array(self.tokenise([" ".join(compress(new, letters))])[0], np.int32)
        ends = np.flatnonzero(self.closes[joined]) + 1
        if len(ends) != letters.sum():
            letters[:], joined, ends = False, joined[:0], ends[:0]
        others, own = self.apart(list(compress(new, ~letters)))
        before, sizes, starts = len(self.flat), np.zeros(len(letters), np.int64), np.zeros(len(letters), np.int64)
        sizes[letters], starts[letters] = np.diff(ends, prepend=0), before + np.append(0, ends)[:-1]
        sizes[~letters] = own
        starts[~letters] = before + len(joined) + np.cumsum(own) - own
        self.flat = np.concatenate([self.flat, joined, others])
        self.starts, self.sizes = np.append(self.starts, starts), np.append(self.sizes, sizes)
        self.bytes += sum(map(len, self.new))
        self.new = []

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``end_id``, and their number per text."""
        if len(self) > MOST_WORDS or self.bytes > MOST_BYTES:
            self.reset()
        data, offsets = plainer(data, offsets, self.whole)
        view = data.tobytes()
        split = [view[a:b].split() for a, b in zip(offsets[:-1], offsets[1:])]
        counts = np.array([len(s) for s in split], np.int64)
        words = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        if self.new:
            self.learn()
        # the end id is one more word of one id after each text's last
        ends = np.cumsum(counts)
        starts = np.insert(self.starts[words], ends, len(self.flat))
        sizes = np.insert(self.sizes[words], ends, 1)
        before = np.cumsum(sizes) - sizes
        ids = np.append(self.flat, np.int32(end_id))[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]
        last = ends + np.arange(len(ends))
        return ids, np.diff(np.append(0, (before + sizes)[last]))


def read_model(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), encoding="utf-8") as file:
        return file.read()


def write_tokens(docs: DataFrame, model: str, folder: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) and return the list of files (path, part, n_ids)."""
    ensure_on_workers(docs.sparkSession)
    folder = folder or run_path(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, path, out = WordTokens(model), None, None
        held, names, sizes, total = [], [], [], 0

        def code(least: int) -> None:
            """Write the ids that are held as whole blocks, until fewer than ``least`` are left."""
            nonlocal held
            if sum(map(len, held)) >= least:
                ids = np.concatenate(held)
                end = len(ids) // least * least
                out.write(b"".join(encode_group(ids[:end])))
                held = [ids[end:]]

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids, counts = words.encode(*text_buffer(part["text"]), end_id)
                if path is None:
                    path, out = new_file(folder, ".ids")
                names.append(part["doc_id"])
                sizes.append(counts)
                held.append(ids)
                total += len(ids)
                code(BLOCK_IDS)
        if path:
            code(1)
            table = pa.table([pa.chunked_array(names), pa.array(np.concatenate(sizes))], names=["doc_id", "n"])
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, table.schema) as sink:
                sink.write_table(table)
            packed = zstandard.ZstdCompressor().compress(stream.getvalue())
            out.write(packed + struct.pack(_FOOT, total, len(packed), zlib.crc32(packed)))
            out.close()
            yield pa.record_batch([[path], [TaskContext.get().partitionId()], [total]], names=["path", "part", "n_ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return spool(ordered.mapInArrow(write, "path string, part long, n_ids long"), "token-files")


def stored_groups(file) -> tuple[pa.Table, Iterator[np.ndarray]]:
    """A file's table of documents, and its ids block by block."""
    size = file.size()
    file.seek(size - _FOOT_BYTES)
    total, packed, crc = struct.unpack(_FOOT, file.read(_FOOT_BYTES))
    file.seek(size - _FOOT_BYTES - packed)
    data = file.read(packed)
    if zlib.crc32(data) != crc:
        raise ValueError("the table of documents does not match its checksum")
    table = pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(data)).read_all()

    def groups() -> Iterator[np.ndarray]:
        file.seek(0)
        left = total
        while left:
            head = file.read(HEAD_BYTES)
            ids = decode_group([head + file.read(body_bytes(head))])
            left -= len(ids)
            yield ids

    return table, groups()


def read_tokens(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, ids]) of every stored document, decoded from ``files``.

    ``start`` counts the ids of all documents before; only the list of files is ordered as a whole.
    """
    ensure_on_workers(files.sparkSession)
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    names = ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with reader(path) as file:
                    table, groups = stored_groups(file)
                    sizes, ids, at = table["n"].to_numpy(), np.zeros(0, np.uint32), 0
                    for more in groups:
                        ids = np.concatenate([ids, more])
                        ends = np.cumsum(sizes[at:])
                        n = int(np.searchsorted(ends, len(ids), side="right"))
                        edges = np.append(0, ends[:n])
                        parts = [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]
                        columns = [table["doc_id"].slice(at, n).combine_chunks(), start + edges[:-1], sizes[at:at + n],
                                   pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64())]
                        if with_ids:
                            columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids[:edges[-1]].view(np.int32))))
                        yield pa.record_batch([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns], names=names)
                        start, at, ids = start + int(edges[-1]), at + n, ids[edges[-1]:]

    placed = one_per_task(files.withColumn("start", before).select("path", "start"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return placed.mapInArrow(read, schema)
