"""Encode texts into SentencePiece ids and decode them again.

The model is a byte-pair one: its scores order the merges of neighbouring pieces. An Aho-Corasick automaton
over all pieces reads a word once; at every position its output links list the pieces that end there, and
exactly one of them can stand beside the last piece of the text before it without being merged otherwise.
The links back give the ids that the merges leave. A piece holds blanks only at its start, so a text splits
exactly into words with their leading blanks, and each distinct word is solved once per task.

Blanks are written as U+2581 within pieces, and a text gets one in front if the model asks for it. A U+2581
of the text itself, and any character without a piece, become byte pieces, so decoding gives back every
text exactly.

Odd input: a null text is encoded as an empty one and has no ids; an empty table gives an empty result;
columns named like a result are replaced.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from signalframe.runtime import ensure_on_workers

BLANK = "▁"
MODEL = "piece_bpe_32k.model"
#: Characters of the distinct words that a task remembers.
MOST_CHARACTERS = 1 << 21
#: Neighbouring pieces that a task remembers.
MOST_PAIRS = 1 << 18
_WORDS = re.compile(" *[^ ]+| +$")


class _Solved(dict):
    """Packed ids of distinct words, each solved when it is first asked for."""

    def __init__(self, codec: PieceCodec, before: str):
        self.codec, self.before = codec, before

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = array("i", self.codec.word(self.before + word)).tobytes()
        self.codec.characters += len(word) + len(self.before)
        return ids


class PieceCodec:
    """Codec of one SentencePiece byte-pair model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.automaton, self.bytes_of, self.byte_ids, self.ids = ahocorasick.Automaton(), {}, {}, {}
        self.before: list[dict[str | None, bool]] = []
        self.pairs = 0
        scores = {}
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
                # the pieces that were tried before this one, and whether they can stand there
                self.automaton.add_word(piece, (piece, len(piece), before := {}))
                self.before.append(before)
                self.ids[piece], scores[piece] = i, pieces.get_score(i)
                self.bytes_of[i] = piece.replace(BLANK, " ").encode()
        self.automaton.make_automaton()
        #: Place of each merge in their order; runs of blanks share a score and grow from the left, so longer ones go first.
        merged = sorted((p for p in scores if len(p) > 1), key=lambda p: (-scores[p], -len(p)))
        self.rank = {p: k for k, p in enumerate(merged)}
        self.prefix = " " if pieces.encode("a", out_type=str)[0].startswith(BLANK) else ""
        self.halves: dict[str, tuple[str, str] | None] = {}
        #: Words as they stand, and words that a single blank precedes, named without it.
        self.known, self.spaced = _Solved(self, ""), _Solved(self, " ")
        self.characters = 0

    def split(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge gives this one, or None if merges never lead to it."""
        if piece not in self.halves:
            parts, rank = list(piece), self.rank
            while len(parts) > 2:
                least, k = min((rank.get(a + b, len(rank)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if least == len(rank):
                    break
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            self.halves[piece] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[piece]

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether the merges of both pieces' characters leave these two.

        Undoes the merges from the last to the first: none across the border may come before one undone.
        """
        rank, limit = self.rank, len(self.rank)
        while True:
            if rank.get(left + right, limit) < limit:
                return False
            a, b = rank.get(left, -1), rank.get(right, -1)
            if a > b:
                limit, left = a, self.split(left)[1]
            elif b >= 0:
                # of equal merges the left one comes first
                limit, right = b + 1, self.split(right)[0]
            else:
                return True

    def word(self, word: str) -> tuple[int, ...]:
        """Ids of a word with its leading blanks."""
        shown = word.replace(BLANK, "\0").replace(" ", BLANK)
        n = len(shown)
        last: list[str | None] = [None] * (n + 1)
        for end, (piece, size, before) in self.automaton.iter(shown):
            if last[end + 1] is None:
                left = last[end + 1 - size]
                fits = before.get(left)
                if fits is None:
                    fits = before[left] = (size == 1 or self.split(piece) is not None) and (left is None or self.side_by_side(left, piece))
                    self.pairs += 1
                if fits:
                    last[end + 1] = piece
        ids: list[int] = []
        while n:
            piece = last[n]
            ids += [self.ids[piece]] if piece else [self.byte_ids[b] for b in reversed(word[n - 1].encode())]
            n -= len(piece or "-")
        return tuple(reversed(ids))

    def packed(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers in a row."""
        if self.characters > MOST_CHARACTERS:
            self.known.clear()
            self.spaced.clear()
            self.characters = 0
        if self.pairs > MOST_PAIRS:
            for before in self.before:
                before.clear()
            self.pairs = 0
        text = text and self.prefix + text
        if "  " in text or text.endswith(" "):
            return b"".join(map(self.known.__getitem__, _WORDS.findall(text)))
        first, *others = text.split(" ")
        return (self.known[first] if first else b"") + b"".join(map(self.spaced.__getitem__, others))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def decode(self, ids: Sequence[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode().removeprefix(self.prefix)


def read_model(path: str | None = None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``, their number, and whether decoding them gives the text back."""
    ensure_on_workers(docs.sparkSession)
    results = {"ids": T.ArrayType(T.IntegerType()), "n_ids": T.LongType(), "round_trip": T.BooleanType()}
    own = [f for f in docs.schema.fields if f.name != "text" and f.name not in results]
    names = [f.name for f in own]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for at in range(0, max(len(batch), 1), 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part["text"].to_pylist()]
                packed = [codec.packed(t) for t in texts]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                flat = np.frombuffer(b"".join(packed), np.int32)
                same = [codec.decode(flat[a:b].tolist()) == t for a, b, t in zip(ends[:-1], ends[1:], texts)]
                yield pa.record_batch([*[part[c] for c in names], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                                       np.diff(ends), pa.array(same, pa.bool_())], names=[*names, *results])

    return docs.select(*names, "text").mapInArrow(encode, T.StructType([*own, *[T.StructField(c, k) for c, k in results.items()]]))
