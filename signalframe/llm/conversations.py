"""Repair of chats whose turns are missing, repeated, cut off or out of order, at the least cost.

A sound chat is empty or an optional system turn followed by pairs of a user and an assistant turn. Keeping a turn
is free, giving it another role or inserting an empty turn costs 3, deleting one costs 4; blank turns and repeats
must go, and a cut-off turn that stays costs 3. The edits form a lattice: one layer per turn, one node per kind of
turn that came last. An auction finds the cheapest way through: the path grows along its cheapest arc while the
prices allow it and otherwise raises the price of its last node and steps back. Arcs that the final prices leave
without slack are the cheapest repairs, and the alphabetically first of them is taken.

Turns are read in the order of their number (unnumbered ones first, ties by role and text). Memory holds about ten
bytes per turn of one chat at a time; texts only stream past, since one chat has one digest.

Odd input: a null role or text counts as one blank; rows without a chat id form one chat; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from signalframe.runtime import ensure_on_workers
from signalframe.storage import spool

WRITE_COST, DELETE_COST, CUT_OFF_COST = 3, 4, 3
#: What came last, as the initial of its role ("-": nothing yet), and the role that may be written next.
LAST = "-sua"
NEXT_ROLE = {"-": "user", "s": "user", "u": "assistant", "a": "user"}
ENDS = "-a"
FOLLOWS = {"su", "ua", "au", "-s", "-u"}
#: Turns whose prices one run of the auction settles.
STRETCH = 16

FAULTS = ("blank", "duplicate", "truncated")
_SOUND, _BLANK, _DUPLICATE, _TRUNCATED = range(4)


def _arcs(initial: str, fault: int) -> list[list[tuple[str, int, int, int]]]:
    """Per last role, the edits of a turn as (letter, layers onward, last role after it, cost), by letter."""
    stay = CUT_OFF_COST if fault == _TRUNCATED else 0
    table = []
    for last in LAST:
        written = LAST.index(NEXT_ROLE[last][0])
        arcs = [("D", 1, LAST.index(last), DELETE_COST), ("I", 0, written, WRITE_COST)]
        if fault in (_SOUND, _TRUNCATED):
            if last + initial in FOLLOWS:
                arcs.append(("K", 1, LAST.index(initial), stay))
            arcs.append(("R", 1, written, WRITE_COST + stay))
        table.append(arcs)
    return table


_TURN_ARCS = {(initial, fault): _arcs(initial, fault) for initial in "sua?" for fault in range(4)}
_END_ARCS = [([("", 1, 0, 0)] if last in ENDS else []) + [("I", 0, LAST.index(NEXT_ROLE[last][0]), WRITE_COST)] for last in LAST]


def lattice(turns: str) -> list[list[list[tuple[str, int, int]]]]:
    """Arcs (letter, node, cost) of every layer; ``turns`` has a role initial and a fault digit per turn.

    Node 4 i + k: turns before i are dealt with, and LAST[k] came last. The end lies after all layers.
    """
    kinds = [_TURN_ARCS[turns[i], int(turns[i + 1])] for i in range(0, len(turns), 2)]
    return [[[(letter, 4 * (i + onward) + to, cost) for letter, onward, to, cost in arcs] for arcs in table]
            for i, table in enumerate([*kinds, _END_ARCS])]


def auction(arcs: list[list[list[tuple[str, int, int]]]]) -> list[int]:
    """Node prices under which every cheapest path to the end consists of arcs without slack.

    The last turns are settled first; a path that reaches a settled layer is complete.
    """
    price = [0] * (4 * len(arcs) + 4)
    settled = 4 * len(arcs)
    for layer in [*range(len(arcs) - 1, 0, -STRETCH), 0]:
        for start in range(4 * layer, 4 * layer + 4):
            path = [start]
            while path[-1] < settled:
                at = path[-1]
                least, onward = min((cost + price[to], to) for _, to, cost in arcs[at >> 2][at & 3])
                if price[at] < least:
                    price[at] = least
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(onward)
        settled = 4 * layer
    return price


@lru_cache(maxsize=4096)
def _short_repair(turns: str) -> tuple[int, str]:
    return _repair(turns)


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits (K keep, R give a role, D delete, I insert), alphabetically first."""
    return _short_repair(turns) if len(turns) <= 64 else _repair(turns)


def _repair(turns: str) -> tuple[int, str]:
    arcs = lattice(turns)
    price = auction(arcs)
    end = 4 * len(arcs)
    leads = bytearray(end) + b"\x01\0\0\0"
    for layer in range(len(arcs) - 1, -1, -1):
        # inserted turns stay in their layer, so what they lead to may be known only after another look
        for _ in range(3):
            for node in range(4 * layer, 4 * layer + 4):
                leads[node] |= any(leads[to] and cost + price[to] == price[node] for _, to, cost in arcs[layer][node & 3])
    at, letters = 0, []
    while at < end:
        letter, at = next((letter, to) for letter, to, cost in arcs[at >> 2][at & 3] if leads[to] and cost + price[to] == price[at])
        letters.append(letter)
    return price[0], "".join(letters)


def edited(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that ``edits`` leave."""
    turns, last = iter(turns), "-"
    for edit in edits:
        role, text = (NEXT_ROLE[last], "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = NEXT_ROLE[last] if edit == "R" else role
        last = role[:1]
        yield role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _examined(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, print, fault) with the first fault of every turn."""
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    clean = clean.withColumn("print", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    earlier = Window.partitionBy("conv_id", "print").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), _BLANK).when(F.row_number().over(earlier) > 1, _DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), _TRUNCATED).otherwise(_SOUND))
    return clean.withColumn("fault", fault)


def repaired(turns: DataFrame) -> DataFrame:
    """One row per chat of ``turns`` (conv_id, turn, role, text): gaps in the numbering, turns by first fault, adjacent
    roles that may not follow each other, cost and letters of the cheapest repair, and the digest of what it leaves."""
    ensure_on_workers(turns.sparkSession)
    id_type = turns.schema["conv_id"].dataType
    rows = spool(_examined(turns), "turns")
    numbers = ["gaps", *FAULTS, "illegal", "cost"]
    kind = T.StructType([T.StructField("conv_id", id_type), *[T.StructField(c, T.LongType()) for c in numbers], T.StructField("audit", T.StringType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(first: pa.RecordBatch) -> Iterator[tuple]:
            for chat, group in groupby(first, itemgetter(0)):
                codes, illegal, last = [], 0, None
                distinct, least, most = 0, None, None
                for _, turn, _, initial, fault in group:
                    if turn is not None:
                        distinct += turn != most
                        least, most = turn if least is None else least, turn
                    illegal += last is not None and last + initial not in ("su", "ua", "au")
                    last = initial
                    codes.append(f"{initial if initial and initial in 'sua' else '?'}{fault}")
                code = "".join(codes)
                cost, audit = cheapest_repair(code)
                faults = [code[1::2].count(str(f)) for f in (_BLANK, _DUPLICATE, _TRUNCATED)]
                yield chat, most - least + 1 - distinct if distinct else 0, *faults, illegal, cost, audit

        yield from _batches(found(_rows(batches)), to_arrow(kind))

    # of equal turns, those that repeat the first come after it
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "print", F.col("fault") == _DUPLICATE]
    narrow = rows.select("conv_id", "turn", "print", F.substring("role", 1, 1).alias("initial"), "fault", "role")
    audits = spool(narrow.repartition("conv_id").sortWithinPartitions(*order).drop("role").mapInArrow(judge, kind), "audits")
    digest = T.StructType([T.StructField("conv_id", id_type), T.StructField("repaired_sha256", T.StringType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for chat, group in groupby(_rows(batches), itemgetter(0)):
                edits, total, between = next(group)[1], hashlib.sha256(), b""
                for role, text in edited((row[2:] for row in group), edits):
                    total.update(between + role.encode() + b":" + text.encode())
                    between = b"\n"
                yield chat, total.hexdigest()

        yield from _batches(digests(), to_arrow(digest))

    # a chat's edits come first, then its turns
    null = lambda kind, name: F.lit(None).cast(kind).alias(name)
    both = audits.select("conv_id", "audit", null("long", "turn"), null("string", "role"), null("string", "text"), null("string", "print")).unionByName(
        rows.select("conv_id", null("string", "audit"), "turn", "role", "text", "print"))
    texts = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order[1:4]).select("conv_id", "audit", "role", "text").mapInArrow(write, digest)
    return audits.join(texts.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")


def to_arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)
