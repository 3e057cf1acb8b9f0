"""Repair of conversations whose turns are damaged: which edits make the roles alternate again.

A whole conversation is an optional system turn, then pairs of a user's and an
assistant's turn.  ``plan`` finds the cheapest edits, ``apply`` carries them out and
``digests`` sums up the result.  Each of them streams over turns that Spark has brought
together by conversation and put in order: only a few numbers pass from one turn to the next,
so a conversation may be far larger than a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsieve.llm.batches import bound_batches

BLANKS = " \t\n\x0b\f\r"
#: What a repaired conversation can end with so far, and the roles that may follow.
ENDS = ("", "s", "u", "a")
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Turns that each end lacks to be whole.
MISSING = (0, 2, 1, 0)
#: Edits of one turn in text order: delete, keep or change the role, the last two also behind an inserted turn.
GROUPS = ("D", "IK", "IR", "K", "R")
DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1
FAULTS = ("", "blank", "duplicate", "truncated")
#: Turns whose ways back are held at a time.
HELD = 1 << 20

PLAN = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"


def _due(end: str) -> str:
    return "a" if end == "u" else "u"


@lru_cache(maxsize=None)
def _step(costs: tuple, ranks: tuple, initial: str, fault: str) -> tuple[tuple, tuple, int, bytes]:
    """The cheapest way to each end over one more turn.

    ``costs`` are relative to the cheapest, so few different arguments occur.
    ``ranks`` put the edits that led to each end in text order; as all of them end in
    the edit of the same turn, none is the beginning of another and the order holds from then on.
    Returns the new costs and ranks, what was taken off the costs, and for each end the way back.
    """
    best: dict[int, tuple] = {}
    for before, end in enumerate(ENDS):
        for number, group in enumerate(GROUPS if fault in ("", "truncated") else "D"):
            at = _due(end) if group[0] == "I" else end
            after = {"D": end, "K": FOLLOWS.get((at, initial)), "R": _due(at)}[group[-1]]
            if after is None or costs[before] == inf:
                continue
            price = DELETE if group == "D" else INSERT * (group[0] == "I") + REROLE * (group[-1] == "R") + CUT_SHORT * (fault == "truncated")
            way = (costs[before] + price, ranks[before], number, before)
            to = ENDS.index(after)
            best[to] = min(way, best.get(to, way))
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda to: best[to][1:])
    return (
        tuple(best[to][0] - least if to in best else inf for to in range(4)),
        tuple(order.index(to) if to in best else 4 for to in range(4)),
        least,
        bytes(best[to][3] << 3 | best[to][2] if to in best else 0 for to in range(4)),
    )


def _costs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the cheapest edits forward; the ways back leave in parts, the last one with the counts."""
    current, part, back = object(), 0, bytearray()

    def leave(**last) -> pd.DataFrame:
        return pd.DataFrame([{"conv": current, "part": part, "back": bytes(back), **last}], columns=["conv", "part", "back", "end", "cost", "gaps", *FAULTS[1:], "illegal"])

    def finish() -> pd.DataFrame:
        price, _, end = min((costs[e] + INSERT * MISSING[e], ranks[e], e) for e in range(4))
        gaps = high - low + 1 - distinct if distinct else 0
        return leave(end=end, cost=int(total + price), gaps=gaps, illegal=illegal, **{f: seen[f] for f in FAULTS[1:]})

    for frame in frames:
        done = []
        for conv, turn, initial, fault in zip(*(frame[c] for c in ("conv", "turn", "initial", "fault"))):
            if conv != current:
                if part or back:
                    done.append(finish())
                current, part, back = conv, 0, bytearray()
                costs, ranks, total = (0, inf, inf, inf), (0, 4, 4, 4), 0
                seen, illegal, distinct, low, high, last = dict.fromkeys(FAULTS, 0), 0, 0, None, None, None
            seen[fault] += 1
            illegal += last is not None and last + initial not in ("su", "ua", "au")
            last = initial
            if turn is not None and (high is None or int(turn) != high):
                high = int(turn)
                low, distinct = high if low is None else low, distinct + 1
            costs, ranks, least, ways = _step(costs, ranks, initial if initial in ENDS else "-", fault)
            total += least
            back += ways
            if len(back) >= 4 * HELD:
                done.append(leave())
                part, back = part + 1, bytearray()
        if done:
            yield pd.concat(done)
    if part or back:
        yield finish()


def _edits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Go back over the parts of each conversation, last part first, and write its edits in order."""
    row, letters = None, []

    def whole() -> dict:
        return row | {"edits": "".join(reversed(letters))}

    for frame in frames:
        done = []
        for part in frame.to_dict("records"):
            if not pd.isna(part["end"]):
                if row is not None:
                    done.append(whole())
                row, end = part, int(part["end"])
                letters = ["I" * MISSING[end]]
            back, piece = part["back"], []
            for k in range(len(back) - 4, -1, -4):
                way = back[k + end]
                piece.append(GROUPS[way & 7][::-1])
                end = way >> 3
            letters.append("".join(piece)[::-1])
        if done:
            yield pd.DataFrame(done)[[c.split()[0] for c in PLAN.split(", ")]]
    if row is not None:
        yield pd.DataFrame([whole()])[[c.split()[0] for c in PLAN.split(", ")]]


def _read(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under fixed names, with what puts those of equal number in order."""
    told = turns.select(turns[conv_id].cast("string").alias("conv"), turns[turn].cast("long").alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"), F.coalesce(turns[text], F.lit("")).alias("text"))
    return told.withColumn("digest", F.unhex(F.md5("text")))


def _order(*first: str) -> list[Column]:
    return [*map(F.col, first), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def plan(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and cheapest edits of each conversation: ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits)``.

    Turns go by number, those without one first; equal numbers go by role, then by a digest of the text.
    A turn is blank without a visible character, a duplicate if its role and text came before, or
    truncated if no full stop, exclamation or question mark ends it; the first of these counts.
    Edits are letters in order: Keep, Rerole (cost 2), Delete (3, a must for blank turns and
    duplicates) and Insert (2); truncated turns that stay cost 1.  Of equally cheap edits the first in text order is taken.

    Null roles and texts count as empty, a null id is a conversation of its own, repeated rows are turns
    of their own (thus duplicates), and an empty table gives an empty result.  Other columns are ignored.
    """
    bound_batches(turns)
    shown = F.rtrim(F.col("text"), F.lit(BLANKS))
    copy = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn")) > 1
    told = _read(turns, conv_id, turn, role, text).select("conv", "turn", "role", "digest", (shown == "").alias("blank"), F.right(shown, F.lit(1)).isin(*".!?").alias("closed"))
    fault = F.when(F.col("blank"), "blank").when(copy, "duplicate").when(~F.col("closed"), "truncated").otherwise("")
    marked = told.withColumn("fault", fault).repartition("conv").sortWithinPartitions(*_order("conv"))
    marked = marked.select("conv", F.col("turn").cast("string").alias("turn"), F.left("role", F.lit(1)).alias("initial"), "fault")
    parts = marked.mapInPandas(_costs, "conv string, part long, back binary, end int, cost long, gaps long, blank long, duplicate long, truncated long, illegal long")
    found = parts.repartition("conv").sortWithinPartitions("conv", F.desc("part")).mapInPandas(_edits, PLAN)
    return found.select(F.col("conv").cast(turns.schema[conv_id].dataType).alias("conv_id"), *found.columns[1:])


def _repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry out the edits, which come before the turns of their conversation."""
    edits, at, end, place, last = "", 0, "", 0, 0
    for frame in frames:
        done = []

        def add(conv, turn, role, text, edit):
            nonlocal end, place
            done.append((conv, place, turn, role, text, edit))
            end, place = role[:1], place + 1

        def insert():
            nonlocal at
            while edits[at:at + 1] == "I":
                add(conv, None, ROLES[_due(end)], "", "I")
                at += 1

        for conv, own, turn, role, text in zip(*(frame[c] for c in ("conv", "edits", "turn", "role", "text"))):
            if own is not None:
                edits, at, end, place, last = own, 0, "", 0, len(own.rstrip("I"))
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit != "D":
                add(conv, turn, role if edit == "K" else ROLES[_due(end)], text, edit)
            if at == last:
                insert()
        yield pd.DataFrame(done, columns=["conv", "place", "turn", "role", "text", "edit"])


def apply(turns: DataFrame, edits: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns ``(conv_id, place, turn, role, text, edit)`` under the edits that ``plan`` found for the same turns.

    The turns of a conversation lie together and in order; ``place`` counts them from 0.  Inserted turns have no number and no text.
    """
    bound_batches(turns)
    told = _read(turns, conv_id, turn, role, text).withColumn("edits", F.lit(None).cast("string"))
    both = told.unionByName(edits.select(F.col("conv_id").cast("string").alias("conv"), "edits"), allowMissingColumns=True)
    ready = both.repartition("conv").sortWithinPartitions("conv", F.col("edits").isNull(), *_order())
    done = ready.select("conv", "edits", F.col("turn").cast("string").alias("turn"), "role", "text").mapInPandas(_repaired, "conv string, place long, turn string, role string, text string, edit string")
    return done.select(F.col("conv").cast(turns.schema[conv_id].dataType).alias("conv_id"), "place", F.col("turn").cast("long").alias("turn"), "role", "text", "edit")


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, sha = None, None
    for frame in frames:
        done = []
        for conv, place, role, text in zip(*(frame[c] for c in ("conv", "place", "role", "text"))):
            if place == 0:
                if sha is not None:
                    done.append((current, sha.hexdigest()))
                current, sha = conv, hashlib.sha256()
            else:
                sha.update(b"\n")
            sha.update(f"{role}:{text}".encode("utf-8", "replace"))
        yield pd.DataFrame(done, columns=["conv", "sha256"])
    if sha is not None:
        yield pd.DataFrame([(current, sha.hexdigest())], columns=["conv", "sha256"])


def digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the lines ``role:text`` of each conversation, as ``apply`` returns them; those without turns have no row."""
    found = repaired.select(F.col("conv_id").cast("string").alias("conv"), "place", "role", "text").mapInPandas(_digests, "conv string, sha256 string")
    return found.select(F.col("conv").cast(repaired.schema["conv_id"].dataType).alias("conv_id"), "sha256")
