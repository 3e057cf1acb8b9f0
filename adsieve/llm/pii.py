"""Personal data: candidate spans, boosted trees that judge them, and redaction.

Generators with high recall propose e-mail addresses, IP addresses, card and
phone numbers, also in loose spellings such as ``name at host dot org`` and as digit groups with any separator.
What passes the strict rule of its kind is always a span.  The trees learn from these spans, from
strict look-alikes that fail their rule (a wrong check digit, an impossible address) and from made-up
sentences with loose spellings, dates, order numbers and the like; loose candidates become spans above a
threshold that is calibrated on sentences kept out of the fit.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsieve.llm.batches import extended, map_batches, utf8
from adsieve.llm.boosting import Trees, boost

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
STRICT = {
    # Looking back for a digit keeps a long digit run from being tried at each of its places.
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT, _DOT = r"(?: ?[\[({] ?(?:at|@) ?[\])}] ?| at | @ ?|@ )", r"(?: ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot |\.)"
LOOSE_EMAIL = re.compile(rf"(?<![\w.%+-])[A-Za-z0-9._%+-]{{1,64}}(?: dot [A-Za-z0-9_-]{{1,64}}){{0,3}}{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,8}}", re.IGNORECASE)
#: Digit groups with any separator, and how many of them make a candidate at most.
DIGITS, GROUPS = re.compile(rf"(?<![\w+])[0-9]+(?:(?:{_DOT}|[ ()./_:,\u00b7\u2013\u2014-]{{1,3}})[0-9]+)*(?!\w)", re.IGNORECASE), 6
HINTS = re.compile(r"mail|contact|write|tel|phone|call|fax|mobile|card|visa|pay|ip|host|server|address", re.IGNORECASE)
Span = tuple[int, str, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(2 * int(d) - 9 * (d > "4") for d in even)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses that don't overlap: the characters before each ``@`` and the domain behind it."""
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def strict_spans(text: str) -> tuple[list[Span], list[Span]]:
    """What passes the strict rules, and what has the form but fails the check, each as ``(start, kind, end)``."""
    passed, failed = [(a, "email", b) for a, b in emails(text)], []
    for kind, pattern in STRICT.items():
        for m in pattern.finditer(text):
            if kind != "card" or m.end() - m.start() > 8:
                (passed if _valid(kind, m[0]) else failed).append((m.start(), kind, m.end()))
    return passed, failed


def loose_spans(text: str) -> list[Span]:
    """Candidates in other spellings; they may overlap."""
    found = [(m.start(), "email", m.end()) for m in LOOSE_EMAIL.finditer(text)]
    for run in DIGITS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        groups = [m.span() for m in re.finditer("[0-9]+", run[0])]
        for first in range(len(groups)):
            digits = 0
            for last in range(first, min(len(groups), first + GROUPS)):
                digits += groups[last][1] - groups[last][0]
                if digits > 19:
                    break
                start, end = run.start() + groups[first][0], run.start() + groups[last][1]
                start -= text[start - 1:start] == "(" and ")" in text[start:end]
                if last - first == 3 and all(b - a <= 3 for a, b in groups[first:last + 1]):
                    found.append((start, "ip", end))
                if digits >= 13:
                    found.append((start, "card", end))
                if 7 <= digits <= 14:
                    found.append((start, "phone", end))
    return found


def features(text: str, span: Span) -> list[int]:
    """Format and context of a candidate as numbers of 0 to 31."""
    start, kind, end = span
    found = text[start:end]
    digits, groups = re.sub("[^0-9]", "", found), re.findall("[0-9]+", found)
    sizes, between = [*map(len, groups)] or [0], re.findall("[^0-9]+", found.strip("(+"))
    before, after = text[max(0, start - 1):start], text[end:end + 1]
    side = lambda c: 0 if not c else 1 if c.isspace() else 2 if c.isalnum() else 3
    # A digit just outside speaks against a candidate, more so behind a separator that it has inside too.
    beyond = max(((c in "".join(between)) + 1 for c, near in ((before, text[max(0, start - 2):start]), (after, text[end:end + 2])) if any(x.isdigit() for x in near)), default=0)
    numbers = [KINDS.index(kind), len(digits), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1], len(set(digits)), luhn(digits) if digits else 0, sum(int(g[-9:]) > 255 for g in groups), sum(len(g) == 4 and g[:2] in ("19", "20") for g in groups), digits[:1] == "0", len(set(between)), found[:1] == "+", found[:1] == "(", side(before), side(after), beyond, bool(HINTS.search(text, max(0, start - 40), start)), sum(c.isdigit() for c in text[max(0, start - 20):start]), bool(re.search(r"[\[({@]", found[1:])), bool(re.search(r"\bdot\b", found, re.I))]
    if kind == "email":
        name = re.split(_AT + "|@", found, maxsplit=1, flags=re.I)[0]
        numbers += [bool(re.search("[^A-Za-z]", name)), len(re.split(_DOT, found, flags=re.I)[-1])]
    return [min(31, int(n)) for n in numbers] + [0] * (24 - len(numbers))


def _sentence(draw: random.Random) -> tuple[str, Span | None]:
    """A made-up sentence with personal data in a loose spelling, or with something that looks alike."""
    number = lambda *sizes: [str(draw.randint(10 ** (n - 1), 10**n - 1)) for n in sizes]
    word = lambda: "".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 9)))
    kind, real = draw.choice(KINDS), draw.random() < 0.5
    hint = draw.choice({"email": ["mail ", "write to ", "contact: "], "ip": ["host ", "server ", "ip "], "card": ["card ", "visa: ", "pay with "], "phone": ["call ", "phone: ", "tel. ", "fax "]}[kind])
    lead = draw.choice([hint, hint, "", f"{word()} ", f"{word()}: ", f"{word()} {draw.randint(1, 2030)} "])
    if kind == "email":
        at, dot = draw.choice([(" at ", " dot "), ("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), (" @ ", ".")])
        name = draw.choice([word(), f"{word()}.{word()}", f"{word()}{draw.randint(1, 99)}"])
        item = name + at + dot.join([word(), draw.choice(["com", "org", "net", "de", "info"])])
        if not real:
            lead, item = f"{word()} ", f"{word()} at {word()}.{draw.choice(['com', 'org', word()])}"
    elif kind == "ip":
        parts = [str(draw.randint(0, 255)) for _ in range(4)]
        item = draw.choice(["[.]", "(.)", " dot ", "[dot]"]).join(parts) if real else draw.choice([" ", ", ", "-", "/", ":"]).join(parts)
    elif kind == "card":
        digits = "4" + "".join(draw.choices("0123456789", k=14))
        right = next(d for d in "0123456789" if luhn(digits + d))
        digits += right if real else draw.choice([d for d in "0123456789" if d != right])
        item = draw.choice([".", "/", "_", " - ", "\u00b7", ":", "\u2013"] if real else [".", "/", "_", " - ", " ", "-", ""]).join(digits[k:k + 4] for k in range(0, 16, 4))
    elif real:
        gap = draw.choice("-. ")
        item = draw.choice([gap.join(number(3, 3, 4)), "({}) {}-{}".format(*number(3, 3, 4)), "({}) {} {}".format(*number(3, 3, 4)), "1" + gap + gap.join(number(3, 3, 4)), "0" + gap.join(number(3, 3, 4)), "00" + gap.join(number(2, 3, 3, 4))])
    else:
        day = f"{draw.randint(1950, 2039)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"
        item = draw.choice([day, f"{day} {draw.randint(10, 23)}:{draw.randint(10, 59)}:{draw.randint(10, 59)}", f"{draw.randint(1, 28):02}.{draw.randint(1, 12):02}.{draw.randint(1950, 2039)}", "{}-{}".format(*number(4, 4)), ",".join(number(draw.randint(1, 3), 3, 3, 3)), " ".join(number(draw.randint(1, 3), 3, 3, 3)), "978-" + "-".join(number(1, 2, 6, 1)), " ".join(number(4, 4, 4)), "".join(number(draw.randint(7, 14))), ", ".join(number(*draw.choices(range(1, 6), k=5))), ".".join(number(3, 7))])
    return f"{lead}{item}{draw.choice(['', '.', ',', ' ' + word()])}", (len(lead), kind, len(lead) + len(item)) if real else None


@lru_cache(maxsize=1)
def examples(count: int = 4_000) -> tuple[np.ndarray, np.ndarray]:
    """Label and features of each loose candidate in made-up sentences, and the number of its sentence."""
    draw, rows, numbers = random.Random(0), [], []
    for k in range(count):
        text, truth = _sentence(draw)
        for span in loose_spans(text):
            rows.append([span == truth, *features(text, span)])
            numbers.append(k)
    return np.array(rows, dtype=np.int64), np.array(numbers)


@dataclass
class Judge:
    """The fitted trees and the probability from which a loose candidate is a span."""

    trees: Trees
    threshold: float

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The strict spans, and all spans, ordered by start and kind."""
        order = lambda spans: sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))
        strict, loose = strict_spans(text)[0], loose_spans(text)
        if loose and self.threshold <= 1:
            likely = self.trees.probability(np.array([features(text, s) for s in loose]))
            found = list(strict)
            for p, s in sorted(((p, s) for p, s in zip(likely, loose) if p >= self.threshold), key=lambda x: (-x[0], x[1][0] - x[1][2], x[1])):
                if not any(a < s[2] and s[0] < b for a, _, b in found):
                    found.append(s)
            return order(strict), order(found)
        return order(strict), order(strict)


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_docs: int = 5_000, max_candidates: int = 40_000, precision: float = 0.98) -> Judge:
    """Learn the judge from made-up sentences and strict candidates in at most ``max_docs`` documents, spread over the table by a hash of their id.

    Every fifth sentence is kept out of the fit and sets the threshold: the lowest
    probability above which at least the share ``precision`` of its loose candidates are right.
    """
    picked = docs.select(docs[doc_id].alias("_id")).where("_id is not null").orderBy(F.xxhash64("_id"), "_id").limit(max_docs)
    sample = docs.select(docs[doc_id].alias("_id"), utf8(docs, text).alias("_text")).join(F.broadcast(picked.distinct()), "_id")

    def run(batch: pa.RecordBatch) -> dict:
        rows = []
        for t in batch.column(0).to_pylist():
            t = t.decode("utf-8", "replace")
            rows += [[label, *features(t, s)] for label, spans in zip((1, 0), strict_spans(t)) for s in spans]
        return {"row": pa.array([bytes(r) for r in rows], pa.binary())}

    rows = map_batches(sample.select("_text"), run, "row binary").orderBy(F.xxhash64("row")).limit(max_candidates).collect()
    known, sentence = examples()
    out = sentence % 5 == 0
    table = np.array([*known[~out], *(list(r["row"]) for r in rows)], dtype=np.int64)
    trees = boost(table[:, 1:], table[:, 0], rounds=80)
    likely, right = trees.probability(known[out, 1:]), known[out, 0]
    order = np.argsort(-likely)
    share = right[order].cumsum() / np.arange(1, len(order) + 1)
    good = np.flatnonzero(share >= precision)
    return Judge(trees, max(0.5, float(likely[order][good[-1]])) if len(good) else 2.0)


def find(docs: DataFrame, judge: Judge, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, strict, spans)`` of every row; spans are ``(kind, start, end)`` in characters, the end exclusive.

    ``strict`` holds those that pass the rule of their kind, ``spans`` all.  Null
    and empty texts have none; repeated rows and null ids come back as given.
    """

    def column(found: list[list[Span]]) -> pa.Array:
        shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in spans] for spans in found], shape)

    def run(batch: pa.RecordBatch) -> dict:
        found = [judge.spans(t.decode("utf-8", "replace")) for t in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "strict": column([s for s, _ in found]), "spans": column([s for _, s in found])}

    spans = "array<struct<kind:string,start:int,end:int>>"
    return map_batches(docs.select(docs[doc_id].cast("long"), utf8(docs, text)), run, f"doc_id long, strict {spans}, spans {spans}")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by the kind of its first."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, judge: Judge, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind in brackets.

    All rows and columns stay; a null text stays null.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index(text)
        new = [t and redacted(t, judge.spans(t)[1]) for t in batch.column(at).to_pylist()]
        return batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    return map_batches(docs, run, extended(docs))
