"""Licence scans with a suffix automaton of licence texts and notices.

One automaton holds all whole licence texts and short notices as word sequences.  Reading a text through it
gives at each word the longest passage of any notice that ends there.  Known phrases
are read off these matches, and long matches that follow each other in text and notice are
chained into a span that covers so much of the notice.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adsieve.llm.batches import map_batches, utf8

#: Phrases that name a licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Short notices of common licences, with the label they stand for.
NOTICES = (
    ("apache", "Licensed under the Apache License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)
#: Words of a match that counts for a chain, words that may lie between two matches, and the part of a notice a span must cover.
LONG, GAP, COVERED = 3, 8, 0.7
#: Words that make another licence of a notice: no chain skips them, neither in the text nor in the notice.
CHANGES = frozenset(b"affero commercial derivatives lesser library noncommercial noderivatives noderivs nonprofit not sharealike".split())
#: Words of a licence text that are a span whatever part of it they cover.
PASSAGE = 20
_KEPT = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_KEPT).split()


class Automaton:
    """Suffix automaton of several word sequences, with a place in a sequence for each state."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.places = [-1], [0], [{}]
        for number, text in enumerate(texts):
            last = 0
            for at, word in enumerate(text):
                last = self._extend(last, word)
                state = last
                while state > 0:  # each suffix that ends here has this place too
                    self.places[state].setdefault(number, at + 1)
                    state = self.link[state]

    def _state(self, length: int, link: int, step: dict[int, int], places: dict[int, int]) -> int:
        self.next.append(step)
        self.length.append(length)
        self.link.append(link)
        self.places.append(places)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` whose longest passage is one word longer than that of ``state``."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], dict(self.next[old]), dict(self.places[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {}, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new


class Scanner:
    """The automaton of phrases and notices, and what its states mean."""

    def __init__(self, phrases: dict[str, str], notices: tuple[tuple[str, str], ...]) -> None:
        texts = [words(t.encode()) for t in (*phrases, *(n for _, n in notices))]
        self.texts = texts
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.number = {w: k + 1 for k, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        coded = [[self.number[w] for w in t] for t in texts]
        self.sizes, self.known = [len(t) for t in texts], len(phrases)
        # Runs of known words below this size hold neither a phrase nor a long match.
        self.shortest = min([LONG, *(n for n in self.sizes[:self.known] if n)])
        self.automaton = Automaton(coded)
        # The phrases that end with the longest passage of a state.
        self.ends: list[list[int]] = []
        longest = max(self.sizes[:self.known], default=0)
        for places, length in zip(self.automaton.places, self.automaton.length):
            number, end = next(iter(places.items()), (0, 0))
            passage = coded[number][end - min(length, longest):end]
            self.ends.append([k for k in range(self.known) if length >= self.sizes[k] > 0 and passage[-self.sizes[k]:] == coded[k]])

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, int, int]], list[tuple[str, int, int, float]]]:
        """Number of words, phrases as ``(label, start, end)``, and covered notices with the share covered."""
        found, auto = words(text), self.automaton
        codes = np.fromiter((self.number.get(w, 0) for w in found), np.int64, len(found))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], codes > 0, [0]))))
        phrases, matches = [], []
        for start, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2), axis=1)[:, 0] >= self.shortest].tolist():
            state = size = 0
            for at, word in enumerate(codes[start:end].tolist(), start):
                before = (state, size)
                while state and word not in auto.next[state]:
                    state = auto.link[state]
                    size = auto.length[state]
                if before[1] >= LONG and size < before[1]:
                    matches.append((at, *before))
                state, size = (auto.next[state][word], size + 1) if word in auto.next[state] else (0, 0)
                phrases += [(self.labels[k], at + 1 - self.sizes[k], at + 1) for k in self.ends[state] if size >= self.sizes[k]]
            if size >= LONG:
                matches.append((end, state, size))
        return len(found), phrases, self._chains(found, matches)

    def _chains(self, found: list[bytes], matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Join matches that go on in the same notice; each is ``(end, state, size)``."""
        chains: dict[int, list[list[int]]] = {}
        for end, state, size in matches:
            for number, place in self.automaton.places[state].items():
                if number < self.known:
                    continue
                own = chains.setdefault(number, [])
                last = own[-1] if own else None  # start and end in the text, place in the notice, words covered
                near = last and 0 <= end - size - last[1] <= GAP and place > last[2]
                if near and CHANGES.isdisjoint(found[last[1]:end - size]) and CHANGES.isdisjoint(self.texts[number][last[2]:place - size]):
                    own[-1] = [last[0], end, place, last[3] + min(size, place - last[2])]
                else:
                    own.append([end - size, end, place, size])
        return sorted((self.labels[k], a, b, n / self.sizes[k]) for k, own in chains.items() for a, b, _, n in own if n >= min(PASSAGE, COVERED * self.sizes[k]))


@lru_cache(maxsize=1)
def whole_texts() -> tuple[tuple[str, str], ...]:
    """Label and text of whole licences; the label is the file's name without its version."""
    return tuple((f.stem.split("-")[0], f.read_text("utf-8")) for f in sorted(Path(__file__).with_name("licence_texts").glob("*.txt")))


@lru_cache(maxsize=4)
def scanner(phrases: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]) -> Scanner:
    """One scanner for each worker process and set of notices."""
    return Scanner(dict(phrases), notices)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None, notices: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """``(doc_id, n_words, phrases, notices)`` of every row.

    ``phrases`` are all places of the known phrases and ``notices`` the spans that
    cover a notice or a long passage of a licence text, as label, start and end in words (end exclusive), and for notices the share
    covered.  Null and empty texts have no words; repeated rows and null ids come back as given.
    """
    known = tuple((PHRASES if phrases is None else phrases).items())
    notices = NOTICES + whole_texts() if notices is None else notices
    place = [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    as_list = lambda rows, fields: pa.array([[dict(zip(dict(fields), r)) for r in own] for own in rows], pa.list_(pa.struct(fields)))

    def run(batch: pa.RecordBatch) -> dict:
        own = scanner(known, notices)
        found = [own.scan(t) for t in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "n_words": pa.array([f[0] for f in found], pa.int64()), "phrases": as_list([f[1] for f in found], place), "notices": as_list([f[2] for f in found], [*place, ("covered", pa.float64())])}

    span = "label:string,start:long,end:long"
    return map_batches(docs.select(docs[doc_id].cast("long"), utf8(docs, text)), run, f"doc_id long, n_words long, phrases array<struct<{span}>>, notices array<struct<{span},covered:double>>")
