"""Byte-level BPE: text to token ids and back, with character offsets.

The tokenizers library does the merging.  Token boundaries never cross the
place where a space follows a visible character, so texts are cut there and
each distinct piece is encoded once per worker; the rest is a table lookup.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from adsieve.llm.batches import extended, map_batches, utf8

#: Pieces that a worker remembers, the longest of them in characters, and how many are merged at a time.
REMEMBERED, SHORT, AT_ONCE = 100_000, 48, 4_096
#: Characters of text that are cut into pieces at a time, and marks that end a word and are merged apart from it.
CHARACTERS, MARKS = 1 << 20, ".,;:!?*%#$&)"


def byte_characters() -> list[str]:
    """The character that stands for each byte value in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others for the code points from 256 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def _pair(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two tokens whose merge makes ``token``: merge its bytes by rank until two are left."""
    parts = [token[k:k + 1] for k in range(len(token))]
    while len(parts) > 2:
        k = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks) + 1))
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return parts


def tokenizer_from_ranks(path: str) -> str:
    """A tokenizer definition (JSON) from a file of base64 tokens and their merge ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shown = byte_characters()
    name = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = [tuple(name[p] for p in _pair(token, ranks)) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    made = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    made.decoder = decoders.ByteLevel()
    return made.to_str()


def tokenizer_from_json(path: str) -> str:
    """A tokenizer definition as the tokenizers library saves it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_folder() -> str:
    """The folder of tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


class Codec:
    """Encodes texts and decodes ids; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        value = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self._tokenizer.get_vocab()
        self.tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = bytes(value[c] for c in token)
        self._lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)
        # The pieces met last, and those before them: frequent ones pass on, so neither grows without end.
        self._known: dict[str, bytes] = {}
        self._former: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}
        self._model = self._tokenizer.model
        self._names = dict(enumerate(byte_characters()))

    def _merge(self, pieces: list[str]) -> list[bytes]:
        slices = (pieces[k:k + AT_ONCE] for k in range(0, len(pieces), AT_ONCE))
        return [np.array(e.ids, dtype="<u4").tobytes() for own in slices for e in self._tokenizer.encode_batch(own, add_special_tokens=False)]

    def _learn(self, pieces: Iterable[str]) -> list[str]:
        """Remember the ids of pieces with a space before them; returns those that are too long to be kept.

        A Latin word and the marks behind it are merged apart, which spares the library's work on whole texts.
        """
        tokenize, known, marks, other = self._model.tokenize, self._known, self._marks, []
        for piece in pieces:
            word = piece.rstrip(MARKS)
            if word.isascii() and word.isalpha():
                shown = word
            elif word.isalpha() and max(word) < "\u0250":
                shown = word.encode("utf-8").decode("latin-1").translate(self._names)
            else:
                other.append(piece)
                continue
            ids = array("I", [t.id for t in tokenize("\u0120" + shown)]).tobytes()
            if len(word) < len(piece):
                end = piece[len(word):]
                if end not in marks:
                    marks[end] = array("I", [t.id for t in tokenize(end)]).tobytes()
                ids += marks[end]
            known[piece] = ids
        known.update(zip(other, self._merge([" " + p for p in other])))
        return [p for p in other if len(p) > SHORT]

    def _encode(self, texts: list[str]) -> list[bytes]:
        cut = [t.split(" ") for t in texts]
        # A space behind another blank may belong to it: such texts are cut behind visible characters only.
        words = set().union(*cut)
        blank = {p for p in words.difference(self._known, self._former) if not p or p[-1].isspace()}
        if blank:
            cut = [c if blank.isdisjoint(c[:-1]) else re.split(r"(?<=\S) ", t) for c, t in zip(cut, texts)]
            words = set().union(*(c[1:] for c in cut))
        if len(self._known) > REMEMBERED:
            self._known, self._former, self._marks = {}, self._known, {}
        new = words.difference(self._known)
        again = new.intersection(self._former)
        self._known.update(zip(again, map(self._former.__getitem__, again)))
        long = self._learn(new - again)
        firsts = self._merge([c[0] for c in cut])
        ids = [first + b"".join(map(self._known.__getitem__, c[1:])) for first, c in zip(firsts, cut)]
        for piece in long:
            del self._known[piece]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; strings of special tokens are ordinary text."""
        ids, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHARACTERS or end == len(texts):
                ids += self._encode(texts[start:end])
                start, size = end, 0
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes behind the ids; they may end inside a character if the ids do."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def offsets(self, ids: bytes, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First character and end (exclusive) of each token; tokens that share a split character both cover it."""
        raw = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self._lengths[np.frombuffer(ids, dtype="<u4")])
        starts = ends - self._lengths[np.frombuffer(ids, dtype="<u4")]
        return character[starts].astype(np.int32), (character[ends - 1] + 1).astype(np.int32)


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """One codec for each definition and worker process."""
    return Codec(definition)


def encode(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", offsets: bool = False) -> DataFrame:
    """``(doc_id, ids)`` of every row, and with ``offsets`` the ``starts`` and ``ends`` of the tokens in characters.

    Null texts count as empty and have no ids.  Repeated rows and null doc_ids come back as given; other columns are ignored.
    """

    def run(batch: pa.RecordBatch) -> dict:
        own, texts = codec(definition), [t.decode("utf-8", "replace") for t in batch.column(1).to_pylist()]
        ids = own.encode(texts)
        out = {"doc_id": batch.column(0), "ids": pa.array(ids, pa.binary())}
        if offsets:
            spans = [own.offsets(i, t) for i, t in zip(ids, texts)]
            out |= {"starts": pa.array([s for s, _ in spans], pa.list_(pa.int32())), "ends": pa.array([e for _, e in spans], pa.list_(pa.int32()))}
        return out

    return map_batches(docs.select(docs[doc_id].cast("long"), utf8(docs, text)), run, "doc_id long, ids binary" + ", starts array<int>, ends array<int>" * offsets)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the bytes behind ``ids``; null ids give no bytes."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = codec(definition)
        raw = [own.decode(i or b"") for i in batch.column(batch.schema.get_field_index("ids")).to_pylist()]
        return batch.append_column("decoded", pa.array(raw, pa.binary()))

    kept = encoded.drop("decoded")
    return map_batches(kept, run, extended(kept, decoded="binary"))
