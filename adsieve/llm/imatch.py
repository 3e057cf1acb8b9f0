"""Document fingerprints by I-Match: hashes of the telling terms of a text.

A term is telling if its inverse document frequency lies in a band: neither
so common that all texts share it nor beyond what the lexicon has seen.  The lexicon is
thinned at random many times, to several densities, and each thinned lexicon gives one
hash of the sorted distinct terms that it leaves.  An edit changes only the hashes
whose terms it touches, so the share of equal hashes tells how alike two texts are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsieve.llm.batches import extended, mix, slices, stored, utf8
from adsieve.llm.tally import SLICES, tally

#: Entries of the lexicon, which terms are hashed to.
BUCKETS = 1 << 21
#: Shares of the lexicon that are kept, and how many random subsets of each share there are.
SHARES, SUBSETS = (1 / 4, 1 / 16, 1 / 64, 1 / 256, 1 / 1024), 12
#: Unequal hashes are taken to be at least so many, so that a single one proves little.
FEW = 4
#: Sketches of a text that tell near copies, and the terms that each stands for.
SKETCHES, DRAWN = 8, 4
#: A whole text, where copies count as parts of one.
ONE = 1 << 32
_EDGES = np.arange(SKETCHES * DRAWN, dtype=np.uint64) * np.uint64(2**64 // (SKETCHES * DRAWN))
_FACTORS = mix(np.arange(DRAWN, dtype=np.uint64), 1) | np.uint64(1)
_SHIFT = np.uint64(65 - (BUCKETS // SKETCHES).bit_length())
_OFFSETS = np.arange(SKETCHES) * (BUCKETS // SKETCHES)
_LIMITS = np.array([int(s * 2**64) for s in SHARES], dtype=np.uint64)


def terms(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct words, A-Z lower-cased."""
    words = set(text.lower().split())
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)))


def sketches(every: np.ndarray) -> np.ndarray:
    """Places in the table of sketches, one for each sketch of a text's sorted ``terms``.

    A sketch stands for a few terms drawn by their hashes: texts that differ in few terms share most sketches, others hardly any.
    """
    drawn = every[np.searchsorted(every, _EDGES) % len(every)].reshape(SKETCHES, -1)
    return ((drawn * _FACTORS).sum(axis=1) >> _SHIFT).astype(np.int64) + _OFFSETS


def lexicon(docs: DataFrame, text: str = "text", most: float = 0.01) -> np.ndarray:
    """How common each entry's terms are: 0 if telling, 1 to 254 the larger their share of texts, 255 if in no text.

    Telling terms are in at least one text and at most the share ``most`` of all
    different texts.  A group of copies or near copies counts as about one text: every row adds one
    part in as many as share its sketches.  Rows and terms are counted in tables of fixed
    size, so terms that share an entry are counted, kept or left out together.
    """

    def group(batch: pa.RecordBatch, own: np.ndarray) -> None:
        for t in batch.column(0).to_pylist():
            if len(every := terms(t)):
                own[sketches(every)] += 1

    def count(batch: pa.RecordBatch, own: np.ndarray) -> None:
        for t in batch.column(0).to_pylist():
            if len(every := terms(t)):
                part = max(1, int(ONE / np.median(alike[sketches(every)])))
                own[np.unique(every & np.uint64(BUCKETS - 1))] += part
                own[BUCKETS] += part

    texts = docs.select(utf8(docs, text))
    alike = tally(texts, BUCKETS, group).astype(np.float32)
    found = tally(texts, BUCKETS + SLICES, count)
    found, limit = found[:BUCKETS], max(2, math.floor(most * found[BUCKETS] / ONE)) + 0.5
    above = np.log(np.maximum(found / ONE / limit, 1)) / max(1e-9, math.log(max(1, found.max() / ONE / limit)))
    return np.where(found == 0, 255, np.ceil(254 * above)).astype(np.uint8)


def fingerprint(text: bytes, common: np.ndarray) -> str:
    """Four hex digits for each thinned lexicon, zeros where no term is left, then sixteen for all distinct terms.

    A text without telling terms is known by the rarer half of its terms.
    """
    every = terms(text)
    rank = common[every & np.uint64(BUCKETS - 1)]
    kept = every[rank == 0]
    if len(every) and not len(kept):
        kept = every[rank <= np.sort(rank)[(len(rank) - 1) // 2]]
    parts = np.zeros((len(SHARES), SUBSETS), dtype=">u2")
    for subset in range(SUBSETS):
        # The denser lexicons of a draw hold the thinner ones, so each is picked from the one before.
        left, lot = kept, mix(kept, subset + 1)
        for share, limit in enumerate(_LIMITS):
            drawn = lot < limit
            left, lot = left[drawn], lot[drawn]
            if not len(left):
                break
            parts[share, subset] = xxhash.xxh3_64_intdigest(left.tobytes()) % 65535 + 1
    return parts.tobytes().hex() + xxhash.xxh3_64_hexdigest(every.tobytes())


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """How alike the texts behind each pair of fingerprints are, 0 to 1.

    1 for the same distinct terms; else the share of equal hashes at the density
    where it is highest.
    """
    if not a:
        return np.empty(0)
    digits = 4 * len(SHARES) * SUBSETS
    one, two = (np.frombuffer(bytes.fromhex("".join(x[:digits] for x in side)), dtype=">u2").reshape(len(side), len(SHARES), SUBSETS) for side in (a, b))
    held = ((one > 0) | (two > 0)).sum(axis=2)
    equal = ((one == two) & (one > 0)).sum(axis=2)
    same = np.array([x[digits:] == y[digits:] for x, y in zip(a, b)])
    return np.where(same, 1.0, (equal / np.maximum(held, FEW)).max(axis=1))


def add_fingerprints(df: DataFrame, common: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """Replace each text column named in ``columns`` by its fingerprint under the given name; null texts count as empty."""
    kept = [c for c in df.columns if c not in columns and c not in columns.values()]
    source = df.select(*(df[c] for c in kept), *(utf8(df, c).alias(c) for c in columns))

    def run(batches):
        for batch in slices(batches):
            prints = [pa.array([fingerprint(t, common) for t in batch.column(len(kept) + k).to_pylist()], pa.string()) for k in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *prints], names=[*kept, *columns.values()])

    return source.mapInArrow(run, extended(source.select(*kept), **dict.fromkeys(columns.values(), "string")))


def add_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each pair of fingerprint columns; null where one is missing."""

    def run(batches):
        for batch in batches:
            for name, sides in pairs.items():
                a, b = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in sides)
                known = np.array([x is not None and y is not None for x, y in zip(a, b)], dtype=bool)
                values = np.zeros(len(a))
                values[known] = likeness([x for x, k in zip(a, known) if k], [y for y, k in zip(b, known) if k])
                batch = batch.append_column(name, pa.array(values, mask=~known))
            yield batch

    return df.mapInArrow(run, extended(df, **dict.fromkeys(pairs, "double")))


def compare_versions(docs: DataFrame, versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited versions, and how alike they are.

    ``versions`` holds ``doc_id, text, edited`` and ``next_id``, another document
    to compare with; further columns are kept.  The lexicon is counted over ``docs``.
    Adds ``fingerprint, edited_fingerprint, near_edited, near_next``; the last is
    null where ``next_id`` names no document.  Empty texts have equal fingerprints, like all equal texts.
    """
    prints = ["fingerprint", "edited_fingerprint"]
    found = add_fingerprints(versions.drop("_next"), lexicon(docs), dict(zip(("text", "edited"), prints)))
    # Bytes take half the room of hex digits on their way.
    found = stored(found.withColumns({c: F.unhex(c) for c in prints}), "fingerprints")
    others = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("_next")).dropDuplicates(["next_id"])
    both = found.join(others, "next_id", "left").select(*found.columns, "_next").withColumns({c: F.lower(F.hex(c)) for c in [*prints, "_next"]})
    return add_likeness(both, {"near_edited": ("fingerprint", "edited_fingerprint"), "near_next": ("fingerprint", "_next")}).drop("_next", "next_id")
