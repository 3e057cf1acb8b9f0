"""Training-text operators on small hand-built tables, against plain versions of what they compute.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from adsieve.llm import bpe, hosts, imatch, interpolation, licences, neighbours, packing, pii, queries, simhash, toxicity
from adsieve.operators.components import components

SCHEMA = "doc_id long, text string, ids string, block string, _text string"
WORDS = "the of river stone cloud seven apple train green quick letter winter under bridge".split()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(4, 80))) for _ in range(40)]
    odd = [None, "", " \n", "One", "É ñ 中 😀", "word " * 30_000, texts[0], texts[0], texts[1] + " end"]
    rows = [(k, t, "x", None, "y") for k, t in enumerate(texts + odd)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[2], None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def definition():
    return bpe.tokenizer_from_json(f"{bpe.tokenizer_folder()}/byte_bpe_50k.json")


def plain_simhash(text):
    found = words(text)
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[k:k + 3]), 42) for k in range(max(1, len(found) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    given = [(r.doc_id, plain_simhash(r.text)) for r in docs.select("doc_id", "text").collect()]
    root = list(range(len(given)))
    for _ in given:
        for a, (_, x) in enumerate(given):
            for b, (_, y) in enumerate(given):
                if (x ^ y).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    least = {r: min((i for (i, _), o in zip(given, root) if o == r and i is not None), default=None) for r in set(root)}
    want = Counter((i, x, least[r]) for (i, x), r in zip(given, root))
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()) == want


def test_long_lists_lose_no_link(spark, monkeypatch):
    draw = random.Random(1)
    centre = [draw.getrandbits(64) for _ in range(5)]
    prints = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centre for _ in range(60)})
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    found = []
    for limit in (2, 20_000):
        monkeypatch.setattr(simhash, "LONG_LIST", limit)
        lists = simhash._lists(table).repartition("list", "bytes").sortWithinPartitions("list", "bytes")
        groups = {}
        for r in components(lists.mapInArrow(simhash._link_lists(3), "a long, b long")).collect():
            groups.setdefault(r.root, set()).add(r.node % 2**64)
        found.append(sorted(map(sorted, groups.values())))
    left, want = set(prints), []
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            edge = {p for p in left if any((p ^ q).bit_count() <= 3 for q in edge)}
            left -= edge
        want += [sorted(group)] if len(group) > 1 else []
    assert found[0] == found[1] == sorted(want)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_nearest_vectors_are_found(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 16))
    vectors[10:40] = vectors[0]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2020, [0.0] * 16, 1), (2040, [float("nan")] * 16, 1), (2060, [None] * 16, 1), (2080, [1.0], 1), (None, [1.0] * 16, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        own = [r for r in got if r.query_id == query]
        assert [r.rank for r in own] == list(range(1, 21))
        assert np.allclose([r.score for r in own], [scores[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert len(got) == 1500 and hits / len(got) >= 0.9


def test_many_equal_vectors_hide_no_neighbour(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(3000, 16))
    vectors[1::3] = vectors[1]
    vectors[::3] += vectors[1] / 3
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 3 == 0).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    near = [q for q in range(0, 3000, 3) if (np.delete(vectors, q, axis=0) @ vectors[q] > vectors[1] @ vectors[q] + 1e-9).sum() < 20]
    assert len(near) > 50 and np.mean([any(v % 3 == 1 for v in found[q]) for q in near]) >= 0.9
    few = neighbours.nearest(table.where("vec_id < 15"), F.lit(True)).groupBy("query_id").count().collect()
    assert [r["count"] for r in few] == [14] * 15


def test_fingerprints_survive_an_edit(spark):
    draw = random.Random(5)
    text = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(200))
    texts = [text() for _ in range(40)]
    rows = [(k, t, t[:900] + texts[k - 1][:300], (k + 1) % 40) for k, t in enumerate(texts)] + [(40, None, "", 99)]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_id long")
    got = {r.doc_id: r for r in imatch.compare_versions(versions.select("text"), versions).collect()}
    assert np.mean([got[k].near_edited > got[k].near_next for k in range(40)]) > 0.9
    assert got[40].fingerprint == got[40].edited_fingerprint and got[40].near_edited == 1 and got[40].near_next is None


def test_a_large_group_of_copies_keeps_its_telling_terms(spark):
    draw = random.Random(9)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    copied, near = text(200), text(200)
    others = [text(200) for _ in range(400)]
    texts = [*others, *[copied] * 150, *(f"{near} {text(4)}" for _ in range(150))]
    versions = spark.createDataFrame([(k, t, t[:800] + others[k % 400][:400], (k + 1) % 400) for k, t in enumerate(texts)], "doc_id long, text string, edited string, next_id long")
    got = {r.doc_id: r for r in imatch.compare_versions(versions.select("text"), versions).collect()}
    for group in (range(400, 550), range(550, 700)):
        assert np.mean([got[k].near_edited > got[k].near_next for k in group]) > 0.9


def test_texts_of_common_terms_have_fingerprints(spark):
    table = spark.createDataFrame([(" ".join(random.Random(k).sample(WORDS, 12)) + f" own{k} " + " ".join(f"w{k}x{j}" for j in range(60)),) for k in range(300)], "text string")
    common = imatch.lexicon(table)
    one, two = (imatch.fingerprint(t.encode(), common) for t in (" ".join(WORDS), " ".join(WORDS[:2])))
    assert one[:-16].strip("0") and two[:-16].strip("0")


def test_tokens_decode_to_the_text_and_match_the_library(docs, definition):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    own, draw = bpe.Codec(definition), random.Random(2)
    marks = ["a", " ", "  ", "\n", "'s", "é", "中", "😀", "12", "_", "　", "\x1c", ".", "<|endoftext|>", "wörd", "a.,", "x" * 60]
    texts = ["".join(draw.choices(marks, k=draw.randint(0, 14))) for _ in range(3_000)]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids).decode() == text
        starts, ends = own.offsets(ids, text)
        assert set(range(len(text))) == {c for a, b in zip(starts, ends) for c in range(a, b)}
    got = bpe.decode(bpe.encode(docs, definition), definition)
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in got.collect()) == Counter((r.doc_id, r.text or "") for r in docs.collect())


def test_ranks_give_the_same_tokenizer(definition):
    texts = ["Hello world, it's 10 o'clock  é中\n", ""]
    ranks = bpe.tokenizer_from_ranks(f"{bpe.tokenizer_folder()}/byte_bpe_50k.tiktoken")
    assert bpe.Codec(ranks).encode(texts) == bpe.Codec(definition).encode(texts)


def test_licence_phrases_match_a_plain_search():
    scanner, draw = licences.Scanner(licences.PHRASES, licences.NOTICES), random.Random(2)
    for _ in range(5_000):
        text = " ".join(draw.choices(["CC", "by", "general", "public", "license", "all", "rights", "reserved", "x", "gnu", "the", "\n", "é"], k=draw.randint(0, 14)))
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        want = sorted((label, k, k + len(p.split())) for p, label in licences.PHRASES.items() for k in range(len(found)) if found[k:k + len(p.split())] == p.split())
        n, phrases, _ = scanner.scan(text.encode())
        assert n == len(found) and sorted(phrases) == want
    for label, notice in licences.NOTICES:
        assert (label, 1.0) in [(name, covered) for name, _, _, covered in scanner.scan(f"so the {notice} here".encode())[2]]


def test_parts_of_licence_texts_are_found(spark):
    texts = dict(licences.whole_texts())
    parts = [("mit", texts["mit"][texts["mit"].index("THE SOFTWARE IS"):]), ("bsd", texts["bsd"][200:900]), ("gpl", texts["gpl"][9000:11000]), ("apache", texts["apache"][4000:6000]), ("apache", "Licensed under the Apache License.")]
    table = spark.createDataFrame([(k, f"Grobnik {t} grobnik") for k, (_, t) in enumerate([*parts, ("mit", texts["mit"])])], "doc_id long, text string")
    got = {r.doc_id: r.notices for r in licences.scan(table).collect()}
    assert all(label in {n.label for n in got[k]} for k, (label, _) in enumerate(parts))
    assert ("mit", 1, 1 + len(licences.words(texts["mit"].encode())), 1.0) in [tuple(n) for n in got[5]]


def test_words_that_change_a_licence_are_not_skipped():
    scanner = licences.Scanner(licences.PHRASES, licences.NOTICES)
    named = lambda text: {label for label, *_ in scanner.scan(text.encode())[2]}
    work = "This work is licensed under a Creative Commons {} 4.0 International License."
    for label, name in (("cc-by", "Attribution"), ("cc-by-nc", "Attribution-NonCommercial"), ("cc-by-nd", "Attribution-NoDerivatives"), ("cc-by-sa", "Attribution-ShareAlike")):
        assert named(work.format(name)) == {label}
    assert "cc-by" in named(work.format("(CC) Attribution"))
    assert not named("This work is licensed under the GNU Lesser General Public License, version 3")


def test_phrases_of_one_word_are_found():
    scanner = licences.Scanner({"copyleft": "free", "cc by": "cc-by"}, ())
    assert scanner.scan(b"a copyleft, cc by copyleft by")[1] == [("free", 1, 2), ("cc-by", 2, 4), ("free", 4, 5)]


def test_toxic_word_starts_count_and_marks_do_not(spark):
    # Made-up words: "grobnik..." marks a text, the same letters inside a word do not.
    draw = random.Random(8)
    ends = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(400)]
    rows = [(k, " ".join([*draw.choices(WORDS, k=40), f"({'GROBNIK' + draw.choice(ends) if k % 4 == 0 else draw.choice(ends) + 'grobnik'})!"]), int(k % 4 == 0)) for k in range(1_000)]
    table = spark.createDataFrame([*rows, (2_000, "grobnik", 0), (2_000, "grobnik", 1)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id % 5 > 0"))
    held = [(text, label) for k, text, label in rows if k % 5 == 0]
    right = (model.scores([text.encode() for text, _ in held]) >= 0.5) == np.array([label == 1 for _, label in held])
    assert right.mean() >= 0.98


def test_toxic_texts_are_told_apart(spark):
    draw = random.Random(6)
    rows = [(k, " ".join([*draw.choices(WORDS, k=60), *(["grobnik"] if k % 4 == 0 else [])]), int(k % 4 == 0)) for k in range(600)]
    table = spark.createDataFrame([*rows, (900, None, None), (None, "", 1)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id % 5 > 0"))
    scores = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    assert all((scores[k] >= 0.5) == bool(t) for k, _, t in rows) and scores[900] < 0.5
    assert toxicity.fit(table, table.limit(0)).scores([b"x"])[0] < 0.5


def test_url_rules_and_reputation(spark):
    urls = ["HTTP://A.Example.org/es/1", "http://example.org/en/12?q=/", "http://b.org", "http://b.org/x#y", "https://s.com/de/", None, "no scheme", "http:///x"]
    urls += ["http://bad.com/de/1"] * 60 + ["http://bad.com/en/1"] + ["http://good.net/1"] * 5
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}
    got = {r.page_id: r for r in hosts.judge(pages, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[k].host, got[k].path, got[k].rule) for k in range(8)] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("b.org", "", None), ("b.org", "/x", "org/"),
        ("s.com", "/de/", "com/de/"), ("", "", None), ("", "", None), ("", "/x", None)]
    assert got[68].rule is None and got[68].verdict == "block"


def plain_reputation(outcomes, levels, strength=10.0):
    """Posterior mean and weight of each host from ``{host: (judged, blocked)}`` and ``{host: (suffix, domain, host)}``."""
    judged, blocked = (sum(o[k] for o in outcomes.values()) for k in (0, 1))
    above, sizes = {None: (blocked + 0.5) / (judged + 1)}, {}
    for level in range(3):
        groups = {}
        for host, (n, bad) in outcomes.items():
            own = groups.setdefault(levels[host][level], [0, 0, levels[host][level - 1] if level else None])
            own[0], own[1] = own[0] + n, own[1] + bad
        known = [(n, bad, above[up]) for n, bad, up in groups.values() if n]
        chance = sum(m * (1 - m) for _, _, m in known)
        excess = sum((bad / n - m) ** 2 - m * (1 - m) / n for n, bad, m in known)
        weight = min(strength, max(1.0, chance / max(excess, 1e-9))) if known else strength
        sizes = {g: n + weight for g, (n, _, _) in groups.items()}
        above = {g: (bad + weight * above[up]) / (n + weight) for g, (n, bad, up) in groups.items()}
    return {host: (above[host], sizes[host]) for host in outcomes}


def test_reputation_matches_a_plain_version(spark):
    draw = random.Random(3)
    levels = {h: (s, d, h) for h, s, d in [("a.x.co.uk", "co.uk", "x.co.uk"), ("b.x.co.uk", "co.uk", "x.co.uk"), ("y.co.uk", "co.uk", "y.co.uk"), ("www.disco.uk", "uk", "disco.uk"), ("p.q.net", "net", "q.net"), ("q.net", "net", "q.net"), ("localhost", "localhost", "localhost")]}
    rules = {f"{tld}/{path}/": verdict for tld in ("uk", "net", "localhost") for path, verdict in (("ok", "allow"), ("bad", "block"))}
    shares = dict(zip(levels, (0.9, 0.7, 0.1, 0.2, 0.1, 0.0, 0.5)))
    rows = [(h, "free" if draw.random() < 0.3 else "bad" if draw.random() < shares[h] else "ok") for h in levels for _ in range(draw.randint(20, 90))]
    got = hosts.judge(spark.createDataFrame([(k, f"http://{h}/{p}/") for k, (h, p) in enumerate(rows)], "page_id long, url string"), rules).collect()
    outcomes = {h: (sum(x == h and p != "free" for x, p in rows), rows.count((h, "bad"))) for h in levels}
    usual = (sum(b for _, b in outcomes.values()) + 0.5) / (sum(n for n, _ in outcomes.values()) + 1)
    want = plain_reputation(outcomes, levels)
    assert len(got) == len(rows)
    for r in got:
        mean, size = want[r.host]
        bound = max(0.0, mean - 1.645 * math.sqrt(mean * (1 - mean) / (size + 1)))
        assert (r.blocked_share, r.lower_bound) == (pytest.approx(mean), pytest.approx(bound))
        assert r.verdict == {"ok": "allow", "bad": "block"}.get(rows[r.page_id][1], "block" if bound > usual else "allow")
    assert {r.verdict for r in got if r.rule is None} == {"allow", "block"}


def test_language_model_counts_and_totals(docs):
    learn = F.col("doc_id") % 5 != 0
    got = interpolation.score(docs, learn, F.col("doc_id") % 5 == 1).collect()
    rows = [(r.doc_id, [*words(r.text), None]) for r in docs.collect()]
    counts = Counter(w for k, own in rows if k is not None and k % 5 for w in own)
    total, known = sum(counts.values()), len(counts)
    base = lambda own: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in own)
    want = Counter((k, len(own), sum(counts[w] > 0 for w in own), total, round(base(own), 5)) for k, own in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_strict_spans_match_plain_patterns():
    def plain(text):
        found = [(m.start(), "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub(r"\D", "", m[0])
            if 14 <= len(digits) <= 19 and sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(digits[::-1])) % 10 == 0:
                found.append((m.start(), "card", m.end()))
        found += [(m.start(), "phone", m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub(r"\D", "", m[0])) <= 15]
        return sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[1])))

    judge, draw = pii.Judge(pii.Trees(), 2.0), random.Random(1)
    parts = [*"0123456789", "+", "@", ".", "-", " ", "(", ")", "a", "b.c", "@x.y", "4111 1111 1111 1111", "1.2.3.4", "é"]
    for _ in range(30_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 25)))
        assert judge.spans(text)[0] == plain(text)


def test_loose_spellings_are_found_without_examples_in_the_table(spark):
    texts = {
        "call 212-555-0187 now": "call [PHONE] now", "write jane at example dot com today": "write [EMAIL] today", "card 4111.1111.1111.1111 here": "card [CARD] here",
        "host 10[.]0[.]0[.]7 is up": "host [IP] is up", "on 2024-01-02 12:30:15 we met": None, "not 4111.1111.1111.1112 here": None, "look at example.com": None, "1,250,000,000 people": None}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.redact(table, pii.fit(table)).collect()}
    assert [got[k] for k in range(len(texts))] == [want or text for text, want in texts.items()]


def test_personal_data_is_counted_by_kind(spark, scratch_dir):
    table = spark.createDataFrame([(1, "a.b@example.com or c@example.org, host 10.0.0.7"), (2, None)], "doc_id long, text string")
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in queries.personal_data(spark, scratch_dir).collect()}
    assert got == {1: (2, 1, 0, 0), 2: (0, 0, 0, 0)}


def test_redaction_keeps_rows_and_other_text(spark):
    rows = [(k, f"call +1 456 555 {1000 + k} or 4111 1111 1111 1111, not 4111 1111 1111 1112 é", "z") for k in range(30)] + [(40, None, None), (41, "", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r.text for r in pii.redact(table, pii.fit(table)).collect()}
    assert got[3] == "call [PHONE] or [CARD], not 4111 1111 1111 1112 é" and got[40] is None and got[41] == "" and len(got) == 32


def test_packing_is_whole_gapless_and_tight(docs, definition):
    got = packing.pack(packing.pieces(docs, definition)).collect()
    own, ids = bpe.Codec(definition), {}
    for r in sorted(got, key=lambda r: r.piece):
        assert r.length == len(r.ids) // 4 <= 1024
        if r.doc_id not in (3, None):
            ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    close = np.array([2], "<u4").tobytes()
    assert ids == {r.doc_id: own.encode([r.text or ""])[0] + close for r in docs.collect() if r.doc_id not in (3, None)}
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        assert [a for a, _ in sorted(own)] == [0, *np.cumsum([n for _, n in sorted(own)])[:-1].tolist()]
        assert sum(n for _, n in own) <= 1024
    assert len(sequences) <= -(-sum(r.length for r in got) // 1024) + 1


def test_fillings_beat_best_fit_and_use_every_piece():
    counts = {6: 2, 5: 2, 4: 3, 3: 2, 2: 1}
    found = packing.fillings(counts, 12)
    used = Counter()
    for filling, times in found:
        used.update({n: times * c for n, c in Counter(filling).items()})
    assert used == counts and sum(t for _, t in found) == 4


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, scratch_dir):
    labels = spark.createDataFrame([(k, k % 2) for k in range(10)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            got = stage(spark, table, scratch_dir)
            assert got.count() >= (0 if table is not docs else 1), name
            assert name == "packing" or got.columns == table.columns


def test_empty_tables_give_empty_results(docs, definition):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert interpolation.score(none, F.lit(True), F.lit(False)).count() == 0
    assert licences.scan(none).count() == bpe.encode(none, definition).count() == pii.find(none, pii.fit(none)).count() == 0
    assert neighbours.nearest(none.withColumn("v", F.array(F.lit(1.0))), F.lit(True), vec_id="doc_id", embedding="v").count() == 0
    assert hosts.judge(none, {"org/": "allow"}, "doc_id", "text").count() == 0


def test_stages_remove_toxic_texts_and_copies_only(spark, scratch_dir):
    draw = random.Random(12)
    text = lambda *more: " ".join([*("".join(draw.choices("abcdefghij", k=6)) for _ in range(80)), *more])
    texts = [text("grobnik") if k % 4 == 0 else text() for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    # Documents 500 to 502 copy others; 1 is given twice, and once more with a text of its own.
    rows = [*enumerate(texts), (500, texts[1]), (501, texts[1] + " "), (502, texts[399]), (1, texts[1]), (1, texts[2] + text())]
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in rows], "doc_id long, text string, n_chars int")
    clean = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert Counter(r.doc_id for r in clean.collect()) == Counter(k for k, t in rows if "grobnik" not in t)
    kept = corpus_pipeline.drop_near_copies(spark, clean, scratch_dir)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(k, t) for k, t in enumerate(texts) if k % 4] + [rows[-1]])
