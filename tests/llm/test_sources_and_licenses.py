"""Divergence of sources and license notices against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tests.llm.conftest import prose
from tickbars.llm import source_divergence
from tickbars.llm.licenses import NOTICES, PHRASES, find_licenses

LOWER = {c: c + 32 for c in range(65, 91)}


def expected_divergence(rows, least, top):
    used, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        used[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = {s: c for (a, s), c in used.items() if a == lang}

        def chances(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, all_of = {s: chances(c) for s, c in sources.items()}, chances(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            marks = sorted((all_of[t] - own[s][t], t.encode()) for t in kept if sources[s][t] and own[s][t] > all_of[t])
            for part, ranked in (("pair", pairs), ("term", marks[:top])):
                found += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return Counter(found)


def divergence(docs, least, top):
    return Counter(tuple(r) for r in source_divergence.source_divergence(docs, least, top).collect())


def test_divergence_equals_brute_force(spark, monkeypatch):
    draw = random.Random(1)
    rows = [(draw.choice(["xx", "yy", "", None]), f"s{draw.randrange(7)}", prose(draw.randrange(40), 60, "an Be çé ß") + " x7y İz") for _ in range(300)]
    rows += [("xx", "empty", None), ("xx", None, ""), ("zz", "alone", "rare words"), ("zz", "other", " \x7f\x00 12 ")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    expected = expected_divergence(rows, 3, 4)
    assert divergence(df, 3, 4) == expected
    monkeypatch.setattr(source_divergence, "TERMS", 20)
    monkeypatch.setattr(source_divergence, "SOURCES", 2)
    assert divergence(df, 3, 4) == expected


def test_divergence_of_no_rows(spark):
    assert not divergence(spark.createDataFrame([], "lang string, source string, text string"), 3, 4)


def expected_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_equal_brute_force(spark, odd_docs):
    draw = random.Random(2)
    parts = "cc by CC-BY general public license General Public rights all All rights reserved; reserved été".split(" ")
    rows = [(i % 90, " ".join(draw.choice(parts) for _ in range(draw.randrange(60)))) for i in range(100)]
    rows += [(r.doc_id, r.text) for r in odd_docs.collect()] + [rows[0], rows[0], (200, "cc by " * 5000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, labels string")
    got = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in find_licenses(df).collect())
    assert got == Counter((i, *expected_places(t)) for i, t in rows)


def test_notices_are_found_whole_and_changed(spark):
    texts, labels = [], []
    for i, (label, notice) in enumerate(NOTICES):
        words = notice.split()
        inserted = " ".join(words[: len(words) // 2] + ["really"] + words[len(words) // 2 :])
        texts += [f"{prose(i, 30)} {notice} {prose(i + 50, 30)}", inserted.upper() if len(words) > 12 else notice, " ".join(words[: len(words) // 3])]
        labels += [label, label, None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_licenses(df).collect():
        wanted = labels[r.doc_id]
        assert 0 <= r.score <= 1 and (wanted in r.labels.split(",") if wanted else r.labels == "" and r.score == 0), (texts[r.doc_id], r)


def test_no_documents(no_docs):
    assert find_licenses(no_docs).count() == 0
