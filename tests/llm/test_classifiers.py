"""Fingerprints, languages, toxicity, secrets and personal data on made-up texts; models by held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tickbars.llm import fingerprints, language, personal_data, secrets, toxicity
from tickbars.llm.tagger import Tagger

SOUNDS = {"aa": "an be co du el fi", "bb": "sch ung ein pf ich er", "cc": "ría ción que los ez ñ"}


def test_fingerprints_follow_edits(spark, odd_docs, no_docs):
    texts = [prose(i, 200) for i in range(30)]
    rows = fingerprints.edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sum(r.near_edited for r in rows) > 5 * sum(r.near_next for r in rows)
    odd = {r.doc_id: r for r in fingerprints.edited_fingerprints(odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect()}
    assert odd[0].fingerprint == odd[1].fingerprint and odd[3].fingerprint == odd[4].fingerprint != odd[6].fingerprint
    assert odd[0].near_next == 1.0 and odd[3].n_chars == 0
    assert fingerprints.edited_fingerprints(no_docs).count() == 0


def _hash(*values) -> int:
    """Spark's xxhash64 of texts, long (int) and short (bytes) numbers: each value's hash seeds the next one's."""
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(v.to_bytes(8, "little", signed=True) if isinstance(v, int) else v, seed=seed)
    return seed - (1 << 64) if seed >> 63 else seed


def test_fingerprints_equal_a_plain_version(spark):
    texts = [prose(i // 2, 60 + i) for i in range(40)] + ["", "one", "two words", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    texts = [t or "" for t in texts]
    counts = Counter(w for t in texts for w in set(t.split()))
    lexicon = {w for w, n in counts.items() if 0.002 * 43 <= n <= 0.2 * 43}

    def plain(text: str) -> list[int]:
        words = set(text.split())
        held = words & lexicon if len(words & lexicon) >= fingerprints.TERMS else words
        terms, out = [_hash(w.encode()) for w in held or [text]], []
        for series in range(fingerprints.SERIES):
            draws = sorted((_hash(t, series.to_bytes(4, "little")) % (1 << 64)) >> 1 for t in terms)
            end = 2 << int(math.log2(draws[: fingerprints.TERMS][-1] + 1))
            out.append(_hash(*[x for x in draws if x < end]))
        return out

    for r in fingerprints.edited_fingerprints(docs).collect():
        text, following = texts[r.doc_id], texts[(r.doc_id + 1) % len(texts)]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        own, changed = plain(text), plain(edited)
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == "-".join(f"{h % (1 << 64):016X}" for h in own)
        assert r.edited_fingerprint == "-".join(f"{h % (1 << 64):016X}" for h in changed)
        same = lambda other: (sum(map(int.__eq__, own, other)) / fingerprints.SERIES) ** (1 / fingerprints.MEAN_TERMS)
        assert r.near_edited == pytest.approx(same(changed)) and r.near_next == pytest.approx(same(plain(following)))


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 40, SOUNDS[name]), name) for i, name in enumerate(sorted(SOUNDS) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_languages(docs.where("doc_id < 90"))
    found = language.predict_language(docs.where("doc_id >= 90"), learned).collect()
    assert all(r.lang == r.lang_pred and not r.rejected and r.score > 0.9 for r in found)
    odd = {r.doc_id: r for r in language.predict_language(odd_docs, learned).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {3, 4, 5}
    strange = spark.createDataFrame([(1, "жшщ " * 30)], "doc_id long, text string")
    assert language.predict_language(strange, learned).first().rejected
    assert language.predict_language(docs, language.learn_languages(no_docs)).where("lang_pred = 'und'").count() == len(rows)
    assert language.predict_language(no_docs, learned).count() == 0


def test_a_language_in_two_scripts_is_learned_in_both(spark):
    rows = [(i, prose(i, 40, "жа ши щу ро ня" if i % 3 == 0 else SOUNDS["aa"]), "aa") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_languages(docs.where("doc_id < 60"), sample_chars=7000)
    assert language.predict_language(docs.where("doc_id >= 60"), learned).where("rejected").count() == 0


def test_an_unlearned_language_in_a_known_script_is_rejected(spark):
    rows = [(i, prose(i, 60, SOUNDS[name]), name) for i, name in enumerate(sorted(SOUNDS) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_languages(docs.where("lang <> 'bb'"))
    rejected = {r.lang: r.n for r in language.predict_language(docs, learned).where("rejected").groupBy("lang").agg(F.count("*").alias("n")).collect()}
    assert rejected.get("bb", 0) >= 36 and rejected.keys() == {"bb"}


def test_toxicity_of_unseen_texts(spark, odd_docs, no_docs):
    draw, rows = random.Random(3), []
    for i in range(600):
        words = prose(i, draw.randint(20, 200)).split()
        if toxic := i % 3 == 0:  # made-up insults with varying endings
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(["zzork", "krazzt"]) + draw.choice(["", "en", "ish"]))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id < 450"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 450"), model).collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.9
    assert {r.predicted for r in toxicity.score_toxicity(odd_docs, model).where("doc_id IN (3, 4, 5)").collect()} == {0}
    nothing = toxicity.learn_toxicity(docs.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, nothing).where("predicted = 1").count() == 0
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_secrets_are_told_from_other_long_words(spark, odd_docs, no_docs):
    draw, rows = random.Random(5), []
    for i in range(200):  # invented keys and numbers
        key = "".join(draw.choice("0123456789abcdef") for _ in range(40))
        rows.append((i, f'{prose(i, 9)} token = "{key}" end' if i % 2 else f"{prose(i, 9)} page {draw.randrange(10**15, 10**16)} end"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    findings, words = secrets.find_candidates(docs), secrets.dictionary(docs)
    labelled = findings.selectExpr("*", "cast(doc_id % 2 as int) label").where("doc_id < 150")
    found = secrets.score_findings(findings.where("doc_id >= 150"), secrets.learn_forest(labelled, words), words).collect()
    assert len(found) == 50 and all((r.score >= 0.5) == bool(r.doc_id % 2) for r in found)
    assert secrets.learn_forest(labelled.where("label = 0"), words) is None
    assert secrets.find_candidates(odd_docs).count() == secrets.find_candidates(no_docs).count() == 0


def test_every_key_of_a_word_is_a_candidate(spark):
    a, b = "wJalrXUtnFEMIbPxRfiCYzEXAMPLEKEY1", "abcd1234efgh5678ijkl=="  # invented keys
    texts = [f"so aws_secret_access_key={a} end", f'{{"first":"{a}","second_key":"{b}"}}', f"https://example.com/some/long/path?token={a}&n=1",
             f"API_KEY={b}", f"plain {a} prose", "a_long_name_without_digits 12", f"key_number_1_of_many={a}"]
    rows = secrets.find_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {i: [(r.candidate, r.before, r.after) for r in rows if r.doc_id == i] for i in range(len(texts))}
    assert got == {
        0: [(a, "so aws_secret_access_key=", " end")],
        1: [(a, ' {"first":"', '","second_key":"'), (b, a + '","second_key":"', '"} ')],
        2: [(a, " https://example.com/some/long/path?token=", "&n=1 ")],
        3: [(b, " API_KEY=", " ")],
        4: [(a, "plain ", " prose")],
        5: [],
        6: [("key_number_1_of_many", " ", "="), (a, "key_number_1_of_many=", " ")],
    }


@pytest.mark.parametrize("text, spans", [
    ("a.b@c.de, x@y", [(0, 0, 8)]),
    ("@a.b a@b.c.d@e.f", [(5, 0, 12)]),
    ("1.2.3.4 256.1.1.1 1.2.3", [(0, 1, 7)]),
    ("4111 1111-1111 1111 4111111111111112", []),
    ("pay 4111-1111 1111-1111.", [(4, 2, 23)]),
    ("é +1 (017) 555-7713 +12", [(2, 3, 19)]),
    ("", []),
])
def test_patterns(text, spans):
    assert personal_data.pattern_spans(text) == spans


def test_tagger_learns_and_adds_only_beside_patterns(spark, odd_docs, no_docs):
    draw, rows = random.Random(6), []
    for i in range(120):  # invented addresses
        rows.append((i, f"{prose(i, 12)} {prose(i, 1)}.{draw.randrange(99)}@mail{i % 9}.example.com {prose(i + 1, 12)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = personal_data.learn_tagger(docs.where("doc_id < 80"))
    unseen = [t for _, t in rows[80:]]
    found = personal_data.tagged_spans(unseen, tagger, personal_data.symbol_table())
    assert np.mean([f == personal_data.pattern_spans(t) for f, t in zip(found, unseen)]) > 0.8
    masked = personal_data.mask_personal_data(docs, tagger)
    assert masked.where("text LIKE '%@%' OR text NOT LIKE '% <email> %'").count() == 0
    assert personal_data.mask_personal_data(odd_docs, tagger).collect() == odd_docs.collect()
    assert personal_data.find_personal_data(no_docs, Tagger(31, 9)).count() == 0
