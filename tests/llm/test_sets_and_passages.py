"""Near duplicates, shared passages, components and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tests.llm.conftest import prose
from tickbars.llm import contamination, near_duplicates, passages
from tickbars.llm.graph import components
from tickbars.llm.spans import byte_chunks

SPACE = r"[^\x20\x09-\x0D]+"


def shingles(text, n=5):
    words = re.findall(SPACE, (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def linked(pairs, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def expected_groups(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = linked(pairs, sets)
    return {i: (len(sets[i]), root[i]) for i in sets}


def found_groups(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(df).collect() if r.doc_id is not None}


def test_near_duplicates_equal_brute_force_with_split_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "MOST_BLOCK", 4)
    draw, texts = random.Random(4), {}
    for group in range(4):
        words = prose(group, 90).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = "x" + str(draw.randrange(99))
            texts[len(texts)] = " ".join(copy)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found_groups(df) == expected_groups(texts)


def test_near_duplicates_of_odd_and_no_rows(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    assert found_groups(odd_docs) == expected_groups(texts)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_passages_of_fifty_words_are_found_and_others_are_not(spark):
    shared = prose(50, 51).split()
    edited = shared[:25] + ["other"] + shared[26:]
    around = lambda i, middle: " ".join([prose(1000 + i, 69), f"left{i}", *middle, f"right{i}", prose(2000 + i, 60)])
    docs = [(1, around(1, shared)), (2, around(2, shared)), (3, around(3, edited)), (4, around(4, shared[:30])), (5, around(5, [])), (6, None), (7, "")]
    rows = passages.shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    pairs = {(r.doc_id, r.other_id) for r in rows}
    assert {(2, 1), (3, 1)} <= pairs <= {(2, 1), (3, 1), (3, 2)}
    exact = next(r for r in rows if r.doc_id == 2)
    assert (exact.start, exact.end, exact.same_words) == (70, 121, 51)


def test_passages_are_found_though_earlier_documents_hold_parts_of_them(spark):
    docs = []
    for i in range(0, 80, 4):
        shared = prose(300 + i, 60).split()
        parts = [shared[:35], shared[-35:], shared, shared]
        docs += [(i + k, " ".join([prose(3000 + i + k, 40), *part, prose(4000 + i + k, 40)])) for k, part in enumerate(parts)]
    rows = passages.shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    whole = [(r.doc_id, r.other_id) for r in rows if r.start <= 40 and r.end >= 100]
    assert sorted(whole) == [(i + 3, i + 2) for i in range(0, 80, 4)]


def test_passages_of_odd_and_no_rows(odd_docs, no_docs):
    rows = passages.shared_passages(odd_docs).collect()
    assert {(r.doc_id, r.other_id) for r in rows} == {(1, 0), (2, 0), (8, 7)}
    assert passages.shared_passages(no_docs).count() == 0


def brute_hits(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    words, runs = split(text), defaultdict(set)
    for name, item in items:
        w = split(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            runs[tuple(w[i : i + window])].add(name)
    hit, names = set(), set()
    for n in {len(r) for r in runs}:
        for i in range(len(words) - n + 1):
            if found := runs.get(tuple(words[i : i + n])):
                hit |= set(range(i, i + n))
                names |= found
    return len(words), len(hit), sorted(map(str, names))


def test_benchmark_passages_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 60)  # several automata, one after another
    draw = random.Random(8)
    letters = lambda n: " ".join(draw.choice("abc") for _ in range(n))
    items = [(i, letters(n)) for i, n in enumerate([1 + 9, 12, 4, 25, 10, 0, 14])] + [(90, None)]
    docs = [(i, letters(n)) for i, n in enumerate([0, 3, 40, 80, 80])] + [(8, None)]
    found = contamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.withColumn("n_hit", contamination.n_hit()).collect()}
    assert got == {i: brute_hits(t, items) for i, t in docs}


def test_removing_benchmark_passages(spark, odd_docs):
    passage = prose(3, 20)
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = [(1, prose(5, 60) + " " + passage + ". End"), (2, passage), (3, "clean text"), (4, None)]
    kept = {r.doc_id: r.text for r in contamination.remove_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert kept == {1: prose(5, 60) + " . End", 3: "clean text", 4: None}
    assert contamination.remove_items(odd_docs, items.limit(0)).collect() == odd_docs.collect()


def test_sets_of_many_texts_need_memory_for_a_few():
    texts = pa.array([prose(i, 2000) for i in range(300)] + [None])
    ((_, _, units, offsets),) = byte_chunks(texts, 1 << 30)
    results, peaks = [], []
    for find in (lambda: near_duplicates._sets(units, offsets, 5), lambda: near_duplicates._sets_of_texts(texts, 5)):
        tracemalloc.start()
        results.append(find())
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert all(np.array_equal(a, b) for a, b in zip(*results, strict=True))
    assert peaks[1] < peaks[0] * 0.6


def test_the_search_for_items_is_sent_each_text_once(spark, monkeypatch):
    sent, plain = [], contamination.map_batches
    monkeypatch.setattr(contamination, "map_batches", lambda df, *rest: sent.append(df.schema.simpleString()) or plain(df, *rest))
    docs = spark.createDataFrame([(1, prose(1, 30)), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("i", prose(2, 12))], "item_id string, text string")
    assert sorted(contamination.remove_items(docs, items).collect()) == sorted(docs.collect())
    assert len(sent) == 2 and all(schema.count("text:") == 1 for schema in sent)
