"""Operators that compare texts with each other, checked against brute force on small made-up rows."""

import base64
import gzip
import hashlib
import os
import random
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pytest

from nudgescope.llm import near_duplicates, privacy, repeats, warc
from nudgescope.llm.components import connected_components
from nudgescope.llm.suffixes import sort_suffixes

LOWER = {i: i + 32 for i in range(65, 91)}


def make_docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2)] + [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    least = {n: n for edge in edges for n in edge if edge[0] != edge[1]}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(least) and dict(map(tuple, found)) == least
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def near_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one two", "One Two", "one two three four", "a b c d e", "a " * 50, "A " * 70]
    common = rng.choices(words, k=60)  # a passage that many texts share
    for n in (8, 30, 120, 400):
        base = rng.choices(words, k=n)
        for edits in [0, 0, *range(1, 14)]:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(common + rng.choices(words, k=rng.randrange(5, 80))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def brute_groups(texts):
    sets = []
    for text in texts:
        words = (text or "").translate(LOWER).split()
        sets.append({tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sets, group


@pytest.mark.parametrize("least_frequent", [3, 32])
def test_near_duplicates_match_all_pairs(spark, near_texts, monkeypatch, least_frequent):
    # A low limit makes most shingles frequent, so that prefixes are lengthened.
    monkeypatch.setattr(near_duplicates, "LEAST_FREQUENT", least_frequent)
    sets, group = brute_groups(near_texts)
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(make_docs(spark, near_texts)).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_one_document_of_each_group_stays(spark, near_texts):
    docs = make_docs(spark, near_texts)
    expected = sorted(set(brute_groups(near_texts)[1]))
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.where("doc_id > 100")))
    with_words = lambda ids: [i for i in ids if (near_texts[i] or "").split()]
    assert with_words(sorted(r.doc_id for r in kept.collect())) == with_words(expected)


def test_different_texts_stay_under_missing_and_repeated_ids(spark):
    texts = [f"text {i} tells of thing {i * i} and of nothing else at all" for i in range(6)]
    rows = [*((None, text) for text in texts[:3]), *((7, text) for text in texts[3:]), (None, texts[0]), (9, texts[1])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=lambda row: row[1]) == [(None, texts[0]), (9, texts[1]), (None, texts[2]), *((7, text) for text in texts[3:])]


def test_suffixes_are_sorted():
    rng = random.Random(6)
    for _ in range(100):
        text = "".join(rng.choices("ab", k=150))
        text = (text + text[:90] + text[20:80]).encode()
        depth = rng.choice([8, 40, 64])
        starts = np.array(rng.sample(range(len(text) - depth + 1), 120))
        classes = np.array([rng.randrange(2) for _ in starts])
        order, repeated = sort_suffixes(text, starts, classes, depth)
        keys = [(c, text[s:s + depth]) for c, s in zip(classes, starts)]
        assert [keys[i] for i in order] == sorted(keys)
        assert [Counter(keys)[k] > 1 for k in keys] == list(repeated)


@pytest.mark.parametrize("max_class", [20_000, 1])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, max_class):
    # With the low limit, large classes are compared by hashes instead of sorting.
    monkeypatch.setattr(repeats, "MAX_CLASS", max_class)
    rng = random.Random(7)
    base = "".join(rng.choices("abcdef ", k=900))
    texts = [None, "", "a" * 1500, "xy" * 700, base, base[:500] + "Q" + base[500:], base[100:] + base[:450], base, "é" * 300 + "x", "é" * 250,
             *(f"{i} {base[200:620]} {i * i}" for i in range(8)), "".join(rng.choices("abc", k=2000))]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[p:p + 400] for d in data for p in range(len(d) - 399))
    expected = []
    for d in data:
        gone = {q for p in range(len(d) - 399) if count[d[p:p + 400]] > 1 for q in range(p, p + 400)}
        expected.append((len(d), len(gone), sum(q - 1 not in gone for q in gone), hashlib.sha256(bytes(b for q, b in enumerate(d) if q not in gone)).hexdigest()))
    docs = make_docs(spark, texts)
    assert list(map(tuple, repeats.measure_repeats(docs).orderBy("doc_id").drop("doc_id").collect())) == expected
    cut = {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()}
    assert cut[0] is None and cut[2] == "" and cut[18] == texts[18]


def test_captures_are_read_back_whole(spark, tmp_path):
    # Made-up pages; one holds the text of a WARC record.
    pages = [(3, "http://a/x", "same"), (1, "http://a/y", "same"), (2, None, None), (5, "http://b/", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"), (4, "u\r\nv", "é" * 9), (6, "http://c/", ""), (None, "http://d/", "same")]
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path))
    assert captures.where("request is null or metadata is null or response is null").count() == 0
    rows = {r.page_id: r for r in warc.read_pages(captures).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[page_id].payload_bytes == len(payload)
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), 6: ("revisit", 2), None: ("revisit", 1)}
    assert all(r.payload_intact is not False for r in rows.values())


def test_records_have_the_headers_of_the_standard(spark, tmp_path):
    path = str(tmp_path / "archive")
    pages = spark.createDataFrame([(1, "http://a/", "same"), (2, "http://b/", "same")], "page_id long, url string, html string")
    warc.write_archive(pages, path, date=datetime(2026, 3, 1, 12, tzinfo=timezone.utc))
    records = [record for name in os.listdir(path) if name.endswith(".gz") for record in gzip.open(f"{path}/{name}").read().split(b"\r\n\r\n") if record.startswith(b"WARC/1.1\r\n")]
    assert len(records) == 6
    heads = [dict(line.split(": ", 1) for line in record.decode().split("\r\n")[1:]) for record in records]
    assert all({"WARC-Type", "WARC-Record-ID", "Content-Length"} <= set(h) and h["WARC-Date"] == "2026-03-01T12:00:00Z" for h in heads)
    assert len({h["WARC-Record-ID"] for h in heads}) == 6
    revisits = [h for h in heads if h["WARC-Type"] == "revisit"]
    assert [(h["WARC-Profile"], h["WARC-Refers-To-Target-URI"]) for h in revisits] == [(warc.REVISIT_PROFILE, "http://a/")]


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert privacy.sanitise(docs).columns == docs.columns and privacy.sanitise(docs).count() == 0
