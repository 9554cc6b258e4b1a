"""Periodic runs against a search of every period. The texts are made up for the tests."""

import random

import numpy as np

from nudgescope.llm.periodic_runs import find_runs, periodic_runs, run_report
from nudgescope.llm.shingles import scramble


def _runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, found by comparing the words with each shift of themselves."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _text(rng: random.Random) -> list[int]:
    words, kinds = [], rng.choice([1, 2, 5, 50])
    for _ in range(rng.randrange(8)):
        unit = [rng.randrange(kinds) for _ in range(rng.randrange(1, rng.choice([3, 8, 30])))]
        words += unit * rng.randrange(1, 7) + unit[: rng.randrange(len(unit))] + [0] * rng.choice([0, 0, 40]) + [1]
    return words


def test_all_runs_of_several_texts_at_once():
    rng = random.Random(1)
    for _ in range(400):
        texts = [_text(rng) for _ in range(3)]
        words = np.array([w for t in texts for w in t], dtype=np.uint64)
        expected, at = [], 0
        for text in texts:
            expected += [(s + at, n, p) for s, n, p in _runs(text)]
            at += len(text)
        found = find_runs(scramble(words + np.uint64(9)), np.repeat(np.arange(3), [len(t) for t in texts]))
        assert [tuple(r) for r in found.tolist()] == expected


def test_a_word_repeated_very_often_is_one_run():
    assert find_runs(np.ones(200_000, dtype=np.uint64), np.zeros(200_000, dtype=np.int64)).tolist() == [[0, 200_000, 1]]


def test_repeats_are_collapsed_and_odd_texts_kept(spark):
    texts = ["say  it\tagain " * 5 + "now", None, "", " \n", "No no no no no no", "ß " * 7, "one two three"]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    rows = {r["doc"]["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert [rows[i]["collapsed"] for i in range(7)] == ["say it again now", "", "", "", "No no no no no no", "ß", "one two three"]
    assert rows[0]["runs"] == [(0, 15, 3)] and rows[0]["doc"]["runs"] == "x"
    report = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert tuple(report[0])[1:6] == (1, 0, 15, 3, 5000) and tuple(report[1])[1:6] == (0, None, None, None, None)
    assert run_report(docs.limit(0)).collect() == []
