"""The prefix trie agrees with one built turn by turn. The conversations are made up for the tests."""

import hashlib
import random

import pytest

from nudgescope.llm.prefix_trie import trie_report

TURNS = "conv_id long, turn int, role string, text string, depth int, a string"


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, below = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for path in members:
        below[path] = [p for p in members if p[: len(path)] == path]
    rows = set()
    for path, ids in members.items():
        children = [p for p in below[path] if len(p) == len(path) + 1]
        leaves = [p for p in below[path] if not any(q[:-1] == p for q in below[path] if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below[path] if p)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        rows.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves),
                  saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _report(spark, conversations):
    rows = [(c, i, role, text, 7, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in trie_report(spark.createDataFrame(rows, TURNS), ids).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_branches_at_all_depths_and_copies(spark):
    rng, made = random.Random(5), {}
    for conv_id in range(120):
        # Most start like an earlier one and part from it somewhere, also inside a block of turns.
        base = made[rng.randrange(conv_id)] if conv_id and rng.random() < 0.8 else []
        made[conv_id] = base[: rng.randrange(len(base) + 1)] + [(rng.choice("ab"), rng.choice(["é", "no", ""])) for _ in range(rng.randrange(12))]
    made |= {1000 + i: made[7] for i in range(30)}
    assert _report(spark, made) == _trie(made)


def test_each_conversation_branches_off_the_one_before(spark):
    made = {i: [("user", str(k)) for k in range(i)] + [("user", "end")] for i in range(40)}
    assert _report(spark, made) == _trie(made)


def test_missing_values_ties_and_no_rows(spark):
    rows = [(1, None, None, None, 0, ""), (1, 2, "user", "b", 0, ""), (1, 2, "user", "a", 0, ""), (None, 1, "user", "lost", 0, ""),
            (2, 0, "", "", 0, ""), (2, 5, "user", "a", 0, ""), (2, 5, "user", "a", 0, "")]
    got = {tuple(r) for r in trie_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == _trie({1: [("", ""), ("user", "a"), ("user", "b")], 2: [("", ""), ("user", "a"), ("user", "a")]})
    assert trie_report(spark.createDataFrame([], TURNS)).collect() == []


@pytest.mark.parametrize("block_turns", [1, 3])
def test_block_length_does_not_matter(spark, block_turns):
    from nudgescope.llm.prefix_trie import build_trie
    rows = [(c, t, "user", str(t if t < c else -c), 0, "") for c in range(8) for t in range(10)]
    turns = spark.createDataFrame(rows, TURNS)
    assert sorted(build_trie(turns, block_turns=block_turns)[0].collect(), key=str) == sorted(build_trie(turns)[0].collect(), key=str)
