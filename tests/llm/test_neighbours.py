"""Nearest neighbours by inner product against an exhaustive search over made-up vectors."""

import numpy as np

from nudgescope.llm.neighbours import nearest

ROWS = "vec_id long, embedding array<float>, score string"


def _exact(vectors: dict[int, list[float]], query: int, k: int) -> list[tuple[int, float]]:
    own = np.array(vectors[query], dtype=np.float32).astype(float)
    scores = [(-float(np.array(v, dtype=np.float32).astype(float) @ own), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def _found(table, queries, **options) -> dict[int, list[tuple[int, float]]]:
    rows = nearest(table, queries, **options).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert len(found[r["query_id"]]) == r["rank"]
    return found


def test_recall_over_lengths_clusters_and_blocks(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 24))
    data = np.concatenate((rng.normal(size=(1500, 24)) * rng.uniform(0.2, 2, size=(1500, 1)),
                           centres[rng.integers(0, 5, 1500)] + 0.05 * rng.normal(size=(1500, 24))))
    vectors = dict(enumerate(data.tolist()))
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], ROWS)
    found = _found(table, table.where("vec_id % 20 = 0"), block_rows=700)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in _exact(vectors, q, 20)}) for q in range(0, 3000, 20)]
    assert np.mean(hits) >= 0.9 * 20
    for q in (0, 2000):
        assert all(abs(s - dict(_exact(vectors, q, 3000))[i]) < 1e-9 for i, s in found[q])


def test_equal_vectors_tie_by_id(spark):
    vectors = {i: [1.0, 0.0] for i in range(60)} | {60: [0.5, 0.5], 61: [2.0, 1.0]}
    table = spark.createDataFrame([(i, v, "") for i, v in vectors.items()], ROWS)
    found = _found(table, table.where("vec_id in (0, 40, 61)"), k=5)
    assert found == {q: _exact(vectors, q, 5) for q in (0, 40, 61)}


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, []), (8, [1.0]), (None, [1.0, 1.0]), (9, [-1.0, 0.5]), (9, [-1.0, 0.5])]
    table = spark.createDataFrame([(i, v, "") for i, v in rows], ROWS)
    # Fewer candidates than neighbours asked for: all of them are returned.
    assert _found(table, table) == {0: [(1, 5.0), (9, 0.0)], 1: [(0, 5.0), (9, -2.5)], 9: [(0, 0.0), (1, -2.5)]}
    assert _found(table.where("vec_id > 1 and vec_id < 8"), table) == {}
