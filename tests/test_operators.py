"""Dedup, stratified sampling and metrics on small frames with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nudgescope.operators import dedup, sampling


def test_dedup_first_keeps_smallest_order(spark):
    rows = [(3, "a", 1), (1, "a", 0), (2, "b", 1), (5, "b", 0), (4, None, 1), (6, None, 0)]
    df = spark.createDataFrame(rows, "line_no long, text string, label int")
    got = {r["text"]: (r["line_no"], r["label"]) for r in dedup.dedup_first(df).collect()}
    assert got == {"a": (1, 0), "b": (2, 1), None: (4, 1)}


def test_dedup_first_survives_repartitioning(spark):
    # one hot text holds most rows
    rows = [(i, "hot" if i % 3 else f"t{i}", i % 2) for i in range(3000)]
    df = spark.createDataFrame(rows, "line_no long, text string, label int")
    a = sorted(dedup.dedup_first(df).collect())
    b = sorted(dedup.dedup_first(df.repartition(13)).collect())
    assert a == b
    assert dict((r["text"], r["line_no"]) for r in a)["hot"] == 1


def test_dedup_with_sources(spark):
    parts = [
        spark.createDataFrame([(2, "x", 0, "c0", "s_b"), (1, "x", 1, "c1", "s_b")],
                              "line_no long, text string, label int, category string, source string"),
        spark.createDataFrame([(0, "x", 1, "c2", "s_a"), (0, "y", 1, None, "s_a")],
                              "line_no long, text string, label int, category string, source string"),
    ]
    u = dedup.union_ranked(parts, ["line_no", "text", "label", "category", "source"])
    got = {r["text"]: r for r in dedup.dedup_with_sources(u).collect()}
    assert got["x"]["line_no"] == 1 and got["x"]["label"] == 1 and got["x"]["source"] == "s_a; s_b"
    assert got["y"]["source"] == "s_a"


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({0: 3, 1: 7}) == {0: 1, 1: 1}
    q = sampling.largest_remainder_quotas({"a": 11, "b": 6, "c": 1})
    assert sum(q.values()) == 4


def test_stratified_split_exact_and_complete(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "line_no long, label int")
    out = sampling.stratified_split(df, "label", "line_no", seed=42).cache()
    assert out.count() == 1000
    assert out.select("line_no").distinct().count() == 1000
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    quotas = sampling.largest_remainder_quotas({1: 142, 0: 858})
    assert counts[(1, "test")] == quotas[1] and counts[(0, "test")] == quotas[0]
    again = sampling.stratified_split(df.repartition(5), "label", "line_no", seed=42)
    assert sorted(again.collect()) == sorted(out.collect())


def test_stratified_folds_balanced(spark):
    rows = [(i, i % 3) for i in range(503)]
    df = spark.createDataFrame(rows, "line_no long, label int")
    sizes = {}
    for r in sampling.stratified_folds(df, "label", "line_no", k=5).groupBy("label", "fold").count().collect():
        sizes.setdefault(r["label"], []).append(r["count"])
    for per_class in sizes.values():
        assert len(per_class) == 5 and max(per_class) - min(per_class) <= 1


def test_head_per_class(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(10)] + [(99, 2)], "line_no long, label int")
    got = sampling.head_per_class(df, "label", "line_no", 3).collect()
    by = {}
    for r in got:
        by.setdefault(r["label"], []).append(r["line_no"])
    assert {k: sorted(v) for k, v in by.items()} == {0: [0, 2, 4], 1: [1, 3, 5], 2: [99]}
