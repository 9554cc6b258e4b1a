"""Seeded stratified splits and folds with exact per-class sizes.

A row's place within its class is a seeded hash (``md5`` of the seed and the
row key), which gives the same order in any engine.  Ranking a whole class in
one window would put each class in one task, so rows are first spread over
4,096 hash buckets: bucket sizes are counted, turned into running offsets on
that small table (classes x buckets rows, broadcast), and rows are ranked only
within their (class, bucket).  A row's rank in its class is its bucket offset
plus its rank in the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_HEX_DIGITS = 3


def _hash(key: str, seed: int):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def class_rank(df: DataFrame, class_col: str, key: str, seed: int = 42) -> DataFrame:
    """``df`` plus ``class_rank``: 0-based seeded rank of the row within its class."""
    hashed = df.withColumn("_h", _hash(key, seed)).withColumn(
        "_b", F.conv(F.substring("_h", 1, BUCKET_HEX_DIGITS), 16, 10).cast("int"))
    sizes = hashed.groupBy(class_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(class_col).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(class_col, "_b",
                           F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    in_bucket = Window.partitionBy(class_col, "_b").orderBy("_h", key)
    ranked = hashed.join(F.broadcast(offsets), [class_col, "_b"]).withColumn(
        "class_rank", F.col("_off") + F.row_number().over(in_bucket) - 1)
    return ranked.drop("_h", "_b", "_off")


def largest_remainder_quotas(class_counts: dict, fraction_num: int = 1,
                             fraction_den: int = 5) -> dict:
    """Test rows per class: ceil(f n) in total, shared by largest remainder of f n_c.

    Exact integer arithmetic; remainder ties go to the smaller class value.
    """
    n = sum(class_counts.values())
    total = -(-n * fraction_num // fraction_den)
    base = {c: (m * fraction_num) // fraction_den for c, m in class_counts.items()}
    left = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((class_counts[c] * fraction_num) % fraction_den), c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, class_col: str, key: str, seed: int = 42,
                     test_num: int = 1, test_den: int = 5) -> DataFrame:
    """``df`` plus ``split`` ('train' or 'test') with exact per-class test counts."""
    counts = {r[class_col]: int(r["n"]) for r in
              df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = largest_remainder_quotas(counts, test_num, test_den)
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    ranked = class_rank(df, class_col, key, seed)
    return ranked.withColumn(
        "split", F.when(F.col("class_rank") < quota[F.col(class_col)], F.lit("test"))
        .otherwise(F.lit("train"))).drop("class_rank")


def stratified_folds(df: DataFrame, class_col: str, key: str, k: int = 5,
                     seed: int = 42) -> DataFrame:
    """``df`` plus ``fold`` in 0..k-1; fold sizes within a class differ by at most one."""
    ranked = class_rank(df, class_col, key, seed)
    return ranked.withColumn("fold", (F.col("class_rank") % k).cast("int")).drop("class_rank")


def head_per_class(df: DataFrame, class_col: str, order_col: str, n: int) -> DataFrame:
    """The first ``n`` rows of each class by ``order_col``.

    The rank filter becomes a per-partition group limit before the shuffle, so
    at most ``n`` rows per class leave each partition.
    """
    w = Window.partitionBy(class_col).orderBy(order_col)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
