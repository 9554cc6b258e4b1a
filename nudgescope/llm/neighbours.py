"""Nearest neighbours by largest inner product, with multi-index hashing.

Every vector gets a code of up to 64 bits: the signs of its coordinates after a
rotation that is learned on a sample.  A code is cut into pieces of eight bits, and
each piece has an index of its own.  Two codes that differ in at most ``r`` bits are
close in one of the pieces at least, so probing every piece for close values finds
every code within the radius.  What is found is ranked by the vectors themselves.
The radius grows until codes beyond it are unlikely to hold a better neighbour.

Queries and candidates meet in blocks, so no task holds more than a block of either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nudgescope.llm.tables import read_table

NEIGHBOURS = 20
BLOCK_ROWS = 16_384
# The rotation is learned on at most this many vectors, chosen by a hash of their ids.
SAMPLE_ROWS = 10_000
CODE_BITS = 64
# Share of the better neighbours that a radius has to hold before a search may end there.
CONFIDENCE = 0.95
FIRST_RADII = (7, 15, 23)

_BIT_COUNTS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class Coder:
    """A learned rotation from vectors to binary codes.

    Candidates get one more coordinate that brings them all to the ``length`` of
    the longest, so that the largest inner product is the smallest angle.
    ``spread`` is how far codes stray from the share of bits that an angle
    predicts, in standard deviations.
    """

    rotation: np.ndarray
    length: float
    spread: float

    def encode(self, vectors: np.ndarray, candidates: bool) -> np.ndarray:
        """Codes as rows of bytes."""
        rest = np.zeros(len(vectors))
        if candidates:
            rest = np.sqrt(np.maximum(self.length**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
        return np.packbits(np.column_stack((vectors, rest)) @ self.rotation > 0, axis=1)

    def radius(self, cosine: float) -> int:
        """Bits within which codes of vectors at this angle or a smaller one are expected."""
        n, p = self.rotation.shape[1], np.arccos(np.clip(cosine, -1, 1)) / np.pi
        return int(np.ceil(n * p + self.spread * np.sqrt(n * p * (1 - p))))


def learn_rotation(sample: np.ndarray, length: float, bits: int = CODE_BITS, rounds: int = 30) -> Coder:
    """Turns the principal axes of the sample until its coordinates lie close to their signs."""
    rest = np.sqrt(np.maximum(length**2 - np.einsum("ij,ij->i", sample, sample), 0))
    points = np.column_stack((sample, rest))
    bits = min(bits, points.shape[1])
    axes = np.linalg.svd(points.T @ points)[0][:, :bits]
    laid = points @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(laid @ turn > 0, 1.0, -1.0).T @ laid)
        turn = (u @ v).T
    coder = Coder(axes @ turn, length, 0.0)

    # How the codes of near vectors in the sample differ from what their angle predicts.
    some = sample[:500]
    cosines = some @ sample.T / (np.linalg.norm(some, axis=1)[:, None] * length)
    near = np.argsort(-cosines, axis=1)[:, 1 : NEIGHBOURS + 1]
    own, other = coder.encode(some, candidates=False), coder.encode(sample, candidates=True)
    p = np.arccos(np.clip(np.take_along_axis(cosines, near, 1), -1, 1)) / np.pi
    differ = np.bitwise_count(own[:, None, :] ^ other[near]).sum(axis=2)
    stray = (differ - bits * p) / np.sqrt(np.maximum(bits * p * (1 - p), 0.25))
    return Coder(coder.rotation, length, float(max(np.quantile(stray, CONFIDENCE), 1.0)) if stray.size else 1.0)


class MultiIndex:
    """The codes of a block: for every piece and each of its 256 values, which codes have it."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.pieces = []
        for piece in codes.T:
            has = np.zeros((256, len(codes)), dtype=bool)
            has[piece, np.arange(len(codes))] = True
            self.pieces.append(np.packbits(has, axis=1))
        self._near: dict[tuple[int, int, int], np.ndarray] = {}

    def _probe(self, piece: int, value: int, radius: int) -> np.ndarray:
        """A bit for each code whose piece differs from ``value`` in at most ``radius`` bits."""
        key = (piece, value, radius)
        if key not in self._near:
            self._near[key] = np.bitwise_or.reduce(self.pieces[piece][_BIT_COUNTS[value] <= radius], axis=0)
        return self._near[key]

    def within(self, code: np.ndarray, low: int, high: int) -> np.ndarray:
        """The places of all codes that differ from ``code`` in more than ``low`` and at most ``high`` bits."""
        n = len(self.pieces)
        # If every piece differed in more bits than it is probed for, the sum would be over the radius.
        radii = [(high + 1 + k) // n - 1 for k in range(n)]
        found = np.zeros(self.pieces[0].shape[1], dtype=np.uint8)
        for piece, radius in enumerate(radii):
            if radius >= 0:
                found |= self._probe(piece, int(code[piece]), radius)
        places = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        differ = np.bitwise_count(self.codes[places] ^ code).sum(axis=1)
        return places[(differ > low) & (differ <= high)]


def _search(index: MultiIndex, vectors: np.ndarray, coder: Coder, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of the ``k`` nearest vectors of a block, ties at the end included."""
    code = coder.encode(query[None], candidates=False)[0]
    bits = 8 * index.codes.shape[1]
    places, scores = np.empty(0, dtype=np.int64), np.empty(0)
    low, high, steps = -1, FIRST_RADII[0], iter(FIRST_RADII[1:])
    while True:
        new = index.within(code, low, high)
        places, scores = np.append(places, new), np.append(scores, vectors[new] @ query)
        wanted = bits
        if len(places) >= k:
            last = np.partition(scores, len(scores) - k)[len(scores) - k]
            places, scores = places[scores >= last], scores[scores >= last]
            wanted = coder.radius(last / (np.linalg.norm(query) * coder.length))
        if min(wanted, bits) <= high:
            return places, scores
        low, high = high, min(wanted, next(steps, bits))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, block_rows: int = BLOCK_ROWS,
            sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, without the query's own row.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are missing, zero or have missing or non-finite components take
    no part, nor do those of another length than most.  Equal vectors are
    searched once and then each counted; of rows with one id, the least vector
    counts.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.

    The search is approximate: a neighbour is missed if its code lies outside
    the radius that its angle predicts.
    """
    def usable(table: DataFrame) -> DataFrame:
        parts = F.col("embedding")
        finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (table.where(F.col("vec_id").isNotNull() & finite & F.exists(parts, lambda x: x != 0))
                .groupBy("vec_id").agg(F.min(parts.cast("array<double>")).alias("embedding")))

    # Of equal vectors, a query needs those with the smallest ids, and one more as it may be among them.
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = (usable(vectors).withColumn("place", place).where(F.col("place") <= k + 1)
                .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).checkpoint())
    asked = usable(queries)
    result = "query_id long, vec_id long, score double"

    sizes = distinct.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("square"))
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    distinct, asked = (t.where(F.size("embedding") == common["size"]) for t in (distinct, asked))
    sample = distinct.select("embedding", F.xxhash64(F.col("ids")[0]).alias("h")).orderBy("h").limit(sample_rows)
    coder = learn_rotation(np.array([r["embedding"] for r in sample.collect()]), float(np.sqrt(common["square"])))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(asked) and len(block):
            rows, ids = _matrix(block, "embedding"), block.column("ids").to_pylist()
            index = MultiIndex(coder.encode(rows, candidates=True))
            for query_id, query in zip(asked.column("vec_id").to_pylist(), _matrix(asked, "embedding")):
                near = [(-score, i) for at, score in zip(*map(np.ndarray.tolist, _search(index, rows, coder, query, k + 1)))
                        for i in ids[at] if i != query_id]
                found += [(query_id, i, -score) for score, i in sorted(near)[:k]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), zip(*found)))) if found else pa.table(
            {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    n_blocks, n_asked = common["n"] // block_rows + 1, asked.count() // block_rows + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    asked = asked.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n_asked)).cast("int").alias("asked_block"), every(n_blocks).alias("block"))
    distinct = distinct.select("*", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(n_blocks)).cast("int").alias("block"), every(n_asked).alias("asked_block"))
    near = asked.groupBy("asked_block", "block").cogroup(distinct.groupBy("asked_block", "block")).applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
