"""Near-duplicate texts: an exact set-similarity join on word shingles with adaptive prefixes.

Two texts are linked if their sets of five-word shingles have a Jaccard
similarity of 0.75 or more.  Shingles are ordered from rare to frequent.  Linked
texts then share at least one shingle among the first quarter of either set (the
prefix), and at least ``k`` if both prefixes are ``k - 1`` shingles longer.  A text
with frequent shingles in its prefix would meet many others, so its prefix is
lengthened as long as the demand for more shared shingles lowers the estimated
number of texts to compare.

Where a shared shingle stands in the two sets bounds how many more they can
share, so a text with many rare shingles of its own does not meet those it has only
frequent ones in common with.

Groups of copies are never expanded into pairs.  Texts with equal sets are one
node.  Among the nodes with a shingle, the one with the most common wording is its hub.
Every node is first compared with its hubs, which already connects most groups of near
copies.  Only texts that share a shingle and are not connected by then are paired with
each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nudgescope.llm.components import connected_components
from nudgescope.llm.shingles import SPACED_WORDS, blocks, read_words, scramble
from nudgescope.llm.tables import join_small, read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# Shingles counted at once in a task; those in three texts or more of a chunk are counted over the corpus.
CHUNK_SHINGLES = 1_500_000
# The most frequent shingles go to every task, with the lowest count that keeps them below this many.
MAX_FREQUENT = 4_000_000
LEAST_FREQUENT = 32
# Every further shared shingle asked for loosens the bound on what follows it, so long sets are asked for more.
SHINGLES_PER_MATCH = 50
MAX_MATCHES = 12
# What it costs to compare two texts, in postings read.
COMPARE_COST = 50
# The smallest sketch of a set has two to the power of this many bits.
LEAST_SKETCH_BITS = 9


@dataclass
class ShingleSets:
    """The distinct shingles of some texts, as sorted hashes: those of text ``i`` are ``shingles[offsets[i]:offsets[i + 1]]``.

    ``nodes[i]`` is a number for the set as a whole; texts with equal sets share it.
    """

    shingles: np.ndarray
    offsets: np.ndarray
    nodes: np.ndarray

    def sketches(self) -> list[np.ndarray]:
        """For each text, whether its set has an odd number of shingles in each of as many classes as it has shingles.

        The number of classes is rounded up to a power of two.  Two sets
        differ in at least as many shingles as their sketches differ in bits.
        """
        sizes = np.diff(self.offsets)
        bits = 2 ** np.maximum(np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), LEAST_SKETCH_BITS)
        ends = np.cumsum(bits)
        classes = np.repeat(ends - bits, sizes) + (self.shingles & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
        odd = np.bincount(classes, minlength=ends[-1]) & 1
        return np.split(np.packbits(odd.astype(bool)).view(np.int64), ends[:-1] // 64)


def shingle_sets(texts: Iterable[str | None]) -> Iterator[ShingleSets]:
    """The shingle sets of texts, in blocks; a text of fewer words than a shingle is one shingle, an empty one has none."""
    for block in blocks(texts):
        words = read_words(block, SPACED_WORDS)
        n_words = np.diff(words.offsets)
        hashes, first = words.windows(SHINGLE_WORDS)
        for k in range(1, SHINGLE_WORDS):
            if (n_words == k).any():
                whole, at = words.windows(k)
                short = np.isin(at, words.offsets[:-1][n_words == k])
                hashes, first = np.append(hashes, whole[short]), np.append(first, at[short])
        order = np.argsort(first, kind="stable") if (n_words < SHINGLE_WORDS).any() else slice(None)
        hashes, first = hashes[order], first[order]
        offsets = np.searchsorted(first, words.offsets)
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[begin:end].sort()
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[offsets[offsets < len(hashes)]] = True
        distinct = hashes[new]
        offsets = np.append(0, np.cumsum(new))[offsets]
        sums = np.append(np.uint64(0), np.cumsum(scramble(distinct), dtype=np.uint64))[offsets]
        yield ShingleSets(distinct, offsets, scramble(sums[1:] - sums[:-1] + np.diff(offsets).astype(np.uint64)).view(np.int64))


def _describe():
    @F.pandas_udf("n_shingles long, node long, sketch array<long>")
    def describe(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.concat([pd.DataFrame({"n_shingles": np.diff(s.offsets), "node": s.nodes, "sketch": s.sketches()})
                             for s in shingle_sets(batch)])

    return describe


def _count_in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingles that three or more different texts of a chunk have, with their number of texts."""
    seen: set[int] = set()
    chunk: list[np.ndarray] = []

    def counted() -> pd.DataFrame:
        shingles, n = np.unique(np.concatenate(chunk), return_counts=True)
        return pd.DataFrame({"shingle": shingles[n > 2].view(np.int64), "n": n[n > 2]})

    for batch in batches:
        for sets in shingle_sets(batch["text"]):
            chunk.append(sets.shingles[np.repeat(_first_seen(sets, seen), np.diff(sets.offsets))])
            if sum(map(len, chunk)) > CHUNK_SHINGLES:
                yield counted()
                seen, chunk = set(), []
    if chunk:
        yield counted()


def _first_seen(sets: ShingleSets, seen: set[int]) -> np.ndarray:
    """Which texts have a set that is not among the seen ones yet; adds them."""
    new = np.zeros(len(sets.nodes), dtype=bool)
    for i, node in enumerate(sets.nodes.tolist()):
        if node not in seen:
            seen.add(node)
            new[i] = True
    return new


class Frequencies:
    """The frequent shingles and the number of texts that have them."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(shingles)
        self.shingles, self.counts = shingles[order], counts[order]
        self.sieve = np.zeros(1 << 22, dtype=bool)
        self.sieve[self.shingles >> np.uint64(42)] = True

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """The number of texts for each shingle, 0 for those that are not frequent."""
        counts = np.zeros(len(shingles), dtype=np.int64)
        maybe = np.flatnonzero(self.sieve[shingles >> np.uint64(42)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.shingles, shingles[maybe]), len(self.shingles) - 1)
            counts[maybe] = np.where(self.shingles[at] == shingles[maybe], self.counts[at], 0)
        return counts


def prefix(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles by which a text is looked up, rarest first, and how many of them a similar text shares.

    ``counts`` has the number of texts with each shingle, 0 for those that are not frequent.
    """
    least_shared = -(-SIMILAR_PERCENT * len(shingles) // 100)
    length = len(shingles) - least_shared + 1
    if not counts.any():
        return shingles[:length], 1
    order = np.lexsort((shingles, counts))
    postings = np.cumsum(counts[order])
    # A text that shares k shingles takes k postings, so at most postings / k texts are compared.
    matches = np.arange(1, min(MAX_MATCHES, 1 + len(shingles) // SHINGLES_PER_MATCH, least_shared) + 1)
    read = postings[length - 2 + matches]
    best = int(np.argmin(read + COMPARE_COST * read / matches))
    return shingles[order[: length + best]], best + 1


def traits(n_shingles: int, length: int, needed: int, counts: np.ndarray) -> np.ndarray:
    """What a text's postings say about it, one number for each of the ``length`` shingles of its prefix.

    From the highest bits: how common its wording is (11 bits), ``needed``
    (4), its number of shingles (24) and the largest set it can be similar to if
    this is one of the first ``needed`` shingles they share (24).  Larger numbers
    of shingles are cut to 24 bits, which rules out no pair.
    """
    common = min(int(100 * np.log1p(counts).mean()), 2**11 - 1)
    most_shared = n_shingles - np.arange(length) + needed - 1
    largest = (100 + SIMILAR_PERCENT) * most_shared // SIMILAR_PERCENT - n_shingles
    most = 2**24 - 1
    return (((common << 4 | needed) << 24 | min(n_shingles, most)) << 24) | np.clip(largest, 0, most)


def _may_match(x: str, y: str) -> Column:
    """Whether postings with these traits, under one shingle, can belong to similar sets."""
    largest = lambda name: F.col(name).bitwiseAND(2**24 - 1)
    size = lambda name: F.shiftright(name, 24).bitwiseAND(2**24 - 1)
    return (largest(x) >= size(y)) & (largest(y) >= size(x))


def _matches(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of those ``(x, y)`` that share as many shingles as one of both asks for.

    ``pairs`` has a row for each shared shingle, with the traits of both sides.
    """
    needed = lambda name: F.shiftright(name, 48).bitwiseAND(15)
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(
        F.count("*").alias("n"), F.min(F.least(needed("traits_x"), needed("traits_y"))).alias("needed")).where("n >= needed").select("a", "b")


def _look_up(frequencies: Broadcast):
    """Each text's node under the shingles of its prefix; equal sets are taken once a task."""
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for sets in shingle_sets(batch["text"]):
                counts = frequencies.value.of(sets.shingles)
                found = []
                new = _first_seen(sets, seen) & (np.diff(sets.offsets) > 0)
                for i in np.flatnonzero(new).tolist():
                    a, b = sets.offsets[i : i + 2].tolist()
                    keys, needed = prefix(sets.shingles[a:b], counts[a:b])
                    found.append((keys, np.full(len(keys), sets.nodes[i]), traits(b - a, len(keys), needed, counts[a:b])))
                if found:
                    keys, nodes, about = map(np.concatenate, zip(*found))
                    yield pd.DataFrame({"shingle": keys.view(np.int64), "node": nodes, "traits": about})

    return look_up


def _list_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for sets in shingle_sets(batch["text"]):
            yield pd.DataFrame({"node": sets.nodes, "shingles": np.split(sets.shingles.view(np.int64), sets.offsets[1:-1])})


def _frequencies(docs: DataFrame) -> Frequencies:
    counts = docs.select("text").mapInPandas(_count_in_chunks, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = counts.where(F.col("n") >= LEAST_FREQUENT).checkpoint()
    lowest = LEAST_FREQUENT
    while counts.where(F.col("n") >= lowest).count() > MAX_FREQUENT:
        lowest *= 2
    table = counts.where(F.col("n") >= lowest).toPandas()
    return Frequencies(table["shingle"].to_numpy(np.int64).view(np.uint64), table["n"].to_numpy(np.int64))


def _linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of the pairs ``(a, b)`` of nodes whose sets are similar.

    Sizes and sketches rule out most pairs before any set is fetched.
    """
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    # Sets of similar size have sketches of one length, or one is twice as long and is folded.
    fold = lambda x, y: F.when(F.size(x) > F.size(y), F.zip_with(
        F.slice(x, 1, F.size(y)), F.slice(x, F.size(y) + 1, F.size(y)), lambda p, q: p.bitwiseXOR(q))).otherwise(F.col(x))
    n_bits = F.aggregate(F.zip_with(fold("sketch_a", "sketch_b"), fold("sketch_b", "sketch_a"), lambda x, y: F.bit_count(
        F.coalesce(x, F.lit(0)).bitwiseXOR(F.coalesce(y, F.lit(0))))), F.lit(0), lambda n, k: n + k)
    most_apart = (F.col("n_a") + F.col("n_b")) * (100 - SIMILAR_PERCENT) / (100 + SIMILAR_PERCENT)
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").where(
        (100 * F.least("n_a", "n_b") >= SIMILAR_PERCENT * F.greatest("n_a", "n_b")) & (n_bits <= most_apart)).select("a", "b").checkpoint()
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = nodes.join(wanted, "node").select("doc.doc_id", "doc.text_hash", F.lit(True).alias("wanted"))
    found = join_small(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), texts, "doc_id", "text_hash").where("wanted")
    sets = found.select("text").mapInPandas(_list_sets, "node long, shingles array<long>").dropDuplicates(["node"])
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(first, "a").join(second, "b").where(
        100 * both >= SIMILAR_PERCENT * (F.size("x") + F.size("y") - both)).select("a", "b").checkpoint()


def group_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``group`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text`` and is read several times.  ``group``
    follows from the texts alone, so missing or repeated ids join nothing.  Texts
    without words have no shingles, and their group means nothing.  ``text_hash``
    is ``xxhash64(text)``; together with ``doc_id`` it names the row.

    Texts that other links have put into one group already are not compared, so
    there are groups but no numbers of links.
    """
    members = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _describe()(F.col("text")).alias("set")).select(
        "doc_id", "text_hash", "set.*").checkpoint()
    # One text stands for all with the same set.
    nodes = members.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
                                        F.min(F.struct("doc_id", "text_hash")).alias("doc"))
    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(docs))
    postings = docs.select("text").mapInPandas(_look_up(frequencies), "shingle long, node long, traits long")
    # The node with the most common wording comes last, so a shingle of one node alone has the same node at both ends.
    same = Window.partitionBy("shingle").orderBy("traits", "node").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = postings.withColumns({
        "first": F.first("node").over(same), "hub": F.last("node").over(same), "traits_hub": F.last("traits").over(same)}).where(
        "first != hub").select("shingle", "node", "traits", "hub", "traits_hub").distinct().checkpoint()

    # Hubs connect most groups; other pairs follow below where they are needed.
    hubs = _matches(shared.where((F.col("node") != F.col("hub")) & _may_match("traits", "traits_hub")).select(
        F.col("node").alias("x"), F.col("hub").alias("y"), F.col("traits").alias("traits_x"), F.col("traits_hub").alias("traits_y"))).checkpoint()
    links = _linked(hubs, docs, nodes)
    groups = connected_components(links)

    # Nodes that share a shingle and are not in one group yet.
    grouped = (shared.drop("traits_hub").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
               .join(groups.select(F.col("node").alias("hub"), F.col("component").alias("hub_component")), "hub", "left")
               .withColumn("hub_component", F.coalesce("hub_component", "hub")).checkpoint())
    apart = grouped.where("component != hub_component").select(
        "shingle", F.col("node").alias("x"), F.col("traits").alias("traits_x"), F.col("component").alias("component_x"))
    others = grouped.select("shingle", F.col("node").alias("y"), F.col("traits").alias("traits_y"), F.col("component").alias("component_y"),
                            (F.col("component") == F.col("hub_component")).alias("with_hub"))
    # Of two nodes that are both apart from the hub, each pair is taken once.
    met = apart.join(others, (apart["shingle"] == others["shingle"]) & (F.col("component_x") != F.col("component_y"))
                     & (F.col("with_hub") | (F.col("x") < F.col("y"))) & _may_match("traits_x", "traits_y"))
    more = _linked(_matches(met).join(hubs, ["a", "b"], "left_anti"), docs, nodes)

    groups = connected_components(links.union(more)).withColumnRenamed("component", "group")
    return members.join(groups, "node", "left").select("doc_id", "text_hash", "n_shingles", F.coalesce("group", "node").alias("group"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` for every row of ``docs``, which is read several times.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own
    included.  Texts without words have no links, not even with each other.
    """
    named = group_texts(docs)
    least = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1")
    return join_small(named, least.drop("n"), "group").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, with their columns, without all but one of each group of near duplicates.

    The one with the smallest ``doc_id`` stays, of several the one with the
    smallest text hash; a row that is repeated stays once.  Documents without
    words all stay.
    """
    found = group_texts(docs).checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    groups = found.where("n_shingles > 0").groupBy("group").agg(F.min(row).alias("kept"), F.count("*").alias("n")).where("n > 1")
    members = join_small(found.where("n_shingles > 0"), groups.drop("n"), "group").where("kept is not null")
    verdict = members.groupBy("doc_id", "text_hash").agg(
        F.first(row == F.col("kept")).alias("stays"), F.count("*").alias("n_rows"))
    judged = join_small(docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash")), verdict, "doc_id", "text_hash")
    repeated = judged.where("stays and n_rows > 1").dropDuplicates(["doc_id", "text_hash"])
    return judged.where("stays is null or (stays and n_rows = 1)").union(repeated).select("doc.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
