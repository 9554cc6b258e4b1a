"""Decision trees and random forests over sparse features.

Term weights are zero nearly everywhere.  MLlib's trees hold a bin for every
feature of a row and count every bin at every open node, so most of their time
and memory goes into zeros.  Here only the weights of a row are counted; what a
node's rows lack in them is zero.  All trees grow together, one level in a pass,
until a node has so few rows that one task can grow all that is below it.  The
last pass does so for all small nodes; over a small table it is the only one.

The finished trees are stored in MLlib's form and score as its models do.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.session import work_dir

MAX_BINS = 32
# Rows whose bins are spread out at a time, to look them up by feature.
ROWS_AT_ONCE = 2000
# A node is small when its rows have about so many features in all.
FEATURES_AT_HAND = 500_000


def _thresholds(rows: DataFrame, width: int) -> np.ndarray:
    """For every feature up to 31 ascending thresholds between zero and its quantiles, the rest infinite."""
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("features")
            found = np.column_stack((vectors.field("indices").flatten().to_numpy(), vectors.field("values").flatten().to_numpy().round(4)))
            found, n = np.unique(found, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].astype(np.int32)), pa.array(found[:, 1]), pa.array(n)], names=["feature", "x", "n"])

    fractions = F.array(*[F.lit(i / (MAX_BINS - 2)) for i in range(MAX_BINS - 1)])
    found = rows.select("features").mapInArrow(values, "feature int, x double, n long").where("x > 0").groupBy("feature").agg(
        F.percentile("x", fractions, F.col("n")).alias("x")).toArrow()
    out = np.full((width, MAX_BINS - 1), np.inf)
    out[:, 0] = 0
    for feature, quantiles in zip(found.column("feature").to_numpy(), found.column("x").to_numpy()):
        distinct = np.append(0, np.unique(quantiles))
        out[feature, :len(distinct) - 1] = (distinct[1:] + distinct[:-1]) / 2
    return out


def _binned(rows: DataFrame, key: str, thresholds: np.ndarray) -> DataFrame:
    """``(label, draw, features, bins)``: the features above zero of every row, and a number drawn for it from its key."""
    sent = rows.sparkSession.sparkContext.broadcast(thresholds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("features")
            indices, x = vectors.field("indices"), vectors.field("values").flatten().to_numpy()
            columns = indices.flatten().to_numpy()
            bins = (sent.value[columns] < x[:, None]).sum(axis=1).astype(np.int32)
            offsets = pa.array(np.append(0, np.cumsum(np.diff(indices.offsets.to_numpy()))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label_index").cast(pa.int32()), batch.column("draw"), pa.ListArray.from_arrays(offsets, pa.array(columns)),
                 pa.ListArray.from_arrays(offsets, pa.array(bins))], names=["label", "draw", "features", "bins"])

    return rows.select("features", "label_index", F.xxhash64(F.col(key)).alias("draw")).mapInArrow(
        run, "label int, draw long, features array<int>, bins array<int>")


def _times_drawn(draws: np.ndarray, n_trees: int, seed: int) -> np.ndarray:
    """How often each tree's bootstrap sample has each row: Poisson numbers that depend on the row and the tree alone."""
    mixed = draws.astype(np.uint64)[:, None] + np.random.default_rng(seed).integers(2**63, size=n_trees, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    share = (mixed ^ (mixed >> np.uint64(31))) / 2.0**64
    return np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)]), share)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, n, minlength=len(found))


def gini(counts: np.ndarray) -> np.ndarray:
    """The Gini impurity of each row of class counts; 0 for no rows at all."""
    n = counts.sum(axis=1)
    left = np.where(n > 0, 1.0, 0.0)
    for own in counts.T:
        left = left - (own / np.maximum(n, 1)) ** 2
    return left


class _Trees:
    """All trees as arrays over their nodes: the roots first, then level by level, the two children of a node side by side."""

    def __init__(self, totals: np.ndarray):
        n = len(totals)
        self.totals, self.tree = totals, np.arange(n)
        self.feature, self.bin, self.child, self.gain = np.zeros(n, np.int32), np.zeros(n, np.int32), np.full(n, -1, np.int32), np.full(n, -1.0)

    def split(self, nodes: np.ndarray, features: np.ndarray, bins: np.ndarray, gains: np.ndarray, right: np.ndarray) -> None:
        """Gives nodes two children: rows whose feature is in a lower bin than the named one go left."""
        self.feature[nodes], self.bin[nodes], self.gain[nodes] = features, bins, gains
        self.child[nodes] = len(self.child) + 2 * np.arange(len(nodes))
        new = 2 * len(nodes)
        self.totals = np.concatenate((self.totals, np.stack((self.totals[nodes] - right, right), axis=1).reshape(new, -1)))
        self.tree = np.append(self.tree, np.repeat(self.tree[nodes], 2))
        self.feature, self.bin = np.append(self.feature, np.zeros(new, np.int32)), np.append(self.bin, np.zeros(new, np.int32))
        self.child, self.gain = np.append(self.child, np.full(new, -1, np.int32)), np.append(self.gain, np.full(new, -1.0))

    def slots(self, nodes: np.ndarray) -> np.ndarray:
        """For every node its place in ``nodes``, or -1."""
        out = np.full(len(self.child), -1, np.int32)
        out[nodes] = np.arange(len(nodes))
        return out

    def graft(self, nodes: np.ndarray, first: np.ndarray, part: np.ndarray, number: np.ndarray, tree: np.ndarray, feature: np.ndarray,
              bins: np.ndarray, child: np.ndarray, gain: np.ndarray, totals: np.ndarray) -> None:
        """Puts trees in place of leaves.  They come in parts; the trees of a part stand for ``nodes`` from its ``first`` on."""
        root = number < np.diff(first)[part]
        # The new nodes stand behind the old ones, without the roots.
        place = np.where(root, nodes[np.minimum(first[part] + number, len(nodes) - 1)], len(self.child) + np.cumsum(~root) - 1)
        start = np.searchsorted(part, part)
        child = np.where(child >= 0, place[start + np.maximum(child, 0)], -1)
        top = place[root]
        self.feature[top], self.bin[top], self.child[top], self.gain[top] = feature[root], bins[root], child[root], gain[root]
        self.tree = np.append(self.tree, self.tree[nodes[first[part] + tree]][~root])
        self.feature, self.bin = np.append(self.feature, feature[~root]), np.append(self.bin, bins[~root])
        self.child, self.gain = np.append(self.child, child[~root]), np.append(self.gain, gain[~root])
        self.totals = np.concatenate((self.totals, totals[~root]))

    def prune(self) -> None:
        """Joins leaves that predict the same class into one, from the bottom up, and drops what is below it."""
        predicted = self.totals.argmax(axis=1)
        while True:
            inner = np.flatnonzero(self.child >= 0)
            left = self.child[inner]
            same = (self.child[left] < 0) & (self.child[left + 1] < 0) & (predicted[left] == predicted[left + 1])
            if not same.any():
                break
            self.child[inner[same]], self.gain[inner[same]] = -1, -1
        kept = np.zeros(len(self.child), bool)
        level = np.arange(self.tree.max() + 1)
        while len(level):
            kept[level] = True
            left = self.child[level][self.child[level] >= 0]
            level = np.concatenate((left, left + 1))
        number = np.cumsum(kept) - 1
        self.child = np.where(self.child >= 0, number[self.child], -1)
        for name in ("totals", "tree", "feature", "bin", "child", "gain"):
            setattr(self, name, getattr(self, name)[kept])


def _feature_order(n_nodes: int, width: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A step and a start for each node: steps of one length around the circle of features reach each of them once; the first ones are tried."""
    lengths = np.arange(1, width + 1)
    lengths = lengths[np.gcd(lengths, width) == 1]
    return rng.choice(lengths, n_nodes), rng.integers(width, size=n_nodes)


def _counted(at: np.ndarray, column: np.ndarray, bins: np.ndarray, label: np.ndarray, weight: np.ndarray,
             order: tuple[np.ndarray, np.ndarray], width: int, n_tried: int, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows by node, tried feature, bin and class, from the features of rows at the nodes ``at``."""
    tried = bins > 0
    if n_tried < width:
        step, start = order
        tried &= (column * step[at] + start[at]) % width < n_tried
    at, column, bins = at[tried].astype(np.int64), column[tried], bins[tried]
    return _summed(((at * width + column) * MAX_BINS + bins) * n_classes + label[tried], weight[tried])


def _best_cuts(key: np.ndarray, n: np.ndarray, totals: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The best split of each node, where any helps, from counts as ``_counted`` returns them: ``(slot, gain, feature, bin, right)``."""
    n_classes = totals.shape[1]
    bins, which = np.unique(key // n_classes, return_inverse=True)
    own = np.bincount(which * n_classes + key % n_classes, n, minlength=len(bins) * n_classes).reshape(-1, n_classes)
    place, bins = np.divmod(bins, MAX_BINS)
    # A row of ``right`` has the rows in this bin of the feature or a higher one.
    total = np.cumsum(own[::-1], axis=0)[::-1]
    last = np.append(np.flatnonzero(np.diff(place)), len(place) - 1)
    after = np.vstack((total, np.zeros(n_classes)))[last + 1]
    right = total - np.repeat(after, np.diff(np.append(-1, last)), axis=0)
    slot, feature = np.divmod(place, width)
    whole = totals[slot]
    share = lambda part: part.sum(axis=1) / whole.sum(axis=1)
    gain = gini(whole) - share(whole - right) * gini(whole - right) - share(right) * gini(right)
    # Of the thresholds between two bins that have rows, the lowest is taken.
    bins = np.where(np.append(True, np.diff(place) > 0), 0, np.append(0, bins[:-1])) + 1
    order = np.lexsort((bins, feature, -gain, slot))
    order = order[np.append(True, np.diff(slot[order]) > 0)]
    order = order[gain[order] > 1e-12]
    return slot[order], gain[order], feature[order], bins[order], right[order]


def _at_nodes(batches: Iterator[pa.RecordBatch], trees: tuple[np.ndarray, ...], slot_of: np.ndarray, width: int, draw) -> Iterator[tuple[np.ndarray, ...]]:
    """Where rows stand in all trees: ``(slot, label, weight, lengths, columns, bins)``, without those whose node has no slot.

    The last two hold the features of one row after the other, ``lengths`` says how many each has.
    """
    feature, cut, child = trees
    for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
        column, bins = (batch.column(c).flatten().to_numpy() for c in ("features", "bins"))
        ends = np.append(0, np.cumsum(np.diff(batch.column("features").offsets.to_numpy())))
        label, n_own = batch.column("label").to_numpy(), np.diff(ends)
        spread = np.zeros((batch.num_rows, width), np.uint8)
        spread[np.repeat(np.arange(batch.num_rows), n_own), column] = bins
        times = draw(batch.column("draw").to_numpy())
        row, node = np.nonzero(times)
        weight = times[row, node]
        going = np.flatnonzero(child[node] >= 0)
        while len(going):
            at = node[going]
            node[going] = child[at] + (spread[row[going], feature[at]] >= cut[at])
            going = going[child[node[going]] >= 0]
        slot = slot_of[node]
        row, slot, weight = row[slot >= 0], slot[slot >= 0], weight[slot >= 0]
        entry = np.arange(n_own[row].sum()) + np.repeat(ends[row] - np.append(0, np.cumsum(n_own[row]))[:-1], n_own[row])
        yield slot, label[row], weight, n_own[row], column[entry], bins[entry]


def _best_splits(rows: DataFrame, trees: _Trees, nodes: np.ndarray, width: int, n_tried: int, draw, rng: np.random.Generator) -> pa.Table:
    """The best split of each of some nodes, where any split helps: ``(slot, gain, feature, bin, right)``.

    ``slot`` is the node's place in ``nodes``, ``right`` the rows of each class that go right.
    """
    n_classes = trees.totals.shape[1]
    context = rows.sparkSession.sparkContext
    sent = context.broadcast(((trees.feature, trees.bin, trees.child), trees.slots(nodes), _feature_order(len(nodes), width, rng)))
    sent_totals = context.broadcast(trees.totals[nodes])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown, slot_of, order = sent.value
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0)]
        for slot, label, weight, n_own, column, bins in _at_nodes(batches, grown, slot_of, width, draw):
            key, n = _counted(np.repeat(slot, n_own), column, bins, np.repeat(label, n_own), np.repeat(weight, n_own), order, width, n_tried, n_classes)
            keys.append(key)
            counts.append(n)
        key, n = _summed(np.concatenate(keys), np.concatenate(counts))
        yield pa.RecordBatch.from_arrays([pa.array(key // (MAX_BINS * n_classes)), pa.array(key), pa.array(n)], names=["place", "key", "n"])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        slot, gain, feature, bins, right = _best_cuts(*(np.concatenate([b.column(c).to_numpy() for b in found]) for c in ("key", "n")), sent_totals.value, width)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(gain), pa.array(-feature), pa.array(bins), _lists(right)],
                                         names=["slot", "gain", "before", "bin", "right"])

    splits = rows.mapInArrow(count, "place long, key long, n double").repartition("place").mapInArrow(
        best, "slot long, gain double, before long, bin long, right array<double>")
    out = splits.groupBy("slot").agg(F.max(F.struct("gain", "before", "bin", "right")).alias("best")).select(
        "slot", "best.gain", (-F.col("best.before")).alias("feature"), "best.bin", "best.right").toArrow().sort_by("slot")
    sent.destroy()
    sent_totals.destroy()
    return out


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel()))


def _grown(totals: np.ndarray, levels: np.ndarray, node: np.ndarray, label: np.ndarray, weight: np.ndarray, owner: np.ndarray,
           column: np.ndarray, bins: np.ndarray, width: int, n_tried: int, rng: np.random.Generator) -> _Trees:
    """Whole trees over rows that are all at hand, each with as many ``levels`` as it may have.

    ``node`` is the tree of each row, ``owner`` the row of each feature.
    """
    trees, level = _Trees(totals), 0
    for depth in range(levels.max()):
        nodes = level + np.flatnonzero((trees.totals[level:] > 0).sum(axis=1) > 1)
        nodes = nodes[levels[trees.tree[nodes]] > depth]
        level = len(trees.child)
        if not len(nodes):
            break
        slot = trees.slots(nodes)[node]
        open_rows = slot >= 0
        left = open_rows[owner]
        owner, column, bins = (np.cumsum(open_rows) - 1)[owner[left]], column[left], bins[left]
        node, slot, label, weight = node[open_rows], slot[open_rows], label[open_rows], weight[open_rows]
        key, n = _counted(slot[owner], column, bins, label[owner], weight[owner], _feature_order(len(nodes), width, rng), width, n_tried, totals.shape[1])
        if not len(key):
            break
        slot, gain, feature, cut, right = _best_cuts(key, n, trees.totals[nodes], width)
        if not len(slot):
            break
        trees.split(nodes[slot], feature, cut, gain, right)
        at = node[owner]
        higher = np.zeros(len(node), np.int32)
        higher[owner[(column == trees.feature[at]) & (bins >= trees.bin[at])]] = 1
        node = np.where(trees.child[node] >= 0, trees.child[node] + higher, node)
    trees.prune()
    return trees


def _finish(rows: DataFrame, trees: _Trees, nodes: np.ndarray, levels: np.ndarray, limit: int, width: int, n_tried: int, draw, seed: int) -> None:
    """Grows all that is below some small nodes in one pass: the rows of a few nodes meet in a task, about ``limit`` of them."""
    n_classes, sizes = trees.totals.shape[1], trees.totals[nodes].sum(axis=1)
    group = ((np.cumsum(sizes) - sizes) // limit).astype(np.int64)
    group = np.unique(group, return_inverse=True)[1]
    first = np.searchsorted(group, np.arange(group[-1] + 2))
    context = rows.sparkSession.sparkContext
    sent = context.broadcast(((trees.feature, trees.bin, trees.child), trees.slots(nodes), group, first, trees.totals[nodes], levels))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown, slot_of, group, *_ = sent.value
        for slot, label, weight, n_own, column, bins in _at_nodes(batches, grown, slot_of, width, draw):
            # A row of the result has all rows of a group.
            order = np.argsort(group[slot], kind="stable")
            ends = np.append(0, np.cumsum(n_own))
            entry = np.arange(len(column)) + np.repeat(ends[order] - np.append(0, np.cumsum(n_own[order]))[:-1], n_own[order])
            found, at = np.unique(group[slot[order]], return_index=True)
            at = np.append(at, len(order))
            lists = lambda ends, values: pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(values.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), *[lists(at, v[order]) for v in (slot, label, weight, n_own)],
                 lists(np.append(0, np.cumsum(n_own[order]))[at], column[entry] * MAX_BINS + bins[entry])],
                names=["part", "slot", "label", "weight", "n", "features"])

    def grow(table: pa.Table) -> pa.Table:
        _, _, _, first, totals, levels = sent.value
        part = table.column("part")[0].as_py()
        slot, label, weight, n_own, features = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("slot", "label", "weight", "n", "features"))
        own = slice(first[part], first[part + 1])
        column, bins = np.divmod(features.astype(np.int64), MAX_BINS)
        grown = _grown(totals[own], levels[own], slot - first[part], label, weight, np.repeat(np.arange(len(slot)), n_own), column, bins,
                       width, n_tried, np.random.default_rng((seed, part)))
        n = len(grown.child)
        return pa.table({"part": np.full(n, part), "number": np.arange(n), "tree": grown.tree.astype(np.int64), "feature": grown.feature.astype(np.int32),
                         "bin": grown.bin.astype(np.int32), "child": grown.child.astype(np.int64), "gain": grown.gain, "totals": _lists(grown.totals)})

    tasks = min(int(group[-1]) + 1, 4 * context.defaultParallelism)
    found = rows.mapInArrow(gather, "part long, slot array<int>, label array<int>, weight array<int>, n array<int>, features array<int>").repartition(
        tasks, "part").groupBy("part").applyInArrow(
        grow, "part long, number long, tree long, feature int, bin int, child long, gain double, totals array<double>").toArrow().sort_by(
        [("part", "ascending"), ("number", "ascending")])
    sent.destroy()
    part, number, tree, feature, bins, child, gain = (found.column(c).to_numpy() for c in ("part", "number", "tree", "feature", "bin", "child", "gain"))
    totals = found.column("totals").combine_chunks().flatten().to_numpy().reshape(-1, n_classes)
    trees.graft(nodes, first, part, number, tree, feature, bins, child, gain, totals)


def fit_trees(rows: DataFrame, n_classes: int, key: str, max_depth: int, n_trees: int | None = None, seed: int = 42) -> RandomForestClassificationModel:
    """One Gini tree over all rows and features or, with ``n_trees``, a forest.  Sister leaves that agree are one.

    ``rows`` has ``key``, sparse ``features`` without negative values and ``label_index``.
    A forest's trees grow on bootstrap samples, and each split tries as many features as
    the square root of their number.  The same rows give the same trees, however they are
    partitioned.
    """
    spark = rows.sparkSession
    width = rows.select("features").first()[0].size
    thresholds = _thresholds(rows, width)
    table = _binned(rows, key, thresholds).cache()
    draw = (lambda draws: _times_drawn(draws, n_trees, seed)) if n_trees else (lambda draws: np.ones((len(draws), 1), int))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times, label = draw(batch.column("draw").to_numpy()), batch.column("label").to_numpy()
            n = np.stack([times[label == c].sum(axis=0) for c in range(n_classes)], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n.size)), pa.array(n.ravel())], names=["place", "n"])

    try:
        found = table.select("label", "draw").mapInArrow(sizes, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        totals = np.zeros((n_trees or 1) * n_classes)
        totals[found.column("place").to_numpy()] = found.column("n").to_numpy()
        trees, rng = _Trees(totals.reshape(-1, n_classes)), np.random.default_rng(seed)
        n_tried = math.ceil(math.sqrt(width)) if n_trees else width
        limit = max(1, int(FEATURES_AT_HAND / max(1, table.agg(F.avg(F.size("features"))).first()[0] or 1)))
        level, small, levels = 0, [np.zeros(0, int)], [np.zeros(0, int)]
        for depth in range(max_depth):
            nodes = level + np.flatnonzero((trees.totals[level:] > 0).sum(axis=1) > 1)
            level = len(trees.child)
            is_small = trees.totals[nodes].sum(axis=1) <= limit
            small.append(nodes[is_small])
            levels.append(np.full(is_small.sum(), max_depth - depth))
            nodes = nodes[~is_small]
            if not len(nodes):
                break
            splits = _best_splits(table, trees, nodes, width, n_tried, draw, rng)
            if not len(splits):
                break
            slot, feature, bins, gain = (splits.column(c).to_numpy() for c in ("slot", "feature", "bin", "gain"))
            trees.split(nodes[slot], feature, bins, gain, np.stack(splits.column("right").to_numpy()))
        if sum(map(len, small)):
            _finish(table, trees, np.concatenate(small), np.concatenate(levels), limit, width, n_tried, draw, seed)
    finally:
        table.unpersist()
    trees.prune()
    return _as_model(spark, trees, thresholds, max_depth)


def _as_model(spark: SparkSession, trees: _Trees, thresholds: np.ndarray, max_depth: int) -> RandomForestClassificationModel:
    """The trees as a model of MLlib, which reads them from the files it would store them in."""
    # A tree's nodes are numbered on their own, in the same order.
    order = np.argsort(trees.tree, kind="stable")
    n_trees, n_classes = trees.tree.max() + 1, trees.totals.shape[1]
    sizes = np.bincount(trees.tree)
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inner, n = trees.child >= 0, trees.totals.sum(axis=1)
    child = np.where(inner, trees.child, 0)
    columns = {
        "tree": trees.tree.astype(np.int32), "id": number, "prediction": trees.totals.argmax(axis=1).astype(float),
        "impurity": gini(trees.totals), "n": n.astype(np.int64), "gain": trees.gain,
        "left": np.where(inner, number[child], -1).astype(np.int32), "right": np.where(inner, number[np.minimum(child + 1, len(child) - 1)], -1).astype(np.int32),
        "feature": np.where(inner, trees.feature, -1).astype(np.int32), "threshold": thresholds[trees.feature, np.maximum(trees.bin - 1, 0)]}
    stats = pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * n_classes, pa.array(trees.totals.ravel()))
    nodes = spark.createDataFrame(pa.table({**columns, "stats": stats}))
    split = F.struct(F.col("feature").alias("featureIndex"), F.when(F.col("feature") >= 0, F.array("threshold")).otherwise(
        F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    node = F.struct("id", "prediction", "impurity", F.col("stats").alias("impurityStats"), F.col("n").alias("rawCount"), "gain",
                    F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split"))

    def described(kind: str, **size) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.classification.{kind}ClassificationModel", "timestamp": 0, "sparkVersion": spark.version,
                           "uid": f"trees_{uuid.uuid4().hex[:12]}", "paramMap": {"impurity": "gini", "maxDepth": max_depth, **size}, "defaultParamMap": {},
                           "numFeatures": len(thresholds), "numClasses": n_classes, **size})

    path = f"{work_dir(spark)}/nudgescope/trees/{uuid.uuid4().hex}"
    nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(f"{path}/data")
    spark.createDataFrame([(i, described("DecisionTree"), 1.0) for i in range(n_trees)], "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame([(described("RandomForest", numTrees=int(n_trees)),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    return RandomForestClassificationModel.load(path)
