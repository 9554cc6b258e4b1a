"""Stretches of a text that repeat a few words over and over, found by internal pattern matching.

A run with period ``q`` holds a block of about ``q`` words that starts at a multiple of
its length, a power of two, and occurs again ``q`` words on.  Suffixes that share their
first words lie side by side in the suffix array, so the occurrences of a block are an
interval of it, and a wavelet tree over the array finds those that start in the
neighbouring window.  They form an arithmetic progression, which gives the few distances
that can be periods.  Each of these is then extended word by word as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nudgescope.llm.shingles import SPACED_WORDS, blocks, read_words, scramble

# A run has at least so many words, and at least so many times its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4
_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)),
                       T.StructField("collapsed", T.StringType())])


class WaveletTree:
    """Counts and picks values within stretches of an array, for many stretches at once."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            zeros_before = np.concatenate(([0], np.cumsum(~ones))).astype(np.int32)
            self.levels.append((bit, zeros_before))
            values = np.concatenate((values[~ones], values[ones]))

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each stretch are smaller than its limit."""
        below = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            one = (limit >> bit) & 1 == 1
            a, b = zeros[low], zeros[high]
            below += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return below

    def pick(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value with so many smaller ones before it in each stretch."""
        value = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = place >= b - a
            value += np.where(one, 1 << bit, 0)
            place = np.where(one, place - (b - a), place)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


def _repeated_blocks(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Suffixes in the order of their first words, and the blocks that occur again in their text.

    Only suffixes that share two words or more with another one of their text
    are kept.  Blocks come by length, with their starts and their intervals of
    the suffix array.  Each round sorts the suffixes that still agree by twice
    as many words as the one before.
    """
    inside = np.flatnonzero(text[1:] == text[:-1])
    with np.errstate(over="ignore"):
        pairs = scramble(scramble(words[inside] + text[inside].astype(np.uint64)) + words[inside + 1])
    order = np.argsort(pairs)
    sorted_pairs = pairs[order]
    same = sorted_pairs[1:] == sorted_pairs[:-1]
    shared = np.append(same, False) | np.append(False, same)
    suffixes = inside[order[shared]]
    keys = sorted_pairs[shared]

    # A suffix is named by the first place of its interval, or by itself if no other agrees with it.
    names = np.arange(len(words) + 1) + len(suffixes)
    active, groups, length, found = np.arange(len(suffixes)), np.zeros(len(suffixes), dtype=np.int64), 2, []
    while True:
        first = np.ones(len(active), dtype=bool)
        first[1:] = (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])
        heads = np.flatnonzero(first)
        sizes = np.diff(np.append(heads, len(active)))
        groups = np.repeat(active[heads], sizes)
        names[suffixes[active]] = np.where(np.repeat(sizes, sizes) > 1, groups, active)
        several = np.repeat(sizes, sizes) > 1
        active, groups, ends = active[several], groups[several], (groups + np.repeat(sizes, sizes))[several]
        if not len(active):
            return suffixes, found
        aligned = suffixes[active] % length == 0
        found.append((length, suffixes[active[aligned]], groups[aligned], ends[aligned]))
        keys = names[np.minimum(suffixes[active] + length, len(words))]
        step = np.lexsort((keys, groups))
        suffixes[active], keys, groups = suffixes[active[step]], keys[step], groups[step]
        length *= 2


def _matching(words: np.ndarray, text: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in steps of 1 or -1, equal the word a period behind them in the same text."""
    matched, open_, width = np.zeros(len(at), dtype=np.int64), np.arange(len(at)), 8
    while len(open_):
        t = (at[open_] + step * matched[open_])[:, None] + step * np.arange(width)
        ahead = t + period[open_][:, None]
        valid = (t >= 0) & (ahead < len(words))
        t, ahead = np.where(valid, t, 0), np.where(valid, ahead, 0)
        equal = valid & (words[t] == words[ahead]) & (text[t] == text[ahead])
        run = np.where(equal.all(axis=1), width, equal.argmin(axis=1))
        matched[open_] += run
        open_, width = open_[run == width], min(2 * width, 1 << 16)
    return matched


def _merge(found: np.ndarray) -> np.ndarray:
    """Runs as rows of start, length and period; of equal stretches the one with the smallest period stays."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[new]


def _candidates(tree: WaveletTree, runs: np.ndarray, length: int, blocks_: tuple, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks, each with a distance at which it occurs again and that may be a period."""
    starts, low, high = blocks_
    # The periods for which a run is sure to hold a block of this length and its next occurrence.
    least, most = (2 * length + 1) // 3, (4 * length - 2) // 3
    before = tree.count_below(low, high, np.minimum(starts + least, n_words))
    number = tree.count_below(low, high, np.minimum(starts + most + 1, n_words)) - before
    some = number > 0
    starts, low, high, before, number = (x[some] for x in (starts, low, high, before, number))
    first, last = tree.pick(low, high, before), tree.pick(low, high, before + number - 1)
    gap = (last - first) // np.maximum(number - 1, 1)
    few = number <= 3
    at = [starts[few]] + [starts[few & (number > k)] for k in (1, 2)]
    period = [(first - starts)[few]] + [(first + k * gap - starts)[few & (number > k)] for k in (1, 2)]
    if len(runs) and not few.all():
        # Such a block repeats a shorter period itself, and so does what lies around its occurrences.
        # A longer period takes one of these runs to the other: their starts or their ends.
        many = ~few
        by_period = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
        key = by_period[:, 2] * (n_words + 1) + by_period[:, 0]
        own, other = (by_period[np.maximum(np.searchsorted(key, gap[many] * (n_words + 1) + x[many], side="right") - 1, 0)] for x in (starts, first))
        for distance in (other[:, 0] - own[:, 0], other[:, 0] + other[:, 1] - own[:, 0] - own[:, 1]):
            again = starts[many] + distance
            fits = (again >= first[many]) & (again <= last[many]) & ((again - first[many]) % gap[many] == 0)
            at.append(starts[many][fits])
            period.append(distance[fits])
    return np.concatenate(at), np.concatenate(period)


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs as rows of start, length and period, by start and period.

    ``words`` has a 64-bit hash for each word, ``text`` the number of its text.
    A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS``
    times its smallest period that no neighbouring word extends.
    """
    runs = np.empty((0, 3), dtype=np.int64)
    if len(words) < LEAST_WORDS:
        return runs
    suffixes, repeated = _repeated_blocks(words, text)
    tree = WaveletTree(suffixes, len(words).bit_length())
    for length, *places in repeated:
        at, period = _candidates(tree, runs, length, places, len(words))
        if not len(at):
            continue
        # Neighbouring blocks with one period belong together.
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (period[1:] != period[:-1]) | (at[1:] > at[:-1] + length)
        heads = np.flatnonzero(new)
        start, end, period = at[heads], at[np.append(heads[1:], len(at)) - 1] + length, period[heads]
        start = start - _matching(words, text, start - 1, period, -1)
        size = end + _matching(words, text, end, period, 1) + period - start
        long = size >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        runs = _merge(np.concatenate((runs, np.column_stack((start, size, period))[long])))
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


@F.pandas_udf(_FOUND)
def _scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for block in blocks(batch):
            words = read_words(block, SPACED_WORDS, lower=False)
            sizes = np.diff(words.offsets)[: len(block)]
            runs = find_runs(words.hashes, np.repeat(np.arange(len(block)), sizes))
            of_text = np.searchsorted(runs[:, 0], words.offsets)
            for i, text in enumerate(block):
                own, kept = runs[of_text[i] : of_text[i + 1]] - [words.offsets[i], 0, 0], text.split()
                if len(own):
                    # The first period of a run stays.
                    edges = np.zeros(len(kept) + 1, dtype=np.int64)
                    np.add.at(edges, own[:, 0] + own[:, 2], 1)
                    np.add.at(edges, own[:, 0] + own[:, 1], -1)
                    kept = [kept[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()]
                rows.append((int(sizes[i]), [dict(zip(("start", "length", "period"), r)) for r in own.tolist()], b" ".join(kept).decode("utf-8")))
        yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document as a struct ``doc``, with the runs of its text and the text without their repeats.

    Words are what stands between ASCII white space, case included.  ``runs``
    have ``start`` (a word number from 0), ``length`` and ``period``, in the order
    of start and period; a run may overlap others.  ``collapsed`` has the words
    that no run repeats, with single spaces between them.  A missing or empty
    text has no words and no runs.
    """
    return docs.select(F.struct("*").alias("doc")).withColumn("_found", _scan(F.col("doc.text"))).select("doc", "_found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, for every document."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (periodic_runs(docs).withColumn("top", longest)
            .select("doc.doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"),
                    (-F.col("top.size")).alias("length"), F.col("top.period").alias("period"),
                    F.expr("-1000 * top.size div top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
