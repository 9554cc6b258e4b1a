"""Benchmark decontamination: find passages of test items in training texts and cut them out.

Texts are compared by their words of digits, letters and non-ASCII characters,
with A-Z lower-cased.  The windows of all test items form a sorted set of hashes that
every task receives.  A task looks up each window of its texts and compares the words
of those that are in the set, so a chance agreement of hashes counts for nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.llm.shingles import LETTER_WORDS, Words, blocks, read_words
from nudgescope.llm.tables import read_table

WINDOW_WORDS = 10
# A set of this many characters of test items is sent to the tasks at once.  With more, the
# texts are scanned once for each part of the items, one after another.
SET_CHARS = 50_000_000
_FOUND = "n_words long, hit_words array<int>, items array<string>, kept string"


def _window(words: Words, first: int, length: int) -> list[bytes]:
    return [words.data[s:e] for s, e in zip(words.starts[first : first + length].tolist(), words.ends[first : first + length].tolist())]


class WindowSet:
    """The windows of test items: sorted hashes for each window length, and where in the items each window stands."""

    def __init__(self, items: list[tuple[str, str]], n: int) -> None:
        self.names = [name for name, _ in items]
        self.words = read_words([text.encode("utf-8") for _, text in items], LETTER_WORDS)
        lengths = np.minimum(np.diff(self.words.offsets)[: len(items)], n)
        self.windows = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            keys, first = self.words.windows(length)
            own = np.flatnonzero(lengths[self._item_of(first)] == length)
            own = own[np.argsort(keys[own], kind="stable")]
            # Most windows are told apart by a few bits, before the hash is looked up.
            sieve = np.zeros(1 << 22, dtype=bool)
            sieve[keys[own] >> np.uint64(42)] = True
            self.windows[length] = keys[own], first[own].astype(np.int32), sieve
        self.words.hashes = np.empty(0, dtype=np.uint64)

    def _item_of(self, first: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, first, side="right") - 1

    def hits(self, words: Words) -> Iterator[tuple[int, int, str]]:
        """First word, length and item of every window that some texts share with an item."""
        for length, (keys, places, sieve) in self.windows.items():
            found, first = words.windows(length)
            maybe = np.flatnonzero(sieve[found >> np.uint64(42)])
            low, high = (np.searchsorted(keys, found[maybe], side=side) for side in ("left", "right"))
            for at, a, b in zip(first[maybe[high > low]].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                window = _window(words, at, length)
                for place, item in zip(places[a:b].tolist(), self._item_of(places[a:b]).tolist()):
                    if _window(self.words, place, length) == window:
                        yield at, length, self.names[item]


def _without(words: Words, text: int, hits: np.ndarray, begin: int, end: int) -> str:
    """A text without the given words and what stands between neighbours among them."""
    breaks = np.flatnonzero(np.diff(hits) > 1)
    runs = zip(hits[np.append(0, breaks + 1)], hits[np.append(breaks, len(hits) - 1)])
    pieces, at = [], begin
    for first, last in runs:
        pieces.append(words.data[at : words.starts[words.offsets[text] + first]])
        at = words.ends[words.offsets[text] + last]
    return b"".join([*pieces, words.data[at:end]]).decode("utf-8")


def _scan(windows: Broadcast):
    @F.pandas_udf(_FOUND)
    def scan(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in columns:
            rows, known = [], iter(earlier)
            for block in blocks(texts):
                words = read_words(block, LETTER_WORDS)
                found: dict[int, tuple[set, set]] = {}
                for at, length, item in windows.value.hits(words):
                    text = int(np.searchsorted(words.offsets, at, side="right")) - 1
                    positions, items = found.setdefault(text, (set(), set()))
                    positions.update(range(at - int(words.offsets[text]), at - int(words.offsets[text]) + length))
                    items.add(item)
                # The passages are cut from the text as it was, not from its lower-cased copy.
                words.data = b"\n".join(block)
                begin = 0
                for i, text in enumerate(block):
                    positions, items = found.get(i, (set(), set()))
                    before = next(known)
                    hits = np.array(sorted(positions.union(() if before is None else before)), dtype=np.int64)
                    kept = _without(words, i, hits, begin, begin + len(text)) if len(hits) else None
                    rows.append((int(words.offsets[i + 1] - words.offsets[i]), hits, sorted(items), kept))
                    begin += len(text) + 1
            yield pd.DataFrame(rows, columns=["n_words", "hit_words", "items", "kept"])

    # As such it is never moved or repeated in the plan, so every text is scanned once.
    return scan.asNondeterministic()


def find_hits(docs: DataFrame, items: DataFrame, n: int = WINDOW_WORDS, set_chars: int = SET_CHARS) -> DataFrame:
    """Each document as a struct ``doc`` with ``n_words``, ``hit_words``, ``items`` and ``kept`` beside it.

    ``items`` has ``item_id`` and ``text``.  ``hit_words`` are the positions of
    words inside any occurrence of ``n`` consecutive words of an item, or of a
    shorter item as a whole; ``items`` are the ids with occurring windows, in
    the order of their characters.  ``kept`` is the text without these words and
    what stands between neighbours among them, null if there are none.  Missing
    texts have no words; items without an id count under the empty id.
    """
    spark = docs.sparkSession
    texts = items.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    n_parts = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // set_chars + 1
    found = docs.select(F.struct("*").alias("doc"), F.lit(None).cast("array<int>").alias("hit_words"),
                        F.array().cast("array<string>").alias("items"))
    for k in range(n_parts):
        part = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_parts)) == k)
        windows = spark.sparkContext.broadcast(WindowSet([tuple(row) for row in part.collect()], n))
        found = found.withColumn("_found", _scan(windows)(F.col("doc.text"), F.col("hit_words"))).select(
            "doc", "_found.n_words", "_found.hit_words", F.array_sort(F.array_union("items", "_found.items")).alias("items"), "_found.kept")
        if n_parts > 1:
            # One part after another, so that no task holds two sets.
            found = found.checkpoint()
            windows.destroy()
    return found


def decontaminate(docs: DataFrame, items: DataFrame, max_share: float = 0.5, n: int = WINDOW_WORDS) -> DataFrame:
    """The documents, with their columns, without the passages of test items.

    A document is removed if such passages make up more than ``max_share`` of its words.
    """
    kept = find_hits(docs, items, n).where(F.size("hit_words") <= max_share * F.col("n_words"))
    return kept.select(*[F.coalesce("kept", "doc.text").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = find_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
