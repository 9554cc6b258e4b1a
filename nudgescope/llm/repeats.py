"""Removal of long passages that a corpus holds more than once, byte by byte.

A byte goes if it lies in a string of 400 bytes that also starts anywhere else.
That is what a suffix array of the corpus tells: a start is repeated if it agrees
with a neighbour in the sorted order for 400 bytes.  The array is built in parts:

1. Among the 64 strings of 337 bytes inside a 400-byte string, the one with the
   least hash is its anchor.  Equal strings have equal anchors, so starts with
   different anchors never have to be compared.  About one byte in 32 is an anchor.
2. An anchor that occurs once has no repeated start.  The starts of one anchor lie
   side by side, so they are sorted together, and places with equal surroundings are
   sorted as one.
3. Tasks sort the starts of the remaining anchors by deep-shallow suffix sorting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nudgescope.llm.shingles import hash_prefixes, scramble
from nudgescope.llm.suffixes import sort_suffixes
from nudgescope.llm.tables import join_small, read_table

LENGTH = 400
# How many anchors a string of LENGTH bytes has to choose from; a power of two.
CHOICES = 64
ANCHOR = LENGTH - CHOICES + 1
PIECE_BYTES = 1 << 20
SORTED_BYTES = 4 << 20
# Anchors with more different surroundings are not sorted in one task.
MAX_CLASS = 20_000


def find_anchors(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """For pieces of a text: anchor hashes, first and last start of each, and hashes of the bytes these starts cover."""
    for begin in range(0, max(len(text) - LENGTH + 1, 0), PIECE_BYTES):
        piece = text[begin : begin + PIECE_BYTES + LENGTH - 1]
        hash_of = hash_prefixes(np.frombuffer(piece, dtype=np.uint8))
        least = hash_of(np.arange(len(piece) - ANCHOR + 1), ANCHOR)
        anchor = np.arange(len(least))
        step = 1
        while step < CHOICES:
            later = least[step:] < least[:-step]
            least = np.where(later, least[step:], least[:-step])
            anchor = np.where(later, anchor[step:], anchor[:-step])
            step *= 2
        changes = np.flatnonzero(anchor[1:] != anchor[:-1])
        first, last = np.append(0, changes + 1), np.append(changes, len(anchor) - 1)
        covered = scramble(hash_of(first, last - first + LENGTH) + (last - first).astype(np.uint64))
        yield least[first], first + begin, last + begin, covered


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: set[int] = set()
    for batch in batches:
        rows: list[tuple] = []
        size = 0
        for key, text in zip(batch["text_hash"].tolist(), batch["text"]):
            if text is None or key in seen:
                continue
            seen.add(key)
            for anchor, first, last, covered in find_anchors(text.encode("utf-8")):
                rows.append((anchor.view(np.int64), np.full(len(first), key), first, last - first, covered.view(np.int64)))
                size += len(first)
            if size > 500_000:
                yield _frame(rows)
                rows, size = [], 0
        if rows:
            yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("anchor", "text_hash", "first", "more", "covered"), map(np.concatenate, zip(*rows)))))


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes that the starts of each listed anchor cover."""
    for batch in batches:
        for key, text, places in zip(batch["text_hash"], batch["text"], batch["places"]):
            data = text.encode("utf-8")
            yield pd.DataFrame([(p["anchor"], key, p["first"], data[p["first"] : p["first"] + p["more"] + LENGTH]) for p in places],
                               columns=["anchor", "text_hash", "first", "covered"])


def _runs(keys: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """Repeated starts, in order, as runs of neighbours in one text."""
    new = np.append(True, (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1))[: len(keys)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(keys)) - 1
    return pd.DataFrame({"text_hash": keys[first], "first": starts[first], "last": starts[last[: len(first)]]})


def _sort_classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated starts among rows that come in the order of their anchors."""
    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["text_hash", "first"])
        strings = rows["covered"].tolist()
        lengths = np.array([len(s) for s in strings])
        n_starts = lengths - LENGTH + 1
        row = np.repeat(np.arange(len(rows)), n_starts)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(n_starts) - n_starts, n_starts)
        starts = np.repeat(np.cumsum(lengths) - lengths, n_starts) + inside
        _, found = sort_suffixes(b"".join(strings), starts, rows["anchor"].to_numpy()[row], LENGTH)
        return _runs(rows["text_hash"].to_numpy()[row[found]], rows["first"].to_numpy()[row[found]] + inside[found])

    kept: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        kept.append(batch)
        size += batch["covered"].str.len().sum()
        if size > SORTED_BYTES:
            rows = pd.concat(kept)
            # The last anchor may go on in the next batch.
            done = rows["anchor"] != rows["anchor"].iloc[-1]
            if done.any():
                yield repeated(rows[done])
            kept = [rows[~done]]
            size = kept[0]["covered"].str.len().sum()
    if kept:
        yield repeated(pd.concat(kept))


def _hash_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every start of the rows with a hash of its LENGTH bytes."""
    for batch in batches:
        for key, first, covered in zip(batch["text_hash"], batch["first"], batch["covered"]):
            inside = np.arange(len(covered) - LENGTH + 1)
            hashes = hash_prefixes(np.frombuffer(covered, dtype=np.uint8))(inside, LENGTH)
            yield pd.DataFrame({"string": hashes.view(np.int64), "text_hash": key, "first": first + inside})


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``text_hash``, ``first`` and ``last``: runs of starts, in bytes, whose 400-byte strings occur elsewhere too.

    ``docs`` has ``text``; ``text_hash`` is its ``xxhash64``.  Missing texts
    have no starts.
    """
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_hash"), "text")
    # A text that occurs twice is repeated as a whole; what follows takes it once a task.
    copied = texts.groupBy("text_hash").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("bytes")).where(
        (F.col("n") > 1) & (F.col("bytes") >= LENGTH)).select("text_hash", F.lit(0).cast("long").alias("first"), (F.col("bytes") - LENGTH).cast("long").alias("last"))

    anchors = texts.mapInPandas(_anchors, "anchor long, text_hash long, first long, more long, covered long")
    same_anchor, same_place = Window.partitionBy("anchor"), Window.partitionBy("anchor", "covered")
    places = anchors.withColumns({"least": F.min("covered").over(same_anchor), "most": F.max("covered").over(same_anchor),
                                  "n": F.count("*").over(same_anchor)}).where("n > 1")
    places = places.withColumns({"n_equal": F.count("*").over(same_place), "named": F.min(F.struct("text_hash", "first")).over(same_place)}).checkpoint()
    whole = places.where("n_equal > 1").select("text_hash", "first", (F.col("first") + F.col("more")).alias("last"))

    # One place for each kind of surroundings of an anchor that has several kinds.
    varied = places.where("least != most and named.text_hash = text_hash and named.first = first")
    listed = varied.groupBy("text_hash").agg(F.collect_set(F.struct("anchor", "first", "more")).alias("places"))
    # Texts are shuffled to this table at every size, so that the cost grows evenly.
    surroundings = join_small(texts, listed, "text_hash", max_broadcast_chars=0).where("places is not null").mapInPandas(
        _surroundings, "anchor long, text_hash long, first long, covered binary")
    large = varied.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > MAX_CLASS)
    split = join_small(surroundings, large, "anchor")
    sorted_runs = split.where("n is null").drop("n").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        _sort_classes, "text_hash long, first long, last long")
    # In classes too large for one task, equal strings meet by a hash of all their bytes.
    strings = split.where("n is not null").drop("n").mapInPandas(_hash_starts, "string long, text_hash long, first long").distinct()
    counted = strings.withColumn("n", F.count("*").over(Window.partitionBy("string"))).where("n > 1")
    return copied.union(whole).union(sorted_runs).union(counted.select("text_hash", "first", F.col("first").alias("last")))


def _kept(text: str | None, runs) -> tuple[bytes, int, int]:
    """What is left of a text, the number of bytes removed, and in how many pieces."""
    data = (text or "").encode("utf-8")
    pieces, at, n_removed, n_spans = [], 0, 0, 0
    end = -1
    for first, last in sorted((r["first"], r["last"] + LENGTH) for r in (runs if runs is not None else ())):
        if first > end:
            pieces.append(data[at:first])
            n_spans += 1
            end = first
        n_removed += max(last - end, 0)
        at = end = max(end, last)
    pieces.append(data[at:])
    return b"".join(pieces), n_removed, n_spans


def _with_runs(docs: DataFrame) -> DataFrame:
    runs = repeated_starts(docs).groupBy("text_hash").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    return join_small(docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash")), runs, "text_hash",
                      max_broadcast_chars=0)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents, with their columns, without their repeated passages.

    Every occurrence goes, the first one too.  Characters that a passage cuts
    through go as a whole; missing texts stay missing.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else _kept(t, r)[0].decode("utf-8", "ignore") for t, r in zip(texts, runs)], dtype=object)

    return _with_runs(docs).select(*[cut(F.col("doc.text"), F.col("runs")).alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def measure_repeats(docs: DataFrame) -> DataFrame:
    """Per document its bytes, those removed, in how many pieces, and the SHA-256 of the others."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def measure(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        found = []
        for text, own in zip(texts, runs):
            kept, n_removed, n_spans = _kept(text, own)
            found.append((len(kept) + n_removed, n_removed, n_spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_runs(docs).select("doc.doc_id", measure(F.col("doc.text"), F.col("runs")).alias("found")).select("doc_id", "found.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of the rest."""
    return measure_repeats(read_table(spark, data_dir, "documents"))
