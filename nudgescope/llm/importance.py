"""Quality selection by importance resampling.

Two generative models draw hashed words and word pairs: one is fitted to texts
that are known to be good, one to the whole corpus.  A document's importance
weight is the ratio of its probabilities under the two.  Documents are drawn
without replacement in proportion to their weights: each log weight gets Gumbel
noise, and the highest sums win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.llm.shingles import SPACED_WORDS, blocks, read_words
from nudgescope.llm.tables import join_small, read_table

BUCKET_BITS = 14
# The target model is fitted to at most this many labelled texts, chosen by a hash of their ids.
MAX_TARGETS = 50_000
# Added to each bucket's count, so that no bucket is impossible under a model.
SMOOTHING = 1.0


def hashed_ngrams(texts) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For blocks of texts: the bucket of each word and word pair, the text it is in, and the number of texts."""
    for block in blocks(texts):
        words = read_words(block, SPACED_WORDS)
        grams = [words.windows(n) for n in (1, 2)]
        buckets = np.concatenate([hashes for hashes, _ in grams]) >> np.uint64(64 - BUCKET_BITS)
        text = np.searchsorted(words.offsets, np.concatenate([first for _, first in grams]), side="right") - 1
        yield buckets.astype(np.int64), text, len(block)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each bucket occurs in all texts of the task, and in its target texts."""
    counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    for batch in batches:
        target, at = batch["target"].to_numpy(bool), 0
        for buckets, text, n in hashed_ngrams(batch["text"]):
            counts[0] += np.bincount(buckets, minlength=counts.shape[1])
            counts[1] += np.bincount(buckets[target[at : at + n][text]], minlength=counts.shape[1])
            at += n
    yield pd.DataFrame({"bucket": np.arange(counts.shape[1]), "n_all": counts[0], "n_target": counts[1]})


def _score(log_ratio: Broadcast):
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.concatenate([np.zeros(0), *(
                np.bincount(text, weights=log_ratio.value[buckets], minlength=n) for buckets, text, n in hashed_ngrams(batch))]))

    return score


def weigh(docs: DataFrame, targets: DataFrame, seed: int = 3) -> DataFrame:
    """Each document as a struct ``doc`` with its ``log_weight`` and its noisy ``key``.

    ``targets`` lists the ``doc_id`` of good documents.  Texts that are missing
    or empty have weight 1.  Noise follows from the seed, ``doc_id`` and text.
    """
    known = targets.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TARGETS)
    labelled = join_small(docs.select("doc_id", "text"), known.withColumn("target", F.lit(True)), "doc_id")
    counts = labelled.select("text", F.coalesce("target", F.lit(False)).alias("target")).mapInPandas(
        _count, "bucket long, n_all long, n_target long").groupBy("bucket").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target")).toPandas()
    ratio = np.zeros(1 << BUCKET_BITS)
    if len(counts):
        n = counts.set_index("bucket").sort_index() + SMOOTHING
        ratio = (np.log(n["n_target"] / n["n_target"].sum()) - np.log(n["n_all"] / n["n_all"].sum())).to_numpy()
    weighed = docs.select(F.struct("*").alias("doc")).withColumn(
        "log_weight", _score(docs.sparkSession.sparkContext.broadcast(ratio))(F.col("doc.text")))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 11) + 0.5) / float(2**53)
    return weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))


def least_of_top(keys: DataFrame, k: int) -> float:
    """The ``k``-th highest value of the column ``key``, found by narrowing a histogram."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while low < high:
        width = (high - low) / 1000
        inside = keys.where(F.col("key").between(low, high))
        bins = inside.groupBy(F.least(F.floor((F.col("key") - low) / width), F.lit(999)).alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy(F.desc("bin")).collect()
        for bin_ in bins:
            if above + bin_["n"] >= k:
                break
            above += bin_["n"]
        low, high = bin_["low"], bin_["high"]
    return low


def selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the resampling selects: as large a share as is good among the labelled ones.

    Good documents are labelled 1 for quality and are not toxic.  Ties at the
    end of the selection all enter.
    """
    labels = read_table(spark, data_dir, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("int"))).first()[0] or 0.0
    weighed = weigh(read_table(spark, data_dir, "documents"), labels.where(good)).select("doc.doc_id", "log_weight", "key").checkpoint()
    k = round(share * weighed.count())
    enough = F.col("key") >= least_of_top(weighed, k) if k else F.lit(False)
    return weighed.select("doc_id", "log_weight", "key", enough.alias("selected"))
