"""Quality rules per document, and verdicts on whole hosts from the documents' failures.

A host that mostly publishes junk is rejected as a whole.  Small hosts say
little about themselves, so every host's failure rate is drawn towards the
corpus: the rates' beta prior is fitted to the hosts by their mean and variance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.llm.tables import WORD, join_small, read_table, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
MAX_HOST_FAILURE = 0.5
# Bits for a window's position where it is packed with its hash.
POSITION_BITS = 24
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _near_equal(ordered: str, key) -> Column:
    """The elements of a sorted array column whose key an element next to them shares."""
    at = lambda i: key(F.get(F.col(ordered), i))
    return F.filter(ordered, lambda x, i: (key(x) == at(i + 1)) | (key(x) == at(i - 1)))


def measure(docs: DataFrame) -> DataFrame:
    """Each document as a struct ``doc``, with the quality figures of its text beside it.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters
    of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words in a window of three words that the text
    holds twice or more; ``base_failed``: under 50 words, or over half of them
    repeated.  A missing text is an empty one.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = docs.select(F.struct("*").alias("doc")).select(
        "doc", words_of(F.col("doc.text")).alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    # Windows are compared by the upper 40 bits of a hash first, packed with their position into
    # one number that sorts fast; those that agree are then compared by their words.
    word = lambda i: F.get(F.col("words"), i)
    n_windows = F.greatest(F.size("words") - 2, F.lit(0))
    packed = F.array_sort(F.transform(F.slice("words", 1, n_windows), lambda w, i: F.shiftleft(
        F.xxhash64(w, word(i + 1), word(i + 2)), POSITION_BITS).bitwiseOR(i.cast("long"))))
    alike = counted.withColumn("packed", F.when(n_windows <= 2**POSITION_BITS, packed)).withColumn(
        "alike", F.when(F.col("packed").isNull(), F.sequence(F.lit(0), n_windows - 1)).otherwise(F.transform(
            _near_equal("packed", lambda x: F.shiftright(x, POSITION_BITS)),
            lambda x: x.bitwiseAND(2**POSITION_BITS - 1).cast("int"))))
    windows = alike.withColumn("windows", F.array_sort(F.transform("alike", lambda i: F.struct(
        F.concat_ws(" ", word(i), word(i + 1), word(i + 2)).alias("words"), i.alias("at")))))
    repeated = F.array_distinct(F.flatten(F.transform(
        _near_equal("windows", lambda x: x["words"]), lambda x: F.sequence(x["at"], x["at"] + 2))))
    measured = windows.select(
        "doc", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(repeated).cast("long").alias("n_repeat_words"), F.size("lines").alias("n_lines"))
    n = F.col("n_words")
    base = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    soft = (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * n) | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
    return measured.select("doc", *METRICS, base.alias("base_failed"), (base | soft).alias("failed"))


def host_failure_rates(measured: DataFrame, host: str) -> DataFrame:
    """``host``, ``n_docs`` and ``failure_rate``, the rate drawn towards the corpus by a beta prior.

    The prior has the mean of the hosts' rates and their variance, less what
    chance alone gives hosts of their size.  Documents without a host are one host.
    """
    hosts = measured.groupBy(F.col(f"doc.{host}").alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    fit = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("n_docs")).alias("noise")).first()
    mean = fit["mean"] or 0.0
    chance = mean * (1 - mean)
    between = (fit["var"] or 0.0) - chance * (fit["noise"] or 0.0)
    # A prior counts as 1 document at least, and as a million where hosts do not differ.
    strength = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return hosts.select("host", "n_docs", (
        (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)).alias("failure_rate"))


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """Adds ``host``, ``host_failure_rate`` and ``kept`` to the rows of ``measure``.

    A document is kept unless it fails the base rules or its host's failure
    rate is above one half.  The rows are written to the checkpoint folder
    first, so their figures are worked out once and a filter on the verdict
    does not repeat them.
    """
    measured = measured.checkpoint()
    rates = host_failure_rates(measured, host).select("host", F.col("failure_rate").alias("host_failure_rate"))
    judged = join_small(measured.withColumn("host", F.col(f"doc.{host}")), rates, "host")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= MAX_HOST_FAILURE))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and the verdict for every document.

    The texts are read once and not kept.
    """
    measured = measure(read_table(spark, data_dir, "documents")).withColumn("doc", F.struct("doc.doc_id", "doc.source"))
    return judge(measured).select("doc.doc_id", *METRICS, "base_failed", "kept", "host_failure_rate")
