"""Corpus profiles: the tables behind the data charts.

All of them are single grouped aggregates over the harmonised corpora.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.functions.text import is_missing_cell, word_count
from nudgescope.operators.sampling import head_per_class as head_rows
from nudgescope.plans import corpora as C
from nudgescope.sources.exports import NEGATIVE_CATEGORY, SCHEMAS, read_table

LABEL_NAMES = {0: "Not Dark Pattern", 1: "Dark Pattern"}

# Words the chart of frequent words leaves out (those of three or more letters).
TOP_WORD_STOP = ["and", "are", "for", "from", "our", "the", "this", "with", "you", "your"]


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label and per joined source list of the expanded corpus."""
    corpus = C.expanded_corpus(spark, data_dir).select(
        F.col("label").cast("string").alias("label"), "source")
    stacked = corpus.select(F.explode(F.array(
        F.struct(F.lit("label").alias("column"), F.col("label").alias("value")),
        F.struct(F.lit("source").alias("column"), F.col("source").alias("value")),
    )).alias("s")).select("s.*")
    return (stacked.where(F.col("value").isNotNull()).groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("column", "value"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label name in the primary corpus, negative first, zeros included."""
    counts = C.load_labeled(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(1, 0, LABEL_NAMES[0]), (2, 1, LABEL_NAMES[1])],
                                  "pos int, label int, label_name string")
    return (names.join(counts, "label", "left")
            .select("pos", "label_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy("pos"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category of the category corpus, for all rows and for positives only."""
    corpus = C.category_corpus(spark, data_dir)
    dark = (F.col("label") == 1) & (F.col("category") != NEGATIVE_CATEGORY)
    scoped = corpus.select("category", F.explode(F.when(
        dark, F.array(F.lit("all"), F.lit("dark"))).otherwise(F.array(F.lit("all")))).alias("scope"))
    return (scoped.groupBy("scope", "category").agg(F.count(F.lit(1)).alias("n"))
            .select("scope", "category", "n").orderBy("n", "category", "scope"))


def _word_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.load_labeled(spark, data_dir).where(F.col("label").isin(0, 1)).select(
        "label", word_count(F.col("text")).alias("words"))


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Word counts per text by label in equal-width bins shared by both labels.

    The range is one global aggregate (two numbers) taken to the driver and
    used as literals in the binning pass.
    """
    rows = _word_rows(spark, data_dir)
    rng = rows.agg(F.min("words").alias("lo"), F.max("words").alias("hi")).collect()[0]
    lo = float(rng["lo"]) if rng["lo"] is not None else 0.0
    hi = float(rng["hi"]) if rng["hi"] is not None else 0.0
    width = (hi - lo) / bins
    if hi == lo:
        bin_col = F.lit(1)
    else:
        bin_col = F.least(F.floor((F.col("words") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    counts = rows.groupBy("label", bin_col.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame(
        [(lab, b, lo + (b - 1) * width, lo + b * width) for lab in (0, 1) for b in range(1, bins + 1)],
        "label int, bin int, bin_lo double, bin_hi double")
    return (grid.join(counts, ["label", "bin"], "left")
            .select("label", "bin", "bin_lo", "bin_hi",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy("label", "bin"))


def length_cutoff(spark: SparkSession, data_dir: str, cap: float = 60.0,
                  q: float = 0.98) -> DataFrame:
    """The smaller of ``cap`` and the ``q`` percentile of words per text.

    The exact percentile keeps one count per distinct word count, a domain
    bounded by the longest text, not by the number of rows.
    """
    rows = _word_rows(spark, data_dir)
    p = rows.agg(F.percentile(F.col("words"), q).alias("p98"))
    return p.select(F.col("p98").cast("double").alias("p98"),
                    F.least(F.lit(cap), F.col("p98")).cast("double").alias("cutoff"))


def source_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of each binary source and the unique rows left after merging."""
    counts = [
        (1, "labeled_texts", C.load_labeled(spark, data_dir)),
        (2, "deceptive_strings", C.load_positives(spark, data_dir)),
        (3, "classified_strings", C.load_classified(spark, data_dir)),
        (4, "expanded_unique", C.expanded_corpus(spark, data_dir)),
    ]
    out = None
    for pos, name, df in counts:
        part = df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(pos).alias("pos"), F.lit(name).alias("source"), "n")
        out = part if out is None else out.unionByName(part)
    return out.orderBy("pos")


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cells, missing cells and percent missing of each raw binary export."""
    out = None
    for name in C.BINARY_SOURCES:
        raw = read_table(spark, data_dir, name)
        fields = [f for f in SCHEMAS[name].fields if f.name != "line_no"]
        missing = sum((is_missing_cell(F.col(f.name), f.dataType.simpleString() == "string")
                       .cast("long") for f in fields), F.lit(0))
        part = raw.agg(F.count(F.lit(1)).alias("rows"), F.sum(missing).alias("missing")).select(
            F.lit(name).alias("source"),
            (F.col("rows") * len(fields)).cast("long").alias("cells"),
            F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("pct", F.coalesce(
        F.try_divide(100.0 * F.col("missing"), F.col("cells").cast("double")), F.lit(0.0)))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of positive rows; ties to the word seen first."""
    rows = C.load_labeled(spark, data_dir).where(F.col("label") == 1)
    words = rows.select("line_no", F.posexplode(
        F.regexp_extract_all(F.lower(F.col("text")), F.lit(r"[a-z][a-z']*"), 0)).alias("pos", "word"))
    kept = words.where((F.length("word") >= 3) & ~F.col("word").isin(TOP_WORD_STOP))
    counts = kept.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("line_no", "pos")).alias("first"))
    top = counts.orderBy(F.col("n").desc(), F.col("first").asc()).limit(k).collect()
    ranked = [(i + 1, r["word"], int(r["n"])) for i, r in enumerate(top)]
    return spark.createDataFrame(ranked, "rank int, word string, n bigint")


def head_per_class(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of each label in the primary corpus, by line."""
    return head_rows(C.load_labeled(spark, data_dir), "label", "line_no", n).select(
        "line_no", "text", "label", "category", "source")
