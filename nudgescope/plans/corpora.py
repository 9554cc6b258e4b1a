"""Corpus jobs: harmonise the labelled exports, merge, deduplicate and validate.

Every function takes the Spark session and a folder of input tables and
returns a lazy DataFrame; ``build_corpora`` also writes its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.operators.dedup import dedup_first as dedup_first_rows
from nudgescope.operators.dedup import dedup_with_sources, union_ranked
from nudgescope.session import job_dir
from nudgescope.sources import exports
from nudgescope.sources.exports import NEGATIVE_CATEGORY, read_loaded, read_table

BINARY_SOURCES = ["labeled_texts", "deceptive_strings", "classified_strings"]
CATEGORY_SOURCES = ["category_titles", "deceptive_strings", "pattern_catalog"]
CATEGORY_COLUMNS = ["text", "label", "category", "source", "pattern_type", "page_location",
                    "deceptive_flag", "first_line_no"]


class CorpusValidationError(RuntimeError):
    """A corpus failed its checks; ``report`` holds the one-row report."""

    def __init__(self, message: str, report: dict):
        super().__init__(message)
        self.report = report


# Harmonised exports, one query each.

def load_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary binary export as corpus rows."""
    return read_loaded(spark, data_dir, "labeled_texts")


def labeled_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the primary export left out by ``load_labeled``, with a reason."""
    return exports.labeled_quarantine(read_table(spark, data_dir, "labeled_texts"))


def load_categorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category export as corpus rows."""
    return read_loaded(spark, data_dir, "category_titles")


def load_annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated pattern export with its metadata columns."""
    return read_loaded(spark, data_dir, "pattern_catalog")


def load_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deceptive-strings export; every row is a positive."""
    return read_loaded(spark, data_dir, "deceptive_strings")


def load_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerically classified export."""
    return read_loaded(spark, data_dir, "classified_strings")


# Merged and deduplicated corpora.

def _binary_union(spark: SparkSession, data_dir: str, only_valid: bool = False) -> DataFrame:
    parts = [read_loaded(spark, data_dir, name) for name in BINARY_SOURCES]
    if only_valid:
        parts = [p.where(F.col("label").isin(0, 1)) for p in parts]
    return union_ranked(parts, ["line_no", "text", "label", "category", "source"])


def dedup_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exact text of the merged binary sources, with every source it came from."""
    return dedup_with_sources(_binary_union(spark, data_dir)).select(
        "text", "line_no", "label", "category", "source", "n_rows")


def expanded_corpus(spark: SparkSession, data_dir: str, only_valid: bool = False) -> DataFrame:
    """The merged binary corpus: first row of each text, full source history."""
    return dedup_with_sources(_binary_union(spark, data_dir, only_valid)).select(
        "text", "label", "category", "source", F.col("line_no").alias("first_line_no"))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary corpus with exact duplicate texts dropped, the first row kept."""
    rows = load_labeled(spark, data_dir)
    return dedup_first_rows(rows, key="text", order=("line_no",),
                            keep=["line_no", "label", "category", "source"]).select(
        "line_no", "text", "label", "category", "source")


def category_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, deceptive-strings and annotated rows; the first row of each text."""
    parts = [read_loaded(spark, data_dir, name) for name in CATEGORY_SOURCES]
    cols = ["line_no", "text", "label", "category", "source", "pattern_type", "page_location",
            "deceptive_flag"]
    merged = union_ranked(parts, cols)
    first = dedup_first_rows(merged, key="text", order=("source_rank", "line_no"),
                             keep=["source_rank", "line_no", "label", "category", "source",
                                   "pattern_type", "page_location", "deceptive_flag"])
    return first.select("text", "label", "category", "source", "pattern_type", "page_location",
                        "deceptive_flag", F.col("line_no").alias("first_line_no"))


def positive_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category training corpus: deduplicated rows that are positive and not negative.

    The filter runs after deduplication, so a text first seen as negative stays out.
    """
    return category_corpus(spark, data_dir).where(
        (F.col("label") == 1) & (F.col("category") != NEGATIVE_CATEGORY))


# Validation.

def binary_report(corpus: DataFrame) -> DataFrame:
    """One-row check of a binary corpus: columns, empty text, labels exactly {0, 1}."""
    missing = [c for c in ("text", "label", "category", "source") if c not in corpus.columns]
    spark = corpus.sparkSession
    if missing:
        return spark.createDataFrame(
            [(False, "missing_columns", None, None, None, None, None)],
            "passed boolean, failure string, n_rows bigint, n_empty bigint, n_label_0 bigint, "
            "n_label_1 bigint, n_other_label bigint")
    text, label = F.col("text"), F.col("label")
    counts = corpus.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(text.isNull() | (text == "")).alias("n_empty"),
        F.count_if(label == 0).alias("n_label_0"),
        F.count_if(label == 1).alias("n_label_1"),
        F.count_if(label.isNull() | ~label.isin(0, 1)).alias("n_other_label"),
    )
    labels_ok = (F.col("n_label_0") > 0) & (F.col("n_label_1") > 0) & (F.col("n_other_label") == 0)
    failure = (F.when(F.col("n_empty") > 0, F.lit("empty_text"))
               .when(~labels_ok, F.lit("labels")))
    return counts.select(
        failure.isNull().alias("passed"), failure.alias("failure"),
        *[F.col(c).cast("long").alias(c) for c in
          ("n_rows", "n_empty", "n_label_0", "n_label_1", "n_other_label")])


def category_report(corpus: DataFrame) -> DataFrame:
    """One-row check of a category corpus: columns, empty text or category, two or more categories."""
    missing = [c for c in ("text", "category", "source") if c not in corpus.columns]
    spark = corpus.sparkSession
    if missing:
        return spark.createDataFrame(
            [(False, "missing_columns", None, None, None, None)],
            "passed boolean, failure string, n_rows bigint, n_empty_text bigint, "
            "n_empty_category bigint, n_categories bigint")
    text, cat = F.col("text"), F.col("category")
    counts = corpus.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(text.isNull() | (text == "")).alias("n_empty_text"),
        F.count_if(cat.isNull() | (cat == "")).alias("n_empty_category"),
        F.count_distinct(F.when(cat != "", cat)).alias("n_categories"),
    )
    failure = (F.when(F.col("n_empty_text") > 0, F.lit("empty_text"))
               .when(F.col("n_empty_category") > 0, F.lit("empty_category"))
               .when(F.col("n_categories") < 2, F.lit("too_few_categories")))
    return counts.select(
        failure.isNull().alias("passed"), failure.alias("failure"),
        *[F.col(c).cast("long").alias(c) for c in
          ("n_rows", "n_empty_text", "n_empty_category", "n_categories")])


def require_passed(report: DataFrame, what: str) -> dict:
    """Collect a one-row report and raise ``CorpusValidationError`` when it failed."""
    row = report.collect()[0].asDict()
    if not row["passed"]:
        raise CorpusValidationError(f"{what} corpus failed its check: {row['failure']}", row)
    return row


def validate_binary(spark: SparkSession, data_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Check report of the expanded binary corpus; optionally raise after reporting."""
    report = binary_report(expanded_corpus(spark, data_dir))
    if raise_on_failure:
        require_passed(report, "binary")
    return report


def validate_category(spark: SparkSession, data_dir: str,
                      raise_on_failure: bool = False) -> DataFrame:
    """Check report of the category training corpus; optionally raise after reporting."""
    report = category_report(positive_categories(spark, data_dir))
    if raise_on_failure:
        require_passed(report, "category")
    return report


# The published training corpora.

def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept out of the training corpora, with the source, line and reason."""
    bad_labels = [
        read_loaded(spark, data_dir, name).where(~F.col("label").isin(0, 1) | F.col("label").isNull())
        .select(F.col("source"), "line_no", F.lit("bad_label").alias("reason"))
        for name in BINARY_SOURCES
    ]
    empty_category = positive_categories(spark, data_dir).where(
        F.col("category").isNull() | (F.col("category") == "")).select(
        F.col("source"), F.col("first_line_no").alias("line_no"),
        F.lit("empty_category").alias("reason"))
    parse_failures = labeled_quarantine(spark, data_dir).select("source", "line_no", "reason")
    out = parse_failures
    for part in bad_labels + [empty_category]:
        out = out.unionByName(part)
    return out


def binary_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanded corpus built only from rows labelled 0 or 1."""
    return expanded_corpus(spark, data_dir, only_valid=True)


def category_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive category rows with a non-empty category."""
    return positive_categories(spark, data_dir).where(
        F.col("category").isNotNull() & (F.col("category") != ""))


def build_corpora(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, validate and publish the binary and category training corpora.

    Both corpora are validated before anything is written; a failed check
    raises and writes nothing.  Each table is written in overwrite mode, so a
    rerun after a stop replaces partial output with the same tables.  The
    returned frame reads the published tables back, which also cuts lineage.
    """
    out_dir = out_dir or job_dir(spark, data_dir, "corpora")
    binary = binary_training_corpus(spark, data_dir)
    category = category_training_corpus(spark, data_dir)
    require_passed(binary_report(binary), "binary")
    require_passed(category_report(category), "category")
    tables = {
        "binary": binary.select(F.lit("binary").alias("corpus"), "text", "label", "category",
                                "source"),
        "category": category.select(F.lit("category").alias("corpus"), "text", "label",
                                    "category", "source"),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    quarantine(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return published_corpora(spark, out_dir)


def published_corpora(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "corpus string, text string, label int, category string, source string"
    return (spark.read.schema(schema).parquet(f"{out_dir}/binary")
            .unionByName(spark.read.schema(schema).parquet(f"{out_dir}/category")))
