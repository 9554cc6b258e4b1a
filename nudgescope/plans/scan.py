"""Page scans: snippets of every stored fetch scored, filtered and ranked for review.

Plan shape:

1. Narrow: html -> body text -> sentence chunks -> wrapped pieces, per row.
2. One shuffle: copies of a fetch are folded on ``page_id`` (over snippet
   arrays, not html), then snippets are deduplicated inside each array.
3. Narrow: every snippet is scored by the stored model, and the rules are
   applied to those it flags.  The result is stored once for a state of the
   page store and the model; flags, summary, history and the list of all
   snippets are all read from it.
4. A ranking window per page.  Only the shown flags (at most ``limit`` per
   page) are typed by the category model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nudgescope.functions import rules as R
from nudgescope.models.classifiers import TextModel, run_concurrently
from nudgescope.plans.pages import line_snippets, snippet_pages
from nudgescope.plans.scoring import (
    BINARY_MODEL_TABLES,
    binary_model,
    category_model,
    label_name,
    type_label,
    with_category,
)
from nudgescope.session import job_dir, run_dir, stored

SCAN_THRESHOLD = 0.65
SCAN_LIMIT = 10


def score_pages(page_rows: DataFrame, model: TextModel) -> DataFrame:
    """A row for every snippet of a page table, with its score.

    Adds ``pos``, ``snippet``, ``label``, ``p1`` (the probability of label 1),
    ``confidence`` (that of the label) and ``reason``, the first false-positive
    rule that a flagged snippet matches.  A page without snippets keeps one row
    in which all of these are null.
    """
    keys = [c for c in page_rows.columns if c != "snippets"]
    rows = page_rows.select(*keys, F.posexplode_outer("snippets").alias("_pos", "snippet"))
    scored = model.scores(rows.withColumn("text", F.coalesce("snippet", F.lit(""))))
    found = F.col("snippet").isNotNull()
    flagged = found & (F.col("predicted") == 1)
    return scored.withColumn("_pressure", F.when(flagged, R.pressure(F.col("text")))).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("pos"), "snippet",
        *[F.when(found, F.col(c)).alias(name) for c, name in (("predicted", "label"), ("p1", "p1"), ("confidence", "confidence"))],
        F.when(flagged, R.suppression_reason(F.col("text"), pressure_col=F.col("_pressure"))).alias("reason"))


def is_flag(threshold: float | None) -> Column:
    """Whether a scored snippet is an unsuppressed positive at or above ``threshold`` (a missing score passes)."""
    keep = (F.col("label") == 1) & F.col("reason").isNull()
    return keep if threshold is None else keep & (F.col("p1").isNull() | (F.col("p1") >= threshold))


def ranked_flags(scored: DataFrame, threshold: float | None = None) -> DataFrame:
    """The flags among scored snippets, with ``confidence`` (the probability of label 1) and ``rank``.

    A page's flags are ranked by confidence, null as 0; ties by ``pos``.
    """
    order = Window.partitionBy("page_id").orderBy(F.coalesce(F.col("p1"), F.lit(0.0)).desc(), F.col("pos").asc())
    return (scored.where(is_flag(threshold)).withColumn("confidence", F.col("p1"))
            .withColumn("rank", F.row_number().over(order).cast("int")))


def scored_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snippet of the page store with its score, computed once and stored."""
    folder = job_dir(spark, data_dir, "scored_snippets", tables=("crawled_pages", *BINARY_MODEL_TABLES))
    return spark.read.parquet(stored(spark, folder, lambda path: score_pages(
        snippet_pages(spark, data_dir), binary_model(spark, data_dir)).write.parquet(path)))


def score_snippets(spark: SparkSession, data_dir: str, threshold: float | None = None,
                   price: bool = True, product: bool = True, low_context: bool = True,
                   benign: bool = True) -> DataFrame:
    """Every page snippet scored; unsuppressed positives at or above the threshold, ranked."""
    scored = scored_snippets(spark, data_dir)
    if not (price and product and low_context and benign):
        reason = R.suppression_reason(F.col("snippet"), price, product, low_context, benign)
        scored = scored.withColumn("reason", F.when(F.col("label") == 1, reason))
    return ranked_flags(scored, threshold).select("page_id", "pos", "snippet", "confidence", "rank")


def top_flags(spark: SparkSession, data_dir: str, limit: int = SCAN_LIMIT,
              threshold: float = SCAN_THRESHOLD) -> DataFrame:
    """The first ``limit`` ranked flags of every page."""
    flags = score_snippets(spark, data_dir, threshold)
    return flags.where(F.col("rank") <= limit).select("page_id", "rank", "pos", "snippet",
                                                      "confidence")


def scan_flags(scored: DataFrame, typer: TextModel, threshold: float = SCAN_THRESHOLD,
               limit: int = SCAN_LIMIT) -> DataFrame:
    """Shown flags ``(page_id, url, rank, snippet, confidence, type_label)`` of scored snippets."""
    shown = ranked_flags(scored, threshold).where(F.col("rank") <= limit)
    typed = with_category(shown.select("page_id", "url", "rank", "snippet", "confidence"), typer, text_col="snippet")
    return typed.select(
        "page_id", "url", "rank", "snippet", "confidence",
        type_label(F.col("category"), F.col("category_confidence"), F.col("snippet")).alias(
            "type_label"))


def page_counts(scored: DataFrame, threshold: float = SCAN_THRESHOLD) -> DataFrame:
    """One row per page with ``n_snippets`` and ``n_flags``; the page's other columns stay."""
    keys = [c for c in ("url", "status", "host", "fetched_at") if c in scored.columns]
    return scored.groupBy("page_id").agg(
        *[F.any_value(c).alias(c) for c in keys], F.count("snippet").alias("n_snippets"),
        F.count_if(is_flag(threshold)).alias("n_flags"))


def scan_summary_of(scored: DataFrame, threshold: float = SCAN_THRESHOLD, limit: int = SCAN_LIMIT) -> DataFrame:
    """One row per page: snippets reviewed, flags found and shown, whether review is needed."""
    return page_counts(scored, threshold).select(
        "page_id", "url", "status", "n_snippets", "n_flags",
        F.least("n_flags", F.lit(limit)).cast("long").alias("n_shown"), (F.col("n_flags") > 0).alias("needs_review"))


def scan(spark: SparkSession, data_dir: str, threshold: float = SCAN_THRESHOLD,
         limit: int = SCAN_LIMIT, out_dir: str | None = None) -> str:
    """Run the batch scan and publish ``flags`` and ``summary``; returns their folder."""
    out_dir = out_dir or run_dir(spark, data_dir, "published", "scan")
    # The scores need only one of the two models, so the other is fitted meanwhile.
    scored, typer = run_concurrently(lambda build: build(spark, data_dir), [scored_snippets, category_model])
    scan_flags(scored, typer, threshold, limit).write.mode("overwrite").parquet(f"{out_dir}/flags")
    scan_summary_of(scored, threshold, limit).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return out_dir


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship scan: the top flags of every stored fetch, as published."""
    out_dir = scan(spark, data_dir)
    return spark.read.parquet(f"{out_dir}/flags")


def scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored fetch: snippets reviewed, flags found and shown, and whether review is needed."""
    return scan_summary_of(scored_snippets(spark, data_dir))


def scan_all_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored snippet but the suppressed ones, so that reviewers also see what the model passed.

    Within a page, flagged snippets come first, then the surest.
    """
    order = Window.partitionBy("page_id").orderBy(F.desc("label"), F.desc("confidence"), "pos")
    return scored_snippets(spark, data_dir).where("snippet is not null and reason is null").select(
        "page_id", "pos", "url", "snippet", "label", label_name(F.col("label")).alias("label_name"), "confidence",
        F.row_number().over(order).cast("int").alias("rank"))


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and week of fetching (from Monday, UTC): pages, pages to review and the share of flagged snippets."""
    in_utc = F.to_utc_timestamp("fetched_at", F.current_timezone())
    pages = page_counts(scored_snippets(spark, data_dir))
    return pages.groupBy("host", F.date_trunc("week", in_utc).cast("date").alias("week_start")).agg(
        F.count("*").alias("n_pages"), F.count_if(F.col("n_flags") > 0).alias("n_review"),
        F.sum("n_snippets").alias("n_snippets"), F.sum("n_flags").alias("n_flags")).withColumn(
        "flagged_share", F.try_divide(F.col("n_flags"), F.col("n_snippets")))


def scan_page_lines(spark: SparkSession, data_dir: str, threshold: float = SCAN_THRESHOLD,
                    limit: int = SCAN_LIMIT) -> DataFrame:
    """Line-based scan: rule prefilter, score, threshold, top ``limit`` per page, with category."""
    lines = line_snippets(spark, data_dir)
    with_p = lines.withColumn("_pressure", R.pressure(F.col("snippet")))
    reason = R.suppression_reason(F.col("snippet"), benign_ctx=False, pressure_col=F.col("_pressure"))
    candidates = with_p.where(reason.isNull()).drop("_pressure")
    scored = binary_model(spark, data_dir).scores(candidates.withColumnRenamed("snippet", "text"))
    kept = scored.where((F.col("predicted") == 1) & (F.col("confidence") >= threshold)).select(
        "page_id", "pos", F.col("text").alias("snippet"), "confidence")
    order = Window.partitionBy("page_id").orderBy(F.col("confidence").desc(), F.col("pos").asc())
    shown = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    typed = with_category(shown, category_model(spark, data_dir), text_col="snippet")
    return typed.select("page_id", F.col("rank").cast("int").alias("rank"), "snippet",
                        "confidence", "category")
