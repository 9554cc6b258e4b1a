"""Page-text jobs: stored HTML to text and to review snippets.

Copies of a fetch are identical rows, so all text work runs on the raw rows
(narrow, no shuffle) and copies are folded afterwards on ``page_id`` over the
much smaller text or snippet arrays, never over the html.  That one shuffle
leaves the rows hash-partitioned by ``page_id``, which later per-page windows
reuse without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.functions import html as H
from nudgescope.operators import snippets as S
from nudgescope.sources.pages import read_pages


def one_per_page(df: DataFrame, key: str = "page_id") -> DataFrame:
    """Fold copies of a fetch into one row (copies are identical, any one will do)."""
    return df.dropDuplicates([key])


def body_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(page_id, url, text, status)`` with the body reading, one row per fetch."""
    pages = spread_pages(read_pages(spark, data_dir))
    text = pages.select("page_id", "url", H.body_text(F.col("html")).alias("text"))
    return one_per_page(text).withColumn("status", H.text_status(F.col("text")))


def page_body_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body text of each stored page, a line per block, with a status."""
    return body_pages(spark, data_dir).select("page_id", "text", "status")


def page_flat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line of visible text per stored page, with a status."""
    pages = spread_pages(read_pages(spark, data_dir))
    text = pages.select("page_id", H.flat_text(F.col("html")).alias("text"))
    return one_per_page(text).withColumn("status", H.text_status(F.col("text")))


def page_node_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text nodes of each stored page, one per line."""
    pages = spread_pages(read_pages(spark, data_dir))
    return one_per_page(pages.select("page_id", H.node_text(F.col("html")).alias("text")))


def _body_arrays(spark: SparkSession, data_dir: str, column) -> DataFrame:
    pages = spread_pages(read_pages(spark, data_dir))
    lines = H.body_text(F.col("html"))
    return one_per_page(pages.select("page_id", column(lines).alias("items")))


def split_sentences(spark: SparkSession, data_dir: str, min_chars: int = S.MIN_CHARS) -> DataFrame:
    """Sentence chunks of each page's body text, short ones dropped, repeats kept."""
    arrays = _body_arrays(spark, data_dir, lambda t: S.sentence_chunks(t, min_chars))
    return S.explode_positions(arrays, "items", "chunk")


def wrap_long_chunks(spark: SparkSession, data_dir: str, min_chars: int = S.MIN_CHARS,
                     max_chars: int = S.MAX_CHARS) -> DataFrame:
    """Sentence chunks with long ones wrapped at spaces; short pieces dropped."""
    arrays = _body_arrays(spark, data_dir, lambda t: S.wrap_chunks(
        S.sentence_chunks(t, min_chars), max_chars, min_chars))
    return S.explode_positions(arrays, "items", "snippet")


def dedup_snippets(spark: SparkSession, data_dir: str, min_chars: int = S.MIN_CHARS,
                   max_chars: int = S.MAX_CHARS) -> DataFrame:
    """Wrapped chunks with repeats within a page dropped, ignoring case."""
    return page_snippets(spark, data_dir, min_chars, max_chars)


def spread_pages(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Fetch rows spread over the cluster for the CPU-heavy HTML work.

    A large page store already arrives in many more scan partitions than
    there are cores, and is left alone (no shuffle of raw html).  A small one
    can sit in a few parquet row groups, which would leave most cores idle
    while the regex chains run; it is hash-partitioned on ``key`` instead, so
    that the later fold of copies on ``key`` needs no second exchange.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores, key)
    return pages


def snippet_table(pages: DataFrame, min_chars: int = S.MIN_CHARS,
                  max_chars: int = S.MAX_CHARS) -> DataFrame:
    """Raw fetch rows to one row per fetch, with ``status`` and its snippet array in place of the html."""
    keys = [c for c in pages.columns if c != "html"]
    # The body text feeds both the status and the snippets; as a column of its
    # own projection it is computed once (the optimizer does not inline a
    # costly expression that is used twice).
    texts = spread_pages(pages).select(*keys, H.body_text(F.col("html")).alias("_text"))
    text = F.col("_text")
    per_row = texts.select(*keys, H.text_status(text).alias("status"),
                           S.wrap_chunks(S.sentence_chunks(text, min_chars), max_chars,
                                         min_chars).alias("snippets"))
    # The fold is a materialising barrier: the dedup lambda then reads a stored
    # array instead of re-running the whole text chain for every element.
    folded = one_per_page(per_row)
    return folded.withColumn("snippets", S.dedup_ignore_case(F.col("snippets")))


def snippet_pages(spark: SparkSession, data_dir: str, min_chars: int = S.MIN_CHARS,
                  max_chars: int = S.MAX_CHARS) -> DataFrame:
    """One row per fetch: ``page_id``, ``url``, ``host``, ``fetched_at``, ``status`` and the snippet array."""
    return snippet_table(read_pages(spark, data_dir), min_chars, max_chars)


def page_snippets(spark: SparkSession, data_dir: str, min_chars: int = S.MIN_CHARS,
                  max_chars: int = S.MAX_CHARS) -> DataFrame:
    """The ordered, unique review snippets of each page."""
    return S.explode_positions(snippet_pages(spark, data_dir, min_chars, max_chars),
                               "snippets", "snippet")


def line_snippets(spark: SparkSession, data_dir: str, min_chars: int = S.LINE_MIN_CHARS,
                  max_chars: int = S.MAX_CHARS) -> DataFrame:
    """One snippet per text line of each page within the bounds, deduplicated ignoring case."""
    pages = spread_pages(read_pages(spark, data_dir))
    arrays = pages.select("page_id", S.line_array(
        H.node_text(F.col("html")), min_chars, max_chars).alias("items"))
    folded = one_per_page(arrays).withColumn("items", S.dedup_ignore_case(F.col("items")))
    return S.explode_positions(folded, "items", "snippet")


def snippet_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` snippets of every page, before any scoring."""
    pages = snippet_pages(spark, data_dir).select(
        "page_id", F.slice("snippets", 1, n).alias("snippets"))
    return S.explode_positions(pages, "snippets", "snippet")
