"""The page store and the submission log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.functions.text import clean
from nudgescope.sources.exports import SCHEMAS, read_table


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fetches; copies of a fetch are not removed here."""
    return read_table(spark, data_dir, "crawled_pages").select("page_id", "url", "host", "fetched_at", "html")


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per submission ``(text_id, text)`` with cleaned text.

    A submission delivered twice is an identical row, so any copy stands for it.
    """
    raw = read_table(spark, data_dir, "submitted_texts")
    return raw.select("text_id", clean(F.col("text")).alias("text")).dropDuplicates(["text_id"])
