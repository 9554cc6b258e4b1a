"""Helpers shared by the operators: word patterns, table reads, small-table joins."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.session import work_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame; sees to it that the session has a checkpoint folder."""
    work_dir(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def join_small(rows: DataFrame, small: DataFrame, *keys: str, max_broadcast_chars: int = 32_000_000) -> DataFrame:
    """Left-join an aggregated table to ``rows`` on equal ``keys``, null keys matching null keys.

    ``small`` is computed once and written to the checkpoint folder.  It is
    broadcast only if its values, written out, have at most
    ``max_broadcast_chars`` characters; a larger one is joined by a shuffle,
    whose skewed partitions Spark splits.
    """
    small = small.withColumnsRenamed({k: f"_small_{k}" for k in keys}).checkpoint()
    size = small.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    if size <= max_broadcast_chars:
        small = F.broadcast(small)
    on = functools.reduce(operator.and_, (F.col(k).eqNullSafe(F.col(f"_small_{k}")) for k in keys))
    return rows.join(small, on, "left").drop(*(f"_small_{k}" for k in keys))
