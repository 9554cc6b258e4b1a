"""Exact-text deduplication that keeps the first row.

Spark has no row order, so the order is a column: ``source_rank`` for the
position of a source in a union and ``line_no`` within it.  The first row of a
text is the minimum of a struct that starts with those keys, which is a
plain partial aggregate: a hot text that holds a third of all rows is folded
map-side and ships one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_ranked(parts: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union-all of sources in the given order, tagged with ``source_rank``.

    Columns a source lacks are null.
    """
    out = None
    for rank, part in enumerate(parts):
        cols = [F.col(c) if c in part.columns else F.lit(None).cast("string").alias(c)
                for c in columns]
        tagged = part.select(F.lit(rank).alias("source_rank"), *cols)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def dedup_first(df: DataFrame, key: str = "text",
                order: Sequence[str] = ("line_no",),
                keep: Sequence[str] | None = None) -> DataFrame:
    """One row per exact ``key``; every kept column comes from its first row."""
    keep = [c for c in (keep or df.columns) if c != key]
    first = F.min(F.struct(*[F.col(c) for c in order],
                           *[F.col(c).alias(f"v_{c}") for c in keep if c not in order]))
    out = df.groupBy(key).agg(first.alias("first"))
    return out.select(
        key,
        *[F.col(f"first.{c}").alias(c) if c in order else F.col(f"first.v_{c}").alias(c)
          for c in keep],
    )


def dedup_with_sources(df: DataFrame, key: str = "text",
                       order: Sequence[str] = ("source_rank", "line_no"),
                       keep: Sequence[str] = ("line_no", "label", "category"),
                       source: str = "source") -> DataFrame:
    """As ``dedup_first``, with ``source`` the sorted distinct sources joined by '; '.

    The set of sources per text is bounded by the number of sources, so the
    set-collect stays small however hot the text is.
    """
    cols = [c for c in keep if c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in cols]))
    out = df.groupBy(key).agg(
        first.alias("first"),
        F.array_join(F.array_sort(F.collect_set(source)), "; ").alias(source),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return out.select(
        key,
        *[F.col(f"first.{c}").alias(c) if c in order else F.col(f"first.v_{c}").alias(c)
          for c in keep],
        source,
        "n_rows",
    )
