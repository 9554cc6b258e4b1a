"""Pages to review snippets: sentence split, greedy wrap, case-insensitive dedup.

All three steps work on the array of one page inside one row, with built-in
higher-order functions.  No step shuffles, and positions come from the array
index after filtering, so there are no gaps and no window is needed.  Only the
final ``explode`` turns a page into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nudgescope.functions.text import LINE_BREAKS, clean

MIN_CHARS = 12
MAX_CHARS = 220
LINE_MIN_CHARS = 4

# Break after a sentence mark followed by white space, or at line breaks.
SENTENCE_BREAK = r"(?<=[.!?])\s+|\n+"


def wrap_pattern(max_chars: int = MAX_CHARS) -> str:
    """Greedy word wrap as one regex over single-spaced text.

    Each match is the longest run of whole words that fits in ``max_chars``,
    or one word longer than that, kept whole.
    """
    return r"[^ ].{0," + str(max_chars - 1) + r"}(?= |$)|[^ ]+"


def sentence_chunks(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Cleaned sentence chunks of at least ``min_chars`` characters, in order."""
    chunks = F.transform(F.split(F.coalesce(text, F.lit("")), SENTENCE_BREAK), lambda c: clean(c))
    return F.filter(chunks, lambda c: F.length(c) >= min_chars)


def wrap_chunks(chunks: Column, max_chars: int = MAX_CHARS, min_chars: int = MIN_CHARS) -> Column:
    """Chunks longer than ``max_chars`` wrapped at spaces; short pieces dropped."""
    pattern = F.lit(wrap_pattern(max_chars))
    pieces = F.transform(
        chunks,
        lambda c: F.when(F.length(c) <= max_chars, F.array(c))
        .otherwise(F.regexp_extract_all(c, pattern, 0)),
    )
    return F.filter(F.flatten(pieces), lambda p: F.length(p) >= min_chars)


def dedup_ignore_case(values: Column) -> Column:
    """Drop values that repeat an earlier one ignoring case; keep first spelling and order.

    Repeats stand side by side once the values are sorted, so the work grows
    with the number of values and not with its square.
    """
    keyed = F.sort_array(F.transform(values, lambda v, i: F.struct(F.lower(v).alias("key"), i.alias("pos"), v.alias("value"))))
    # The array of one array gives the sorted rows a name, so that they are sorted once and not for every row.
    first = F.transform(F.array(keyed), lambda rows: F.filter(
        rows, lambda row, i: ~row["key"].eqNullSafe(F.get(rows, i - 1)["key"])))[0]
    ordered = F.sort_array(F.transform(first, lambda row: F.struct(row["pos"].alias("pos"), row["value"].alias("value"))))
    return F.transform(ordered, lambda row: row["value"])


def line_array(text: Column, min_chars: int = LINE_MIN_CHARS, max_chars: int = MAX_CHARS) -> Column:
    """One cleaned snippet per text line within the bounds, in order (repeats kept)."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), LINE_BREAKS), lambda x: clean(x))
    return F.filter(lines, lambda x: F.length(x).between(min_chars, max_chars))


def explode_positions(df: DataFrame, array_col: str, value_name: str,
                      keys: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per array element with ``pos`` counted from 1."""
    return df.select(*keys, F.posexplode(array_col).alias("pos0", value_name)).select(
        *keys, (F.col("pos0") + 1).cast("int").alias("pos"), value_name)
