"""White-space cleaning and small text measures as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One run of white space as Python's str.split() sees it: Unicode white space
# plus the four separators U+001C to U+001F, which Java's \s leaves out.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# White space at either end of a string, for Python-style strip().
EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Line boundaries of Python's str.splitlines().
LINE_BREAKS = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"

# Cell values that CSV exports use for a missing value.
NULL_TOKENS = ["NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan", "<NA>", "#N/A"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Null to '', every white-space run to one space, ends trimmed, case kept."""
    return F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")), WHITESPACE_RUN, " "))


def clean_field(c) -> Column:
    """``clean`` for an exported cell, where a null-like token also means ''."""
    cleaned = clean(c)
    return F.when(cleaned.isin(NULL_TOKENS), F.lit("")).otherwise(cleaned)


def strip(c) -> Column:
    """Python-style strip(): white space removed from both ends only."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def word_count(c) -> Column:
    """Number of space-separated pieces of a cleaned text; 0 for ''."""
    col = _col(c)
    return F.when(col == "", F.lit(0)).otherwise(F.size(F.split(col, " ")))


def is_missing_cell(c, is_string: bool = True) -> Column:
    """A raw cell counts as missing when null, NaN, empty or a null-like token."""
    col = _col(c)
    if not is_string:
        return col.isNull() | F.isnan(col)
    return col.isNull() | (col == "") | col.isin(NULL_TOKENS)
