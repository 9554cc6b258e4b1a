"""Text cleaning, sentence split, greedy wrap and per-page dedup."""

from __future__ import annotations

import random
import textwrap

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nudgescope.functions.text import clean, word_count
from nudgescope.operators import snippets as S

SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r["o"] for r in df.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab.É'!") + list(SPACES)), max_size=30),
                min_size=1, max_size=40))
def test_clean_matches_python_split(spark, values):
    got = _one(spark, clean, values)
    assert got == [" ".join(v.split()) for v in values]


def test_clean_null_and_idempotent(spark):
    values = [None, "  \t ", "a  b", "x\x1cy ", "Keep CASE"]
    once = _one(spark, clean, values)
    assert once == ["", "", "a b", "x y", "Keep CASE"]
    assert _one(spark, clean, once) == once


def test_word_count_of_empty_is_zero(spark):
    assert _one(spark, word_count, ["", "one", "two words"]) == [0, 1, 2]


def test_sentence_chunks(spark):
    text = "Hurry! Only 3 left in stock. Buy now\nAnother line here?  Yes it is"
    got = _one(spark, S.sentence_chunks, [text, None])
    # "Hurry!", "Buy now" and "Yes it is" are shorter than the minimum and dropped
    assert got == [["Only 3 left in stock.", "Another line here?"], []]


def _textwrap_pieces(chunk: str, width: int, min_chars: int) -> list[str]:
    if len(chunk) <= width:
        pieces = [chunk]
    else:
        pieces = textwrap.wrap(chunk, width=width, break_long_words=False,
                               break_on_hyphens=False)
    return [p for p in pieces if len(p) >= min_chars]


def test_wrap_matches_textwrap(spark):
    rng = random.Random(7)
    chunks = []
    for _ in range(200):
        words = ["".join(rng.choice("abcdefghij-") for _ in range(rng.choice(
            [1, 2, 3, 5, 8, 13, 40, 230]))) for _ in range(rng.randint(1, 80))]
        chunks.append(" ".join(words))
    df = spark.createDataFrame([(i, [c]) for i, c in enumerate(chunks)], "i int, c array<string>")
    got = [r["o"] for r in df.select("i", S.wrap_chunks(F.col("c")).alias("o"))
           .orderBy("i").collect()]
    assert got == [_textwrap_pieces(c, S.MAX_CHARS, S.MIN_CHARS) for c in chunks]


def test_dedup_ignore_case_keeps_first_spelling(spark):
    df = spark.createDataFrame([(["Buy now", "Other text", "BUY NOW", "other TEXT", "x"],)],
                               "v array<string>")
    got = df.select(S.dedup_ignore_case(F.col("v")).alias("o")).first()["o"]
    assert got == ["Buy now", "Other text", "x"]


def test_line_array_bounds_inclusive(spark):
    text = "abc\nabcd\n" + "y" * 220 + "\r\n" + "z" * 221 + "  spaced   line "
    got = _one(spark, S.line_array, [text])[0]
    assert got == ["abcd", "y" * 220, "spaced line"]


def test_repeats_are_dropped_in_order_on_a_long_page(spark):
    values = [("Only {} left" if i % 2 else "ONLY {} LEFT").format(i * 7919 % 3000) for i in range(9000)]
    expected = list({v.lower(): v for v in reversed(values)}.values())
    expected = sorted(expected, key=values.index)
    found = spark.createDataFrame([(values,), ([],), (None,)], "items array<string>").select(S.dedup_ignore_case(F.col("items"))).collect()
    assert [r[0] for r in found] == [expected, [], None]
