"""The three readings of a page, on made-up markup with the faults of real pages."""

from html import entities, unescape

import pytest
from pyspark.sql import functions as F

from nudgescope.functions import html as H


def read(spark, reading, markup):
    return spark.createDataFrame([(markup,)], "html string").select(reading(F.col("html"))).first()[0]


@pytest.mark.parametrize("markup, flat, node, body", [
    ("Hello<svg><text>x</text></svg>World", "Hello World", "Hello\nWorld", "HelloWorld"),
    ("a<!-- c -->b", "a b", "a\nb", "ab"),
    ("a<noscript>1<noscript>2<noscript>3<noscript>4</noscript>g</noscript>g</noscript>g</noscript> visible", "a visible", "a\nvisible", "a visible"),
    ("<p>one</p><svg/><p>two</p>", "one two", "one\ntwo", "one\ntwo"),
    ("<head><title>t</title><body>text</body>", "t text", "t\ntext", "text"),
    ("<head><title>t</title></head><body>text", "t text", "t\ntext", "text"),
    ('<a title="a > b">link</a>', "link", "link", "link"),
    ("kept<noscript>never closed <p>gone", "kept", "kept", "kept"),
    ("<header>top</header>", "top", "top", "top"),
    (None, "", "", ""),
])
def test_readings(spark, markup, flat, node, body):
    assert read(spark, H.flat_text, markup) == flat
    assert read(spark, H.node_text, markup) == node
    assert read(spark, H.body_text, markup) == body


def test_references_are_decoded_as_in_a_browser(spark):
    names = [f"a&{n} b&{n}x" for n in entities.html5]
    codes = [*range(0x180), 0xD7FF, 0xD800, 0xDFFF, 0xFDCF, 0xFDD0, 0xFFFD, 0xFFFE, 0x1F600, 0x1FFFF, 0x10FFFD, 0x110000, 10**12]
    numbers = [f"&#{c};&#x{c:x};&#X000{c:X} &#{c}x" for c in codes]
    others = ["&#38;copy;", "&amp;lt;", "&notit; &notin;", "AT&T & co", "&", "&&amp;&", "&unknown;", "&#;", "&#x;", "&copy2024", "no reference"]
    texts = names + numbers + others
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", H.decode_entities(F.col("t"))).collect()
    assert {i: t for i, t in rows} == {i: unescape(t) for i, t in enumerate(texts)}


def test_flat_text_reads_long_pages_to_the_end(spark):
    page = spark.createDataFrame([("<p>" + "word " * 500_000 + "</p><p>last</p>",)], "html string")
    assert page.select(F.substring(H.flat_text(F.col("html")), -9, 9)).first()[0] == "word last"
