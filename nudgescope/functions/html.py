"""Stored HTML to readable text, as chains of built-in regex expressions.

Three readings of a page are offered, matching three ways a reader or a tool
sees it:

* ``body_text``  the text a browser shows: line breaks at block elements,
  inline tags removed without a gap.
* ``flat_text``  one line of text content, with every tag boundary a space.
* ``node_text``  every text node on its own line.

All of it runs inside the JVM (no Python UDF), one page per row, so the work
is narrow and scales with the number of pages.
"""

from __future__ import annotations

import json
from collections import defaultdict
from html import entities

from pyspark.sql import Column
from pyspark.sql import functions as F

from nudgescope.functions.text import EDGE_WHITESPACE, clean

# Comments and the two raw-text elements, matched left to right so that
# whichever starts first wins, as in a parser.  An unclosed one runs to the end.
COMMENT_OR_RAW_TEXT = (
    r"(?is)<!--.*?(?:-->|$)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|$)"
)

# Markup declarations and processing instructions, such as <!DOCTYPE html>.
DECLARATION = r"(?s)<[!?][^>]*>"

# What a tag holds behind its name; quoted attribute values may contain '>'.
IN_TAG = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*?"

# Any start or end tag.
ANY_TAG = r"(?s)</?[A-Za-z]" + IN_TAG + ">"

# Block-level tags that start a new line in the body reading.
BODY_BLOCK_TAGS = [
    "p", "div", "li", "ul", "ol", "br", "section", "article", "main", "nav",
    "header", "footer", "aside", "form", "table", "tr",
    "h1", "h2", "h3", "h4", "h5", "h6",
]

# Elements dropped with their content in each reading.
BODY_SKIPPED = ["head", "title", "noscript", "template", "svg", "canvas", "iframe"]
FLAT_SKIPPED = ["noscript", "svg", "canvas"]
NODE_SKIPPED = ["noscript", "svg", "iframe"]

# A character reference: a number, or a name that may lack its semicolon.
REFERENCE = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);?"

# The few old names that are also read without a semicolon, and then end where the longest of them does.
_OPEN_NAMES = "^(" + "|".join(sorted((n for n in entities.html5 if not n.endswith(";")), key=lambda n: (-len(n), n))) + ")"

# Numbers from 128 to 159 stand for the characters of Windows-1252, where it has one.
_WINDOWS_1252 = [bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in range(0x80, 0xA0)]

# Separator put where a tag was in the node reading; U+0000 never occurs in text.
_NODE_SEP = "\u0000"


def _drop_elements(c: Column, names: list[str], gap: str) -> Column:
    """Put ``gap`` in place of each element of the given names and its content.

    Inside a hidden element, elements of the same name are counted, so it ends
    with its own closing tag; one that is never closed hides everything after
    it.  A tag that closes itself (``<svg/>``) hides nothing.  The head, whose
    closing tag may be left out, also ends where the body starts.
    """
    tag = r"(?is)</?(?:" + "|".join([*names, *["body"] * ("head" in names)]) + r")(?![\w-])" + IN_TAG + ">"
    # Each tag with the text behind it.
    steps = F.zip_with(F.regexp_extract_all(c, F.lit(tag), F.lit(0)), F.slice(F.split(c, tag, -1), 2, 2**30),
                       lambda t, text: F.struct(t.alias("tag"), text.alias("text"), F.lower(
                           F.regexp_extract(t, r"(?i)^</?([a-z]+)", 1)).alias("name")))
    start = F.struct(F.lit("").alias("hidden_by"), F.lit(0).alias("depth"), F.split(c, tag, 2)[0].alias("text"))

    def step(seen: Column, s: Column) -> Column:
        closes, alone = s["tag"].startswith("</"), s["tag"].endswith("/>")
        in_body = (s["name"] == "body") & (seen["hidden_by"] == "head")
        depth = (F.when(in_body, 0)
                 .when(seen["depth"] == 0, F.when(closes | alone | (s["name"] == "body"), 0).otherwise(1))
                 .when((s["name"] != seen["hidden_by"]) | alone, seen["depth"])
                 .when(closes, seen["depth"] - 1).otherwise(seen["depth"] + 1))
        # A body tag is no hidden element and stays for the steps that follow.
        mark = F.when(s["name"] == "body", s["tag"]).otherwise(F.lit(gap))
        return F.struct(
            F.when(seen["depth"] == 0, s["name"]).otherwise(seen["hidden_by"]).alias("hidden_by"), depth.alias("depth"),
            F.when(depth == 0, F.concat(seen["text"], mark, s["text"])).otherwise(seen["text"]).alias("text"))

    return F.when(c.rlike(tag), F.aggregate(steps, start, step, lambda seen: seen["text"])).otherwise(c)


def _names() -> Column:
    """All names of characters, in a map for each first letter."""
    names: dict[str, dict[str, str]] = defaultdict(dict)
    for name, value in entities.html5.items():
        names[name[0]][name] = value
    return F.from_json(F.lit(json.dumps(names)), "map<string, map<string, string>>")


def _named(name: Column) -> Column:
    """The character with a name, or null; behind an old name without a semicolon, the rest stays."""
    of = lambda n: F.try_element_at(F.try_element_at(_names(), F.substring(n, 1, 1)), n)
    start = F.regexp_extract(name, _OPEN_NAMES, 1)
    return F.coalesce(of(name), F.when(start != "", F.concat(of(start), F.substring(name, F.length(start) + 1, F.length(name)))))


def _numbered(digits: Column, base: int) -> Column:
    """The character with a number; none for control characters and such that are no characters."""
    plain = F.regexp_replace(digits, "^0+", "")
    code = F.when(F.length(plain) > 7, 0x110000).when(plain == "", 0).otherwise(F.conv(plain, base, 10).cast("int"))
    no_character = (code.between(0x01, 0x08) | code.between(0x0E, 0x1F) | code.isin(0x0B, 0x7F) | code.between(0xFDD0, 0xFDEF)
                    | (code.bitwiseAND(0xFFFE) == 0xFFFE))
    return (F.when((code == 0) | code.between(0xD800, 0xDFFF) | (code > 0x10FFFF), "\ufffd")
            .when(code.between(0x80, 0x9F), F.get(F.array(*map(F.lit, _WINDOWS_1252)), code - 0x80))
            .when(no_character, "")
            .otherwise(F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")))


def decode_entities(c: Column) -> Column:
    """Every character reference, by name or number, replaced once by its character; unknown names stay."""
    def decoded(reference: Column) -> Column:
        body = F.substring(reference, 2, 2**30)
        digits = F.rtrim(body, F.lit(";"))
        return F.coalesce(
            F.when(body.rlike("^#[xX]"), _numbered(F.substring(digits, 3, 2**30), 16))
            .when(body.startswith("#"), _numbered(F.substring(digits, 2, 2**30), 10))
            .otherwise(_named(body)), reference)

    found = F.transform(F.regexp_extract_all(c, F.lit(REFERENCE), F.lit(0)), decoded)
    joined = F.array_join(F.zip_with(F.split(c, REFERENCE, -1), found, lambda text, d: F.concat(text, F.coalesce(d, F.lit("")))), "")
    return F.when(F.instr(c, "&") > 0, joined).otherwise(c)


def _without_hidden(html: Column, skipped: list[str], gap: str = "") -> Column:
    """The html without what no reader sees; ``gap`` stands where something was."""
    c = F.coalesce(html, F.lit(""))
    c = F.regexp_replace(c, COMMENT_OR_RAW_TEXT, gap)
    # Bound to a name, the text so far is worked out once.
    c = F.transform(F.array(c), lambda x: _drop_elements(x, skipped, gap))[0]
    return F.regexp_replace(c, DECLARATION, gap)


def body_lines(html: Column) -> Column:
    """Array of the non-empty cleaned lines of the body reading."""
    c = _without_hidden(html, BODY_SKIPPED)
    block = r"(?i)</?(" + "|".join(BODY_BLOCK_TAGS) + r")\b[^>]*>"
    c = F.regexp_replace(c, block, "\n")
    c = F.regexp_replace(c, ANY_TAG, "")
    c = decode_entities(c)
    lines = F.transform(F.split(c, "\n"), lambda line: clean(line))
    return F.filter(lines, lambda line: line != "")


def body_text(html: Column) -> Column:
    """Body text with one cleaned line per block, joined by newlines."""
    return F.array_join(body_lines(html), "\n")


def flat_text(html: Column) -> Column:
    """Text content on one cleaned line; every tag boundary becomes a space."""
    c = _without_hidden(html, FLAT_SKIPPED, " ")
    c = F.regexp_replace(c, ANY_TAG, " ")
    return clean(decode_entities(c))


def node_text(html: Column) -> Column:
    """Every non-empty text node, stripped at both ends, one per line."""
    c = _without_hidden(html, NODE_SKIPPED, _NODE_SEP)
    c = decode_entities(F.regexp_replace(c, ANY_TAG, _NODE_SEP))
    nodes = F.transform(F.split(c, _NODE_SEP), lambda n: F.regexp_replace(n, EDGE_WHITESPACE, ""))
    return F.array_join(F.filter(nodes, lambda n: n != ""), "\n")


def text_status(text: Column) -> Column:
    """'ok' for a page with text, 'no_text' otherwise."""
    return F.when(F.coalesce(text, F.lit("")) == "", F.lit("no_text")).otherwise(F.lit("ok"))
