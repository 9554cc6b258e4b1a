"""Chat formatting: conversations with typed content parts to one training string each.

A turn's content is a list of parts: text, image, audio or document.  Text is
written as it is, every other part becomes a placeholder, and what it stands
for is recorded beside the string in the order of the placeholders, with the
number of model tokens the placeholder grows to.  Control strings have the
form ``<|name|>``; inside texts ``<|`` is written ``<\\|`` (and ``<\\|`` as
``<\\\\|``, and so on), so no text can end a turn and every text can be read
back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Stands between two text parts that follow each other, so that their seam cannot form a control string.
TEXT_SEAM = "<|text|>"
ATTACHMENT_KINDS = ("image", "audio", "document")
PART_TYPE = ("array<struct<kind:string, text:string, ref:string, width:int, height:int, "
             "seconds:double, pages:int>>")


@dataclass(frozen=True)
class TokenCosts:
    """How many model tokens an attachment takes."""

    image_patch: int = 28  # pixels along the side of the square that gives one token
    audio_per_second: float = 25.0
    document_page: int = 1024


def text_part(text: Column) -> Column:
    """A plain text as a list of one text part."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("double").alias("seconds"), F.lit(None).cast("int").alias("pages"),
    )).cast(PART_TYPE)


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _is_text(part: Column) -> Column:
    return ~F.coalesce(part["kind"].isin(*ATTACHMENT_KINDS), F.lit(False))


def _tokens(part: Column, costs: TokenCosts) -> Column:
    side = lambda name: F.ceil(F.coalesce(part[name], F.lit(0)) / costs.image_patch)
    return (F.when(part["kind"] == "image", side("width") * side("height"))
            .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * costs.audio_per_second))
            .otherwise(F.coalesce(part["pages"], F.lit(0)) * costs.document_page).cast("long"))


def format_conversations(turns: DataFrame, parts: Column, costs: TokenCosts = TokenCosts(),
                         learn_from: str = "assistant") -> DataFrame:
    """One row per conversation with its formatted string.

    ``turns`` has ``conv_id``, ``turn`` and ``role``; ``parts`` is a column of
    type ``PART_TYPE``.  Turns are ordered by ``turn``, then role and text;
    turns without a number come last.  Repeated rows stay repeated turns.
    Missing texts, roles and parts are empty; parts of another kind than the
    attachments count as text.  Rows without a ``conv_id`` form one
    conversation.  A conversation is one string, so it has to fit in a row.

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss_spans`` (turn
    index, start and end in characters from the start of that turn's block, for
    the turns of the role ``learn_from``), ``attachments`` (kind, ref, turn
    index, tokens; in the order of the placeholders) and ``attachment_tokens``.
    """
    def written(part: Column, i: Column) -> Column:
        follows_text = (i > 0) & _is_text(F.get(F.col("_parts"), i - 1))
        return (F.when(~_is_text(part), F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
                .otherwise(F.concat(F.when(follows_text, F.lit(TEXT_SEAM)).otherwise(F.lit("")), escape(part["text"]))))

    role = F.coalesce(F.col("role"), F.lit(""))
    blocks = (turns.select("conv_id", "turn", role.alias("role"),
                           F.coalesce(parts, F.array().cast(PART_TYPE)).alias("_parts"))
              .select("conv_id", "turn", "role",
                      F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END)).alias("head"),
                      F.array_join(F.transform("_parts", written), "").alias("body"),
                      F.transform(F.filter("_parts", lambda p: ~_is_text(p)), lambda p: F.struct(
                          p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p, costs).alias("tokens"))).alias("files")))
    ordered = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", "role", "body", "head", "files"))).alias("t"))
    spans = F.filter(F.transform("t", lambda t, i: F.struct(
        i.alias("turn"), F.length(t["head"]).alias("start"), (F.length(t["head"]) + F.length(t["body"])).alias("end"),
        (t["role"] == learn_from).alias("learn"))), lambda s: s["learn"])
    files = F.flatten(F.transform("t", lambda t, i: F.transform(t["files"], lambda f: F.struct(
        f["kind"].alias("kind"), f["ref"].alias("ref"), i.alias("turn"), f["tokens"].alias("tokens")))))
    return ordered.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"),
        F.array_join(F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END + "\n"))), "").alias("formatted"),
        F.transform(spans, lambda s: F.struct(s["turn"].alias("turn"), s["start"].alias("start"), s["end"].alias("end"))).alias("loss_spans"),
        files.alias("attachments"),
        F.aggregate(files, F.lit(0).cast("long"), lambda total, f: total + f["tokens"]).alias("attachment_tokens"))


def _plain(body: Column) -> Column:
    return unescape(F.replace(body, F.lit(TEXT_SEAM), F.lit("")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Reads ``format_conversations`` output back from its strings and loss masks alone.

    Returns ``conv_id``, ``turns`` as ``array<struct<role, text>>``, ``learned``
    (the texts under the loss mask, in order) and ``formatted``.  Attachments
    stay placeholders in the texts.
    """
    # A turn's block is what stands between its opening control string and the next one.
    blocks = formatted.select("conv_id", "formatted", "loss_spans", F.slice(
        F.split("formatted", r"<\|im_start\|>", -1), 2, 2**30).alias("blocks"))
    turns = F.transform("blocks", lambda b: F.struct(
        unescape(F.substring_index(b, ROLE_END, 1)).alias("role"),
        _plain(F.substring_index(F.substring_index(b, ROLE_END, -1), TURN_END, 1)).alias("text")))
    learned = F.transform("loss_spans", lambda s: _plain(F.substring(
        F.get(F.col("blocks"), s["turn"]), s["start"] - len(TURN_START) + 1, s["end"] - s["start"])))
    return blocks.select("conv_id", turns.alias("turns"), learned.alias("learned"), "formatted")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats a table of plain-text turns and reads every conversation back from its string.

    Returns per conversation the number of turns, digests of all turns and of
    the text a model learns from, and the lengths of that text and of the
    string, so that a corpus can be compared with its source without its texts.
    """
    back = read_back(format_conversations(turns, text_part(F.col("text"))))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
