"""A prefix trie of conversations, built from blocks of several turns.

Conversations are first grouped by digests of whole blocks of turns, each taken
together with all blocks before it.  Where all conversations that reach a block go
through it alike, its turns are nodes as they stand.  Only where they diverge inside
a block are the turns of its different versions compared one by one.

A digest is the exclusive or of the hashes of numbered turns, 128 bits wide, so a
long conversation is digested by partial aggregation like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 8
# Conversation ids are written out in pieces that span so many ids.
ID_SPAN = 100_000


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` from 1, ``role`` and ``text`` of all turns.

    Turns are ordered by ``turn``, those without a number first, then by role
    and text.  Missing roles and texts are empty.  Repeated rows stay repeated
    turns; rows without a ``conv_id`` are in no conversation and left out.
    """
    filled = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    return filled.select("conv_id", place.alias("position"), "role", "text")


def _distinct_blocks(turns: DataFrame, block_turns: int) -> tuple[DataFrame, DataFrame]:
    """The different blocks with the number of conversations in each, and where every conversation ends."""
    hashed = turns.select(
        "conv_id", "position", F.floor((F.col("position") - 1) / block_turns).alias("block"),
        F.xxhash64("position", "role", "text").alias("a"), F.xxhash64(F.lit("b"), "position", "role", "text").alias("b"),
        F.octet_length("text").cast("long").alias("bytes"))
    own = hashed.groupBy("conv_id", "block").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("position").alias("depth"),
        F.sort_array(F.collect_list(F.struct("position", "a", "b", "bytes"))).alias("turns"))
    so_far = Window.partitionBy("conv_id").orderBy("block")
    chained = own.select(
        "conv_id", "block", "depth", "turns", F.bit_xor("a").over(so_far).alias("exit_a"), F.bit_xor("b").over(so_far).alias("exit_b"),
        F.col("a"), F.col("b"), F.lead("block").over(so_far).isNull().alias("last"))
    chained = chained.withColumns({"entry_a": F.col("exit_a").bitwiseXOR(F.col("a")), "entry_b": F.col("exit_b").bitwiseXOR(F.col("b"))})
    blocks = chained.groupBy("block", "entry_a", "entry_b", "exit_a", "exit_b").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("turns").alias("turns"))
    return blocks, chained.where("last").select("conv_id", "depth", F.col("exit_a").alias("a"), F.col("exit_b").alias("b"))


def _prefixes() -> Column:
    """The turns of a block, each with the digests of all turns up to it and up to the one before."""
    start = F.struct(F.col("entry_a").alias("a"), F.col("entry_b").alias("b"))
    up_to = lambda n: F.aggregate(F.slice("turns", F.lit(1), n), start, lambda seen, t: F.struct(
        seen["a"].bitwiseXOR(t["a"]).alias("a"), seen["b"].bitwiseXOR(t["b"]).alias("b")))
    return F.transform("turns", lambda t, i: F.struct(
        t["position"].alias("depth"), t["bytes"].alias("bytes"), up_to(i + 1).alias("own"), up_to(i).alias("parent")))


def _nodes(blocks: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per node with its digest, its parent's digest, size and smallest conversation."""
    forks = blocks.groupBy("block", "entry_a", "entry_b").agg(F.count("*").alias("versions")).where("versions > 1")
    turns = (blocks.join(forks, ["block", "entry_a", "entry_b"], "left")
             .select("conv_id", "n_convs", F.col("versions").isNotNull().alias("forks"), F.explode(_prefixes()).alias("t"))
             .select("conv_id", "n_convs", "forks", "t.depth", "t.bytes", "t.own.a", "t.own.b",
                     F.col("t.parent.a").alias("parent_a"), F.col("t.parent.b").alias("parent_b")))
    refined = turns.where("forks").groupBy("depth", "a", "b", "parent_a", "parent_b", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").selectExpr(
        "0 depth", "0L a", "0L b", "null parent_a", "null parent_b", "0L bytes", "conv_id", "n_convs")
    return turns.where("not forks").select(*refined.columns).union(refined).union(root)


def _path_totals(paths: DataFrame) -> DataFrame:
    """Sums ``leaves`` and ``saved`` of every path and all paths that branch off it or its branches.

    In each round a path takes over what paths twice as far below have summed
    up, so there are about as many rounds as the logarithm of the height.
    """
    paths = paths.checkpoint()
    while paths.where("above is not null").head(1):
        gains = paths.where("above is not null").groupBy(F.col("above").alias("conv_id")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        higher = paths.select(F.col("conv_id").alias("above"), F.col("above").alias("next"))
        paths = (paths.join(higher, "above", "left").join(gains, "conv_id", "left")
                 .select("conv_id", F.col("next").alias("above"),
                         (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                         (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")).checkpoint())
    return paths.drop("above")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None,
               block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which every conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, read as in
    ``number_turns``; other columns are ignored.  ``conversations`` may list all
    ``conv_id``, so that those without turns count too: they end at the root.
    Without conversations there are no nodes.

    A node is a sequence of first turns; ``conv_id``, the smallest of the
    conversations that start with it, and ``depth`` name it.  Further columns:
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes at or below it) and ``saved_bytes``: what storing or computing each
    last text at or below it once saves.  The second table has ``conv_id``,
    ``node_conv_id`` and ``depth``.
    """
    turns = number_turns(turns)
    ids = (turns if conversations is None else conversations.where("conv_id is not null")).select("conv_id").distinct()
    blocks, ends = _distinct_blocks(turns, block_turns)
    found = _nodes(blocks, ids).checkpoint()

    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = found.join(parents, ["depth", "parent_a", "parent_b"], "left")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")).checkpoint()

    # The nodes named by one conversation form a path, and paths branch off one another.
    heads = nodes.where("parent_conv_id is null or parent_conv_id != conv_id").select("conv_id", "depth", "parent_conv_id")
    sums = nodes.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    totals = _path_totals(sums.join(heads, "conv_id").select("conv_id", F.col("parent_conv_id").alias("above"), "leaves", "saved"))
    branches = heads.join(totals, "conv_id").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    with_more = lambda c: F.sum(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).over(below)
    nodes = nodes.join(branches, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        with_more("leaves").alias("n_leaves"), with_more("saved").alias("saved_bytes"))

    ended = ids.join(ends, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("depth", "a", "b")])
    names = found.select("depth", "a", "b", F.col("conv_id").alias("node_conv_id"))
    return nodes, ended.join(names, ["depth", "a", "b"]).select("conv_id", "node_conv_id", F.col("depth").cast("long").alias("depth"))


def _digest_ids(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the joined pieces of each node; pieces of one node follow each other, also across batches."""
    node, digest = None, None
    for batch in pieces:
        done = []
        for conv_id, depth, ids in zip(batch["node_conv_id"], batch["depth"], batch["ids"]):
            if node != (conv_id, depth):
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie, with a digest of the ids of the conversations that end at each.

    The ids are joined by commas in ascending order; where none end, the
    digest is that of an empty text.
    """
    nodes, ends = build_trie(turns, conversations)
    span = F.col("conv_id") - F.pmod("conv_id", F.lit(ID_SPAN))
    pieces = ends.groupBy("node_conv_id", "depth", span.alias("span")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = (pieces.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "span")
               .mapInPandas(_digest_ids, "conv_id long, depth long, ends_sha256 string"))
    return nodes.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
