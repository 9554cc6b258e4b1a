"""Mixing sources to target weights with a word budget.

Every source gets a target: its weight's share of the budget, up to a number of
epochs over its own words; what a small source cannot take is shared among the
others.  Complete epochs take every document once.  What then remains of a
target is filled by weighted sampling without replacement (Efraimidis and
Spirakis): each document draws an exponential key, divided by its quality
weight, and documents enter in the order of their keys until their summed sizes
reach the target; the last one enters in part.

No source is ever sorted as a whole.  Keys fall into a fixed number of bins whose
summed sizes tell in which bin a source's target ends, and only that bin is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nudgescope.llm.tables import WORD, join_small, read_table

KEY_BINS = 4096


def prose_weight(text: Column, size: Column) -> Column:
    """1 for texts whose words have a usual length, one half for others."""
    return F.when(F.length(text).between(4 * size, 12 * size), 1.0).otherwise(0.5)


def draw_keys(docs: DataFrame, seed: int = 20, source: str = "source") -> DataFrame:
    """Each document as a struct ``doc``, with its source, size in words and sampling key.

    A missing text has size 0.  Keys follow from the seed, ``doc_id`` and text
    alone, so reruns agree; rows equal in both share a key.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    sized = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col(f"doc.{source}").alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 11) + 0.5) / float(2**53)
    return sized.select("doc", "source", "size", (-F.log(uniform) / prose_weight(text, F.col("size"))).alias("key"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5,
                   max_epochs: float = 2, min_epochs: float = 0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a table of ``source`` and ``source_size``.

    Sources take the weights in turn, in the order of their names, a missing
    name last.  The targets sum to ``budget`` times all sizes; each lies
    between ``min_epochs`` and ``max_epochs`` times its source's size.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("rank", F.lit(len(weights))))
    room = (max_epochs - min_epochs) * F.col("source_size")
    shares = ranked.withColumns({"weight": weight, "room": room, "level": room / weight,
                                 "free": (budget - min_epochs) * F.sum("source_size").over(everything)})
    # A source is full if the budget still suffices when every source has risen to its level.
    up_to = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, 0)
    poured = F.sum("room").over(up_to) + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to))
    full = shares.withColumn("full", poured <= F.col("free"))
    left = F.col("free") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    extra = F.when(F.col("full"), F.col("room")).otherwise(left * F.col("weight") / F.nullif(open_weight, F.lit(0.0)))
    return full.select("source", "source_size", (min_epochs * F.col("source_size") + extra).cast("double").alias("target"))


def mix_sources(drawn: DataFrame, **shares) -> DataFrame:
    """Adds to the rows of ``draw_keys`` what the mix takes of them.

    ``taken`` is in words, repeats counted; ``copies`` says how often the
    document enters, a partial entry included.  ``shares`` go to
    ``source_targets``.  Rows that share a key at the end of a target share
    what is left of it.
    """
    bin_of = F.floor((1 - F.exp(-F.col("key"))) * KEY_BINS).cast("int")
    drawn = drawn.withColumn("bin", bin_of)
    bins = drawn.groupBy("source", "bin").agg(F.sum("size").alias("size")).checkpoint()
    targets = source_targets(bins.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    goals = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")).checkpoint()

    def last_entry(sizes: DataFrame, by: str) -> DataFrame:
        """Per source, the row of ``sizes`` in which the running sum reaches ``rest``."""
        reached = F.sum("size").over(Window.partitionBy("source").orderBy(by))
        return sizes.withColumn("before", reached - F.col("size")).where(
            (F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))

    last_bins = last_entry(join_small(bins, goals.select("source", "rest"), "source"), "bin")
    last_bins = last_bins.select("source", "bin", (F.col("rest") - F.col("before")).alias("rest"))
    in_last_bin = join_small(drawn.select("source", "bin", "key", "size"), last_bins, "source", "bin").where("rest is not null")
    cuts = last_entry(in_last_bin.groupBy("source", "key", "rest").agg(F.sum("size").alias("size")), "key").select(
        "source", F.col("key").alias("last_key"), ((F.col("rest") - F.col("before")) / F.col("size")).alias("part"))
    mixed = join_small(drawn, join_small(goals, cuts, "source").drop("rest"), "source")
    inside, at_end = F.col("key") < F.col("last_key"), F.col("key") == F.col("last_key")
    taken = F.col("epochs") * F.col("size") + F.when(inside, F.col("size")).when(
        at_end, F.round(F.col("size") * F.col("part"))).otherwise(0).cast("long")
    return mixed.select("doc", "source", "size", "source_size", "target", taken.alias("taken"),
                        (F.col("epochs") + F.when(inside | at_end, 1).otherwise(0)).cast("int").alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the default mix takes of every document.

    The texts are read once; sizes and keys are written to the checkpoint folder.
    """
    drawn = draw_keys(read_table(spark, data_dir, "documents")).withColumn("doc", F.struct("doc.doc_id")).checkpoint()
    return mix_sources(drawn).select("doc.doc_id", "size", "source_size", "target", "taken", "source", "copies")
