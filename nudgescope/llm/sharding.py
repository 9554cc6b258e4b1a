"""Sharding by a two-pass external shuffle.

The first pass scatters records by a seeded hash into buckets small enough for
memory.  The second shuffles each bucket (Fisher-Yates) and lays the buckets end
to end; the shards are equal stretches of that order, so their row counts differ
by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nudgescope.llm.tables import join_small, read_table

BUCKET_BYTES = 32 << 20


def shard(docs: DataFrame, n_shards: int = 16, seed: int = 11, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each record as a struct ``doc``, with its ``shard`` and its ``slot`` in the shard.

    Shards count from 0, slots from 0 without gaps; with fewer records than
    shards, the last shards are empty.  A missing text counts as empty.  The hash
    covers all columns but maps, so copies of a text scatter as long as their
    records differ somewhere.  The order inside a bucket is drawn when it is
    computed: write the result before shuffling it again.
    """
    hashed = [f.name for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    n_bytes = docs.agg(F.sum(size)).first()[0] or 0
    n_buckets = n_bytes // bucket_bytes + 1
    draw = F.xxhash64(F.lit(seed), *[F.col(f"doc.`{c}`") for c in hashed])
    scattered = docs.select(F.struct("*").alias("doc")).select("doc", draw.alias("draw")).withColumn(
        "bucket", F.pmod("draw", F.lit(n_buckets)))

    counts = scattered.groupBy("bucket").agg(F.count("*").alias("n")).checkpoint()
    n_rows = counts.agg(F.sum("n")).first()[0] or 0
    starts = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))

    # A fixed order first, so that the seeded shuffle does not depend on how records arrive.
    by_draw = lambda a, b: F.when(a["draw"] < b["draw"], -1).when(a["draw"] > b["draw"], 1).otherwise(0)
    buckets = scattered.groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("draw", "doc")), by_draw).alias("records"))
    placed = join_small(buckets, starts, "bucket").select("start", F.posexplode(F.shuffle("records", seed)))
    at, short, n_long = F.col("start") + F.col("pos"), n_rows // n_shards, n_rows % n_shards
    # The first shards hold one record more than the others.
    in_long = at < n_long * (short + 1)
    behind = at - n_long * (short + 1)
    return placed.select(
        F.col("col.doc").alias("doc"),
        F.when(in_long, F.floor(at / (short + 1))).otherwise(n_long + F.floor(behind / max(short, 1))).cast("int").alias("shard"),
        F.when(in_long, at % (short + 1)).otherwise(behind % max(short, 1)).cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, n_shards: int = 16, **options) -> None:
    """Writes the shards below ``path`` as ``shard=<n>`` folders of Parquet files, each with the slots of its records."""
    placed = shard(docs, n_shards, **options)
    placed.select("doc.*", "slot", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, slot, size and checksum of every document."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return shard(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
