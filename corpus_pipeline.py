"""Builds a training corpus from raw documents, in five stages.

Every stage takes and returns a table of documents; ``run`` writes each result to
the checkpoint folder before the next stage reads it, so a lost executor or a
failed stage costs that stage alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nudgescope.llm import decontaminate, mixing, near_duplicates, quality, sharding
from nudgescope.llm.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host is not rejected.

    A missing text has no words and is rejected; documents without a source form one host.
    """
    return quality.judge(quality.measure(docs)).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Empty and missing texts are near duplicates of nothing.  Ids may be missing or repeated.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; those made up of them for the most part go.

    Missing texts stay as they are.
    """
    return decontaminate.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document once, and again as often as its source's target asks for.

    Documents without a source form a source of their own; documents without words stay once.
    """
    mixed = mixing.mix_sources(mixing.draw_keys(docs), min_epochs=1)
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in random order over 16 shards.

    ``shard`` and ``slot`` take the place of columns of that name, whatever their case.
    """
    own = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return sharding.shard(docs).select(*own, "shard", "slot")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("decontamination", remove_benchmark),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``data_dir``."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
    return docs
