"""Keeping and ranking page flags with fixed scores standing in for a model.

The example snippets are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from nudgescope.plans.scan import ranked_flags, score_pages


class FixedScores:
    """Gives every text a fixed predicted label and probability of label 1."""

    def __init__(self, spark, table: dict):
        rows = [(t, p, q) for t, (p, q) in table.items()]
        self.scored = spark.createDataFrame(rows, "text string, predicted int, p1 double")

    def scores(self, df, prefix: str = ""):
        return df.join(F.broadcast(self.scored), "text", "left").withColumn("confidence", F.col("p1"))


def test_threshold_inclusive_null_passes_ties_by_pos(spark):
    snippets = [
        (1, 1, "Hurry, offer ends soon"),
        (1, 2, "Last chance to join today"),
        (1, 3, "Act now or lose the deal"),
        (1, 4, "Now $19.99"),
        (1, 5, "Limited offer for members"),
        (2, 1, "Our store opens at nine"),
    ]
    df = (spark.createDataFrame(snippets, "page_id long, pos int, snippet string").groupBy("page_id")
          .agg(F.sort_array(F.collect_list(F.struct("pos", "snippet"))).alias("s")).select("page_id", F.col("s.snippet").alias("snippets")))
    model = FixedScores(spark, {
        "Hurry, offer ends soon": (1, 0.65),
        "Last chance to join today": (1, None),
        "Act now or lose the deal": (1, 0.64),
        "Now $19.99": (1, 0.99),
        "Limited offer for members": (1, 0.65),
        "Our store opens at nine": (0, 0.10),
    })
    got = ranked_flags(score_pages(df, model), threshold=0.65).orderBy("page_id", "rank").collect()
    assert [(r["page_id"], r["pos"], r["rank"]) for r in got] == [(1, 1, 1), (1, 5, 2), (1, 2, 3)]
    assert got[2]["confidence"] is None
