"""Review reports against plain Python over the tables they are made from."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import functions as F
from nudgescope.operators.ranking import global_rank
from nudgescope.plans import scan
from nudgescope.plans.pages import snippet_table
from nudgescope.sources.exports import  read_table


@pytest.fixture(scope="module")
def flags(spark, small_dir):
    return scan.scored_snippets(spark, small_dir).where(scan.is_flag(0.65)).collect()


def _day(t: datetime.datetime) -> datetime.date:
    return t.astimezone(datetime.timezone.utc).date()


def _scores(found: int, flagged: int, positive: int) -> tuple:
    p, r = (found / n if n else 0.0 for n in (flagged, positive))
    return pytest.approx(p), pytest.approx(r), pytest.approx(2 * p * r / (p + r) if p + r else 0.0)


def test_rank_over_many_partitions(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x"), (F.col("id") % 3).alias("y")).repartition(13)
    ranked = global_rank(rows, F.desc("y"), "x").collect()
    assert [(r["y"], r["x"]) for r in sorted(ranked, key=lambda r: r["rank"])] == sorted(((r["y"], r["x"]) for r in ranked), key=lambda r: (-r[0], r[1]))
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    assert global_rank(rows.limit(0), "x").count() == 0
