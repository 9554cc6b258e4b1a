"""Ranks over a whole table, without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, *order: Column | str, name: str = "rank") -> DataFrame:
    """``df`` plus the place of each row, from 1, in the given order, which leaves no ties.

    Rows are dealt out by ranges of the order.  A row's place is its place in
    its range plus the rows of the ranges before; only the sizes of the ranges
    are added up in one place.
    """
    # The number holds the range in its upper 31 bits and the place in the range below.
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_number", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_number", 33)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    starts = sizes.select("_part", before.alias("_before"))
    return (numbered.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_before") + F.col("_number").bitwiseAND((1 << 33) - 1) + 1)
            .drop("_number", "_part", "_before"))
