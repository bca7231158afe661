"""Groups of linked keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entlens.session import checkpoint_root


def linked_groups(members: DataFrame, key: str, shared: str) -> DataFrame:
    """Groups of ``key`` values that share a ``shared`` value, directly or through others: (key, group).

    A group is named after its smallest key.  Keys that share nothing do not
    appear.  All holders of a shared value are tied to the smallest of them, so
    a value held by very many makes as many ties and no pairs.  Each round ties
    every key to the smallest one known to its neighbours, and is written to the
    checkpoint folder.
    """
    checkpoint_root(members.sparkSession)
    least = members.groupBy(shared).agg(F.min(key).alias("low"))
    ties = members.join(least, shared).select(F.col(key).alias("high"), "low").filter("high > low").distinct().checkpoint()
    while True:
        # What lies above a key is tied to the smallest key at or below it.
        near = ties.union(ties.select("low", "high")).toDF("at", "other")
        lowest = near.groupBy("at").agg(F.min("other").alias("m")).select("at", F.least("m", "at").alias("m"))
        lifted = near.join(lowest, "at").filter("other > at").select(F.col("other").alias("high"), F.col("m").alias("low")).distinct()
        # Then what lies below a key is tied together under the smallest of it.
        lowest = lifted.groupBy("high").agg(F.min("low").alias("m"))
        below = lifted.join(lowest, "high")
        new = below.select("high", F.col("m").alias("low")).union(below.filter("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))).distinct().checkpoint()
        settled = new.exceptAll(ties).isEmpty() and ties.exceptAll(new).isEmpty()
        ties = new
        if settled:
            break
    return ties.select(F.col("high").alias(key), F.col("low").alias("group")).union(ties.select("low", "low").distinct())
