"""Connected components of links between rows, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.lake import checkpoint


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; ``component`` is the smallest id reachable.

    In each round, every id takes the smallest label among its own, its neighbours' and its
    label's own label, so labels travel ever longer ways and long chains need few rounds.
    Nothing but counts reaches the driver.
    """
    both = checkpoint(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = checkpoint(both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("id"), F.least("a", "least").alias("component")))
    while True:
        known = labels.select(F.col("id").alias("b"), F.col("component").alias("near"))
        near = both.join(known, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        stepped = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        ahead = labels.select(F.col("id").alias("next"), F.col("component").alias("ahead"))
        after = checkpoint(stepped.join(ahead, "next").select("id", "old", F.least("next", "ahead").alias("component")))
        labels = after.select("id", "component")
        if after.where("component <> old").isEmpty():
            return labels
