"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtrail.session import stored


def connected(edges: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of ``edges`` (a, b): one row (id, component) per id in an edge, where
    ``component`` is the smallest id reachable. Ids are of any type that Spark orders.

    Alternates two steps until nothing changes: every id links its larger neighbours to its smallest
    one, then its smaller neighbours and itself. Each round is a few joins over edges that Spark
    spreads, and is stored, so no graph reaches the driver and lost work is small.
    """
    def smallest(e: DataFrame) -> DataFrame:
        least = e.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        return e.join(least, e["a"] == least["u"]).select("a", "b", F.least("a", "m").alias("m"))

    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), name)
    before = None
    while (state := tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).filter("b > a and b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = smallest(large)
        now = stored(small.select("a", F.col("m").alias("b"))
                     .unionByName(small.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), name)
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
