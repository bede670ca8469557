"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``node, component``; the smallest ones themselves are left out.

    ``edges`` has the columns ``a`` and ``b`` of one type. Each round links every
    node's larger neighbours to its smallest one, then every node and its smaller
    neighbours to the smallest of them. Paths halve in length until only stars
    remain. A node of very many edges is one key of joins, which Spark splits.
    """
    ordered = edges.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    stars, before = store(ordered, "component-edges"), None
    while True:
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if now == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
        both = stars.select("high", "low").unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("m")).select("high", F.least("high", "m").alias("m"))
        large = both.join(smallest, "high").filter("low > high").select(F.col("low").alias("high"), F.col("m").alias("low"))
        large = store(large.filter("high != low").distinct(), "component-edges")
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").filter("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        stars = store(small.unionByName(least.select("high", F.col("m").alias("low"))).distinct(), "component-edges")
