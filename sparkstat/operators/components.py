"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstat.session import materialize


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest item reachable from each linked item: columns ``node`` and ``component``.

    Items in no link are not listed. Links are rewired to ever smaller neighbours, once among
    the larger and once among the smaller neighbours of every item, until each component is
    a star around its smallest item; the number of passes grows with the logarithm of the
    longest chain. Every pass starts from a stored table.
    """
    high, low = F.greatest(left, right), F.least(left, right)
    edges = materialize(links.select(high.alias("a"), low.alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m")))
        wide = both.where("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = materialize(wide.where("a != b").distinct())
        least = materialize(wide.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "of"))
        near = wide.join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(near.where("a != b").union(least.select("of", "m")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
