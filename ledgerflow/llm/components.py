"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node (``a`` or ``b`` of an edge) to the least node it can reach.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    least one, then its smaller ones. Paths shorten geometrically, and each round's edges go
    to the shared checkpoint folder. Returns node and component; NULL ends are ignored.
    """
    links = materialize(edges.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        handed = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(handed.unionAll(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
