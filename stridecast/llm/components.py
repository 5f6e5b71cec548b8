"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridecast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (columns a and b, integers).

    Alternates two steps until nothing changes: each node's larger neighbours, then
    its smaller ones, are linked to the smallest node of its neighbourhood. Links
    never grow in number and every component ends as a star around its smallest
    node. Self-links and repeated links are allowed; an empty table gives no rows.
    Returns node and component.
    """
    stars = materialize(_downward(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialize(both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("low")))
        raised = _downward(stars.join(lowest, stars.b == lowest.node).select("a", F.col("low").alias("b")))
        raised = materialize(raised)
        lowest = materialize(raised.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node"))
        lowered = raised.join(lowest, raised.a == lowest.node).select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialize(_downward(lowered.unionByName(
            lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))))
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _downward(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()
