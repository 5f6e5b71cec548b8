"""Products that users are likely to look at next, learned from everybody's clicks.

A product scores by how many users looked at it, weighted by the share of its
category in what the user looked at. The best unseen product of a category is
therefore the most viewed one, so only the first unseen places of a few ranked
lists are candidates: one list for each category the user knows, and one of all
products. This finds the same picks as scoring every product for every user.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridecast.operators.ranking import global_rank
from stridecast.session import materialize

DAY_MS = 86_400_000
# Weight of a category that the user has not looked at.
CURIOSITY = 0.1
EVERYTHING = "all products"
# Products that users have seen, whose neighbours in the lists one task sorts.
SEEN_PER_TASK = 200_000


def next_product_picks(clicks: DataFrame, cutoff: int | None = None, picks: int = 10) -> DataFrame:
    """The best-scoring products per user that they haven't clicked, numbered by score.

    Learns from clicks before ``cutoff`` (milliseconds; a day before the newest click
    by default). Users get fewer picks only where fewer unseen products exist. Ties go
    to the smaller product id. Clicks without user, product or time are ignored.
    """
    if cutoff is None:
        cutoff = (clicks.agg(F.max("ts")).first()[0] or 0) - DAY_MS
    past = clicks.where(F.col("userid").isNotNull() & F.col("productid").isNotNull() & (F.col("ts") < cutoff))
    seen = materialize(past.select("userid", "productid").distinct())
    # Tasks grow in number with what was seen, so that none sorts more.
    tasks = max(clicks.sparkSession.sparkContext.defaultParallelism, math.ceil(seen.count() / SEEN_PER_TASK))
    usual = past.groupBy("productid", F.coalesce("category", F.lit("")).alias("category")).count()
    usual = usual.groupBy("productid").agg(F.max(F.struct("count", "category"))["category"].alias("category"))
    products = seen.groupBy("productid").agg(F.count(F.lit(1)).alias("viewers")).join(usual, "productid")
    order = [F.col("viewers").desc(), F.col("productid")]
    ranked = global_rank(global_rank(products, order, "overall"), [F.col("category"), *order], "place")
    ranked = materialize(ranked)
    lists = ranked.groupBy("category").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    in_category = ranked.join(lists, "category").select(
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("name")).alias("list"),
        (F.col("place") - F.col("first") + 1).alias("rank"), "size", "productid", "category", "viewers")
    overall = ranked.select(
        F.struct(F.lit(EVERYTHING).alias("kind"), F.lit("").alias("name")).alias("list"),
        F.col("overall").alias("rank"), F.lit(ranked.count()).alias("size"), "productid", "category", "viewers")
    places = materialize(in_category.unionByName(overall))

    known = materialize(seen.join(places.select("productid", "list", "rank", "size"), "productid"))
    ends = known.groupBy("userid", "list").agg((F.first("size") + 1).alias("rank"))
    taken = known.select("userid", "list", "rank").unionByName(ends).repartition(tasks, "userid")
    by_rank = Window.partitionBy("userid", "list").orderBy("rank")
    before = F.coalesce(F.lag("rank").over(by_rank), F.lit(0))
    gaps = (taken.select("userid", "list", "rank", before.alias("before"), F.row_number().over(by_rank).alias("nth"))
            .withColumn("left", picks - (F.col("before") - F.col("nth") + 1))
            .withColumn("until", F.least(F.col("rank") - 1, F.col("before") + F.col("left")))
            .where("until > before"))
    unseen = gaps.select("userid", "list", F.explode(F.sequence(F.col("before") + 1, F.col("until"))).alias("rank"))
    candidates = (unseen.join(places, ["list", "rank"]).select("userid", "productid", "category", "viewers")
                  .repartition(tasks, "userid", "category").distinct())

    interest = known.where(F.col("list.kind") == "category").groupBy("userid", F.col("list.name").alias("category")).count()
    totals = seen.groupBy("userid").agg(F.count(F.lit(1)).alias("total"))
    shares = interest.join(totals, "userid").select("userid", "category", (F.col("count") / F.col("total")).alias("share"))
    shares = shares.repartition(tasks, "userid", "category")
    score = F.col("viewers") * (F.coalesce("share", F.lit(0.0)) + CURIOSITY)
    scored = candidates.join(shares, ["userid", "category"], "left").withColumn("score", score).repartition(tasks, "userid")
    best = Window.partitionBy("userid").orderBy(F.col("score").desc(), "productid")
    return (scored.withColumn("pick_rank", F.row_number().over(best)).where(F.col("pick_rank") <= picks)
            .select("userid", "pick_rank", "productid", "score"))
