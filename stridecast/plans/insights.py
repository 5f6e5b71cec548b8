"""What shoppers left behind, what came of recommendations, and how long stock lasts.

Each question needs the order of events of one key, and one key may hold a large
share of a log. The logs are therefore cut into blocks: a window orders the rows
of one block, and a second, over one row per key and block, links the blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridecast.functions.labels import effective_price
from stridecast.operators.changelog import latest_per_key
from stridecast.plans.catalog import in_stock

HOUR_MS = 3_600_000
# Snapshots of one block of the inventory log, on average.
BLOCK_ROWS = 1_000_000
PRODUCT_LINE = r"^(?s)Product: .*\(([^()]+)\)\z"
CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def price_at(moments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``price_then``: the product's price in force at each row's ``at`` (milliseconds).

    That is the price of its newest snapshot by ``updated_at`` at or before that time,
    ties by log order. Rows without such a snapshot are left out.
    """
    hour = F.floor(F.col("at") / HOUR_MS).alias("hour")
    prices = (inventory.where("productid IS NOT NULL AND updated_at IS NOT NULL")
              .select("productid", F.col("updated_at").alias("at"), "log_offset", "log_partition",
                      effective_price().alias("price"))
              .select("*", hour))
    asked = moments.select("*", hour)
    closing = prices.groupBy("productid", "hour").agg(
        F.max(F.struct("at", "log_offset", "log_partition", "price"))["price"].alias("closing"))
    before = Window.partitionBy("productid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = (asked.select("productid", "hour").distinct().join(closing, ["productid", "hour"], "full")
               .withColumn("opening", F.last("closing", ignorenulls=True).over(before))
               .select("productid", "hour", "opening"))
    so_far = (Window.partitionBy("productid", "hour")
              .orderBy("at", F.col("price").isNull(), "log_offset", "log_partition")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = (asked.withColumn("asked", F.lit(True)).unionByName(prices, allowMissingColumns=True)
                .withColumn("within", F.last("price", ignorenulls=True).over(so_far)).where("asked"))
    return (timeline.join(opening, ["productid", "hour"])
            .withColumn("price_then", F.coalesce("within", "opening")).where("price_then IS NOT NULL")
            .select(*moments.columns, "price_then"))


def abandoned_cart_offers(clicks: DataFrame, cart: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products in a user's cart, not bought since, that cost less now than when they were added.

    The latest add counts; any purchase at or after it ends the reminder. Sold-out
    products are left out, those of unknown stock are not.
    """
    def latest(log: DataFrame, column: str, value: str, name: str) -> DataFrame:
        return (log.where((F.col(column) == value) & F.col("userid").isNotNull() & F.col("productid").isNotNull()
                          & F.col("ts").isNotNull())
                .groupBy("userid", "productid").agg(F.max("ts").alias(name)))

    adds = latest(clicks, "event_type", "add_to_cart", "at")
    bought = latest(cart, "action", "purchase", "bought")
    open_adds = adds.join(bought, ["userid", "productid"], "left").where("bought IS NULL OR bought < at").drop("bought")
    now = latest_per_key(inventory, "productid").where(in_stock()).select(
        "productid", effective_price().alias("price_now"), "stock")
    return (price_at(open_adds, inventory).join(now, "productid").where("price_now < price_then")
            .select("userid", "productid", F.col("at").alias("added_ts"), "price_then", "price_now", "stock"))


def recommendation_outcomes(recs: DataFrame, clicks: DataFrame, cart: DataFrame, utc_offset: str = "+01:00") -> DataFrame:
    """Views, cart adds and purchases of each recommended product by its user since the recommendation.

    The product is the one named at the end of the text's first line; the publisher's
    clock is ahead of UTC by ``utc_offset``. Recommendations that name no product or
    no valid time are left out. As that clock shows whole seconds, events are counted
    per second before they are ordered.
    """
    product = F.regexp_extract(F.substring_index("recommendation", "\n", 1), PRODUCT_LINE, 1)
    moment = F.when(F.col("timestamp").rlike(CLOCK), F.try_to_timestamp(
        F.concat("timestamp", F.lit(utc_offset)), F.lit("yyyy-MM-dd HH:mm:ssxxx")))
    named = (recs.where(F.col("userid").isNotNull() & ~F.col("agent_type").eqNullSafe("merchandising"))
             .select("log_partition", "log_offset", "userid", "agent_type", product.alias("productid"),
                     F.unix_seconds(moment).alias("second"))
             .where("productid <> '' AND second IS NOT NULL"))
    pair, key = ["userid", "productid"], ["userid", "productid", "second"]
    counts = ("views", "cart_adds", "purchases")

    def events(log: DataFrame, **is_one: Column) -> DataFrame:
        return log.where("ts IS NOT NULL").select(
            *pair, F.floor(F.col("ts") / 1000).alias("second"),
            *[is_one.get(name, F.lit(False)).cast("long").alias(name) for name in counts])

    reactions = events(clicks, views=F.col("event_type") == "product_view",
                       cart_adds=F.col("event_type") == "add_to_cart") \
        .unionByName(events(cart, purchases=F.col("action") == "purchase")) \
        .where("views = 1 OR cart_adds = 1 OR purchases = 1").join(named.select(pair), pair, "left_semi")
    asked = named.select(key).distinct().select(*key, *[F.lit(0).cast("long").alias(name) for name in counts])
    per_second = reactions.unionByName(asked).groupBy(key).agg(
        *[F.sum(F.coalesce(name, F.lit(0))).alias(name) for name in counts])
    since = Window.partitionBy(pair).orderBy(F.col("second").desc()).rowsBetween(Window.unboundedPreceding, 0)
    totals = per_second.select(*key, *[F.sum(name).over(since).alias(name) for name in counts])
    return named.join(totals, key).select("log_partition", "log_offset", "userid", "agent_type", "productid", *counts)


def stock_outlook(inventory: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Units sold and restocked per product over all its snapshots, and the days its stock will last.

    Falls in stock between neighbouring snapshots count as sold, rises as restocked.
    A snapshot that was sent again unchanged counts once, where it came first. Results
    don't depend on ``block_rows``.
    """
    position = ["log_offset", "log_partition"]
    content = [c for c in inventory.columns if c not in position]
    sent = (inventory.where("productid IS NOT NULL AND stock IS NOT NULL")
            .groupBy(content).agg(F.min(F.struct(position)).alias("place"))
            .select("productid", "updated_at", F.col("stock").cast("long").alias("stock"), "place"))
    log = inventory.agg(F.min("log_offset").alias("low"), F.max("log_offset").alias("high"), F.count(F.lit(1)).alias("n")).first()
    width = ((log["high"] or 0) - (log["low"] or 0)) // (log["n"] // block_rows + 1) + 1
    sent = sent.withColumn("block", F.floor((F.col("place.log_offset") - (log["low"] or 0)) / width))
    change = F.col("stock") - F.lag("stock").over(Window.partitionBy("productid", "block").orderBy("place"))

    def total(part: Column) -> Column:
        return F.sum(F.greatest(F.coalesce(part, F.lit(0)), F.lit(0)))

    blocks = sent.withColumn("change", change).groupBy("productid", "block").agg(
        F.count(F.lit(1)).alias("snapshots"), total(-F.col("change")).alias("fallen"), total(F.col("change")).alias("risen"),
        F.min(F.struct("place", "stock"))["stock"].alias("first"), F.max(F.struct("place", "stock"))["stock"].alias("last"),
        F.min("updated_at").alias("since"), F.max("updated_at").alias("until"))
    step = F.col("first") - F.lag("last").over(Window.partitionBy("productid").orderBy("block"))
    return (blocks.withColumn("step", step).groupBy("productid").agg(
                F.sum("snapshots").alias("snapshots"), F.max(F.struct("block", "last"))["last"].cast("int").alias("last_stock"),
                (F.sum("fallen") + total(-F.col("step"))).alias("units_sold"),
                (F.sum("risen") + total(F.col("step"))).alias("units_restocked"),
                ((F.max("until") - F.min("since")) / F.lit(24.0 * HOUR_MS)).alias("days_observed"))
            .withColumn("days_left", F.when(F.col("units_sold") > 0, F.greatest("last_stock", F.lit(0))
                                            * F.col("days_observed") / F.col("units_sold"))))
